"""Load plans for the bronze, silver and gold layers, plus imports from and exports to external systems."""
