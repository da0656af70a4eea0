"""Engineering KPIs computed from the operational tables, with configurable grouping and filters."""
