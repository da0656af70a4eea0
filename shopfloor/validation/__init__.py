"""Data quality: expectations, schema rules and key constraints, quarantine, and fault injection for testing them."""
