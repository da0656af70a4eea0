"""Dashboards over the star schema and live views over the operational tables."""
