"""Aggregations, alarms, order attribution and retention for sensor readings, by far the largest table."""
