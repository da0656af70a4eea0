"""Factory analytics on Spark: ETL, data quality checks, a star schema, reports, telemetry jobs and ML models."""

__version__ = "0.1.0"
