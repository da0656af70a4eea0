"""Data sources and sinks: source tables, files, databases and persisted Parquet tables."""
