"""Data sources and sinks: Parquet datasets, stored tables, journals and SQL databases."""
