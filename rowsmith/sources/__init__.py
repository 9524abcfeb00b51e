"""I/O for Parquet tables, CSV files, raw CSV lines, keyed tables and fitted models."""
