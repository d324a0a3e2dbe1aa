"""Data I/O: table schemas, CSV, text and Parquet files, upsert tables and scratch directories."""
