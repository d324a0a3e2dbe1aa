"""Structured Streaming entry points that monitor directories for new Parquet files."""
