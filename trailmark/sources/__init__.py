"""Readers and writers: staged Parquet tables, delivered CSV files, layer catalog."""
