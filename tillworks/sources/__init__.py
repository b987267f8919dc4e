"""Readers and writers for raw CSV folders, Parquet extracts, uploaded files and tables appended to in batches."""
