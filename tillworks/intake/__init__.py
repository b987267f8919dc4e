"""Ingestion of uploaded CSV files: validation, loading, catalog registration and compaction."""
