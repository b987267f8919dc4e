"""Data quality diagnostics for raw data and validation results."""
