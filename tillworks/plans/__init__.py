"""Batch jobs: validation with its audit trail, the star schema, its reports, and end-to-end runs."""
