"""Dump ingestion, table export and data quality checks."""
