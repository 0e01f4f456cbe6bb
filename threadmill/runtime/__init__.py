"""Shared Spark runtime utilities: sessions, file system access, intermediate data, sizing and counters."""
