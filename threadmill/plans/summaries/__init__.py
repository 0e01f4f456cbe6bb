"""Counts, statistics, rankings and indexes."""
