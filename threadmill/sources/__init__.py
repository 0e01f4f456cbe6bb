"""Readers and writers for dump files, tables, text outputs, saved layouts and key-value stores."""
