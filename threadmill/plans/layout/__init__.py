"""Data layout plans: partitioning, binning, global sorting, random shuffling and nesting."""
