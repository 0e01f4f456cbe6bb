"""Bin users from the raw dumps and compute the mean reputation of each bin."""
