"""Tests for the training-data operators. All texts built by these tests are synthetic."""
