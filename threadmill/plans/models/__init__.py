"""Scoring, segmentation and topic models trained on the site's data."""

# Questions created on or after this date form the holdout set: excluded from training and used for evaluation.
HOLDOUT_FROM = "2013-07-01"
