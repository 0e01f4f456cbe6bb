"""Batch and streaming Spark jobs over the users, posts and comments of a question-and-answer site."""

__version__ = "0.1.0"
