"""Comment-to-author joins and comment self-joins."""
