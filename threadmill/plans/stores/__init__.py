"""Jobs that read and write user reputations in a key-value store."""
