"""Readers: stored tables, notification logs, pair logs and text files."""
