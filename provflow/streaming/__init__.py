"""Structured Streaming jobs: running counts, flushes and streaming graph reduction."""
