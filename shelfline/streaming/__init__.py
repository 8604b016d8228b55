"""Incremental Structured Streaming jobs. Each run processes all available data, then stops."""
