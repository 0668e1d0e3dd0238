"""Structured Streaming jobs over the activity log delivered as files."""
