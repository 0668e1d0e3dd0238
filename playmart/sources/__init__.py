"""Readers for the raw sources and readers/writers for the lake tables."""
