"""Structured Streaming versions of loading, de-duplication and reports."""
