"""Structured Streaming versions of the export and card-document jobs."""
