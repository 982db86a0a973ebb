"""Readers: Parquet tables, text lines, export envelopes and JSON documents."""

from unravel.sources.tables import read_lines, read_table

__all__ = ["read_lines", "read_table"]
