"""Batch job orchestration: inputs, output tables, write order and file layout."""
