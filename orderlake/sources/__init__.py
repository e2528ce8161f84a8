"""Readers and writers for document collections, export files, CSV and stored tables."""
