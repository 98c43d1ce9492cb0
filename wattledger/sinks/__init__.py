"""Parquet sinks with atomic commits."""
