"""Readers for raw tables, database snapshots and JSON exports."""
