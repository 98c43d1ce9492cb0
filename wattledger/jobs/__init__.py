"""Batch jobs that write tables under an output directory. Each job is safe to rerun after an interruption."""
