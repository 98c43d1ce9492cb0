"""Structured Streaming jobs that update tables incrementally as raw files arrive.

No job sets a watermark, because it would drop late payments and corrections, which must always be counted. Each call
processes the available data and returns; calling it again with the same output folder resumes from the checkpoint.
State is stored in RocksDB unless the session configures another state store provider.
"""
