"""Structured Streaming jobs that update tables incrementally as files and records arrive.

These jobs accept arbitrarily late data, so none sets a watermark. Their state is kept on disk,
in the RocksDB state store or in their own tables.
"""
