"""Incremental merges of new deliveries into existing tables, without a full rebuild."""
