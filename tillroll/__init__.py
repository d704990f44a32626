"""Retail transaction analytics on Spark, from spreadsheet exports to customer segments."""

__version__ = "0.1.0"
