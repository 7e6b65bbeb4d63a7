"""Retail transaction analytics on Spark: point-of-sale data cleaning, warehousing and reporting."""

__version__ = "0.1.0"
