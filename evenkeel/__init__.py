"""Spark jobs for sales data that is skewed, too large for memory, or updated in small batches."""

__version__ = "0.1.0"
