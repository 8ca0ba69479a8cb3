"""Spark jobs for order analytics and data quality in an online marketplace."""

__version__ = "0.1.0"
