"""A car insurance data warehouse on Spark that loads raw extracts into a star schema for analytics."""

__version__ = "0.1.0"
