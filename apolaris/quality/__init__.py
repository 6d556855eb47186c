"""Data quality checks on the extracts before a load and on the star schema after it."""
