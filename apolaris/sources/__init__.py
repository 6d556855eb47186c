"""Readers for the extracts and delivered files, and atomic table writes."""
