"""Incremental merges of new batches into stored tables. Each merge is atomic and idempotent."""
