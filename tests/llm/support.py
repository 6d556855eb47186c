"""Helpers for building synthetic test documents."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """a b block chunk count evidence group hash high host lane lines links notices part pivot place
position rank rate rest row score shingles size spans text_hash vote _aside_0 odd.name""".split()


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with its own name as the value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
