"""Connected components of ids linked by shared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apolaris.operators.evaluation import has_rows, materialise
from apolaris.operators.joins import equi_join, salted_join
from apolaris.operators.skew import HotKeys


def build_shared_value_edges(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes with the same non-null values in ``keys``.

    Each node is linked only to the smallest node in its group, so a value shared by n nodes gives n - 1 edges.
    """
    nodes = df.select(F.col(node_col).alias("a"), *keys)
    node_bounds = nodes.groupBy(*keys).agg(
        F.min("a").alias("b"), F.max("a").alias("_largest")
    )
    roots = node_bounds.filter(F.col("b") != F.col("_largest")).drop("_largest")
    is_not_self_loop = F.col("a") != F.col("b")
    return salted_join(
        nodes, roots, keys, hot=HotKeys.of(df, *keys), where=is_not_self_loop
    ).select("a", "b")


def with_component_aggregates(
    df: DataFrame, node_col: str, edges: DataFrame, *aggs: Column
) -> DataFrame:
    """Add the aggregates ``aggs``, computed per connected component, to a DataFrame with one row per node."""
    labelled_df = equi_join(
        df, label_components(edges).toDF(node_col, "_component"), [node_col], "left"
    )
    labelled_df = materialise(
        labelled_df.withColumn("_component", F.coalesce("_component", node_col))
    )
    return salted_join(
        labelled_df, labelled_df.groupBy("_component").agg(*aggs), ["_component"]
    ).drop("_component")


def label_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges with a ``label``, the representative node of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node is labelled with
    whichever of itself and its neighbours ranks first in a new pseudo-random order. The graph shrinks by a constant
    factor each time, so even long chains need only a logarithmic number of progressively cheaper iterations. The
    first iteration ranks by id instead, which immediately collapses the star graphs from ``build_shared_value_edges``.
    """
    label_mappings = []
    edges = _normalise_edges(edges)
    while has_rows(edges):
        label_mappings.append(
            materialise(_choose_labels(edges, seed=len(label_mappings)))
        )
        edges = _normalise_edges(_contract_edges(edges, label_mappings[-1]))
    if not label_mappings:
        return edges.toDF("node", "label")

    labels = label_mappings.pop()
    for previous_labels in reversed(label_mappings):
        joined_df = salted_join(
            previous_labels, labels.toDF("label", "later"), ["label"], "left"
        )
        labels = joined_df.select("node", F.coalesce("later", "label").alias("label"))
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialise(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col) if seed else F.col(node_col)

    min_rank_node = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_rank_node.alias("label")
    )
    return candidates.groupBy("node").agg(
        F.min_by("label", rank("label")).alias("label")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    df = edges
    for endpoint in ("a", "b"):
        df = salted_join(
            df,
            labels.toDF(endpoint, f"label_{endpoint}"),
            [endpoint],
            hot=HotKeys.of(edges, endpoint),
        )
    return df.select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
