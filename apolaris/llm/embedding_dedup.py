"""Find near-duplicate embeddings with a pivot-permutation index (Chávez, Figueroa and Navarro, 2008).

Similar vectors have the same nearest reference points, or pivots. A vector's signature lists its nearest pivots in
order, and the vector is added to the posting lists of the first few. Two vectors that share a posting list and have
enough pivots in common form a candidate pair, which is verified by cosine similarity.

Posting lists are split into blocks, and each pair of blocks forms a tile of bounded size. A tile emits link counts
and a spanning forest instead of pairs, so a large near-duplicate group is spread across tasks and yields one row per
member and tile.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.llm.batches import list_array_to_matrix, matrix_to_list_array
from apolaris.llm.components import find_roots, label_connected_components
from apolaris.llm.tables import read_table, materialise_and_release_shuffles
from apolaris.llm.vectors import Vectors, sample_rows, l2_normalise
from apolaris.operators.joins import salted_join

BLOCK_ROWS = 512

# Minimum angle between pivots, as a multiple of the threshold angle. Closer pivots would separate near-duplicates.
PIVOT_SPACING = 1.5


@dataclass(frozen=True)
class PivotIndexConfig:
    """Index parameters that trade recall against compute cost.

    A vector is represented by its ``signature`` nearest pivots and indexed under the first ``lists`` of them. Candidate
    pairs share at least ``least_shared`` pivots. Enough pivots are sampled to give the largest label posting lists of
    about ``list_length`` entries, with the sample capped at ``most_pivots`` vectors.
    """

    signature: int = 24
    lists: int = 10
    least_shared: int = 6
    list_length: int = 128
    most_pivots: int = 16_384


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Link vectors with the same ``label`` and cosine similarity >= ``threshold``, returning one row per ``vec_id``.

    ``n_links`` counts directly linked vectors, ``component_id`` is the smallest id in the connected component, and
    ``kept`` flags that vector. There are no false positives, but the index may miss links. Vectors with a null label
    and those that ``Vectors.of`` finds unusable are never linked. Exact duplicates are indexed once.
    """
    vectors = Vectors.of(embeddings, "label")
    valid_vectors = vectors.usable.filter(F.col("label").isNotNull())
    distinct_vectors = materialise_and_release_shuffles(
        valid_vectors.groupBy("label", "embedding").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
    )
    tile_links = materialise_and_release_shuffles(
        _search_tiles(distinct_vectors, threshold, index)
    )
    components = label_connected_components(
        tile_links.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))
    ).toDF("vec_id", "group")

    link_counts = materialise_and_release_shuffles(
        distinct_vectors.join(
            tile_links.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        .join(components, "vec_id", "left")
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .withColumn("group", F.coalesce("group", "vec_id"))
    )
    grouped = salted_join(
        link_counts,
        link_counts.groupBy("group").agg(F.min("vec_id").alias("component_id")),
        ["group"],
    )
    assignments = grouped.select("label", "embedding", "n_links", "component_id")
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        vectors.rows, assignments, ["label", "embedding"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _search_tiles(
    distinct_vectors: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Return one row per tile and linked vector, with its neighbour count and spanning-tree root in that tile."""
    schema = "vec_id long, links long, root long"
    n_vectors, max_label_count = (
        distinct_vectors.groupBy("label")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if not n_vectors:
        return distinct_vectors.sparkSession.createDataFrame([], schema)
    sample_size = min(
        max(max_label_count * index.lists // index.list_length, 8 * index.signature),
        index.most_pivots,
    )
    sample = list_array_to_matrix(
        sample_rows(distinct_vectors, n_vectors, sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    pivots = distinct_vectors.sparkSession.sparkContext.broadcast(
        _select_pivots(sample, threshold)
    )

    @F.arrow_udf("array<int>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        blocks = (
            embeddings[start : start + BLOCK_ROWS]
            for start in range(0, len(embeddings), BLOCK_ROWS)
        )
        nearest = [
            _find_nearest_pivots(
                list_array_to_matrix(block), pivots.value, index.signature
            )
            for block in blocks
        ]
        return matrix_to_list_array(np.vstack(nearest))

    def search_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, pivot, low, high = (part.as_py() for part in key)
        return _find_links_in_tile(tile, pivot, low, high, threshold, index)

    with_signatures = materialise_and_release_shuffles(
        distinct_vectors.withColumn("signature", compute_signatures("embedding"))
    )
    postings = with_signatures.withColumn(
        "pivot", F.explode(F.slice("signature", 1, index.lists))
    )
    list_lengths = postings.groupBy("label", "pivot").count().filter(F.col("count") > 1)
    n_blocks = F.ceil(F.col("count") / BLOCK_ROWS)
    tiled = (
        salted_join(postings, list_lengths, ["label", "pivot"])
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
    )
    return tiled.groupBy("label", "pivot", "low", "high").applyInArrow(
        search_tile, schema
    )


def _select_pivots(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Normalise the sampled vectors and drop any that are too close to an already selected pivot."""
    max_similarity = math.cos(min(math.pi / 2, PIVOT_SPACING * math.acos(threshold)))
    normalised = l2_normalise(sample).astype(np.float32)
    is_selected = np.ones(len(normalised), bool)
    for start in range(0, len(normalised), BLOCK_ROWS):
        for row, is_close in enumerate(
            normalised[start : start + BLOCK_ROWS] @ normalised.T > max_similarity,
            start,
        ):
            is_selected[row] = not (is_close[:row] & is_selected[:row]).any()
    return normalised[is_selected]


def _find_nearest_pivots(
    matrix: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    distances = -(l2_normalise(matrix).astype(np.float32) @ pivots.T)
    nearest = np.argpartition(distances, min(count, len(pivots)) - 1)[:, :count]
    return np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
    ).astype(np.int32)


def _find_links_in_tile(
    tile: pa.Table,
    pivot: int,
    low: int,
    high: int,
    threshold: float,
    index: PivotIndexConfig,
) -> pa.Table:
    """Find links between two posting-list blocks. A pair in several lists counts only under the lowest pivot."""
    ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "block")
    )
    signatures = list_array_to_matrix(tile["signature"], np.int32)
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)

    indexed_pivots = signatures[:, : index.lists]
    clipped_pivots = np.where(indexed_pivots < pivot, indexed_pivots, pivot)
    is_candidate = _count_shared_pivots(signatures[left], signatures[right]) >= min(
        index.least_shared, signatures.shape[1]
    )
    is_candidate &= (
        _count_shared_pivots(clipped_pivots[left], clipped_pivots[right]) == 1
    )
    if low == high:
        is_candidate = np.triu(is_candidate, 1)

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    normalised = l2_normalise(list_array_to_matrix(tile["embedding"]))
    left_idx, right_idx = np.nonzero(
        is_candidate[row_mask][:, col_mask]
        & (normalised[left] @ normalised[right].T >= threshold)
    )
    endpoints = np.concatenate([left[left_idx], right[right_idx]])
    link_counts = np.bincount(
        endpoints, copies[np.roll(endpoints, len(left_idx))], len(ids)
    ).astype(np.int64)
    roots = ids[find_roots(left[left_idx], right[right_idx], len(ids))]
    return pa.table(
        {
            "vec_id": ids[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "root": roots[link_counts > 0],
        }
    )


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the distinct pivots that each row of ``left`` shares with each row of ``right``."""
    pivots, inverse_indices = np.unique(np.vstack([left, right]), return_inverse=True)
    multi_hot = np.zeros((len(left) + len(right), len(pivots)), np.float32)
    np.put_along_axis(multi_hot, inverse_indices.reshape(len(multi_hot), -1), 1, axis=1)
    return multi_hot[: len(left)] @ multi_hot[len(left) :].T


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component, using a cosine threshold of 0.93 within each label."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))
