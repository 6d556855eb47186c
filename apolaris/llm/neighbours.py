"""Approximate nearest neighbour search by inner product, using an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors that are quantised separately, so two small codebooks partition the space
into a fine grid of cells. A query's distance to a cell is the sum of its distances to the two centroids. Cells are
probed in that order using a heap until there are enough candidates, which are then reranked by exact score.

The required search depth depends on the data, so it is calibrated: exact neighbours are computed by brute force for a
sample of the queries, and the depth is set to reach the target recall on that sample.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.llm.batches import list_array_to_matrix, lengths_to_offsets, concat_ranges
from apolaris.llm.tables import read_table, materialise_and_release_shuffles
from apolaris.llm.vectors import Vectors, sample_rows
from apolaris.operators.joins import lookup_join

PROBE_SCHEMA = "query_id long, query array<double>, shard long, cells array<int>"
SCORE_SCHEMA = "query_id long, vec_id long, score double"
LLOYD_ROUNDS = 12

# Each task holds one shard's entries and one lane (salt bucket) of queries, scored in batches of QUERIES_AT_ONCE.
QUERIES_PER_LANE = 4096
QUERIES_AT_ONCE = 512

Codebooks = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class IndexConfig:
    """Sizing parameters for a multi-index.

    Each codebook has enough centroids for about ``cell_rows`` rows per cell, capped at ``most_centroids``, and is
    trained on at most ``training_rows`` vectors. Cells are distributed to tasks in shards of about ``shard_rows`` rows.
    """

    cell_rows: int = 24
    most_centroids: int = 1024
    training_rows: int = 32_768
    shard_rows: int = 8192


class MultiIndex:
    """Inverted multi-index whose ``entries`` hold each usable vector and its ``cell``. Requires at least one entry.

    Only the codebooks and cell sizes are broadcast, and both are bounded by ``most_centroids``.
    """

    def __init__(self, vectors: Vectors, config: IndexConfig = IndexConfig()):
        sc = vectors.rows.sparkSession.sparkContext
        sample = (
            sample_rows(vectors.usable, vectors.count, config.training_rows)
            .select("embedding")
            .toArrow()
        )
        n_centroids = min(
            math.ceil(math.sqrt(vectors.count / config.cell_rows)),
            config.most_centroids,
            len(sample),
        )
        codebooks = sc.broadcast(
            tuple(
                _fit_kmeans(subvectors, n_centroids)
                for subvectors in _split_subvectors(
                    list_array_to_matrix(sample["embedding"])
                )
            )
        )

        @F.arrow_udf("int")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            first_codes, second_codes = map(
                _quantise,
                _split_subvectors(list_array_to_matrix(embeddings)),
                codebooks.value,
            )
            return pa.array(first_codes * n_centroids + second_codes, pa.int32())

        self.entries = materialise_and_release_shuffles(
            vectors.usable.select(
                "vec_id", "embedding", assign_cell("embedding").alias("cell")
            )
        )
        cell_counts = self.entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(n_centroids**2, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        self._codebooks = codebooks
        self._sizes = sc.broadcast(sizes)
        self._shard_rows = config.shard_rows

    def depth_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Return the number of candidates per query needed to reach ``recall`` on a small sample of ``queries``."""
        query_table = queries.select("vec_id", "embedding").toArrow()
        ground_truth = find_exact_neighbours(self.entries, query_table, k).join(
            self.entries.select("vec_id", "cell"), "vec_id"
        )
        cells_by_query = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
        )
        sizes, depths = self._sizes.value, [0]
        for query_id, query in zip(
            query_table["vec_id"].to_pylist(),
            list_array_to_matrix(query_table["embedding"]),
        ):
            order = np.add.outer(
                *_compute_centroid_distances(query, self._codebooks.value)
            ).argsort(axis=None)
            depth_by_cell = np.empty_like(sizes)
            depth_by_cell[order] = lengths_to_offsets(sizes[order])[:-1]
            depths.extend(depth_by_cell[cells_by_query.get(query_id, [])])
        return int(np.quantile(depths, recall, method="higher")) + 1

    def search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        """Return each query's top ``k`` among its first ``depth`` candidates, using a depth of at least ``k + 1``."""
        probes = materialise_and_release_shuffles(
            self._probes(queries, max(depth, k + 1))
        )
        lane_counts = materialise_and_release_shuffles(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / QUERIES_PER_LANE).alias("lanes")
            )
        )
        salted_probes = lookup_join(probes, lane_counts, ["shard"]).withColumn(
            "lane", F.pmod(F.xxhash64("query_id"), "lanes")
        )
        replicated_entries = lookup_join(
            self._shards(k), lane_counts, ["shard"]
        ).select(
            F.col("shard").alias("home"),
            F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("copy"),
            *self.entries.columns,
        )
        cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
            replicated_entries.groupBy("home", "copy")
        )
        return _rank_neighbours(
            cogrouped.applyInArrow(
                lambda lane_probes, entries: _rerank(lane_probes, entries, k),
                SCORE_SCHEMA,
            ),
            k,
        )

    def _shards(self, k: int) -> DataFrame:
        """Assign each entry a ``shard``. Cells are laid out contiguously, so a large cell spans multiple shards.

        Ties are broken by the smaller id, so only the first ``k + 1`` duplicates of a vector are needed: ``k`` results
        plus the query itself.
        """
        sizes, shard_rows = self._sizes, self._shard_rows

        @F.arrow_udf("long")
        def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            cell_ids = cells.to_numpy()
            return pa.array(
                (
                    lengths_to_offsets(sizes.value)[cell_ids]
                    + hashes.to_numpy() % sizes.value[cell_ids]
                )
                // shard_rows
            )

        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        candidates = self.entries.withColumn("copy_no", duplicate_rank).filter(
            F.col("copy_no") <= k + 1
        )
        return candidates.withColumn(
            "shard", assign_shard("cell", F.xxhash64("vec_id"))
        )

    def _probes(self, queries: DataFrame, depth: int) -> DataFrame:
        """Return one row per query and probed shard, with the ``cells`` to scan in that shard."""
        codebooks = self._codebooks
        sizes = self._sizes
        shard_rows = self._shard_rows

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offsets = lengths_to_offsets(sizes.value)
            cell_sizes = sizes.value.tolist()
            first_shard = offsets[:-1] // shard_rows
            n_shards = (offsets[1:] - 1) // shard_rows - first_shard + 1
            for batch in batches:
                for start in range(0, len(batch), QUERIES_AT_ONCE):
                    query_batch = batch[start : start + QUERIES_AT_ONCE]
                    probes = []
                    for row, query in enumerate(
                        list_array_to_matrix(query_batch["query"])
                    ):
                        cells = np.sort(
                            select_probe_cells(
                                *_compute_centroid_distances(query, codebooks.value),
                                cell_sizes,
                                depth,
                            )
                        )
                        shards, shard_starts = np.unique(
                            concat_ranges(first_shard[cells], n_shards[cells]),
                            return_index=True,
                        )
                        cells_by_shard = np.split(
                            np.repeat(cells, n_shards[cells]), shard_starts[1:]
                        )
                        probes += [
                            (row, *probe) for probe in zip(shards, cells_by_shard)
                        ]
                    rows, shards, cells = zip(*probes)
                    probe_batch = query_batch.take(list(rows)).append_column(
                        "shard", pa.array(shards, pa.int64())
                    )
                    yield probe_batch.append_column(
                        "cells", pa.array(cells, pa.list_(pa.int32()))
                    )

        query_vectors = queries.select(
            F.col("vec_id").alias("query_id"),
            F.col("embedding").cast("array<double>").alias("query"),
        )
        return query_vectors.repartition("query_id").mapInArrow(
            generate_probes, PROBE_SCHEMA
        )


def select_probe_cells(
    first: np.ndarray, second: np.ndarray, sizes: list[int], depth: int
) -> list[int]:
    """Select non-empty cells by ascending total centroid distance until they cover at least ``depth`` entries.

    With both distance arrays sorted, a pair only needs to be pushed once its predecessor has been popped, so the heap
    holds at most one pair per centroid.
    """
    rows, columns = first.argsort(), second.argsort()
    row_distances = first[rows].tolist()
    column_distances = second[columns].tolist()
    rows = (rows * len(second)).tolist()
    columns = columns.tolist()
    heap = [(row_distances[0] + column_distances[0], 0, 0)]
    cells = []
    while heap and depth > 0:
        _, row, column = heapq.heappop(heap)
        if size := sizes[cell := rows[row] + columns[column]]:
            cells.append(cell)
            depth -= size
        if column + 1 < len(column_distances):
            heapq.heappush(
                heap,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < len(row_distances):
            heapq.heappush(
                heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )
    return cells


def _split_subvectors(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix, 2, axis=-1)


def _compute_centroid_distances(
    query: np.ndarray, codebooks: Codebooks
) -> list[np.ndarray]:
    """Return each query subvector's centroid distances as negated inner products, which sum across subvectors."""
    return [
        -(centroids @ subvector)
        for subvector, centroids in zip(_split_subvectors(query), codebooks)
    ]


def _quantise(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [(half_squared_norms - block @ centroids.T).argmin(axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Run Lloyd's k-means, initialised from the first ``count`` points. Assumes the points are in random order."""
    centroids = points[:count].copy()
    for _ in range(LLOYD_ROUNDS):
        labels = _quantise(points, centroids)
        order = labels.argsort(kind="stable")
        cluster_ids, starts, cluster_sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids[cluster_ids] = (
            np.add.reduceat(points[order], starts) / cluster_sizes[:, None]
        )
    return centroids


def _compute_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Unlike matmul, this sums in a fixed order, so identical vectors tie exactly."""
    return np.einsum("qd,vd->qv", queries, vectors)


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries by exact score from the cells it probes in one shard."""
    results = [
        _select_top_k(np.empty((0, 0)), np.empty(0, np.int64), np.empty(0, np.int64), k)
    ]
    if len(entries):
        entries = entries.sort_by("cell")
        ids = entries["vec_id"].to_numpy()
        vectors = list_array_to_matrix(entries["embedding"])
        cells, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
        for batch in probes.combine_chunks().to_batches(QUERIES_AT_ONCE):
            queries = list_array_to_matrix(batch["query"])
            scores = np.full((len(batch), len(ids)), -np.inf)
            probed_cells = batch["cells"].flatten().to_numpy()
            order = probed_cells.argsort()
            probed_cells = probed_cells[order]
            probe_rows = pc.list_parent_indices(batch["cells"]).to_numpy()[order]
            for cell, (start, end) in zip(cells, pairwise([*starts, len(ids)])):
                query_rows = probe_rows[
                    slice(*np.searchsorted(probed_cells, [cell, cell + 1]))
                ]
                scores[query_rows, start:end] = _compute_inner_products(
                    queries[query_rows], vectors[start:end]
                )
            results.append(_select_top_k(scores, batch["query_id"].to_numpy(), ids, k))
    return pa.concat_tables(results)


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int
) -> pa.Table:
    """Select the top ``k`` scores per query, excluding self-matches and breaking ties by the smaller id."""
    rows, columns = [], []
    for row, (query_id, query_scores) in enumerate(zip(query_ids, scores)):
        candidates = np.flatnonzero((query_scores > -np.inf) & (ids != query_id))
        if len(candidates) > k:
            candidates = candidates[
                query_scores[candidates]
                >= np.partition(query_scores[candidates], -k)[-k]
            ]
        columns += candidates[
            np.lexsort((ids[candidates], -query_scores[candidates]))[:k]
        ].tolist()
        rows += [row] * min(k, len(candidates))
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[columns],
            "score": scores[rows, columns],
        }
    )


def _rank_neighbours(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def find_exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find exact neighbours for a small query set with one full scan of the usable ``vectors``, to measure recall."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        (queries["vec_id"].to_numpy(), list_array_to_matrix(queries["embedding"]))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_matrix = broadcast_queries.value
        for batch in batches:
            scores = _compute_inner_products(
                query_matrix, list_array_to_matrix(batch["embedding"])
            )
            yield from _select_top_k(
                scores, query_ids, batch["vec_id"].to_numpy(), k
            ).to_batches()

    return _rank_neighbours(
        vectors.select("vec_id", "embedding").mapInArrow(score_batches, SCORE_SCHEMA), k
    )


def find_neighbours(
    embeddings: DataFrame,
    query_ids: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    calibration_queries: int = 256,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Find the approximate top ``k`` neighbours by inner product for each ``vec_id`` in ``query_ids``.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact ``score``. Self-matches are excluded and ties
    are broken by the smaller id. If there are ``k`` or fewer other vectors, all are returned. The search depth is
    calibrated to ``recall`` on at most ``calibration_queries`` queries. Vectors that ``Vectors.of`` marks as unusable
    are excluded from both queries and results.
    """
    vectors = Vectors.of(embeddings)
    queries = materialise_and_release_shuffles(
        vectors.usable.join(query_ids.select("vec_id"), "vec_id", "left_semi")
    )
    if not (n_queries := queries.count()):
        return _rank_neighbours(
            embeddings.sparkSession.createDataFrame([], SCORE_SCHEMA), k
        )
    index = MultiIndex(vectors, config)
    depth = index.depth_for(
        sample_rows(queries, n_queries, calibration_queries, seed=1), k, recall
    )
    return index.search(queries, k, depth)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )
