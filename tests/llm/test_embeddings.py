"""Tests for embedding deduplication and nearest-neighbour search against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from apolaris.llm import embedding_dedup, neighbours
from apolaris.llm.batches import list_array_to_matrix, matrix_to_list_array
from apolaris.llm.embedding_dedup import PivotIndexConfig, group_similar_vectors
from apolaris.llm.neighbours import (
    IndexConfig,
    MultiIndex,
    find_neighbours,
    select_probe_cells,
)
from apolaris.llm.tables import read_table
from apolaris.llm.vectors import Vectors, l2_normalise
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import assert_rows, shared_data_dir

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, 0.0, 0.0],
]


def make_vectors_df(spark, matrix: np.ndarray, labels: np.ndarray | int = 0):
    columns = {
        "vec_id": np.arange(len(matrix)),
        "embedding": matrix_to_list_array(matrix),
        "label": np.full(len(matrix), labels),
    }
    return spark.createDataFrame(pa.table(columns))


def sample_vectors_at_cosines(
    rng, unit_vectors: np.ndarray, cosines: np.ndarray | float
) -> np.ndarray:
    """Sample random vectors with the given cosine similarities to ``unit_vectors``."""
    noise = rng.normal(size=unit_vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = l2_normalise(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_duplicates(matrix: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = l2_normalise(matrix)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = find_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, int(n_matches) - 1, component_ids[i], component_ids[i] == i)
        for i, n_matches in enumerate(adjacency.sum(axis=1))
    ]


def brute_force_neighbours(matrix: np.ndarray, queries, k: int) -> list[tuple]:
    results = []
    for query in queries:
        scores = (matrix * matrix[query]).sum(axis=1)
        top_k = [i for i in np.argsort(-scores, kind="stable").tolist() if i != query][
            :k
        ]
        results += [
            (query, rank, i, float(scores[i])) for rank, i in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("index", [PivotIndexConfig(), PivotIndexConfig(list_length=8)])
def test_finds_pairs_just_above_threshold_without_false_positives(spark, index):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalise(rng.normal(size=(1500, 64)))
    matrix = np.vstack(
        [
            base_vectors,
            7
            * sample_vectors_at_cosines(
                rng, base_vectors, rng.uniform(0.92, 0.94, 1500)
            ),
        ]
    )
    actual = np.array(
        sorted(
            group_similar_vectors(make_vectors_df(spark, matrix), index=index).collect()
        )
    )[:, 1]
    expected = np.array(brute_force_duplicates(matrix, np.zeros(3000)))[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum() > 1000


def test_dense_cluster_chain_and_duplicates_are_counted_once_across_blocks(
    crowded_spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    random_vectors = l2_normalise(rng.normal(size=(300, 32)))
    cluster = sample_vectors_at_cosines(
        rng, np.repeat(random_vectors[:1], 300, axis=0), 0.99
    )
    chain = np.pad(
        [[math.cos(step / 5), math.sin(step / 5)] for step in range(20)],
        ((0, 0), (0, 30)),
    )
    matrix = rng.permutation(
        np.vstack([random_vectors, cluster, cluster[:40], cluster[:5], chain])
    )
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    assert_rows(
        group_similar_vectors(make_vectors_df(crowded_spark, matrix, labels)),
        brute_force_duplicates(matrix, labels),
    )


def test_invalid_and_unlabelled_vectors_are_not_matched(spark):
    rows = [(i, vector, 1) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)] + [
        (i, [1.0, 0.0], None) for i in (20, 21)
    ]
    similar_rows = [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 1e-302], 1),
        (31, [1e-300, 1e-302], 1),
        (None, [1.0, 0.0], 1),
    ]
    result_df = group_similar_vectors(
        with_conflicting_columns(spark.createDataFrame(rows + similar_rows, SCHEMA))
    )
    assert_rows(
        result_df,
        [(i, 0, i, True) for i, _, _ in rows] + [(30, 1, 30, True), (31, 1, 30, False)],
    )


def test_probe_cells_are_ordered_by_summed_distance():
    rng = np.random.default_rng(2)
    first_distances = rng.normal(size=7)
    second_distances = rng.normal(size=7)
    sizes = rng.integers(0, 3, 49).tolist()
    expected = [
        cell
        for cell in np.add.outer(first_distances, second_distances).argsort(axis=None)
        if sizes[cell]
    ]
    assert (
        select_probe_cells(first_distances, second_distances, sizes, 1000) == expected
    )
    assert (
        select_probe_cells(
            first_distances,
            second_distances,
            sizes,
            sum(sizes[cell] for cell in expected[:9]),
        )
        == expected[:9]
    )


def test_recall_on_shared_embeddings(spark):
    table = (
        read_table(spark, shared_data_dir("sf0.1"), "embeddings")
        .orderBy("vec_id")
        .toArrow()
    )
    ids = table["vec_id"].to_pylist()
    matrix = list_array_to_matrix(table["embedding"])
    actual = neighbours.nearest_neighbours(spark, shared_data_dir("sf0.1")).collect()
    actual = [
        (ids.index(query), rank, ids.index(neighbour), score)
        for query, rank, neighbour, score in actual
    ]
    expected = brute_force_neighbours(
        matrix, [i for i, vec_id in enumerate(ids) if vec_id % 20 == 0], 20
    )
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(matrix[query] @ matrix[neighbour], abs=1e-14)
        for query, _, neighbour, score in actual
    )
    assert recall(actual, expected) >= 0.95


def test_shallow_search_of_unnormalised_clusters_has_high_recall_on_held_out_queries(
    spark,
):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(40, 33))[rng.integers(0, 40, 8000)] + rng.normal(
        scale=0.4, size=(8000, 33)
    )
    matrix *= rng.uniform(0.5, 2, (8000, 1))
    df = make_vectors_df(spark, matrix)
    index = MultiIndex(Vectors.of(df), IndexConfig(cell_rows=2))
    depth = index.depth_for(df.filter("vec_id < 200"), k=10, recall=0.97)
    actual = index.search(df.filter("vec_id >= 7700"), 10, depth).collect()
    assert depth < 800
    assert recall(actual, brute_force_neighbours(matrix, range(7700, 8000), 10)) >= 0.93


def test_exhaustive_search_is_exact_across_shards_query_buckets_and_ties(
    crowded_spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_LANE", 16)
    rng = np.random.default_rng(4)
    matrix = rng.integers(1, 4, (600, 6)) * rng.choice([-1.0, 1.0], (600, 6))
    matrix[rng.random(600) < 1 / 3] = 3
    df = make_vectors_df(crowded_spark, matrix)
    result_df = MultiIndex(Vectors.of(df), IndexConfig(shard_rows=50)).search(
        df.filter("vec_id % 7 = 0"), 5, 600
    )
    assert_rows(result_df, brute_force_neighbours(matrix, range(0, 600, 7), 5))


def test_returns_all_valid_neighbours_when_fewer_than_k(spark):
    rows = [(i, vector, None) for i, vector in enumerate(INVALID_EMBEDDINGS, 10)] + [
        (None, [9.0, 9.0], 1)
    ]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (4, [3.0, 0.0], 2),
        (3, [3.0, 0.0], None),
        (2, [-1.0, -1.0], 1),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    result_df = find_neighbours(df, df.filter(~F.col("vec_id").between(2, 4)))
    assert_rows(result_df, [(1, 1, 3, 3.0), (1, 2, 4, 3.0), (1, 3, 2, -3.0)])


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_empty_and_single_row_inputs_have_no_matches(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert find_neighbours(df, df).collect() == []
    assert_rows(group_similar_vectors(df), [(1, 0, 1, True)] * len(rows))
