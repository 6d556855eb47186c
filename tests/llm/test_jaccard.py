"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from apolaris.definitions import load_definition
from apolaris.llm import jaccard
from apolaris.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_sets,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    find_connected_components,
    make_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, shared_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "one two",
    "One\x0btwo\r\n",
    "two one",
    "É a",
    "é a",
    "a\xa0b c",
    "a b c",
]


def shingles(text: str | None, width: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    exact_threshold = Fraction(str(threshold))
    pairs = combinations(
        [doc_id for doc_id, shingle_set in sets.items() if shingle_set], 2
    )
    pairs = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) + 1 > threshold * len(sets[a])
    ]
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(score) for pair, score in scores.items() if score >= exact_threshold
    }


def brute_force_groups(rows, similarity: SimilarityConfig) -> list[tuple]:
    sets = {doc_id: shingles(text, similarity.width) for doc_id, text in rows}
    component_ids = find_connected_components(
        sets, brute_force_similar_pairs(sets, similarity.threshold)
    )
    return [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id, _ in rows]


def generate_near_duplicate_texts(seed: int) -> list[tuple[int, str]]:
    """Generate groups of texts by repeatedly editing earlier variants, so similarities fall on both sides of any threshold."""
    rng, texts = random.Random(seed), []
    passage = words(rng, 40)
    for _ in range(25):
        variants = [
            words(rng, rng.choice([4, 12, 60, 300]), rng.choice([6, 5000]))
            + rng.choice([[], passage])
        ]
        for _ in range(rng.randrange(25)):
            edited = list(rng.choice(variants))
            start = rng.randrange(len(variants[0]))
            edited[start : start + rng.randrange(3)] = words(rng, rng.randrange(3), 6)
            variants.append(edited)
        texts += map(" ".join, variants)
    texts += EDGE_CASE_TEXTS
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(),
        SimilarityConfig(1, 0.5),
        SimilarityConfig(2, 1.0),
    ],
)
def test_groups_match_brute_force(crowded_spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_LANE", 7)
    rows = generate_near_duplicate_texts(similarity.width)
    assert_rows(
        group_near_duplicates(make_texts_df(crowded_spark, rows), similarity),
        brute_force_groups(rows, similarity),
    )


def test_shared_document_groups_match_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{shared_data_dir('sf0.01')}/documents.parquet'"
        )
        expected = connection.sql(load_definition("near_duplicate_groups")).fetchall()
    assert_rows(
        jaccard.near_duplicate_groups(spark, shared_data_dir("sf0.01")), expected
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = generate_near_duplicate_texts(seed=9)
    similarity = SimilarityConfig(2, 0.7)
    sets = {doc_id: shingles(text, 2) for doc_id, text in rows}
    result = find_similar_sets(make_texts_df(spark, rows), similarity)
    shingles_by_set_id = {
        set_id: sets[doc_id] for doc_id, set_id in result.members.collect()
    }
    actual = [
        (frozenset([shingles_by_set_id[a], shingles_by_set_id[b]]), score)
        for a, b, score in result.links.collect()
    ]
    expected = {
        frozenset([sets[a], sets[b]]): score
        for (a, b), score in brute_force_similar_pairs(sets, 0.7).items()
        if score < 1
    }
    assert len(actual) == len(expected) > 500
    assert dict(actual) == expected


def test_adaptive_prefix_length_reduces_candidate_pairs(spark):
    rng = random.Random(2)
    df = make_texts_df(
        spark,
        [
            (doc_id, " ".join(words(rng, rng.randrange(3, 80), 600)))
            for doc_id in range(400)
        ],
    )

    def compute_index_stats(max_matches: int) -> tuple[int, int]:
        index = jaccard._PrefixIndex(df, SimilarityConfig(1, 0.7, max_matches))
        pairs_df = index.pairs_between(
            index.prefixes.withColumn("group", F.col("set_id"))
        )
        return (
            index.with_enough_matches(pairs_df).count(),
            index.prefixes.select("matches").distinct().count(),
        )

    (baseline_candidates, _), (adaptive_candidates, n_prefix_schemes) = (
        compute_index_stats(1),
        compute_index_stats(6),
    )
    assert adaptive_candidates < baseline_candidates / 10
    assert n_prefix_schemes > 2


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    base_words = words(random.Random(3), 200)
    pair_counts = []
    original_verify = jaccard._PrefixIndex.verify
    rows = [
        (i, " ".join([*base_words[: i % 200], f"edit{i}", *base_words[i % 200 + 1 :]]))
        for i in range(1200)
    ]
    rows += [(i, " ".join(base_words)) for i in range(1200, 1800)]

    def count_and_verify(index, pairs):
        pair_counts.append(pairs.count())
        return original_verify(index, pairs)

    monkeypatch.setattr(jaccard._PrefixIndex, "verify", count_and_verify)
    assert_rows(
        group_near_duplicates(make_texts_df(spark, rows)),
        [(i, 196, 0) for i in range(1800)],
    )
    assert sum(pair_counts) <= 1201


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short = [f"s{i}" for i in range(13)]
    long = [f"l{i}" for i in range(200_000)]
    texts = [
        short[:12],
        short[:11],
        short[2:],
        long,
        long[:-1000],
        long[:150_000] + long[:150_000:-1],
    ]
    result_df = group_near_duplicates(
        make_texts_df(spark, enumerate(map(" ".join, texts))), SimilarityConfig(3, 0.9)
    )
    assert_rows(result_df.drop("n_shingles"), enumerate([0, 0, 2, 3, 3, 5]))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (4, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (None, "a b c"),
        (7, None),
        (8, None),
        (9, "x"),
        (9, "x"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_texts_df(spark, rows))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_rows(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in [(2, "A B C"), (7, None), (8, None), (9, "x")]
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_texts_df(spark, [])).collect() == []
