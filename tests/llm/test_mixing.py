"""Tests that source mixing reaches the target weights using Poisson sampling that is deterministic for a given seed."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from apolaris.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.support import CONFLICTING_COLUMN_NAMES, with_conflicting_columns
from tests.support import assert_rows

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(crowded_spark):
    """Return a corpus of short web texts, longer book texts, and texts with a null source."""
    source = F.when(F.col("id") < 16_000, "web").when(F.col("id") < 18_000, "books")
    text = F.repeat(F.lit("x"), F.when(source == "books", 40).otherwise(10))
    return crowded_spark.range(20_000).select(
        F.col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def compute_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(
                k
                for k, cumulative in enumerate(accumulate(pmf))
                if cumulative > probability
            )
            if mean
            else 0
        )

    cases = [
        (p, mean)
        for p in (1e-9, 0.05, 0.36, 0.37, 0.5, 0.999999)
        for mean in (0.0, 0.01, 1.0, 7.5, 3000.0)
    ]
    df = spark.createDataFrame(cases, "p double, mean double")
    result_df = df.select("*", poisson_quantile(F.col("p"), F.col("mean")))
    assert_rows(result_df, [(*case, compute_quantile(*case)) for case in cases])


def test_computes_sampling_rates_from_source_sizes_and_weights(corpus):
    rates_df = compute_sampling_rates(
        corpus, {"web": 1, None: 3, "absent": 9}, epochs=2
    )
    assert_rows(
        rates_df,
        [
            ("web", 160_000, 0.25, 0.8125),
            ("books", 80_000, 0.0, 0.0),
            (None, 20_000, 0.75, 19.5),
        ],
    )
    assert_rows(compute_sampling_rates(corpus, exponent=1).select("rate"), [(1.0,)] * 3)


def test_mixture_has_target_weights_and_poisson_counts(corpus):
    weights = {"web": 0.2, "books": 0.5, None: 0.3}
    rows = mix_sources(corpus, weights).collect()
    for source, weight in weights.items():
        assert sum(
            len(row.text) for row in rows if row.source == source
        ) == pytest.approx(260_000 * weight, rel=0.05)

    copy_counts = Counter(row.doc_id for row in rows if row.source == "books")
    for n_copies, n_documents in Counter(
        copy_counts[doc_id] for doc_id in range(16_000, 18_000)
    ).items():
        expected = 2000 * math.exp(-1.625) * 1.625**n_copies / math.factorial(n_copies)
        assert abs(n_documents - expected) < 4 * math.sqrt(expected) + 1
    copy_keys = [(row.doc_id, row["copy"]) for row in rows if row.source == "books"]
    assert sorted(copy_keys) == sorted(
        (doc_id, i) for doc_id, n_copies in copy_counts.items() for i in range(n_copies)
    )


def test_row_order_is_shuffled_and_depends_only_on_seed(corpus):
    rows = mix_sources(corpus).collect()
    assert (
        rows
        == mix_sources(corpus.repartition(5)).collect()
        != mix_sources(corpus, seed=1).collect()
    )
    web_fraction = sum(row.source == "web" for row in rows) / len(rows)
    for start in range(0, len(rows) - 2000, 2000):
        assert sum(
            row.source == "web" for row in rows[start : start + 2000]
        ) / 2000 == pytest.approx(web_fraction, abs=0.05)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "x" * 2_000_000, "a"),
        (2, None, "a"),
        (3, "", "a"),
        (3, "", "a"),
        (None, "y", "a"),
        (4, None, "b"),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "copy", F.lit("")
    )
    mixed_df = mix_sources(df, epochs=9)
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMN_NAMES,
        "copy",
        "shuffle_key",
    ]
    actual = mixed_df.drop("text").collect()
    assert {tuple(row)[2:-2] for row in actual} == {tuple(CONFLICTING_COLUMN_NAMES)}
    assert Counter(row.doc_id for row in actual if row["copy"] == 0) == {
        1: 1,
        2: 1,
        3: 2,
    }


def test_empty_input_or_weights_return_no_rows_and_negative_weights_raise(
    spark, corpus
):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mix_sources(corpus, {}).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(corpus, {"web": -1})
