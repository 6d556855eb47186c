"""Tests that sketches and samples match exact results within their documented error bounds."""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from apolaris.estimates import sketches
from apolaris.estimates.sampling import claims_audit_sample, sample_by_city
from apolaris.sources.extracts import CLAIMS
from tests.support import (
    to_sorted_tuples,
    assert_rows,
    run_sql_definition,
    shared_data_dir,
)


@pytest.fixture(params=["shared", "awkward"])
def data_dir(request, awkward_dir) -> str:
    return shared_data_dir("sf0.01") if request.param == "shared" else awkward_dir


def test_approx_distinct_cars_within_relative_error(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql_definition(data_dir, "staged_claims"):
        if row["claim_date"] and row["carro_cod_carro"] is not None:
            city, year = row["cidade"], row["claim_date"].year
            for group in [
                ("city_year", city, year),
                ("city", city, None),
                ("year", None, year),
                ("all", None, None),
            ]:
                groups[group].append(row["carro_cod_carro"])
    actual = sketches.approx_distinct_claim_cars(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        cars = groups[row.grain, row.cidade, row.ano]
        assert row.claim_rows == len(cars)
        assert row.approx_cars == pytest.approx(len(set(cars)), rel=0.03)


def test_approx_delay_quantiles_within_rank_error(spark, data_dir):
    delays = defaultdict(list)
    for row in run_sql_definition(data_dir, "staged_claims"):
        if row["claim_date"] and row["claim_date"] <= row["recebido_em"].date():
            bisect.insort(
                delays[row["cidade"]],
                (row["recebido_em"].date() - row["claim_date"]).days,
            )
    actual = sketches.approx_reporting_delay_quantiles(spark, data_dir).collect()
    assert len(actual) == len(delays)
    for row in actual:
        exact = delays[row.cidade]
        assert (row.claim_rows, row.max_delay) == (len(exact), exact[-1])
        tolerance = sketches.QUANTILE_RANK_ERROR * len(exact) + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = exact.index(row[name]) + 1
            max_rank = bisect.bisect(exact, row[name])
            assert min_rank - tolerance <= quantile * len(exact) <= max_rank + tolerance


def test_heavy_hitter_join_keys_match_exact_counts(spark, data_dir):
    columns = {
        "claim_car": ("staged_claims", "carro_cod_carro"),
        "claim_city": ("staged_claims", "cidade"),
        "policy_client": ("staged_policies", "cliente_cod_cliente"),
        "car_model": ("stage_clean_cars", "modelo"),
    }
    expected = []
    for name, (table, column) in columns.items():
        counts = Counter(
            str(row[column])
            for row in run_sql_definition(data_dir, table)
            if row[column] is not None
        )
        total = counts.total()
        expected += [
            (name, value, count, total)
            for value, count in counts.items()
            if 100 * count >= total
        ]
    assert_rows(sketches.approx_heavy_join_keys(spark, data_dir), expected)


def test_heavy_hitter_threshold_is_inclusive(spark):
    df = spark.range(700).select(F.greatest("id", F.lit(6)))
    assert_rows(sketches.find_heavy_hitters(df), [("6", 7, 700)])


def test_audit_sample_draws_quota_uniformly_from_each_stratum(spark, data_dir):
    strata = defaultdict(list)
    sampled_indices = defaultdict(list)
    for row in run_sql_definition(data_dir, "staged_claims"):
        bisect.insort(strata[row["cidade"]], row["linha"])
    for row in claims_audit_sample(spark, data_dir).collect():
        size = len(strata[row.cidade])
        assert (row.stratum_rows, row.weight) == (size, size / math.ceil(size / 100))
        sampled_indices[row.cidade].append(strata[row.cidade].index(row.linha))
    for city, line_numbers in strata.items():
        quota = math.ceil(len(line_numbers) / 100)
        assert len(set(sampled_indices[city])) == len(sampled_indices[city]) == quota
        assert abs(
            sum(i < len(line_numbers) / 2 for i in sampled_indices[city]) - quota / 2
        ) <= 2 * math.sqrt(quota)


def test_audit_sample_depends_on_seed_but_not_partitioning_or_skew_handling(
    spark, crowded_spark, awkward_dir
):
    claims_df = CLAIMS.read(spark, awkward_dir)
    sample = to_sorted_tuples(sample_by_city(claims_df, one_in=3))
    assert_rows(
        sample_by_city(
            CLAIMS.read(crowded_spark, awkward_dir).repartition(5), one_in=3
        ),
        sample,
    )
    assert to_sorted_tuples(sample_by_city(claims_df, one_in=3, seed=1)) != sample
