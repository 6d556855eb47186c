"""Deterministic stratified sampling of claims for audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import lookup_join
from apolaris.operators.ordering import with_sequence_columns
from apolaris.operators.skew import HotKeys
from apolaris.plans.staging import with_city
from apolaris.sources.extracts import CAR, CLAIMS

# The probability that a stratum has fewer candidates than its sample size is below exp(-OVERSAMPLING_MARGIN).
OVERSAMPLING_MARGIN = 50


def sample_by_city(claims: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Uniformly sample exactly ``ceil(n / one_in)`` of each city's ``n`` claim rows and add sampling weights.

    Rows are ranked by a seeded hash of their source position and the lowest hashes are selected, so the sample is
    independent of storage layout. Only a candidate set slightly larger than the sample size is sorted (Meng, 2013).
    """
    population = with_city(claims).select("linha", "cod_sinistro", CAR, "cidade")
    strata = population.groupBy("cidade").agg(F.count("*").alias("stratum_rows"))
    stratum_size = F.col("stratum_rows")
    sample_size = F.expr(f"(stratum_rows + {one_in - 1}) div {one_in}")
    oversample_size = (
        sample_size
        + OVERSAMPLING_MARGIN
        + F.sqrt(OVERSAMPLING_MARGIN * (OVERSAMPLING_MARGIN + 2 * sample_size))
    )
    candidates = materialise(
        lookup_join(population, strata, ["cidade"])
        .withColumn("lot", F.xxhash64(F.lit(seed), "linha"))
        .filter(F.col("lot") / 2.0**64 + 0.5 <= oversample_size / stratum_size)
    )
    return (
        with_sequence_columns(
            candidates, HotKeys.of(candidates, "cidade"), ["lot", "linha"]
        )
        .filter(F.col("position") <= sample_size)
        .select(
            *population.columns,
            stratum_size,
            (stratum_size / sample_size).alias("weight"),
        )
    )


def claims_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one percent of the claims in ``data_dir``, stratified so that every city is represented."""
    return sample_by_city(CLAIMS.read(spark, data_dir))
