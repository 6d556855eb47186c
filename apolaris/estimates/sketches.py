"""Distinct counts, quantiles and heavy hitters computed from fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.text import clean
from apolaris.operators.joins import equi_join
from apolaris.operators.rows import all_not_null, union_with_label
from apolaris.plans.staging import filter_dated_claims
from apolaris.session import create_scratch_folder
from apolaris.sources.extracts import CAR, CLAIMS, CLIENT, Extracts

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

# Maximum rank error of a quantile, as a fraction of the row count.
QUANTILE_RANK_ERROR = 0.001
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

COUNTER_BUCKETS = 4096


def build_claim_car_sketches(claims: DataFrame) -> DataFrame:
    """Return the claim row count and a HyperLogLog sketch of car ids per city and year."""
    return (
        filter_dated_claims(claims.filter(all_not_null(CAR)))
        .groupBy("cidade", F.year("claim_date").alias("ano"))
        .agg(
            F.count("*").alias("claim_rows"),
            F.hll_sketch_agg(CAR, SKETCH_BITS).alias("cars"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cars per city and year, per city, per year and overall.

    Sketches of later claims can be appended to the input.
    """
    grain = F.lit(["city_year", "city", "year", "all"])[F.grouping_id().cast("int")]
    estimates = sketches.cube("cidade", "ano").agg(
        grain.alias("grain"),
        F.sum("claim_rows").alias("claim_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("cars")).alias("approx_cars"),
    )
    return estimates.select("grain", "cidade", "ano", "claim_rows", "approx_cars")


def compute_delay_quantiles(claims: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of the accident-to-report delay per city, in days."""
    quantiles = F.percentile_approx(
        "delay", list(QUANTILES.values()), int(1 / QUANTILE_RANK_ERROR)
    )
    quantile_columns = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        filter_dated_claims(claims)
        .withColumn(
            "delay", F.datediff(F.col("recebido_em").cast("date"), "claim_date")
        )
        .filter(F.col("delay") >= 0)
        .groupBy("cidade")
        .agg(
            F.count("*").alias("claim_rows"),
            quantiles.alias("quantiles"),
            F.max("delay").alias("max_delay"),
        )
        .select("cidade", "claim_rows", *quantile_columns, "max_delay")
    )


def find_heavy_hitters(values: DataFrame, support_denominator: int = 100) -> DataFrame:
    """Return the values that make up at least ``1 / support_denominator`` of a one-column table's non-null rows.

    The first pass counts rows per hash bucket. A heavy hitter always falls in a heavy bucket, so the second pass
    counts only values in those buckets and avoids shuffling the long tail. There are no false negatives, and the
    counts are exact.
    """
    bucketed = values.toDF("value").select(
        "value",
        F.when(
            all_not_null("value"), F.pmod(F.xxhash64("value"), F.lit(COUNTER_BUCKETS))
        ).alias("bucket"),
    )
    heavy_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.count("bucket").alias("rows"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.collect_list(F.struct("bucket", "rows")).alias("counters"),
        )
        .select("total_rows", F.inline("counters"))
        .filter(
            (F.col("rows") > 0)
            & (F.col("rows") * support_denominator >= F.col("total_rows"))
        )
    )

    # At most support_denominator buckets can be heavy, which bounds the broadcast size.
    return (
        equi_join(bucketed, F.broadcast(heavy_buckets), ["bucket"], null_safe=True)
        .groupBy("value", "total_rows")
        .agg(F.count("*").alias("approx_rows"))
        .filter(F.col("approx_rows") * support_denominator >= F.col("total_rows"))
        .select(
            F.col("value").cast("string").alias("key_value"),
            "approx_rows",
            "total_rows",
        )
    )


def approx_distinct_claim_cars(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write sketches of the claims in ``data_dir`` to a new folder and estimate distinct cars at every grain."""
    sketch_dir = sketch_dir or f"{create_scratch_folder(spark, 'sketches')}/claim_cars"
    sketches = build_claim_car_sketches(CLAIMS.read(spark, data_dir))
    sketches.write.parquet(sketch_dir)
    return roll_up_sketches(spark.read.schema(sketches.schema).parquet(sketch_dir))


def approx_reporting_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting delay quantiles and the maximum delay for each city in ``data_dir``."""
    return compute_delay_quantiles(CLAIMS.read(spark, data_dir))


def approx_heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot car, city, client and model keys that cause data skew in the extracts in ``data_dir``."""
    extracts = Extracts.read(spark, data_dir)
    columns = {
        "claim_car": extracts.claims.select(CAR),
        "claim_city": extracts.claims.select(clean("local_sinistro")),
        "policy_client": extracts.policies.select(CLIENT),
        "car_model": extracts.cars.select(clean("modelo")),
    }
    return union_with_label(
        "key_column",
        {name: find_heavy_hitters(values) for name, values in columns.items()},
    )
