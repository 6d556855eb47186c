"""Rolling claim counts. Windows run over daily aggregates, so high-volume cities and cars do not cause skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from apolaris.operators.rows import all_not_null
from apolaris.plans.staging import filter_dated_claims
from apolaris.sources.extracts import CAR, CLAIMS

BASELINE_DAYS = 28
SURGE_FACTOR = 4
MIN_SURGE_CLAIMS = 3


def daily_claims(claims: DataFrame, key: str) -> DataFrame:
    """Count distinct claim ids per non-null ``key`` and valid claim date."""
    valid_claims = filter_dated_claims(
        claims.filter(all_not_null("cod_sinistro"))
    ).filter(all_not_null(key))
    return valid_claims.groupBy(key, "claim_date").agg(
        F.count_distinct("cod_sinistro").alias("claims")
    )


def _day_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("day")


def _rolling_claim_count(key: str, start_offset: int, end_offset: int) -> Column:
    return F.coalesce(
        F.sum("claims").over(_day_window(key).rangeBetween(start_offset, end_offset)),
        F.lit(0),
    )


def find_surges(claims: DataFrame) -> DataFrame:
    """Find days when a non-blank city's claims reach the surge minimum and far exceed its trailing daily mean."""
    current = F.col("claims")
    prior = F.col("prior_claims")
    return (
        daily_claims(claims, "cidade")
        .filter(F.col("cidade") != "")
        .withColumn("day", F.unix_date("claim_date"))
        .withColumn("prior_claims", _rolling_claim_count("cidade", -BASELINE_DAYS, -1))
        .filter(
            (current >= MIN_SURGE_CLAIMS)
            & (current * BASELINE_DAYS > prior * SURGE_FACTOR)
        )
        .select(
            "cidade",
            "claim_date",
            current,
            prior,
            (current - prior / BASELINE_DAYS).alias("excess"),
        )
    )


def compute_recent_claim_history(claims: DataFrame) -> DataFrame:
    """Compute rolling 30- and 365-day claim counts and days since the previous claim, per car and claim date."""
    return (
        daily_claims(claims, CAR)
        .withColumn("day", F.unix_date("claim_date"))
        .withColumns(
            {
                "claims_30": _rolling_claim_count(CAR, -29, 0),
                "claims_365": _rolling_claim_count(CAR, -364, 0),
                "days_since_previous": F.col("day")
                - F.lag("day").over(_day_window(CAR)),
            }
        )
        .drop("day")
    )


def city_claim_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a city in ``data_dir`` had far more claims than usual, such as after a storm."""
    return find_surges(CLAIMS.read(spark, data_dir))


def repeat_claim_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent claim history of the cars in ``data_dir``, for identifying repeat claimants."""
    return compute_recent_claim_history(CLAIMS.read(spark, data_dir))
