"""Claim reporting lag and estimates of claims incurred but not reported (IBNR)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.functions.dates import (
    day_literal,
    month_key_from_number,
    month_number,
    month_number_of,
)
from apolaris.operators.rows import all_not_null, first_per_key
from apolaris.operators.series import build_cumulative_series
from apolaris.periods import AS_OF_DAY, CALENDAR_START
from apolaris.plans.staging import stage_claims
from apolaris.sources.extracts import CLAIMS


def build_reporting_triangle(claims: DataFrame, as_of: date) -> DataFrame:
    """Compute incremental and cumulative counts of first-reported claims per claim month and lag, up to ``as_of``."""
    staged = stage_claims(claims.filter(all_not_null("cod_sinistro")))
    order_by = ["recebido_em", "linha"]
    first_reports = first_per_key(
        staged.select("cod_sinistro", *order_by, "claim_date"),
        ["cod_sinistro"],
        order_by,
    )
    report_date = F.col("recebido_em").cast("date")
    month = month_number("claim_date")
    increments = (
        first_reports.filter(report_date <= day_literal(as_of))
        .filter(F.col("claim_date").between(day_literal(CALENDAR_START), report_date))
        .select(
            month.alias("month"),
            (month_number(report_date) - month).alias("step"),
            F.lit(1).alias("change"),
        )
    )
    return build_cumulative_series(
        increments, ["month"], month_number_of(as_of) - F.col("month")
    ).select(
        month_key_from_number(F.col("month")).alias("claim_month"),
        F.col("step").alias("lag_months"),
        F.col("change").alias("reported"),
        F.col("level").alias("cumulative"),
    )


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Project each month's ultimate claim count using chain-ladder development factors from earlier months.

    Each claim month has a different latest lag, so one row per lag holds both the factor and that month. Only those
    rows, twelve per year, go through the single-partition window.
    """
    current = F.col("cumulative")
    with_next = triangle.withColumn(
        "next",
        F.lead(current).over(Window.partitionBy("claim_month").orderBy("lag_months")),
    )
    is_latest = F.col("next").isNull()
    factors = with_next.groupBy("lag_months").agg(
        F.coalesce(
            F.try_divide(F.sum("next"), F.sum(F.when(~is_latest, current))), F.lit(1.0)
        ).alias("factor"),
        F.max(F.when(is_latest, F.col("claim_month"))).alias("claim_month"),
        F.max(F.when(is_latest, current)).alias("reported"),
    )
    return (
        factors.withColumn(
            "development",
            F.product("factor").over(Window.orderBy(F.desc("lag_months"))),
        )
        .withColumn("expected_total", F.col("reported") * F.col("development"))
        .filter(all_not_null("claim_month"))
        .select("claim_month", "reported", "development", "expected_total")
    )


def claim_reporting_triangle(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Build the reporting triangle for the claims in ``data_dir``."""
    return build_reporting_triangle(CLAIMS.read(spark, data_dir), as_of)


def unreported_claims_estimate(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Estimate the ultimate claim count, including unreported claims, for each month in ``data_dir``."""
    return chain_ladder(claim_reporting_triangle(spark, data_dir, as_of))
