"""Counts of in-force policies, cars and clients over time.

Overlapping coverage intervals are first merged into spells. Each spell emits a +1 event at its start and a -1 event
at its end, so a running sum gives exact distinct counts without exploding policies into one row per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.functions.dates import (
    day_literal,
    month_key_from_number,
    month_number,
    month_number_of,
)
from apolaris.operators.intervals import clip, merge_intervals
from apolaris.operators.rows import all_not_null, union_all
from apolaris.operators.series import build_cumulative_series
from apolaris.periods import AS_OF_DAY, CALENDAR_END, CALENDAR_START
from apolaris.plans.dimensions import build_calendar
from apolaris.plans.staging import build_coverage_intervals
from apolaris.sources.extracts import CAR, CLIENT, POLICIES

DISTINCT_COUNT_COLUMNS = {"policies": "cod_apolice", "cars": CAR, "clients": CLIENT}


def _spell_boundary_events() -> Column:
    """Explode a spell into two (``day``, ``change``) rows: +1 at its start and -1 at its end."""
    boundaries = [("start_date", 1), ("end_date", -1)]
    events = [
        F.struct(F.col(date_col).alias("day"), F.lit(delta).alias("change"))
        for date_col, delta in boundaries
    ]
    return F.inline(F.array(*events))


def count_in_force(policies: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count the distinct policies, cars and clients in force each day, and the policies that started or ended."""
    intervals = build_coverage_intervals(
        policies.filter(all_not_null("cod_apolice"))
    ).select(
        F.posexplode(F.array(*DISTINCT_COUNT_COLUMNS.values())).alias("kind", "id"),
        "start_date",
        "end_date",
    )
    events = merge_intervals(
        intervals.filter(all_not_null("id")), ["kind", "id"]
    ).select("kind", _spell_boundary_events())
    date_spine = build_calendar(policies.sparkSession, first_day, last_day).select(
        F.col("data").alias("day")
    )

    # Collapse earlier events into the day before first_day, so the running sum covers one row per calendar day.
    kind, delta = F.col("kind"), F.col("change")
    daily_deltas = (
        union_all([events.filter(F.col("day") <= day_literal(last_day)), date_spine])
        .groupBy(
            F.greatest("day", F.date_sub(day_literal(first_day), 1)).alias(
                "calendar_day"
            )
        )
        .agg(
            *[
                F.sum(F.when(kind == index, delta).otherwise(0)).alias(name)
                for index, name in enumerate(DISTINCT_COUNT_COLUMNS)
            ],
            F.count_if((kind == 0) & (delta > 0)).alias("started"),
            F.count_if((kind == 0) & (delta < 0)).alias("ended"),
        )
    )
    running_totals = {
        name: F.sum(name).over(Window.orderBy("calendar_day"))
        for name in DISTINCT_COUNT_COLUMNS
    }
    return daily_deltas.withColumns(running_totals).filter(
        F.col("calendar_day") >= day_literal(first_day)
    )


def compute_fleet_sizes(policies: DataFrame, as_of: date) -> DataFrame:
    """Compute each client's peak fleet size and date, fleet size on ``as_of``, and distinct cars insured to date."""
    intervals = clip(
        build_coverage_intervals(policies.filter(all_not_null(CLIENT, CAR))),
        date.min,
        as_of,
    )
    daily_deltas = (
        merge_intervals(intervals, [CLIENT, CAR])
        .select(CLIENT, "spell_no", _spell_boundary_events())
        .filter(F.col("day") <= day_literal(as_of))
        .groupBy(CLIENT, "day")
        .agg(
            F.sum("change").alias("change"),
            F.count_if((F.col("spell_no") == 1) & (F.col("change") > 0)).alias(
                "new_cars"
            ),
        )
    )
    return (
        daily_deltas.withColumn(
            "fleet", F.sum("change").over(Window.partitionBy(CLIENT).orderBy("day"))
        )
        .groupBy(CLIENT)
        .agg(
            F.max("fleet").alias("peak_cars"),
            F.min_by("day", F.struct(-F.col("fleet"), "day")).alias("peak_date"),
            F.sum("change").alias("current_cars"),
            F.sum("new_cars").alias("cars_ever"),
        )
    )


def compute_cohort_retention(policies: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly client retention up to ``as_of``, with cohorts defined by first insured month."""
    intervals = clip(
        build_coverage_intervals(policies.filter(all_not_null(CLIENT))),
        CALENDAR_START,
        as_of,
    )
    month_aligned_intervals = intervals.select(
        CLIENT,
        F.trunc("start_date", "month").alias("start_date"),
        F.date_add(F.last_day(F.date_sub("end_date", 1)), 1).alias("end_date"),
    )
    events = (
        merge_intervals(month_aligned_intervals, [CLIENT])
        .withColumn(
            "cohort", month_number(F.min("start_date").over(Window.partitionBy(CLIENT)))
        )
        .select("cohort", _spell_boundary_events())
        .withColumn("step", month_number("day") - F.col("cohort"))
    )
    cohort_size = F.first("level").over(Window.partitionBy("cohort").orderBy("step"))
    return build_cumulative_series(
        events, ["cohort"], month_number_of(as_of) - F.col("cohort")
    ).select(
        month_key_from_number(F.col("cohort")).alias("cohort_month"),
        F.col("step").alias("months_since"),
        cohort_size.alias("cohort_clients"),
        F.col("level").alias("active_clients"),
        (F.col("level") / cohort_size).alias("retention"),
    )


def policies_in_force_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Build a daily snapshot of in-force policy, car and client counts from ``data_dir``."""
    return count_in_force(POLICIES.read(spark, data_dir), first_day, last_day)


def client_peak_fleet(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Compute fleet sizes for the clients in ``data_dir`` to distinguish fleets from households."""
    return compute_fleet_sizes(POLICIES.read(spark, data_dir), as_of)


def client_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Compute monthly cohort retention for the clients in ``data_dir``, including reactivated clients."""
    return compute_cohort_retention(POLICIES.read(spark, data_dir), as_of)
