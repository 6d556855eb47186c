"""Continuous coverage periods (spells) and policy overlap detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.operators.evaluation import materialise
from apolaris.operators.intervals import (
    clip,
    point_in_interval_join,
    open_end_date,
    keep_longest_per_start,
    merge_intervals,
    number_islands,
)
from apolaris.operators.joins import salted_join
from apolaris.operators.rows import all_not_null
from apolaris.operators.skew import HotKeys
from apolaris.periods import AS_OF_DAY
from apolaris.plans.staging import build_coverage_intervals
from apolaris.sources.extracts import CAR, POLICIES


def build_car_spells(policies: DataFrame) -> DataFrame:
    """Merge each car's coverage intervals into continuous spells, regardless of client."""
    return merge_intervals(
        build_coverage_intervals(policies.filter(all_not_null(CAR))), [CAR]
    )


def summarise_spells(policies: DataFrame) -> DataFrame:
    """Return each car's spells with their distinct policy count and preceding gap. Open-ended spells have a null end."""
    intervals = build_coverage_intervals(policies.filter(all_not_null(CAR)))
    policy_starts = materialise(keep_longest_per_start(intervals, [CAR, "cod_apolice"]))
    spell_lookup = number_islands(
        keep_longest_per_start(policy_starts, [CAR]), [CAR]
    ).drop("end_date")
    spells = (
        salted_join(policy_starts, spell_lookup, [CAR, "start_date"])
        .groupBy(CAR, "spell_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.count_distinct("cod_apolice").alias("policies"),
        )
    )
    previous_end = F.lag("end_date").over(Window.partitionBy(CAR).orderBy("spell_no"))
    return spells.withColumn(
        "gap_days", F.datediff("start_date", previous_end)
    ).withColumn("end_date", F.nullif("end_date", open_end_date()))


def find_overlaps(policies: DataFrame, as_of: date) -> DataFrame:
    """Find pairs of overlapping policies per car up to ``as_of``, with the overlap's date range and day count.

    Each policy's intervals are merged first to avoid double-counting days. Two intervals overlap if and only if one
    starts within the other, so only start dates are looked up, and a car's policies from other years are never
    compared.
    """
    intervals = clip(
        build_coverage_intervals(policies.filter(all_not_null(CAR, "cod_apolice"))),
        date.min,
        as_of,
    )
    merged_intervals = materialise(
        merge_intervals(intervals, [CAR, "cod_apolice"]).drop("spell_no")
    )
    later_intervals = merged_intervals.toDF(
        CAR, "later_policy", "later_start", "later_end"
    )
    hot_keys = HotKeys.of(merged_intervals, CAR)
    overlap_end = F.least("end_date", "later_end")
    return (
        point_in_interval_join(
            later_intervals, merged_intervals, [CAR], "later_start", hot_keys, hot_keys
        )
        .filter(
            (F.col("start_date") < F.col("later_start"))
            | (F.col("cod_apolice") < F.col("later_policy"))
        )
        .groupBy(
            CAR,
            F.least("cod_apolice", "later_policy").alias("policy_a"),
            F.greatest("cod_apolice", "later_policy").alias("policy_b"),
        )
        .agg(
            F.min("later_start").alias("first_day"),
            F.date_sub(F.max(overlap_end), 1).alias("last_day"),
            F.sum(F.datediff(overlap_end, "later_start"))
            .cast("int")
            .alias("shared_days"),
        )
    )


def coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage spells of each car in ``data_dir`` and the gaps between them."""
    return summarise_spells(POLICIES.read(spark, data_dir))


def overlapping_policies(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Find pairs of policies in ``data_dir`` that covered the same car at the same time."""
    return find_overlaps(POLICIES.read(spark, data_dir), as_of)
