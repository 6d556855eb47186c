"""Operators on date intervals.

An interval is a row with an inclusive ``start_date`` and an exclusive ``end_date``. Neither is null: open-ended
intervals use ``open_end_date()``. Every window here runs over at most one row per key and day, so its size is
bounded by the date range regardless of how many rows a key has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apolaris.functions.dates import day_literal
from apolaris.operators.joins import many_to_many_join
from apolaris.operators.skew import HotKeys
from apolaris.periods import CALENDAR_END, CALENDAR_START


def open_end_date() -> Column:
    """Return a sentinel end date later than any input date, including 31/12/9999."""
    return F.date_add(day_literal(date.max), 1)


def length_in_days() -> Column:
    """Return the number of days in an interval."""
    return F.datediff("end_date", "start_date")


def clip(intervals: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Clip intervals to ``first_day`` through ``last_day`` inclusive, dropping any that become empty."""
    return intervals.withColumns(
        {
            "start_date": F.greatest("start_date", day_literal(first_day)),
            "end_date": F.least("end_date", F.date_add(day_literal(last_day), 1)),
        }
    ).filter(F.col("start_date") < F.col("end_date"))


def split_by_year(intervals: DataFrame) -> DataFrame:
    """Split clipped intervals at year boundaries, adding the year as ``ano``."""
    years = F.sequence(F.year("start_date"), F.year(F.date_sub("end_date", 1)))
    year_start = F.make_date("ano", F.lit(1), F.lit(1))
    return intervals.withColumn("ano", F.explode(years)).withColumns(
        {
            "start_date": F.greatest("start_date", year_start),
            "end_date": F.least("end_date", F.add_months(year_start, 12)),
        }
    )


def number_islands(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number each island of transitively overlapping or adjacent intervals as ``spell_no``, from 1 per key.

    The caller must first reduce the intervals to one or two rows per key and start date.
    """
    start_window = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    previous_max_end = F.max("end_date").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals.withColumn(
        "_opens", F.when(F.col("start_date") <= previous_max_end, 0).otherwise(1)
    )
    return flagged_df.withColumn(
        "spell_no", F.sum("_opens").over(start_window).cast("int")
    ).drop("_opens")


def keep_longest_per_start(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the longest interval per key and start date, which preserves the days covered."""
    return intervals.groupBy(*keys, "start_date").agg(
        F.max("end_date").alias("end_date")
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, returning the keys, spell_no, start_date and end_date."""

    def merge(df: DataFrame) -> DataFrame:
        return (
            number_islands(keep_longest_per_start(df, keys), keys)
            .groupBy(*keys, "spell_no")
            .agg(
                F.min("start_date").alias("start_date"),
                F.max("end_date").alias("end_date"),
            )
        )

    return HotKeys.of(intervals, *keys).per_key(intervals, merge)


def aggregate_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    agg_func: Callable[[str], Column] = F.max,
    *,
    hot: HotKeys | None = None,
    at_edges: bool = False,
) -> DataFrame:
    """Aggregate ``value_col`` over the intervals covering each distinct point (key and ``date_col``); null if none do.

    ``agg_func`` must be ``max`` or ``min``. Points are never joined to intervals. With dates as integers, an interval's
    level is the highest bit in which its first and last day differ. At that level it covers a suffix of one aligned
    block of days and a prefix of the next. A running aggregate over each block therefore serves all its points, and
    each point looks up one block per level used by its key's intervals.

    With ``at_edges``, every interval's start and end are also points. Hot keys are detected unless passed as ``hot``.
    """

    def day_number(column: Column | str) -> Column:
        return F.datediff(column, day_literal(date.min))

    def make_event(event_date: Column, is_edge: bool) -> Column:
        return F.struct(event_date.alias(date_col), F.lit(is_edge).alias("_is_edge"))

    start = F.col("start_date")
    end = F.col("end_date")
    last_day = F.date_sub("end_date", 1)
    level = (
        F.length(F.bin(day_number(start).bitwiseXOR(day_number(last_day)))) - 1
    ).alias("_level")
    boundary_points = (
        [make_event(start, False), make_event(end, False)] if at_edges else []
    )
    interval_events = F.array(
        make_event(start, True), make_event(last_day, True), *boundary_points
    )
    events = F.when(end.isNull(), F.array(make_event(start, False))).otherwise(
        interval_events
    )

    is_point = F.col("_level").isNull()
    levels = F.when(
        is_point, F.collect_set("_level").over(Window.partitionBy(*keys))
    ).otherwise(F.array("_level"))
    block = F.call_function("shiftright", day_number(date_col), F.col("_consulted"))
    sweep_order = F.when(block % 2 == 0, day_number(date_col)).otherwise(
        -day_number(date_col)
    )
    block_window = Window.partitionBy(*keys, "_consulted", block).orderBy(
        sweep_order, is_point
    )

    def sweep(df: DataFrame) -> DataFrame:
        return (
            df.select(*keys, level, value_col, F.inline(events))
            .withColumns(
                {
                    name: F.when(F.col("_is_edge"), F.col(name))
                    for name in ("_level", value_col)
                }
            )
            .groupBy(*keys, date_col, "_level")
            .agg(agg_func(value_col).alias(value_col))
            .withColumn("_levels", levels)
            .withColumn("_consulted", F.explode_outer("_levels"))
            .withColumn(
                value_col,
                agg_func(value_col).over(
                    block_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .filter(is_point)
            .groupBy(*keys, date_col)
            .agg(agg_func(value_col).alias(value_col))
        )

    # Encode points as intervals with a null end. Intervals explode into up to four events only after the shuffle.
    point_intervals = points.select(*keys, F.col(date_col).alias("start_date"))
    combined_df = intervals.select(*keys, start, end, value_col).unionByName(
        point_intervals, allowMissingColumns=True
    )
    return (HotKeys.of(combined_df, *keys) if hot is None else hot).per_key(
        combined_df, sweep, growth=4
    )


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    hot_intervals: HotKeys = HotKeys(),
    hot_points: HotKeys = HotKeys(),
) -> DataFrame:
    """Join each point to the intervals with the same key that contain its ``date_col``.

    The year is part of the join key, so a point is compared only with nearby intervals. Years before and after the
    calendar range fall into one bucket each, which keeps open-ended intervals cheap. Hot keys must be supplied for
    any side with more than one row per key and day.
    """

    def year_bucket(column: Column | str) -> Column:
        return F.least(
            F.greatest(F.year(column), F.lit(CALENDAR_START.year - 1)),
            F.lit(CALENDAR_END.year + 1),
        )

    years = F.sequence(
        year_bucket("start_date"), year_bucket(F.date_sub("end_date", 1))
    )
    return many_to_many_join(
        points.withColumn("_year", year_bucket(date_col)),
        intervals.withColumn("_year", F.explode(years)),
        [*keys, "_year"],
        hot_left=hot_points,
        hot_right=hot_intervals,
        where=(F.col("start_date") <= F.col(date_col))
        & (F.col(date_col) < F.col("end_date")),
    ).drop("_year")
