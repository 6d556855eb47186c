"""Build a gap-filled time series from sparse changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_cumulative_series(
    changes: DataFrame, keys: Sequence[str], last_step: Column
) -> DataFrame:
    """Return one row per key and ``step`` from 0 to ``last_step``, with its net ``change`` and running total ``level``.

    Steps are days or months. Changes are aggregated per step first, so each key's window has at most one row per step.
    """
    window = Window.partitionBy(*keys).orderBy("step")
    totals = (
        changes.filter(F.col("step") <= last_step)
        .groupBy(*keys, "step")
        .agg(F.sum("change").alias("change"))
    )
    intervals = totals.withColumns(
        {
            "level": F.sum("change").over(window),
            "first": F.when(F.row_number().over(window) == 1, 0).otherwise(
                F.col("step")
            ),
            "last": F.coalesce(F.lead("step").over(window) - 1, last_step),
        }
    )
    filled_step = F.col("filled")
    change_step = F.col("step")
    return intervals.withColumn(
        "filled", F.explode(F.sequence("first", "last"))
    ).select(
        *keys,
        filled_step.alias("step"),
        F.when(filled_step == change_step, F.col("change"))
        .otherwise(0)
        .alias("change"),
        F.when(filled_step >= change_step, F.col("level")).otherwise(0).alias("level"),
    )
