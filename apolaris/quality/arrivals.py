"""Daily volume monitoring for each extract, since row-level checks cannot detect missing or duplicate deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.functions.dates import day_literal
from apolaris.operators.evaluation import materialise
from apolaris.operators.rows import union_all
from apolaris.periods import AS_OF
from apolaris.sources.extracts import EXTRACTS, Extracts

# Number of preceding weeks in the same-weekday baseline.
BASELINE_WEEKS = 8

# A daily count is anomalous if it differs from the baseline by both this factor and this many Poisson standard deviations.
ANOMALY_FACTOR = 2
ANOMALY_DEVIATIONS = 4


def detect_volume_anomalies(extracts: Extracts, as_of: datetime) -> DataFrame:
    """Return each extract's daily row count since its first arrival, with a baseline and an anomaly status.

    The date range extends to at least ``as_of``, so a stopped feed shows zero counts. A feed with no data is zero-filled
    from the earliest arrival of any feed. The baseline is a median, so a single outlier does not distort later weeks.
    """
    day = F.col("recebido_em").cast("date").alias("day")
    arrivals = union_all(
        extracts.open(spec).select(F.lit(spec.table).alias("table_name"), day)
        for spec in EXTRACTS
    )
    daily_counts = materialise(arrivals.groupBy("table_name", "day").count())
    tables = F.lit([spec.table for spec in EXTRACTS])
    as_of_date = day_literal(as_of.date())
    summary = daily_counts.agg(
        F.least(F.min("day"), as_of_date).alias("first_day"),
        F.collect_set("table_name").alias("begun"),
    )
    first_day = F.when(
        F.array_contains("begun", F.col("table_name")), as_of_date
    ).otherwise(F.col("first_day"))
    bounds = summary.withColumn("table_name", F.explode(tables)).select(
        "table_name", F.explode(F.array(first_day, as_of_date)), F.lit(0)
    )

    gap_end = F.coalesce(
        F.date_sub(
            F.lead("day").over(Window.partitionBy("table_name").orderBy("day")), 1
        ),
        "day",
    )
    filled_counts = (
        daily_counts.union(bounds)
        .groupBy("table_name", "day")
        .agg(F.sum("count").alias("count"))
        .withColumn("until", gap_end)
        .withColumn("arrival_date", F.explode(F.sequence("day", "until")))
        .withColumn(
            "row_count",
            F.when(F.col("arrival_date") == F.col("day"), F.col("count")).otherwise(0),
        )
    )

    weekday_window = Window.partitionBy(
        "table_name", F.weekday("arrival_date")
    ).orderBy("arrival_date")
    prior_counts = F.sort_array(
        F.collect_list("row_count").over(
            weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
        )
    )
    middle_values = [
        F.get("earlier", index)
        for index in ((BASELINE_WEEKS - 1) // 2, BASELINE_WEEKS // 2)
    ]
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    is_significant = F.abs(row_count - baseline) > ANOMALY_DEVIATIONS * F.sqrt(
        baseline + 1
    )
    status = (
        F.when(baseline.isNull(), "no_baseline")
        .when(is_significant & (row_count >= ANOMALY_FACTOR * baseline), "high")
        .when(is_significant & (ANOMALY_FACTOR * row_count <= baseline), "low")
        .otherwise("usual")
    )
    return (
        filled_counts.withColumn("earlier", prior_counts)
        .withColumn(
            "usual_rows",
            F.when(F.array_size("earlier") == BASELINE_WEEKS, sum(middle_values) / 2),
        )
        .select(
            "table_name", "arrival_date", row_count, baseline, status.alias("status")
        )
    )


def daily_arrival_volumes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily row counts for each extract in ``data_dir``, flagging likely missing or duplicate deliveries."""
    return detect_volume_anomalies(Extracts.read(spark, data_dir), as_of)
