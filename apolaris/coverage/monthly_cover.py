"""Monthly snapshot of insured days and claims per client and car, adding the time dimension the policy fact lacks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.coverage.claim_matching import build_policy_timeline
from apolaris.functions.dates import day_literal, month_key
from apolaris.identity.duplicate_claims import get_latest_claims
from apolaris.operators.evaluation import materialise
from apolaris.operators.intervals import clip, split_by_year
from apolaris.operators.joins import as_of_join
from apolaris.operators.rows import all_not_null, union_all
from apolaris.operators.skew import HotKeys
from apolaris.periods import AS_OF_DAY, CALENDAR_START
from apolaris.session import create_scratch_folder
from apolaris.sources.extracts import CAR, CLIENT, Extracts
from apolaris.sources.warehouse import Release, Warehouse

COVERAGE_FACT = "fato_cobertura_mensal"


def build_coverage_fact(
    claims: DataFrame, policies: DataFrame, last_day: date
) -> DataFrame:
    """Build one row per month, client and car with coverage, from the calendar start through ``last_day``.

    Each car-day is attributed to the client of the policy in force, so overlapping policies are not double-counted.
    Claims are deduplicated to their latest row and attributed to the client insuring the car on the claim date.

    Coverage is shuffled as intervals split by year and exploded into months only afterwards. Range partitioning by
    year and car keeps the number of output files per task low, and a car contributes at most two rows per day.
    """
    policyholder = F.when(all_not_null("policy"), F.struct(f"policy.{CLIENT}"))
    timeline = materialise(
        build_policy_timeline(policies).withColumn("policy", policyholder)
    )
    next_change_date = F.lead("since").over(Window.partitionBy(CAR).orderBy("since"))
    intervals = timeline.select(
        CAR,
        "policy",
        F.col("since").alias("start_date"),
        next_change_date.alias("end_date"),
    )
    covered_intervals = split_by_year(
        clip(intervals.filter(all_not_null("policy")), CALENDAR_START, last_day)
    )

    latest_claims = get_latest_claims(claims, [CAR, "claim_date"]).select(
        CAR, F.col("claim_date").alias("start_date")
    )
    period_claims = latest_claims.filter(
        F.col("start_date").between(day_literal(CALENDAR_START), day_literal(last_day))
    )
    daily_claims = period_claims.groupBy(CAR, "start_date").agg(
        F.count("*").alias("claims")
    )
    covered_claims = as_of_join(
        daily_claims, timeline, [CAR], "start_date", "since", HotKeys()
    ).filter(all_not_null("policy"))

    start = F.col("start_date")
    end = F.col("end_date")
    next_month = F.add_months("month", 1)
    months = F.sequence(
        F.trunc(start, "month"),
        F.coalesce(F.date_sub(end, 1), start),
        F.expr("INTERVAL 1 MONTH"),
    )
    covered_days = F.when(
        end.isNotNull(),
        F.datediff(F.least(end, next_month), F.greatest(start, "month")),
    )
    keys = [
        F.year(start).alias("ano"),
        F.col(CAR).alias("sk_carro"),
        F.col(f"policy.{CLIENT}").alias("sk_cliente"),
    ]
    num_partitions = sum(
        HotKeys.of(df, CAR).tasks(claims.sparkSession) for df in (timeline, claims)
    )
    return (
        union_all([covered_intervals, covered_claims])
        .select(*keys, start, end, "claims")
        .repartitionByRange(num_partitions, "ano", "sk_carro")
        .withColumn("month", F.explode(months))
        .groupBy(
            "ano", month_key("month").alias("cover_month"), "sk_cliente", "sk_carro"
        )
        .agg(
            F.sum(covered_days).cast("int").alias("covered_days"),
            F.max(end >= next_month).alias("at_month_end"),
            F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"),
        )
        .drop("ano")
    )


def publish_coverage_fact(
    warehouse: Warehouse, extracts: Extracts, last_day: date
) -> Release:
    """Replace the coverage fact, partitioned by month, preserving the warehouse's other published tables."""
    run = warehouse.begin_run()
    run.save(
        COVERAGE_FACT,
        build_coverage_fact(extracts.claims, extracts.policies, last_day),
        "cover_month",
    )
    return run.publish([COVERAGE_FACT], keep=run.base.tables, **run.base.notes)


def load_monthly_cover_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_day: date = AS_OF_DAY,
) -> DataFrame:
    """Publish the monthly coverage fact from the extracts in ``data_dir`` and return the published table."""
    warehouse = Warehouse(spark, output or create_scratch_folder(spark, "warehouse"))
    return publish_coverage_fact(warehouse, Extracts.read(spark, data_dir), last_day)[
        COVERAGE_FACT
    ]
