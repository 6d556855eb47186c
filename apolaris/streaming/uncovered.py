"""Alerts for claims with no covering policy received by the end of the grace period.

A covering policy may arrive years before its claim, so a windowed stream-stream join would have to hold every policy
in state. Coverage is stored in a table instead. An alert is raised as soon as a claim has no matching coverage, and
retracted if a policy that arrived on time is processed later, so the result does not depend on processing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.evaluation import materialise
from apolaris.operators.intervals import aggregate_covering_intervals
from apolaris.operators.joins import salted_join
from apolaris.operators.rows import all_not_null, union_all
from apolaris.plans.staging import filter_dated_claims, build_coverage_intervals
from apolaris.sources.extracts import CAR, CLAIMS, POLICIES
from apolaris.sources.store import DELETED, Snapshot, Table
from apolaris.streaming.job import StreamJob, stream_extract

# How long after a claim's arrival a covering policy may still arrive.
GRACE_PERIOD = "INTERVAL 7 DAYS"

COVERAGE = Table(
    "cover",
    f"{CAR} bigint, start_date date, end_date date, recebido_em timestamp_ntz",
    bucket_by=CAR,
)
ALERTS = Table(
    "alerts",
    f"linha bigint, cod_sinistro bigint, {CAR} bigint, claim_date date, recebido_em timestamp_ntz",
    keys=("linha",),
    bucket_by=CAR,
)


def confirm_claim_coverage(claims: DataFrame, coverage: DataFrame) -> DataFrame:
    """Add a ``confirmed`` column indicating whether coverage for the claim's car and date arrived on time."""
    intervals = coverage.withColumnRenamed("recebido_em", "cover_arrived")
    earliest_coverage = aggregate_covering_intervals(
        claims, intervals, [CAR], "claim_date", "cover_arrived", F.min
    )
    is_on_time = all_not_null("cover_arrived") & (
        F.col("cover_arrived") <= F.col("recebido_em") + F.expr(GRACE_PERIOD)
    )
    return salted_join(
        claims, earliest_coverage, [CAR, "claim_date"], "left"
    ).withColumn("confirmed", is_on_time)


def start_uncovered_claims(
    job: StreamJob, claims: DataFrame, policies: DataFrame
) -> StreamJob:
    """Match streaming claims against streaming policies and maintain the alerts table."""
    events = union_all(
        [
            filter_dated_claims(claims.filter(all_not_null(CAR))).select(
                *ALERTS.columns
            ),
            build_coverage_intervals(policies.filter(all_not_null(CAR))).select(
                *COVERAGE.columns
            ),
        ]
    )

    def compute_changes(batch: DataFrame, snapshot: Snapshot) -> dict[Table, DataFrame]:
        batch = materialise(batch)
        new_claims = batch.filter(all_not_null("linha")).select(
            *ALERTS.columns, F.lit(False).alias("alerted")
        )
        new_coverage = batch.filter(F.col("linha").isNull()).select(*COVERAGE.columns)
        open_alerts = snapshot.read(
            ALERTS, new_coverage.select(CAR).distinct()
        ).withColumn("alerted", F.lit(True))
        coverage = materialise(
            snapshot.read(COVERAGE, new_claims.select(CAR).distinct())
        ).unionByName(new_coverage)
        checked_claims = confirm_claim_coverage(
            materialise(open_alerts.unionByName(new_claims)), coverage
        )
        alert_changes = checked_claims.filter(F.col("alerted") == F.col("confirmed"))
        return {
            COVERAGE: new_coverage,
            ALERTS: alert_changes.withColumnRenamed("confirmed", DELETED),
        }

    return job.maintain(events, compute_changes)


def stream_uncovered_claims(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the claims and policies available in ``data_dir`` and return the open alerts."""
    claims = stream_extract(spark, data_dir, CLAIMS)
    policies = stream_extract(spark, data_dir, POLICIES)
    return (
        start_uncovered_claims(StreamJob(spark, job_dir), claims, policies)
        .wait()
        .read(ALERTS)
        .drop("recebido_em")
    )
