"""Incrementally maintained views of the claims stream: latest claims, weekly counts and episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.evaluation import materialise
from apolaris.operators.intervals import number_islands
from apolaris.operators.rows import all_not_null
from apolaris.plans.staging import filter_dated_claims, stage_claims
from apolaris.sources.extracts import CAR, CLAIMS
from apolaris.sources.store import Snapshot, Table
from apolaris.streaming.job import StreamJob, stream_extract

# A weekly window closes this many days after its Monday.
ALLOWED_LATENESS_DAYS = 35

# Claims for the same car at most this many days apart belong to the same episode.
EPISODE_GAP_DAYS = 7

LATEST_CLAIMS = Table(
    "latest_claims",
    f"cod_sinistro bigint, linha bigint, claim_date date, cidade string, {CAR} bigint, rows_seen bigint",
    keys=("cod_sinistro",),
)
WEEKLY_CLAIMS = Table(
    "weekly_claims",
    "week_start date, cidade string, on_time_rows bigint, late_rows bigint",
    keys=("week_start", "cidade"),
)
EPISODES = Table(
    "episodes",
    f"{CAR} bigint, first_date date, last_date date, claim_rows bigint",
    keys=(CAR, "first_date"),
    bucket_by=CAR,
)


def start_latest_claims(job: StreamJob, claims: DataFrame) -> StreamJob:
    """Upsert the most recently received row per claim id. An out-of-order row never overwrites a newer one."""
    claim_struct = F.struct("recebido_em", "linha", "claim_date", "cidade", CAR)
    latest = (
        stage_claims(claims.filter(all_not_null("cod_sinistro")))
        .groupBy("cod_sinistro")
        .agg(F.max(claim_struct).alias("row"), F.count("*").alias("rows_seen"))
        .select("cod_sinistro", "row.*", "rows_seen")
    )
    return job.maintain(latest, lambda updates, _: {LATEST_CLAIMS: updates})


def start_weekly_claims(job: StreamJob, claims: DataFrame) -> StreamJob:
    """Count claim rows per city and accident week, with a separate count for rows received after the week closed.

    Lateness is based on each row's arrival time, not a watermark, so a mistyped future date cannot close a week.
    """
    week_start = F.date_sub("claim_date", F.weekday("claim_date"))
    is_late = F.col("recebido_em").cast("date") >= F.date_add(
        week_start, ALLOWED_LATENESS_DAYS
    )
    weekly_counts = (
        filter_dated_claims(claims)
        .groupBy(week_start.alias("week_start"), "cidade")
        .agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    return job.maintain(weekly_counts, lambda updates, _: {WEEKLY_CLAIMS: updates})


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each car's episodes that are within the episode gap. Assumes at most two per car share a start date."""
    padded_bounds = {
        "start_date": F.col("first_date"),
        "end_date": F.date_add("last_date", EPISODE_GAP_DAYS),
    }
    return (
        number_islands(episodes.withColumns(padded_bounds), [CAR])
        .groupBy(CAR, "spell_no")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("claim_rows").alias("claim_rows"),
        )
    )


def start_claim_episodes(job: StreamJob, claims: DataFrame) -> StreamJob:
    """Sessionise each car's claims into episodes. A late claim may extend an existing episode or merge two.

    Session windows require a watermark and cannot retract rows, so each micro-batch is merged with the stored
    episodes of the affected cars.
    """

    def compute_changes(batch: DataFrame, snapshot: Snapshot) -> dict[Table, DataFrame]:
        daily_counts = materialise(
            batch.groupBy(
                CAR,
                F.col("claim_date").alias("first_date"),
                F.col("claim_date").alias("last_date"),
            ).agg(F.count("*").alias("claim_rows"))
        )
        existing = snapshot.read(EPISODES, daily_counts.select(CAR).distinct())
        return {
            EPISODES: EPISODES.changes(
                existing, merge_episodes(existing.unionByName(daily_counts))
            )
        }

    return job.maintain(
        filter_dated_claims(claims.filter(all_not_null(CAR))).select(CAR, "claim_date"),
        compute_changes,
    )


def stream_latest_claims(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the claims available in ``data_dir`` and return the latest row per claim id."""
    job = start_latest_claims(
        StreamJob(spark, job_dir), stream_extract(spark, data_dir, CLAIMS)
    )
    return job.wait().read(LATEST_CLAIMS)


def stream_city_weekly_claims(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the claims available in ``data_dir`` and return the stored weekly counts."""
    job = start_weekly_claims(
        StreamJob(spark, job_dir), stream_extract(spark, data_dir, CLAIMS)
    )
    return job.wait().read(WEEKLY_CLAIMS)


def stream_claim_episodes(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the claims available in ``data_dir`` and return the stored episodes."""
    job = start_claim_episodes(
        StreamJob(spark, job_dir), stream_extract(spark, data_dir, CLAIMS)
    )
    return job.wait().read(EPISODES)
