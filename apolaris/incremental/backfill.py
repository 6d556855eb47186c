"""Backfill of late-arriving claims into a daily summary partitioned by month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.dates import month_key
from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import equi_join
from apolaris.periods import MONTH_START
from apolaris.plans.staging import filter_dated_claims
from apolaris.session import create_scratch_folder
from apolaris.sources.extracts import Extracts
from apolaris.sources.store import Increment, Snapshot, Table, TableStore

DAILY_CLAIMS = Table(
    "daily_claims",
    "claim_month int, claim_date date, cidade string, claims bigint",
    partition="claim_month",
)


def backfill_claims(store: TableStore, batch_id: str, claims: DataFrame) -> Snapshot:
    """Merge a batch of claims into the summary, reading and rewriting only the affected month partitions.

    The affected months are collected to the driver; the list is bounded by the number of calendar months.
    """
    grain = [month_key("claim_date").alias("claim_month"), "claim_date", "cidade"]

    def compute_changes(snapshot: Snapshot) -> dict[Table, DataFrame]:
        incoming = (
            filter_dated_claims(claims)
            .groupBy(*grain)
            .agg(F.count("*").alias("claims"))
        )
        if not snapshot.folders(DAILY_CLAIMS):
            return {DAILY_CLAIMS: incoming}
        incoming = materialise(incoming)
        affected_months = [
            row.claim_month
            for row in incoming.select("claim_month").distinct().collect()
        ]
        combined = snapshot.read_partitions(DAILY_CLAIMS, affected_months).unionByName(
            incoming
        )
        return {
            DAILY_CLAIMS: combined.groupBy(*grain).agg(F.sum("claims").alias("claims"))
        }

    return store.apply(Increment(batch_id), compute_changes)


def compare_months(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare monthly claim counts between two snapshots and flag the partitions that were rewritten."""
    old_folders = before.partitions(DAILY_CLAIMS)
    rewritten = [
        month
        for month, folder in after.partitions(DAILY_CLAIMS).items()
        if old_folders.get(month) != folder
    ]
    old_totals = (
        before.read(DAILY_CLAIMS)
        .groupBy("claim_month")
        .agg(F.sum("claims").alias("claims_before"))
    )
    new_totals = (
        after.read(DAILY_CLAIMS)
        .groupBy("claim_month")
        .agg(F.sum("claims").alias("claims_after"), F.count("*").alias("summary_rows"))
    )
    return equi_join(new_totals, old_totals, ["claim_month"], "left").select(
        "claim_month",
        F.coalesce("claims_before", F.lit(0)).alias("claims_before"),
        "claims_after",
        "summary_rows",
        F.col("claim_month").isin(rewritten).alias("rewritten"),
    )


def backfill_claim_months(
    spark: SparkSession, data_dir: str, cutoff: datetime = MONTH_START
) -> DataFrame:
    """Aggregate the claims received before ``cutoff``, backfill the rest, and report the changes per month."""
    store = TableStore(spark, create_scratch_folder(spark, "daily-claims"))
    initial, incremental = Extracts.read(spark, data_dir).split_at(cutoff)
    before = backfill_claims(store, "first load", initial.claims)
    return compare_months(
        before, backfill_claims(store, "increment", incremental.claims)
    )
