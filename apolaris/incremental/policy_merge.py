"""Incrementally update the saved policy fact as policies arrive and expire, keeping row ids stable."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.dates import has_expired
from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import equi_join
from apolaris.operators.ordering import number_rows
from apolaris.operators.rows import diff_snapshots, union_all
from apolaris.periods import AS_OF, YEAR_START
from apolaris.plans.policy_fact import (
    POLICY_GRAIN,
    POLICY_MEASURES,
    count_policies,
    filter_countable_policies,
)
from apolaris.plans.staging import misdated_policies
from apolaris.session import create_scratch_folder
from apolaris.sources.extracts import POLICIES, Extracts
from apolaris.sources.store import Increment, Snapshot, Table, TableStore

SAVED_POLICY_FACT = Table(
    "fato_apolices",
    "sk_cliente bigint, sk_carro bigint, qtde_apolices bigint, qtde_apolices_vigentes bigint, id_apolice bigint",
    keys=tuple(POLICY_GRAIN),
    bucket_by="sk_carro",
)

# End dates of policies that had not expired when merged, so later merges can expire them without rereading the source.
PENDING_EXPIRATIONS = Table(
    "coming_ends", "sk_cliente bigint, sk_carro bigint, end_date date"
)
INVALID_DATE_POLICIES = Table("misdated_policies", f"{POLICIES.schema}, reason string")


def merge_policies(
    store: TableStore, delivery: str, policies: DataFrame, as_of: datetime
) -> Snapshot:
    """Merge policies into the saved fact and advance it to ``as_of``. New client-car pairs get the next ids."""
    end_date = F.col("end_date")

    def compute_changes(snapshot: Snapshot) -> dict[Table, DataFrame]:
        incoming_counts = count_policies(policies, as_of)
        if snapshot.folders(SAVED_POLICY_FACT):
            fact = _compute_fact_upserts(
                snapshot,
                union_all([incoming_counts, _get_newly_expired(snapshot, as_of)]),
            )
        else:
            fact = number_rows(incoming_counts, POLICY_GRAIN, "id_apolice")
        return {
            SAVED_POLICY_FACT: fact,
            PENDING_EXPIRATIONS: filter_countable_policies(policies).filter(
                end_date.isNotNull() & ~has_expired(end_date, as_of)
            ),
            INVALID_DATE_POLICIES: misdated_policies(policies),
        }

    return store.apply(Increment(delivery), compute_changes, as_of=as_of.isoformat())


def _get_newly_expired(snapshot: Snapshot, as_of: datetime) -> DataFrame:
    last_as_of = datetime.fromisoformat(snapshot.notes["as_of"])
    end_date = F.col("end_date")
    if as_of < last_as_of:
        raise ValueError(
            f"the saved fact is as of {last_as_of} and cannot go back to {as_of}"
        )
    expired = snapshot.read(PENDING_EXPIRATIONS).filter(
        has_expired(end_date, as_of) & ~has_expired(end_date, last_as_of)
    )
    return expired.select(
        *POLICY_GRAIN,
        F.lit(0).alias("qtde_apolices"),
        F.lit(1).alias("qtde_apolices_vigentes"),
    )


def _compute_fact_upserts(snapshot: Snapshot, increments: DataFrame) -> DataFrame:
    """Return the fact rows to update or insert after applying the measure increments."""
    sum_exprs = [F.sum(name).alias(f"added_{name}") for name in POLICY_MEASURES]
    deltas = materialise(increments.groupBy(*POLICY_GRAIN).agg(*sum_exprs))
    existing = snapshot.read(SAVED_POLICY_FACT, deltas.select(*POLICY_GRAIN))
    totals = [
        (F.coalesce(name, F.lit(0)) + F.col(f"added_{name}")).alias(name)
        for name in POLICY_MEASURES
    ]
    upserts = materialise(
        equi_join(deltas, existing, POLICY_GRAIN, "left").select(
            *POLICY_GRAIN, *totals, "id_apolice"
        )
    )

    # Rows are never deleted, so the maximum id across all folders is the last one assigned.
    all_versions = snapshot.store.scan(
        SAVED_POLICY_FACT, *snapshot.folders(SAVED_POLICY_FACT)
    )
    last_id = all_versions.agg(F.max("id_apolice")).first()[0] or 0
    is_new = F.col("id_apolice").isNull()
    inserts = number_rows(
        upserts.filter(is_new).drop("id_apolice"),
        POLICY_GRAIN,
        "id_apolice",
        first=last_id + 1,
    )
    return upserts.filter(~is_new).unionByName(inserts)


def merge_policy_fact(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = YEAR_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the fact as of one minute before ``cutoff``, merge the rest, and return each row with its merge action."""
    store = TableStore(spark, create_scratch_folder(spark, "policy-fact"))
    initial, incremental = Extracts.read(spark, data_dir).split_at(cutoff)
    before = merge_policies(
        store, "first load", initial.policies, cutoff - timedelta(minutes=1)
    )
    after = merge_policies(store, "increment", incremental.policies, as_of)
    diff = diff_snapshots(
        before.read(SAVED_POLICY_FACT), after.read(SAVED_POLICY_FACT), POLICY_GRAIN
    )
    return diff.select(*POLICY_GRAIN, "new.*", "action")
