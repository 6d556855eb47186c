"""Incrementally update the saved claims fact as claims, cars and policies arrive.

Late-arriving data also changes existing rows: a late policy attributes old claims to another client, and a late car
row multiplies old counts or moves them off the null brand and model. The three aggregates that the fact is built from
are therefore stored alongside it, and each merge rejoins them for the affected cars and days.

Rows are keyed on the natural keys of city, brand and model, because their surrogate keys may change in a rebuild.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import equi_join, lookup_join
from apolaris.operators.rows import union_all
from apolaris.periods import YEAR_START
from apolaris.plans.claims_fact import (
    car_variants,
    count_per_car_day,
    filter_countable_claims,
    allocate_claims,
    insured_links,
    join_links_to_variants,
)
from apolaris.plans.staging import undated_claims
from apolaris.session import create_scratch_folder
from apolaris.sources.extracts import CAR, CLAIMS, CLIENT, Extracts
from apolaris.sources.store import Increment, Snapshot, Table, TableStore

SAVED_CLAIMS_FACT = Table(
    "fato_sinistros",
    "sk_data int, cidade string, marca string, modelo string, sk_cliente bigint, sk_carro bigint, "
    "qtde_sinistros bigint",
    keys=("sk_data", "cidade", "marca", "modelo", "sk_cliente", "sk_carro"),
    bucket_by="sk_carro",
)
CLAIM_COUNTS = Table(
    "claim_counts",
    f"sk_data int, cidade string, {CAR} bigint, claims bigint",
    bucket_by=CAR,
)
CAR_VARIANTS = Table(
    "car_variants", f"{CAR} bigint, marca string, modelo string, copies bigint"
)
INSURED_LINKS = Table("insured_links", f"{CAR} bigint, {CLIENT} bigint")
UNDATED_CLAIMS = Table("undated_claims", f"{CLAIMS.schema}, reason string")


def merge_claims(store: TableStore, delivery: str, extracts: Extracts) -> Snapshot:
    """Apply a delivery of claims, cars and policies to the saved fact as inserts, updates and deletes."""

    def compute_changes(snapshot: Snapshot) -> dict[Table, DataFrame]:
        new_links = equi_join(
            insured_links(extracts.policies),
            snapshot.read(INSURED_LINKS),
            [CAR, CLIENT],
            "left_anti",
        )
        deltas = {
            CLAIM_COUNTS: materialise(
                count_per_car_day(filter_countable_claims(extracts.claims), "cidade")
            ),
            CAR_VARIANTS: materialise(car_variants(extracts.cars)),
            INSURED_LINKS: materialise(new_links),
        }
        return deltas | {
            SAVED_CLAIMS_FACT: _compute_fact_changes(snapshot, deltas),
            UNDATED_CLAIMS: undated_claims(extracts.claims),
        }

    return store.apply(Increment(delivery), compute_changes)


def _compute_fact_changes(
    snapshot: Snapshot, deltas: dict[Table, DataFrame]
) -> DataFrame:
    included_unknown_before, include_unknown = _includes_unknown_cars(
        snapshot.read(CAR_VARIANTS), deltas[CAR_VARIANTS]
    )
    if not snapshot.folders(SAVED_CLAIMS_FACT):
        return _build_fact_rows(
            deltas[CLAIM_COUNTS],
            deltas[CAR_VARIANTS],
            deltas[INSURED_LINKS],
            include_unknown,
        )

    changed_cars = [deltas[CAR_VARIANTS].select(CAR), deltas[INSURED_LINKS].select(CAR)]
    if include_unknown and not included_unknown_before:
        known_cars = snapshot.read(CAR_VARIANTS).select(CAR).distinct()
        changed_cars.append(
            equi_join(
                snapshot.read(INSURED_LINKS).select(CAR).distinct(),
                known_cars,
                [CAR],
                "left_anti",
            )
        )
    affected_counts = snapshot.read(CLAIM_COUNTS, union_all(changed_cars).distinct())
    car_days = materialise(
        affected_counts.unionByName(deltas[CLAIM_COUNTS])
        .select(CAR, "sk_data")
        .distinct()
    )
    cars = materialise(car_days.select(CAR).distinct())

    def read_with_delta(table: Table) -> DataFrame:
        return snapshot.read(table, cars).unionByName(
            lookup_join(deltas[table], cars, [CAR], "left_semi")
        )

    counts = snapshot.read(CLAIM_COUNTS, car_days).unionByName(deltas[CLAIM_COUNTS])
    new_rows = _build_fact_rows(
        materialise(
            counts.groupBy("sk_data", "cidade", CAR).agg(
                F.sum("claims").alias("claims")
            )
        ),
        read_with_delta(CAR_VARIANTS)
        .groupBy(CAR, "marca", "modelo")
        .agg(F.sum("copies").alias("copies")),
        read_with_delta(INSURED_LINKS),
        include_unknown,
    )
    old_rows = snapshot.read(
        SAVED_CLAIMS_FACT, car_days.withColumnRenamed(CAR, "sk_carro")
    )
    return SAVED_CLAIMS_FACT.changes(old_rows, new_rows)


def _includes_unknown_cars(existing: DataFrame, delta: DataFrame) -> tuple[bool, bool]:
    """Return whether the null brand and model, used to count unknown cars, exist before and after the delivery."""
    variants = existing.withColumn("is_saved", F.lit(True)).unionByName(
        delta.withColumn("is_saved", F.lit(False))
    )
    null_flags = variants.agg(
        *[
            F.max(F.when(F.col(name).isNull(), F.col("is_saved")))
            for name in ("marca", "modelo")
        ]
    )
    is_saved = null_flags.first()
    return all(is_saved), None not in tuple(is_saved)


def _build_fact_rows(
    counts: DataFrame, variants: DataFrame, links: DataFrame, include_unknown: bool
) -> DataFrame:
    pairings = join_links_to_variants(links, variants).filter(
        F.col("known") | F.lit(include_unknown)
    )
    return allocate_claims(counts, pairings.drop("known"))


def merge_claims_fact(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_START
) -> DataFrame:
    """Load the fact from rows received before ``cutoff``, merge the rest, and diff the two snapshots."""
    store = TableStore(spark, create_scratch_folder(spark, "claims-fact"))
    initial, incremental = Extracts.read(spark, data_dir).split_at(cutoff)
    before = merge_claims(store, "first load", initial)
    after = merge_claims(store, "increment", incremental)
    return after.compared_with(before, SAVED_CLAIMS_FACT).select(
        *SAVED_CLAIMS_FACT.keys,
        F.col("old.qtde_sinistros").alias("old_qtde"),
        F.col("new.qtde_sinistros").alias("new_qtde"),
        "action",
    )
