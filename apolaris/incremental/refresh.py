"""Incrementally refresh the whole published warehouse, keeping ids stable across deliveries.

Each delivery is reduced to dimension members and counts, which are appended to a state store inside the warehouse.
The eight tables are then published from that store, and fact rows from the previous release keep their ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.errors import SavedTableError, SettingChangedError
from apolaris.functions.dates import has_expired
from apolaris.incremental.claims_merge import CAR_VARIANTS, CLAIM_COUNTS, INSURED_LINKS
from apolaris.incremental.members import MEMBER_TABLES
from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import equi_join
from apolaris.operators.ordering import number_rows
from apolaris.operators.rows import union_all
from apolaris.operators.skew import HotKeys
from apolaris.periods import AS_OF, QUARTER_START, YEAR_START
from apolaris.plans.claims_fact import (
    CLAIMS_FACT,
    CLAIMS_GRAIN,
    car_variants,
    count_per_car_day,
    filter_countable_claims,
    allocate_claims,
    insured_links,
    build_keyed_pairings,
    quarantine_claims,
)
from apolaris.plans.dimensions import (
    CITIES,
    DIMENSIONS,
    build_calendar,
    build_dimension,
)
from apolaris.plans.policy_fact import (
    POLICY_FACT,
    POLICY_GRAIN,
    filter_countable_policies,
    quarantine_policies,
)
from apolaris.plans.readback import union_facts, union_dimensions
from apolaris.plans.star import FACTS
from apolaris.session import create_scratch_folder, scratch_scope, run_concurrently
from apolaris.sources.extracts import CAR, EXTRACTS, Extracts
from apolaris.sources.quarantine import Quarantine
from apolaris.sources.store import Increment, Snapshot, Table, TableStore
from apolaris.sources.warehouse import Release, Run, Warehouse

STATE_FOLDER = "state"

MEMBERS = [
    Table("dim_carros", "id_carro bigint, placa string, data_criacao date"),
    Table(
        "dim_clientes", "id_cliente bigint, nome string, cpf string, data_criacao date"
    ),
    *MEMBER_TABLES.values(),
]
POLICY_COUNTS = Table(
    "policy_counts",
    "sk_cliente bigint, sk_carro bigint, end_date date, policy_rows bigint, rows_with_id bigint",
)


def refresh_warehouse(
    warehouse: Warehouse, delivery: str, extracts: Extracts, as_of: datetime
) -> Release:
    """Apply the named delivery and publish the equivalent of a full load of all deliveries so far at ``as_of``.

    The first delivery builds the warehouse. Existing rows keep their ids and load dates, and new fact rows get ids
    above the highest ever assigned. Tables may be empty. Reapplying a published delivery is a no-op. If a run fails
    after committing to the state store, its delivery appears in the next release, whether or not that is a retry.
    """
    spark = warehouse.spark
    current = warehouse.current()
    increment = Increment(delivery)
    store = TableStore(spark, f"{warehouse.root}/{STATE_FOLDER}")
    if current.tables and "state_version" not in current.notes:
        raise SavedTableError(
            STATE_FOLDER,
            f"the tables in {warehouse.root} were not published by a refresh",
        )
    if store.at(current.notes.get("state_version", 0)).includes(increment):
        return current
    if as_of.isoformat() < current.notes.get("as_of", ""):
        raise SettingChangedError(
            POLICY_FACT,
            f"is as of {current.notes['as_of']} and cannot go back to {as_of}",
        )

    run = warehouse.begin_run()
    quarantine = Quarantine(run.quarantine_folder)
    extracts.require(*EXTRACTS)
    state, *_ = run_concurrently(
        spark,
        partial(
            store.apply, increment, partial(_compute_delivery_deltas, extracts, as_of)
        ),
        partial(quarantine_claims, extracts.claims, quarantine),
        partial(quarantine_policies, extracts.policies, quarantine),
    )
    dimensions = {table.name: state.read(table) for table in MEMBERS} | {
        "dim_calendario": build_calendar(spark)
    }
    with scratch_scope():
        last_ids = run_concurrently(
            spark,
            lambda: _save_fact(
                run,
                CLAIMS_FACT,
                _count_claims(state, dimensions),
                CLAIMS_GRAIN,
                "id_sinistro",
            ),
            lambda: _save_fact(
                run,
                POLICY_FACT,
                _count_policies(state, as_of),
                POLICY_GRAIN,
                "id_apolice",
            ),
            *[partial(run.save, *dimension) for dimension in dimensions.items()],
        )
    notes = {
        "state_version": state.version,
        "as_of": as_of.isoformat(),
        "last_ids": dict(zip(FACTS, last_ids)),
    }
    return run.publish((*DIMENSIONS, *FACTS), **notes)


def _compute_delivery_deltas(
    extracts: Extracts, as_of: datetime, saved: Snapshot
) -> dict[Table, DataFrame]:
    """Return a delivery's new dimension members and aggregates, keyed by state table."""

    def filter_new_rows(table: Table, df: DataFrame) -> DataFrame:
        join_keys = [name for name in table.columns if name != "data_criacao"]
        join_keys = join_keys[:1] if table in MEMBER_TABLES.values() else join_keys
        return equi_join(
            df,
            saved.read(table).select(*join_keys),
            join_keys,
            "left_anti",
            null_safe=True,
        )

    members = {
        table: build_dimension(saved.store.spark, table.name, extracts, as_of.date())
        for table in MEMBERS
    }
    policy_groups = filter_countable_policies(extracts.policies).groupBy(
        *POLICY_GRAIN, "end_date"
    )
    return {table: filter_new_rows(table, df) for table, df in members.items()} | {
        INSURED_LINKS: filter_new_rows(INSURED_LINKS, insured_links(extracts.policies)),
        CLAIM_COUNTS: count_per_car_day(
            filter_countable_claims(extracts.claims), "cidade"
        ),
        CAR_VARIANTS: car_variants(extracts.cars),
        POLICY_COUNTS: policy_groups.agg(
            F.count("*").alias("policy_rows"),
            F.count("cod_apolice").alias("rows_with_id"),
        ),
    }


def _count_claims(state: Snapshot, dimensions: dict[str, DataFrame]) -> DataFrame:
    variants = (
        state.read(CAR_VARIANTS)
        .groupBy(CAR, "marca", "modelo")
        .agg(F.sum("copies").alias("copies"))
    )
    links = state.read(INSURED_LINKS)
    partial_counts = state.read(CLAIM_COUNTS)
    pairings = build_keyed_pairings(links, variants, dimensions, links)
    with_city_key = CITIES.add_key(partial_counts, dimensions[CITIES.name])
    counts = with_city_key.groupBy("sk_data", CITIES.fact_key, CAR).agg(
        F.sum("claims").alias("claims")
    )
    return allocate_claims(counts, pairings, HotKeys.of(partial_counts, CAR)).select(
        *CLAIMS_GRAIN, "qtde_sinistros"
    )


def _count_policies(state: Snapshot, as_of: datetime) -> DataFrame:
    expired = F.when(
        has_expired(F.col("end_date"), as_of), F.col("policy_rows")
    ).otherwise(0)
    grouped = state.read(POLICY_COUNTS).groupBy(*POLICY_GRAIN)
    return grouped.agg(
        F.sum("rows_with_id").alias("qtde_apolices"),
        F.sum(expired).alias("qtde_apolices_vigentes"),
    )


def _save_fact(
    run: Run, name: str, df: DataFrame, grain: Sequence[str], id_column: str
) -> int:
    """Save a fact, reusing the previous release's ids and numbering new rows. Return the highest id ever assigned."""
    last_id = run.base.notes.get("last_ids", {}).get(name, 0)
    if name in run.base.tables:
        df = materialise(
            equi_join(df, run.base[name].select(*grain, id_column), grain, "left")
        )
    else:
        df = df.withColumn(id_column, F.lit(None).cast("bigint"))
    is_new = F.col(id_column).isNull()
    inserts = number_rows(
        df.filter(is_new).drop(id_column), grain, id_column, first=last_id + 1
    )
    run.save(name, df.filter(~is_new).unionByName(inserts))
    return last_id + inserts.count()


def refresh_star_schema(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (YEAR_START, QUARTER_START),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Refresh a new warehouse just before each cutoff and at ``as_of``, and return all non-calendar rows."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    remaining = Extracts.read(spark, data_dir)
    for cutoff in cutoffs:
        delivery, remaining = remaining.split_at(cutoff)
        refresh_warehouse(
            warehouse, f"before {cutoff}", delivery, cutoff - timedelta(minutes=1)
        )
    release = refresh_warehouse(warehouse, "remaining", remaining, as_of)
    members = union_dimensions(
        release, [table.name for table in MEMBERS]
    ).withColumnRenamed("member_id", "row_id")
    return union_all(
        [members, union_facts(release).withColumnRenamed("fact_id", "row_id")]
    )
