"""Incrementally load the saved dimensions and detect late-arriving dimension members."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.text import normalise_name
from apolaris.operators.joins import equi_join, salted_join
from apolaris.operators.rows import (
    all_not_null,
    diff_snapshots,
    last_per_key,
    union_all,
    union_with_label,
)
from apolaris.periods import AS_OF_DAY, YEAR_START
from apolaris.plans.dimensions import VALUE_DIMENSIONS, ValueDimension
from apolaris.session import create_scratch_folder
from apolaris.sources.extracts import CAR, CLIENT, Extracts
from apolaris.sources.store import Increment, Snapshot, Table, TableStore

MEMBER_TABLES = {
    dim: Table(
        dim.name, f"{dim.member} string, data_criacao date, {dim.id_column} bigint"
    )
    for dim in VALUE_DIMENSIONS
}
CURRENT_CLIENTS = Table(
    "dim_clientes",
    "id_cliente bigint, nome string, cpf string, updated_at timestamp_ntz",
    keys=("id_cliente",),
    bucket_by="id_cliente",
)
CLIENT_PRECEDENCE = ["updated_at", "nome", "cpf"]


def merge_members(
    store: TableStore, delivery: str, extracts: Extracts, load_date: date
) -> Snapshot:
    """Insert a delivery's new cities, brands and models. Existing members keep the ids that facts reference.

    A new member's id is the position of its first occurrence. Positions are unique across deliveries, so ids
    cannot collide.
    """

    def find_new_members(snapshot: Snapshot, dimension: ValueDimension) -> DataFrame:
        incoming = dimension.build(extracts.open(dimension.extract), load_date)
        existing = snapshot.read(MEMBER_TABLES[dimension]).select(dimension.member)
        return equi_join(
            incoming, existing, [dimension.member], "left_anti", null_safe=True
        )

    return store.apply(
        Increment(delivery),
        lambda snapshot: {
            table: find_new_members(snapshot, dim)
            for dim, table in MEMBER_TABLES.items()
        },
    )


def upsert_clients(store: TableStore, delivery: str, clients: DataFrame) -> Snapshot:
    """Upsert the latest record for each client. Older records never overwrite newer ones, regardless of merge order."""
    incoming = clients.filter(all_not_null("cod_cliente")).select(
        F.col("cod_cliente").alias("id_cliente"),
        normalise_name("nome").alias("nome"),
        "cpf",
        F.col("recebido_em").alias("updated_at"),
    )

    def compute_changes(snapshot: Snapshot) -> dict[Table, DataFrame]:
        latest = last_per_key(incoming, ["id_cliente"], CLIENT_PRECEDENCE)
        precedence = F.struct(*CLIENT_PRECEDENCE)
        matched = snapshot.read(
            CURRENT_CLIENTS, incoming.select("id_cliente").distinct()
        )
        existing = matched.select("id_cliente", precedence.alias("standing"))
        upserts = equi_join(
            latest,
            existing,
            ["id_cliente"],
            "left_anti",
            where=F.col("standing") >= precedence,
        )
        return {CURRENT_CLIENTS: upserts}

    return store.apply(Increment(delivery), compute_changes)


def find_early_references(references: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ids that are referenced before their dimension record has arrived.

    Both inputs must have ``source_id`` and ``recebido_em`` columns.
    """
    arrivals = members.groupBy("source_id").agg(
        F.min("recebido_em").alias("first_arrived")
    )
    never_arrived = F.col("first_arrived").isNull()
    return (
        salted_join(
            references.filter(all_not_null("source_id")),
            arrivals,
            ["source_id"],
            "left",
        )
        .filter(never_arrived | (F.col("first_arrived") > F.col("recebido_em")))
        .groupBy("source_id")
        .agg(
            F.min("recebido_em").alias("first_referred"),
            F.min("first_arrived").alias("first_arrived"),
            F.count("*").alias("early_rows"),
        )
        .withColumn(
            "status", F.when(never_arrived, "placeholder").otherwise("resolved")
        )
    )


def find_late_arriving_members(extracts: Extracts) -> DataFrame:
    """Return the cars and clients that need, or previously needed, a placeholder dimension member."""

    def select_ids(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.col(column).alias("source_id"), "recebido_em")

    late_members = {
        "car": find_early_references(
            select_ids(extracts.claims, CAR).union(select_ids(extracts.policies, CAR)),
            select_ids(extracts.cars, "id"),
        ),
        "client": find_early_references(
            select_ids(extracts.policies, CLIENT),
            select_ids(extracts.clients, "cod_cliente"),
        ),
    }
    return union_with_label("entity", late_members)


def merge_value_dimensions(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = YEAR_START,
    load_date: date = AS_OF_DAY,
) -> DataFrame:
    """Load the members received before ``cutoff``, merge the rest, and return their incremental and rebuild ids."""
    extracts = Extracts.read(spark, data_dir)
    store = TableStore(spark, create_scratch_folder(spark, "members"))
    initial, incremental = extracts.split_at(cutoff)
    merge_members(
        store, "first load", initial, (cutoff - timedelta(microseconds=1)).date()
    )
    merged = merge_members(store, "increment", incremental, load_date)

    def compare_with_rebuild(dimension: ValueDimension) -> DataFrame:
        rebuilt = dimension.build(extracts.open(dimension.extract), load_date)
        return dimension.add_key(merged.read(MEMBER_TABLES[dimension]), rebuilt).select(
            F.lit(dimension.name).alias("table_name"),
            F.col(dimension.member).alias("member"),
            F.col(dimension.id_column).alias("member_id"),
            "data_criacao",
            F.col(dimension.fact_key).alias("rebuild_id"),
        )

    return union_all(map(compare_with_rebuild, VALUE_DIMENSIONS))


def upsert_dim_clientes(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_START
) -> DataFrame:
    """Load the clients received before ``cutoff``, upsert the rest, and return each client with its merge action."""
    store = TableStore(spark, create_scratch_folder(spark, "clients"))
    initial, incremental = Extracts.read(spark, data_dir).split_at(cutoff)
    before = upsert_clients(store, "first load", initial.clients).read(CURRENT_CLIENTS)
    after = upsert_clients(store, "increment", incremental.clients).read(
        CURRENT_CLIENTS
    )
    return diff_snapshots(before, after, ["id_cliente"], ["nome", "cpf"]).select(
        "id_cliente", "new.*", "action"
    )


def late_arriving_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cars and clients in ``data_dir`` that were referenced before their own record arrived."""
    return find_late_arriving_members(Extracts.read(spark, data_dir))
