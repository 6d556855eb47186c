"""Enforce data retention by erasing long-inactive clients from the published tables while preserving fact totals.

The library never deletes published files. An erasure is therefore complete only once the warehouse operator removes
the folders that the release lists under ``to_purge``, which contain the earlier releases and their quarantined rows.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.dates import day_literal, parse_date
from apolaris.incremental.refresh import STATE_FOLDER
from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import lookup_join
from apolaris.operators.rows import union_all
from apolaris.periods import AS_OF, RETENTION_CUTOFF
from apolaris.plans.load import run_full_load
from apolaris.plans.readback import union_facts, union_dimensions
from apolaris.session import create_scratch_folder, run_concurrently
from apolaris.sources.extracts import CLIENT, CLIENTS, POLICIES, Extracts
from apolaris.sources.filesystem import list_child_names
from apolaris.sources.lines import ARCHIVE_TABLE
from apolaris.sources.quarantine import Quarantine
from apolaris.sources.warehouse import Release, Run, Warehouse

CLIENT_DIMENSION = "dim_clientes"


def find_inactive_clients(
    clients: DataFrame, policies: DataFrame, cutoff: date
) -> DataFrame:
    """Return each ``client`` with no record received and no potentially active policy on or after ``cutoff``."""
    is_recent = F.col("recebido_em").cast("date") >= day_literal(cutoff)
    may_be_active = F.coalesce(
        parse_date("data_fim_vigencia") >= day_literal(cutoff), F.lit(True)
    )
    activity = clients.select("cod_cliente", is_recent).union(
        policies.select(CLIENT, is_recent | may_be_active)
    )
    client_status = (
        activity.toDF("client", "is_active")
        .groupBy("client")
        .agg(F.max("is_active").alias("is_active"))
    )
    return client_status.filter(
        F.col("client").isNotNull() & ~F.col("is_active")
    ).select("client")


def pack_ids_into_bitmap(ids: DataFrame, column: str) -> DataFrame:
    """Pack ids into a bitmap with one 64-bit ``_bits`` mask per ``_word`` index.

    The bitmap is exact, never has more rows than the input, and is compact when the ids are dense.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit_position(column))
    return ids.groupBy(F.shiftright(column, 6).alias("_word")).agg(
        F.bit_or(bit).alias("_bits")
    )


def mark_erased(rows: DataFrame, column: str, erased: DataFrame) -> DataFrame:
    """Add ``is_erased``: true if the id in ``column`` is in the ``erased`` bitmap, otherwise null."""
    joined = lookup_join(
        rows.withColumn("_word", F.shiftright(column, 6)), erased, ["_word"], "left"
    )
    is_erased = F.when(F.bit_get("_bits", _bit_position(column)) == 1, True)
    return joined.withColumn("is_erased", is_erased).drop("_word", "_bits")


def _bit_position(column: str) -> Column:
    return F.col(column).bitwiseAND(63).cast("int")


def erase_clients(
    warehouse: Warehouse, clients: DataFrame, policies: DataFrame, cutoff: date
) -> Release:
    """Publish a release that deletes inactive clients from the dimension and nulls the foreign keys to them.

    Clients are selected by ``find_inactive_clients``. Fact rows are neither merged nor renumbered. The release's notes
    record the ``cutoff``, the ``rows_changed`` per table and the folders ``to_purge``. If no row would change, the
    current release is returned.
    """
    spark = warehouse.spark
    current = warehouse.current()
    erased_bitmap = materialise(
        pack_ids_into_bitmap(find_inactive_clients(clients, policies, cutoff), "client")
    )
    flag_erased = partial(mark_erased, erased=erased_bitmap)

    tables = {name: current[name] for name in current.tables}
    facts = {
        name: flag_erased(df, "sk_cliente")
        for name, df in tables.items()
        if "sk_cliente" in df.columns
    }
    members = flag_erased(current[CLIENT_DIMENSION], "id_cliente")
    quarantine_names = list_child_names(
        spark, f"{warehouse.root}/{current.quarantine_folder}"
    )
    quarantined = {name: current.quarantined(name) for name in quarantine_names}
    referencing = facts | {
        name: flag_erased(df, CLIENT)
        for name, df in quarantined.items()
        if CLIENT in df.columns
    }
    affected = referencing | {CLIENT_DIMENSION: members}
    counts = run_concurrently(
        spark, *[df.filter("is_erased").count for df in affected.values()]
    )
    if not any(counts):
        return current

    def nullify_erased_keys(name: str, column: str) -> DataFrame:
        return (
            referencing[name]
            .withColumn(column, F.when(F.col("is_erased").isNull(), F.col(column)))
            .drop("is_erased")
        )

    tables |= {name: nullify_erased_keys(name, "sk_cliente") for name in facts}
    tables[CLIENT_DIMENSION] = members.filter(F.col("is_erased").isNull()).drop(
        "is_erased"
    )
    quarantined |= {
        name: nullify_erased_keys(name, CLIENT)
        for name in quarantined
        if name in referencing
    }
    if ARCHIVE_TABLE in quarantined:
        # Malformed lines cannot be attributed to a client, so redact all those from the client and policy extracts.
        may_contain_pii = F.col("kind").isin(CLIENTS.kind, POLICIES.kind)
        quarantined[ARCHIVE_TABLE] = quarantined[ARCHIVE_TABLE].withColumn(
            "conteudo", F.when(~may_contain_pii, F.col("conteudo"))
        )

    run = warehouse.begin_run()
    run_concurrently(
        spark,
        *[
            partial(
                run.save,
                name,
                tables[name],
                *current.tables[name].get("partition_by", []),
            )
            for name in tables
        ],
        *[
            partial(Quarantine(run.quarantine_folder).hold, *item)
            for item in quarantined.items()
        ],
    )
    notes = {
        "cutoff": cutoff.isoformat(),
        "rows_changed": dict(zip(affected, counts)),
        "to_purge": _list_superseded_folders(run),
    }
    return run.publish(current.tables, **notes)


def _list_superseded_folders(run: Run) -> list[str]:
    """List the folders written by earlier runs and refreshes. ``run`` has already copied all data still needed."""
    state_folders = [
        name
        for name in list_child_names(run.warehouse.spark, run.warehouse.root)
        if name == STATE_FOLDER
    ]
    return [*(f"runs/{number:08d}" for number in range(1, run.number)), *state_folders]


def erase_inactive_clients(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = RETENTION_CUTOFF,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load a temporary warehouse, erase its inactive clients, and return the client dimension and both facts."""
    extracts = Extracts.read(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    run_full_load(spark, extracts, warehouse, as_of, strict=False)
    release = erase_clients(warehouse, extracts.clients, extracts.policies, cutoff)
    members = union_dimensions(release, [CLIENT_DIMENSION]).toDF(
        "table_name", "sk_cliente", "nome", "cpf", "data_criacao"
    )
    combined = union_all([union_facts(release), members])
    return combined.select(
        "table_name", "fact_id", "sk_cliente", "nome", "cpf", "sk_carro", "qtde"
    )
