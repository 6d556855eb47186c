"""Detection of surrogate key drift between two releases.

A full load regenerates its ids, so an id stored by a downstream consumer may later refer to a different row.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.ordering import number_rows
from apolaris.operators.rows import diff_snapshots, union_with_label
from apolaris.periods import YEAR_START
from apolaris.plans.claims_fact import CLAIMS_FACT, CLAIMS_GRAIN, Tables
from apolaris.plans.dimensions import VALUE_DIMENSIONS
from apolaris.plans.policy_fact import POLICY_FACT, POLICY_GRAIN
from apolaris.plans.star import Star, with_dimension_members
from apolaris.session import run_concurrently
from apolaris.sources.extracts import Extracts

# Maps each table with a generated id to its id column and the natural key that identifies a row across loads.
ID_AND_NATURAL_KEYS = {
    **{dim.name: (dim.id_column, [dim.member]) for dim in VALUE_DIMENSIONS},
    POLICY_FACT: ("id_apolice", POLICY_GRAIN),
    CLAIMS_FACT: (
        "id_sinistro",
        ["sk_data", "cidade", "marca", "modelo", "sk_cliente", "sk_carro"],
    ),
}


def build_id_crosswalk(old: Tables, new: Tables) -> DataFrame:
    """Map the generated ids in the ``old`` release to those in the ``new`` release by natural key.

    The status is ``kept``, ``moved``, ``added`` or ``removed``.
    """

    def select_keys(release: Tables, table: str) -> DataFrame:
        id_column, natural_keys = ID_AND_NATURAL_KEYS[table]
        df = (
            with_dimension_members(release[table], release, *VALUE_DIMENSIONS)
            if table == CLAIMS_FACT
            else release[table]
        )
        return df.select(*natural_keys, F.col(id_column).alias("id"))

    old_id, new_id = F.col("old.id"), F.col("new.id")
    status = (
        F.when(old_id.isNull(), "added")
        .when(new_id.isNull(), "removed")
        .when(old_id == new_id, "kept")
    )
    columns = [
        old_id.alias("old_id"),
        new_id.alias("new_id"),
        status.otherwise("moved").alias("status"),
    ]
    crosswalks = {
        table: diff_snapshots(
            select_keys(old, table), select_keys(new, table), natural_keys
        ).select(*columns)
        for table, (_, natural_keys) in ID_AND_NATURAL_KEYS.items()
    }
    return union_with_label("table_name", crosswalks)


def generated_id_crosswalk(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_START
) -> DataFrame:
    """Build the id crosswalk between a load of the rows received before ``cutoff`` and a load of all rows."""

    def build_tables(extracts: Extracts) -> Tables:
        star = Star(spark, extracts)
        grains = {CLAIMS_FACT: CLAIMS_GRAIN, POLICY_FACT: POLICY_GRAIN}
        facts = {
            name: number_rows(star[name], grain, ID_AND_NATURAL_KEYS[name][0])
            for name, grain in grains.items()
        }
        return facts | {dim.name: star[dim.name] for dim in VALUE_DIMENSIONS}

    all_extracts = Extracts.read(spark, data_dir)
    before_cutoff, _ = all_extracts.split_at(cutoff)
    return build_id_crosswalk(
        *run_concurrently(
            spark,
            partial(build_tables, before_cutoff),
            partial(build_tables, all_extracts),
        )
    )
