"""Load jobs that read their published files back and report on the results.

Without an ``output`` folder, they do a dry run in a scratch folder. Invalid rows are quarantined and do not fail the job.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.rows import union_all
from apolaris.periods import AS_OF
from apolaris.plans.claims_fact import CLAIMS_FACT, CLAIMS_GRAIN
from apolaris.plans.dimensions import DIMENSIONS, VALUE_DIMENSIONS
from apolaris.plans.load import (
    ArchivedFiles,
    run_dimension_stage,
    run_fact_stage,
    run_full_load,
)
from apolaris.plans.star import FACT_MEASURES, with_dimension_members
from apolaris.session import create_scratch_folder
from apolaris.sources.warehouse import Release

MEMBER_COLUMNS = {
    "dim_carros": "placa",
    "dim_carros_marcas": "marca",
    "dim_carros_modelos": "modelo",
    "dim_clientes": "nome",
    "dim_cidades": "cidade",
    "dim_calendario": "data",
}


def _get_id_column(table: DataFrame) -> Column:
    return F.col(next(name for name in table.columns if name.startswith("id_"))).cast(
        "bigint"
    )


def _column_or_null(table: DataFrame, name: str | None, data_type: str) -> Column:
    return F.col(name) if name in table.columns else F.lit(None).cast(data_type)


def compute_control_totals(release: Release) -> DataFrame:
    """Return one row per published table with its write attempt, row count, id statistics and measure totals.

    Distinct ids are counted with 64-bit bitmaps, which gives an exact count and compresses dense ids before the shuffle.
    """
    names = list(release.tables)

    def select_measures(table_index: int) -> DataFrame:
        table = release[names[table_index]]
        return table.select(
            F.lit(table_index).alias("table_no"),
            _get_id_column(table).alias("id"),
            _column_or_null(
                table, FACT_MEASURES.get(names[table_index]), "bigint"
            ).alias("measure_total"),
            _column_or_null(table, "qtde_apolices_vigentes", "bigint").alias(
                "expired_total"
            ),
        )

    measure_sums = [
        F.sum(name).alias(name) for name in ("measure_total", "expired_total")
    ]
    bitmap_buckets = (
        union_all(map(select_measures, range(len(names))))
        .groupBy("table_no", F.shiftright("id", 6))
        .agg(
            F.count("*").alias("rows"),
            F.bit_or(F.expr("shiftleft(1L, CAST(id & 63 AS INT))")).alias("ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            *measure_sums,
        )
    )
    labels = {
        "table_name": names,
        "attempt": [release.tables[name]["attempt"] for name in names],
    }
    return bitmap_buckets.groupBy(
        *[
            F.get(F.lit(values), "table_no").alias(label)
            for label, values in labels.items()
        ]
    ).agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.bit_count("ids")), F.lit(0)).alias("distinct_ids"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        *measure_sums,
    )


def union_dimensions(release: Release, names: Iterable[str] = DIMENSIONS) -> DataFrame:
    """Union the published dimension tables under a common schema."""

    def align_schema(name: str) -> DataFrame:
        table = release[name]
        return table.select(
            F.lit(name).alias("table_name"),
            _get_id_column(table).alias("member_id"),
            F.col(MEMBER_COLUMNS[name]).cast("string").alias("member"),
            _column_or_null(table, "cpf", "string").alias("cpf"),
            _column_or_null(table, "data_criacao", "date").alias("data_criacao"),
        )

    return union_all(map(align_schema, names))


def union_facts(release: Release) -> DataFrame:
    """Union both published fact tables under a common schema."""

    def with_common_columns(name: str) -> DataFrame:
        table = release[name]
        measure = F.col(FACT_MEASURES[name])
        return table.withColumns(
            {
                "table_name": F.lit(name),
                "fact_id": _get_id_column(table),
                "qtde": measure,
            }
        )

    facts = union_all(map(with_common_columns, FACT_MEASURES))
    return facts.select(
        "table_name", "fact_id", *CLAIMS_GRAIN, "qtde", "qtde_apolices_vigentes"
    )


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run a full refresh of the warehouse and return the control totals of its eight tables."""
    release = run_full_load(
        spark,
        data_dir,
        output or create_scratch_folder(spark, "warehouse"),
        as_of,
        strict=False,
    )
    return compute_control_totals(release).drop("attempt", "expired_total")


def load_star_schema_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run a full refresh from the archived CSV deliveries and return the claims fact with its dimension members."""
    output = output or create_scratch_folder(spark, "warehouse")
    release = run_full_load(spark, ArchivedFiles(data_dir), output, as_of, strict=False)
    return with_dimension_members(release[CLAIMS_FACT], release, *VALUE_DIMENSIONS)


def load_dimensions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the dimension stage and return all published dimension members."""
    output = output or create_scratch_folder(spark, "warehouse")
    return union_dimensions(
        run_dimension_stage(spark, data_dir, output, as_of, strict=False)
    )


def load_facts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the fact stage against the dimensions in ``output`` and return all published fact rows.

    A dry run has no existing dimensions, so it runs the dimension stage first.
    """
    if output is None:
        output = create_scratch_folder(spark, "warehouse")
        run_dimension_stage(spark, data_dir, output, as_of, strict=False)
    return union_facts(run_fact_stage(spark, data_dir, output, as_of, strict=False))
