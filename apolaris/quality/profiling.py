"""Column profiling and duplicate id detection for the source extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.text import clean
from apolaris.operators.rows import all_not_null, union_all, union_with_label
from apolaris.sources.extracts import EXTRACTS, Extract


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null, blank and distinct counts, maximum length and mode for each column, cast to string.

    A single scan feeds three successively smaller aggregations: by raw value, by cleaned value and by column. Only
    distinct values are cleaned.
    """
    cells = df.select(
        F.posexplode(F.array(*[F.col(name).cast("string") for name in columns])).alias(
            "place", "raw"
        )
    )
    zero_counts = df.sparkSession.range(0, len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("place"), F.lit(0).alias("rows")
    )
    raw_counts = union_all(
        [cells.groupBy("place", "raw").agg(F.count("*").alias("rows")), zero_counts]
    )
    cleaned_counts = raw_counts.groupBy("place", clean("raw").alias("value")).agg(
        F.sum("rows").alias("rows"),
        F.count("raw").alias("spellings"),
        F.max(F.length("raw")).alias("length"),
    )

    value = F.col("value")

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("rows")).otherwise(0)

    frequency_sort_key = F.when(value.isNotNull(), F.struct(-F.col("rows"), value))
    return cleaned_counts.groupBy(
        F.lit(list(columns))[F.col("place")].alias("column_name")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum(row_count_if(value.isNull())).alias("null_count"),
        F.sum(row_count_if(value == "")).alias("blank_count"),
        F.sum("spellings").alias("distinct_raw"),
        F.count(value).alias("distinct_cleaned"),
        F.max("length").alias("max_length"),
        F.min(frequency_sort_key)["value"].alias("top_value"),
        F.max(row_count_if(value.isNotNull())).alias("top_count"),
    )


def find_duplicate_ids(df: DataFrame, extract: Extract) -> DataFrame:
    """Return duplicate ids with their number of distinct versions and the columns that differ."""
    payload = {
        field.column: (
            clean(field.column) if field.type == "string" else F.col(field.column)
        )
        for field in extract.fields[1:]
    }
    versions = (
        df.filter(all_not_null(extract.id_column))
        .groupBy(
            F.col(extract.id_column).alias("source_id"),
            *[value.alias(name) for name, value in payload.items()],
        )
        .count()
    )

    def differs(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return (
        versions.groupBy("source_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            F.concat_ws(
                ",", *[F.when(differs(name), name) for name in sorted(payload)]
            ).alias("differing_columns"),
        )
        .filter(F.col("row_count") > 1)
    )


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column of the four extracts in ``data_dir``."""
    profiles = {
        source.table: profile_columns(source.read(spark, data_dir), source.columns)
        for source in EXTRACTS
    }
    return union_with_label("table_name", profiles)


def source_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the four extracts in ``data_dir``. Only ids with multiple versions are conflicts."""
    duplicates = {
        source.table: find_duplicate_ids(source.read(spark, data_dir), source)
        for source in EXTRACTS
    }
    return union_with_label("table_name", duplicates)
