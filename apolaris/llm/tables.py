"""Helpers for reading corpus tables and materialising intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.evaluation import materialise

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialise_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and have Spark delete its upstream shuffle files.

    Otherwise the files stay on executor disks until the next garbage collection, and a multi-step job needs enough
    disk space for all of its shuffles at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialise(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def stash_columns(documents: DataFrame, *required_columns: str) -> DataFrame:
    """Select ``doc_id``, ``required_columns`` and every column under a collision-free alias, dropping null ids."""
    df = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", *required_columns, "*"
    )
    return df.toDF(
        "doc_id",
        *required_columns,
        *[f"_aside_{index}" for index in range(len(documents.columns))],
    )


def restore_columns(
    df: DataFrame, documents: DataFrame, **new_columns: Column
) -> DataFrame:
    """Restore the ``documents`` columns saved by ``stash_columns``, adding or overwriting with ``new_columns``."""
    restored_columns = [
        new_columns.pop(name.lower(), F.col(f"_aside_{index}")).alias(name)
        for index, name in enumerate(documents.columns)
    ]
    return df.select(
        *restored_columns, *[value.alias(name) for name, value in new_columns.items()]
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53
