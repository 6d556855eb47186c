"""Quarantine storage for rejected rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from apolaris.errors import LoadError
from apolaris.operators.evaluation import has_rows
from apolaris.session import create_scratch_folder


@dataclass(frozen=True)
class Quarantine:
    """A folder of Parquet tables holding rejected rows. If ``strict``, any rejected row also fails the job."""

    folder: str
    strict: bool = False

    @classmethod
    def temporary(cls, spark: SparkSession) -> Quarantine:
        """Create a non-strict quarantine that is deleted on application exit."""
        return cls(create_scratch_folder(spark, "quarantine"))

    def hold(
        self, table: str, rejected_df: DataFrame, error_cls: type[LoadError] = LoadError
    ) -> DataFrame:
        """Write rejected rows to the quarantine folder for ``table`` and return them as read back from storage."""
        folder = f"{self.folder}/{table}"
        rejected_df.write.parquet(folder)
        quarantined_df = rejected_df.sparkSession.read.schema(
            rejected_df.schema
        ).parquet(folder)
        if self.strict and has_rows(quarantined_df):
            raise error_cls(
                table, f"{quarantined_df.count()} unusable rows, listed in {folder}"
            )
        return quarantined_df
