"""Reporting views of the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.joins import lookup_join
from apolaris.periods import AS_OF
from apolaris.plans.claims_fact import CLAIMS_FACT, Tables, count_claims
from apolaris.plans.dimensions import ValueDimension, build_dimension
from apolaris.plans.policy_fact import POLICY_FACT, count_policies
from apolaris.sources.extracts import Extracts

FACT_MEASURES = {CLAIMS_FACT: "qtde_sinistros", POLICY_FACT: "qtde_apolices"}
FACTS = tuple(FACT_MEASURES)


class Star:
    """Warehouse tables exposed as views over the extracts, for reporting without running a load.

    Can be used in place of a published release. Fact tables omit row ids, which require a sort and no report needs.
    """

    def __init__(
        self, spark: SparkSession, extracts: Extracts, as_of: datetime = AS_OF
    ):
        self._spark = spark
        self._extracts = extracts
        self._as_of = as_of
        self._views: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> Star:
        """Create a star schema over the Parquet extracts in ``data_dir``."""
        return cls(spark, Extracts.read(spark, data_dir), as_of)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._views:
            self._views[name] = self._define(name)
        return self._views[name]

    def _define(self, name: str) -> DataFrame:
        if name == CLAIMS_FACT:
            return count_claims(self._extracts)
        if name == POLICY_FACT:
            return count_policies(self._extracts.policies, self._as_of)
        return build_dimension(self._spark, name, self._extracts, self._as_of.date())


def with_dimension_members(
    df: DataFrame, star: Tables, *dimensions: ValueDimension
) -> DataFrame:
    """Add the city, brand or model dimension members by looking up their surrogate keys."""
    for dimension in dimensions:
        df = dimension.add_member(df, star[dimension.name])
    return df


def join_claims_to_calendar(star: Tables, *calendar_columns: str) -> DataFrame:
    """Inner join the claims fact to the calendar dimension, adding ``calendar_columns``."""
    calendar = star["dim_calendario"].select(
        F.col("id_calendario").alias("sk_data"), *calendar_columns
    )
    return lookup_join(star[CLAIMS_FACT], calendar, ["sk_data"])
