"""The policy fact table: policy counts per client and car.

Despite its name, ``qtde_apolices_vigentes`` counts the policies that have *expired*. That is the established
meaning of the column; use ``coverage.in_force`` to count policies that are actually in force.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.errors import BadDateError, EmptyFactError
from apolaris.functions.dates import has_expired, parse_date
from apolaris.operators.evaluation import with_columns_once
from apolaris.operators.ordering import number_rows
from apolaris.operators.rows import all_not_null
from apolaris.periods import AS_OF
from apolaris.plans.claims_fact import SOURCE_KEYS
from apolaris.plans.staging import misdated_policies, filter_parseable_policies
from apolaris.session import run_concurrently
from apolaris.sources.extracts import CAR, CLIENT, POLICIES
from apolaris.sources.quarantine import Quarantine

POLICY_FACT = "fato_apolices"
POLICY_GRAIN = ["sk_cliente", "sk_carro"]
POLICY_MEASURES = ["qtde_apolices", "qtde_apolices_vigentes"]


def filter_countable_policies(policies: DataFrame) -> DataFrame:
    """Return the policies eligible for the fact table, with warehouse key names and a parsed ``end_date``."""
    valid_policies = filter_parseable_policies(
        policies.filter(all_not_null(CLIENT, CAR))
    )
    return with_columns_once(
        valid_policies, end_date=parse_date("data_fim_vigencia")
    ).withColumnsRenamed(SOURCE_KEYS)


def count_policies(
    policies: DataFrame, as_of: datetime, *extra_measures: Column
) -> DataFrame:
    """Aggregate policies to the fact grain without assigning row ids. Supports streaming DataFrames."""
    return (
        filter_countable_policies(policies)
        .groupBy(*POLICY_GRAIN)
        .agg(
            F.count("cod_apolice").alias("qtde_apolices"),
            F.count_if(has_expired(F.col("end_date"), as_of)).alias(
                "qtde_apolices_vigentes"
            ),
            *extra_measures,
        )
    )


def build_policy_fact(policies: DataFrame, as_of: datetime) -> DataFrame:
    """Build the fact table with sequential ids from 1 in key order. Fails if no policy is eligible."""
    empty_error = EmptyFactError(
        POLICY_FACT, "no readable policy has both a client and a car"
    )
    return number_rows(
        count_policies(policies, as_of),
        POLICY_GRAIN,
        "id_apolice",
        if_empty=empty_error,
    )


def quarantine_policies(policies: DataFrame, quarantine: Quarantine) -> None:
    """Quarantine all policy rows with a malformed date, including rows the fact table would exclude anyway."""
    quarantine.hold(POLICIES.table, misdated_policies(policies), BadDateError)


def fato_apolices(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Build the policy fact from ``data_dir``. Rows with malformed dates go to the quarantine, which may be strict."""
    policies = POLICIES.read(spark, data_dir)
    _, fact = run_concurrently(
        spark,
        partial(
            quarantine_policies, policies, quarantine or Quarantine.temporary(spark)
        ),
        partial(build_policy_fact, policies, as_of),
    )
    return fact
