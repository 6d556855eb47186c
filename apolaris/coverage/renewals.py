"""Policy renewals, lapses and transfers between clients."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.dates import day_literal, month_key
from apolaris.operators.evaluation import materialise
from apolaris.operators.intervals import (
    aggregate_covering_intervals,
    keep_longest_per_start,
)
from apolaris.operators.joins import equi_join, salted_join
from apolaris.operators.ordering import with_sequence_columns
from apolaris.operators.rows import all_not_null
from apolaris.operators.skew import HotKeys
from apolaris.periods import AS_OF_DAY
from apolaris.plans.staging import stage_policies
from apolaris.sources.extracts import CAR, CLIENT, POLICIES

GRACE_DAYS = 30
TERM_COLUMNS = [CLIENT, CAR, "start_date", "end_date"]
OUTCOMES = ["renewed", "transferred", "lapsed"]


def get_policy_terms(policies: DataFrame) -> DataFrame:
    """Return distinct (client, car, start, end) terms with no nulls and a positive duration, ignoring policy ids."""
    staged = stage_policies(policies.filter(all_not_null(CLIENT, CAR)))
    return materialise(
        staged.filter(F.col("start_date") < F.col("end_date"))
        .select(*TERM_COLUMNS)
        .distinct()
    )


def term_outcomes(terms: DataFrame) -> DataFrame:
    """Classify each term's ``outcome`` by its successor: renewed (same client), transferred (other) or lapsed (none).

    A successor is a term for the same car that starts and ends later, and starts by the end of the grace period.
    To avoid a pairwise self-join, each end date is matched only to the latest start among the terms that extend past
    it and start by the end of its grace period.
    """

    def get_latest_successor_start(keys: list[str], output_col: str) -> DataFrame:
        grace_intervals = keep_longest_per_start(terms, keys).withColumns(
            {
                output_col: F.col("start_date"),
                "start_date": F.date_sub("start_date", GRACE_DAYS),
            }
        )
        end_dates = terms.select(*keys, F.col("end_date").alias("day"))
        latest_starts = aggregate_covering_intervals(
            end_dates,
            grace_intervals,
            keys,
            "day",
            output_col,
            hot=HotKeys.of(terms, *keys),
        )
        return latest_starts.withColumnRenamed("day", "end_date")

    joined = salted_join(
        terms, get_latest_successor_start([CAR], "by_anyone"), [CAR, "end_date"], "left"
    )
    joined = equi_join(
        joined,
        get_latest_successor_start([CAR, CLIENT], "by_client"),
        [CAR, CLIENT, "end_date"],
        "left",
    )
    start = F.col("start_date")
    outcome = F.when(F.col("by_client") > start, "renewed").when(
        F.col("by_anyone") > start, "transferred"
    )
    return joined.select(*TERM_COLUMNS, outcome.otherwise("lapsed").alias("outcome"))


def compute_renewal_rates(policies: DataFrame, as_of: date) -> DataFrame:
    """Compute outcome counts and renewal rates per end month for terms whose grace period has ended by ``as_of``."""
    return (
        term_outcomes(get_policy_terms(policies))
        .filter(F.col("end_date") <= day_literal(as_of - timedelta(days=GRACE_DAYS)))
        .groupBy(month_key("end_date").alias("end_month"))
        .agg(
            F.count("*").alias("terms"),
            *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES],
        )
        .withColumn("renewal_rate", F.col("renewed") / F.col("terms"))
    )


def find_transfers(policies: DataFrame) -> DataFrame:
    """Find client changes between each car's consecutive policy starts, with the previous client's tenure in days."""
    valid_policies = policies.filter(all_not_null(CAR, CLIENT))
    hot_keys = HotKeys.of(valid_policies, CAR)
    order_by = ["start_date", CLIENT]
    policy_starts = (
        stage_policies(valid_policies)
        .filter(all_not_null("start_date"))
        .select(CAR, *order_by)
        .distinct()
    )
    ownership_starts = (
        with_sequence_columns(
            policy_starts, hot_keys, order_by, previous={"from_client": CLIENT}
        )
        .filter(~F.col(CLIENT).eqNullSafe(F.col("from_client")))
        .drop("position")
    )
    return (
        with_sequence_columns(
            ownership_starts, hot_keys, order_by, previous={"held_since": "start_date"}
        )
        .filter(F.col("position") > 1)
        .select(
            CAR,
            (F.col("position") - 1).cast("int").alias("transfer_no"),
            "from_client",
            F.col(CLIENT).alias("to_client"),
            F.col("start_date").alias("transfer_date"),
            F.datediff("start_date", "held_since").alias("days_held"),
        )
    )


def policy_renewal_rates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Compute monthly renewal rates and counts of renewed, transferred and lapsed policies in ``data_dir``."""
    return compute_renewal_rates(POLICIES.read(spark, data_dir), as_of)


def car_ownership_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find car ownership transfers between insured clients in ``data_dir``."""
    return find_transfers(POLICIES.read(spark, data_dir))
