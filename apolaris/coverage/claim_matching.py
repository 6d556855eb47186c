"""Point-in-time matching of each claim to the policy and car record in effect on the claim date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.dates import day_literal
from apolaris.operators.intervals import aggregate_covering_intervals
from apolaris.operators.joins import as_of_join
from apolaris.operators.rows import all_not_null, last_per_key
from apolaris.operators.skew import HotKeys
from apolaris.plans.staging import (
    clean_cars,
    filter_dated_claims,
    build_coverage_intervals,
    stage_claims,
)
from apolaris.sources.extracts import CAR, CARS, CLAIMS, CLIENT, POLICIES

# When several policies cover the same day, the one that ranks highest by these columns is in force.
POLICY_PRECEDENCE = ["start_date", "recebido_em", "cod_apolice", CLIENT]
CAR_ATTRIBUTES = ["marca", "modelo", "placa", "cor"]


def build_policy_timeline(policies: DataFrame) -> DataFrame:
    """Build a timeline of the ``policy`` in force, effective from ``since``, for each car with a policy row.

    The policy in force can change only on a policy start or end date. ``policy`` is null while the car has no
    coverage, including in the initial row of each car's timeline.
    """
    car_policies = policies.filter(all_not_null(CAR))
    initial_rows = car_policies.select(CAR, day_literal(date.min).alias("since"))
    intervals = build_coverage_intervals(car_policies).withColumn(
        "policy", F.struct(*POLICY_PRECEDENCE)
    )
    return aggregate_covering_intervals(
        initial_rows,
        intervals,
        [CAR],
        "since",
        "policy",
        hot=HotKeys.of(car_policies, CAR),
        at_edges=True,
    )


def match_policies(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Match each claim row to its car's policy in force on the claim date. ``status`` explains unmatched rows."""
    staged_claims = stage_claims(claims).select(
        "linha", "cod_sinistro", CAR, "claim_date"
    )
    status = (
        F.when(F.col("claim_date").isNull(), "undated")
        .when(F.col(CAR).isNull(), "no_car")
        .when(all_not_null("policy"), "covered")
        .when(all_not_null("since"), "out_of_cover")
        .otherwise("never_insured")
    )
    timeline = build_policy_timeline(policies).withColumn(
        "policy", F.col("policy").dropFields("recebido_em")
    )
    return as_of_join(
        staged_claims, timeline, [CAR], "claim_date", "since", HotKeys.of(claims, CAR)
    ).select(
        "linha",
        "cod_sinistro",
        CAR,
        "policy.cod_apolice",
        f"policy.{CLIENT}",
        F.datediff("claim_date", "policy.start_date").alias("days_since_start"),
        status.alias("status"),
    )


def match_car_records(
    claims: DataFrame, cars: DataFrame, attributes: Sequence[str] = CAR_ATTRIBUTES
) -> DataFrame:
    """Enrich each dated claim row with ``attributes`` from the latest car record received on or before its date."""
    car_records = clean_cars(cars.filter(all_not_null("id"))).select(
        F.col("id").alias(CAR),
        F.col("recebido_em").cast("date").alias("known_since"),
        "recebido_em",
        F.col("linha").alias("car_linha"),
        *attributes,
    )
    latest_per_day = last_per_key(
        car_records, [CAR, "known_since"], ["recebido_em", "car_linha"]
    ).drop("recebido_em")
    dated_claims = filter_dated_claims(claims).select(
        "linha", "cod_sinistro", CAR, "claim_date"
    )
    return as_of_join(
        dated_claims,
        latest_per_day,
        [CAR],
        "claim_date",
        "known_since",
        HotKeys.of(claims, CAR),
    ).drop("known_since")


def claims_to_policy_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each claim in ``data_dir`` to one policy, instead of to every client who ever insured the car."""
    return match_policies(CLAIMS.read(spark, data_dir), POLICIES.read(spark, data_dir))


def claims_car_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each claim in ``data_dir`` with the car attributes known as of the claim date."""
    return match_car_records(CLAIMS.read(spark, data_dir), CARS.read(spark, data_dir))
