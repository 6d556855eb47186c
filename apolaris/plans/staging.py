"""Staging transformations that clean text and parse dates in the extracts for all downstream jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.dates import (
    day_literal,
    has_expired,
    is_malformed_date,
    parse_date,
)
from apolaris.functions.text import clean
from apolaris.operators.evaluation import with_columns_once
from apolaris.operators.intervals import open_end_date
from apolaris.periods import AS_OF, AS_OF_DAY
from apolaris.sources.extracts import CAR, CARS, CLIENT, POLICIES

CAR_TEXT_COLUMNS = ["marca", "modelo", "chassi", "placa", "cor"]


def clean_cars(cars: DataFrame) -> DataFrame:
    """Clean the five text columns of the car extract."""
    return cars.withColumns({name: clean(name) for name in CAR_TEXT_COLUMNS})


def with_city(claims: DataFrame) -> DataFrame:
    """Add the cleaned city name as ``cidade``."""
    return claims.withColumn("cidade", clean("local_sinistro"))


def stage_claims(claims: DataFrame) -> DataFrame:
    """Add ``cidade`` and ``claim_date`` to each claim. Invalid dates become null."""
    return with_city(with_columns_once(claims, claim_date=parse_date("data_sinistro")))


def filter_dated_claims(claims: DataFrame) -> DataFrame:
    """Stage the claims and keep those with a valid date."""
    return stage_claims(claims).filter(F.col("claim_date").isNotNull())


def undated_claims(claims: DataFrame) -> DataFrame:
    """Return the raw claim rows with a null or malformed date, adding a rejection ``reason``."""
    is_missing = F.col("data_sinistro").isNull()
    reason = F.when(is_missing, "null_date").otherwise("bad_date")
    return claims.filter(is_missing | is_malformed_date("data_sinistro")).withColumn(
        "reason", reason
    )


def stage_policies(policies: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date`` to each policy. Invalid dates become null."""
    return with_columns_once(
        policies,
        start_date=parse_date("data_inicio_vigencia"),
        end_date=parse_date("data_fim_vigencia"),
    )


def filter_parseable_policies(policies: DataFrame) -> DataFrame:
    """Return the raw policy rows whose dates are valid or null."""
    return policies.filter(
        ~is_malformed_date("data_inicio_vigencia")
        & ~is_malformed_date("data_fim_vigencia")
    )


def misdated_policies(policies: DataFrame) -> DataFrame:
    """Return the raw policy rows with a malformed date, adding a rejection ``reason``."""
    bad_start = is_malformed_date("data_inicio_vigencia")
    bad_end = is_malformed_date("data_fim_vigencia")
    reason = F.when(bad_start, "bad_start_date").otherwise("bad_end_date")
    return policies.filter(bad_start | bad_end).withColumn("reason", reason)


def build_coverage_intervals(policies: DataFrame) -> DataFrame:
    """Return the policies that cover at least one day as half-open intervals ``[start_date, end_date)``.

    A null end date means open-ended coverage. Rows with a null start date or a malformed date are dropped.
    """
    end = F.when(F.col("data_fim_vigencia").isNull(), open_end_date()).otherwise(
        F.col("end_date")
    )
    return (
        stage_policies(policies)
        .withColumn("end_date", end)
        .filter(F.col("start_date") < F.col("end_date"))
    )


def classify_policies(policies: DataFrame, as_of: datetime) -> DataFrame:
    """Return each policy with its status and the expiry flag summed by the policy fact.

    The flag depends only on the end date. The status also distinguishes unusable and future policies from those in force.
    """
    as_of_date = day_literal(as_of.date())
    start = F.col("start_date")
    end = F.col("end_date")
    is_expired = has_expired(end, as_of)
    status = (
        F.when(
            start.isNull() | is_malformed_date("data_fim_vigencia") | (end <= start),
            "unusable",
        )
        .when(is_expired, "expired")
        .when(start > as_of_date, "future")
        .otherwise("in_force")
    )
    return stage_policies(policies).select(
        "cod_apolice",
        CLIENT,
        CAR,
        start,
        end,
        is_expired.cast("int").alias("expired_flag"),
        status.alias("status"),
        F.when(status == "in_force", F.datediff(end, as_of_date)).alias("days_left"),
    )


def stage_clean_cars(
    spark: SparkSession, data_dir: str, load_date: date = AS_OF_DAY
) -> DataFrame:
    """Return the cleaned car extract, including the chassis and colour columns omitted from the dimensions."""
    cars = clean_cars(CARS.read(spark, data_dir))
    return cars.select(
        "linha", *CARS.columns, day_literal(load_date).alias("data_criacao")
    )


def policy_expiry_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the dates, expiry flag and status of each policy row in ``data_dir``."""
    return classify_policies(POLICIES.read(spark, data_dir), as_of)
