"""Predict the number of days in a year on which each insured car has a claim.

Uses a hierarchical credibility model: the portfolio's daily rate is updated with the experience of the brand, then
the model, then the car. Each level is weighted by its exposure, so a new car falls back to its model's rate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.coverage.exposure import (
    DAYS_PER_YEAR,
    claim_days,
    get_latest_brand_and_model,
)
from apolaris.coverage.spells import build_car_spells
from apolaris.functions.dates import day_literal
from apolaris.operators.evaluation import materialise
from apolaris.operators.intervals import clip
from apolaris.operators.joins import as_of_join, equi_join, lookup_join
from apolaris.operators.skew import HotKeys
from apolaris.periods import CALENDAR_START, LAST_FULL_YEAR
from apolaris.sources.extracts import CAR, Extracts

# Prior strength: the expected claim days at which a brand's or model's experience has the same weight as its parent's.
GROUP_PRIOR = 30.0

# Candidate prior strengths for individual cars. One is selected based on the observed heterogeneity between cars.
CAR_PRIORS = [2 ** (step / 2) for step in range(-4, 13)]


def aggregate_car_experience(extracts: Extracts, year: int) -> DataFrame:
    """Aggregate each car's covered days and claim days before and during ``year``, with its brand and model."""
    year_start = day_literal(date(year, 1, 1))
    spells = materialise(
        clip(
            build_car_spells(extracts.policies), CALENDAR_START, date(year, 12, 31)
        ).drop("spell_no")
    )

    def sum_days(start: Column | str, end: Column | str) -> Column:
        return F.sum(F.greatest(F.datediff(end, start), F.lit(0)))

    exposure = spells.groupBy(CAR).agg(
        sum_days("start_date", F.least("end_date", year_start)).alias("past_days"),
        sum_days(F.greatest("start_date", year_start), "end_date")
        .cast("int")
        .alias("covered_days"),
    )
    is_past = F.col("claim_date") < year_start
    claim_counts = (
        as_of_join(
            claim_days(extracts.claims),
            spells,
            [CAR],
            "claim_date",
            "start_date",
            HotKeys(),
        )
        .filter(F.col("claim_date") < F.col("end_date"))
        .groupBy(CAR)
        .agg(
            F.count_if(is_past).alias("past_claims"),
            F.count_if(~is_past).cast("int").alias("claim_days"),
        )
    )
    experience = equi_join(exposure, claim_counts, [CAR], "left")
    enriched_df = equi_join(
        experience, get_latest_brand_and_model(extracts.cars), [CAR], "left"
    )
    return enriched_df.fillna(0, ["past_claims", "claim_days"])


def _posterior_rate(
    prior_rate: Column,
    claim_count: Column,
    exposure_days: Column,
    prior_strength: float,
) -> Column:
    """Return the posterior mean of a Poisson rate under a gamma prior equivalent to ``prior_strength`` claims."""
    return (claim_count + prior_strength) / (
        exposure_days + prior_strength / prior_rate
    )


def _choose_car_prior(cars: DataFrame) -> float:
    """Select the prior that best matches the observed number of claim-free cars, which is robust to outliers."""
    expected = F.col("rate") * F.col("past_days")
    is_claim_free = (F.col("past_claims") == 0).cast("double")
    claim_free_probs = [F.pow(1 + expected / prior, -prior) for prior in CAR_PRIORS]
    errors = cars.agg(
        *[F.abs(F.sum(prob - is_claim_free)) for prob in claim_free_probs]
    ).first()
    return min(zip((error or 0.0 for error in errors), CAR_PRIORS))[1]


def predict_claim_days(extracts: Extracts, year: int) -> DataFrame:
    """Return actual and expected claim days for each car covered in ``year``, fitting on earlier claims only."""
    cars = materialise(aggregate_car_experience(extracts, year))
    total_claims, total_days = cars.agg(
        F.sum("past_claims"), F.sum("past_days")
    ).first()
    rates_df = cars.withColumn(
        "rate", F.lit(((total_claims or 0) + 1) / ((total_days or 0) + DAYS_PER_YEAR))
    )
    for group_keys in (["marca"], ["marca", "modelo"]):
        totals = cars.groupBy(*group_keys).agg(
            F.sum("past_claims").alias("group_claims"),
            F.sum("past_days").alias("group_days"),
        )
        rate = _posterior_rate(
            F.col("rate"), F.col("group_claims"), F.col("group_days"), GROUP_PRIOR
        )
        rates_df = (
            lookup_join(rates_df, totals, group_keys)
            .withColumn("rate", rate)
            .drop("group_claims", "group_days")
        )

    car_rate = _posterior_rate(
        F.col("rate"),
        F.col("past_claims"),
        F.col("past_days"),
        _choose_car_prior(rates_df),
    )
    expected = (F.least(car_rate, F.lit(1.0)) * F.col("covered_days")).alias(
        "expected_claim_days"
    )
    return rates_df.filter(F.col("covered_days") > 0).select(
        CAR, "covered_days", "claim_days", expected
    )


def claim_frequency_model(
    spark: SparkSession, data_dir: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Return predicted and actual claim days in ``year`` for each insured car in ``data_dir``."""
    return predict_claim_days(Extracts.read(spark, data_dir), year)
