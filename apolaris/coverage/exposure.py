"""Claim metrics based on exposure, measured in insured days per car."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.coverage.spells import build_car_spells
from apolaris.operators.evaluation import materialise
from apolaris.operators.intervals import clip, length_in_days, split_by_year
from apolaris.operators.joins import as_of_join, equi_join
from apolaris.operators.rows import all_not_null, last_per_key
from apolaris.operators.skew import HotKeys
from apolaris.periods import AS_OF_DAY, CALENDAR_START, LAST_FULL_YEAR
from apolaris.plans.staging import clean_cars, filter_dated_claims
from apolaris.sources.extracts import CAR, CLAIMS, POLICIES, Extracts

DAYS_PER_YEAR = 365.25
MAX_BONUS_CLASS = 10


def claim_days(claims: DataFrame) -> DataFrame:
    """Return each car's distinct valid claim dates. Rows per car are bounded by calendar days, not claim volume."""
    return (
        filter_dated_claims(claims.filter(all_not_null(CAR)))
        .select(CAR, "claim_date")
        .distinct()
    )


def get_latest_brand_and_model(cars: DataFrame) -> DataFrame:
    """Return each car's cleaned brand and model from its last row in the extract."""
    cleaned_cars = clean_cars(cars.filter(all_not_null("id"))).select(
        F.col("id").alias(CAR), "linha", "marca", "modelo"
    )
    return last_per_key(cleaned_cars, [CAR], ["linha"]).drop("linha")


def car_years(claims: DataFrame, policies: DataFrame, last_day: date) -> DataFrame:
    """Count ``covered_days`` and the distinct ``claims`` on those days for each car and year (``ano``)."""
    spells = materialise(
        clip(build_car_spells(policies), CALENDAR_START, last_day).drop("spell_no")
    )
    exposure = (
        split_by_year(spells)
        .groupBy(CAR, "ano")
        .agg(F.sum(length_in_days()).alias("covered_days"))
    )
    dated_claims = filter_dated_claims(
        claims.filter(all_not_null(CAR, "cod_sinistro"))
    ).select(CAR, "cod_sinistro", "claim_date")
    claim_counts = (
        as_of_join(
            dated_claims,
            spells,
            [CAR],
            "claim_date",
            "start_date",
            HotKeys.of(claims, CAR),
        )
        .filter(F.col("claim_date") < F.col("end_date"))
        .groupBy(CAR, F.year("claim_date").alias("ano"))
        .agg(F.count_distinct("cod_sinistro").alias("claims"))
    )
    return equi_join(exposure, claim_counts, [CAR, "ano"], "left").fillna(0, ["claims"])


def compute_frequency_by_model(extracts: Extracts, as_of: date) -> DataFrame:
    """Compute claims per insured car-year for each brand, model and year."""
    yearly_exposure = car_years(extracts.claims, extracts.policies, as_of)
    return (
        equi_join(
            yearly_exposure, get_latest_brand_and_model(extracts.cars), [CAR], "left"
        )
        .groupBy("marca", "modelo", "ano")
        .agg(
            F.count("*").alias("cars"),
            F.sum("covered_days").alias("covered_days"),
            F.sum("claims").alias("claims"),
        )
        .withColumn(
            "frequency", F.col("claims") * DAYS_PER_YEAR / F.col("covered_days")
        )
    )


def compute_bonus_classes(
    claims: DataFrame, policies: DataFrame, last_year: int
) -> DataFrame:
    """Compute each car's bonus class after each insured year: up one if claim-free, otherwise down one per claim."""

    def update_bonus_class(bonus_class: Column, claims_in_year: Column) -> Column:
        promoted_class = F.least(bonus_class + 1, F.lit(MAX_BONUS_CLASS))
        demoted_class = F.greatest(bonus_class - claims_in_year, F.lit(0)).cast("int")
        return F.when(claims_in_year == 0, promoted_class).otherwise(demoted_class)

    claim_history = F.collect_list("claims").over(
        Window.partitionBy(CAR).orderBy("ano")
    )
    return (
        car_years(claims, policies, date(last_year, 12, 31))
        .withColumn("history", claim_history)
        .select(
            CAR,
            "ano",
            "claims",
            F.aggregate("history", F.lit(0), update_bonus_class).alias("bonus_class"),
        )
    )


def compute_claim_free_survival(
    claims: DataFrame, policies: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier claim-free survival curve per entry year, using each car's first coverage spell."""
    first_spells = clip(
        build_car_spells(policies).filter(F.col("spell_no") == 1), date.min, as_of
    )
    claim_in_spell = (F.col("start_date") <= F.col("claim_date")) & (
        F.col("claim_date") < F.col("end_date")
    )
    observations = (
        equi_join(first_spells, claim_days(claims), [CAR], "left", where=claim_in_spell)
        .groupBy(CAR, "start_date", "end_date")
        .agg(F.min("claim_date").alias("event"))
    )
    durations = observations.groupBy(
        F.year("start_date").alias("entry_year"),
        F.datediff(F.coalesce("event", F.date_sub("end_date", 1)), "start_date").alias(
            "duration_days"
        ),
    ).agg(F.count("*").alias("cars"), F.count("event").alias("event_cars"))

    cohort_window = Window.partitionBy("entry_year")
    survival_factor = 1 - F.col("event_cars") / F.col("at_risk")
    return (
        durations.withColumn(
            "at_risk",
            F.sum("cars").over(cohort_window.orderBy(F.desc("duration_days"))),
        )
        .filter(F.col("event_cars") > 0)
        .withColumn(
            "claim_free",
            F.product(survival_factor).over(cohort_window.orderBy("duration_days")),
        )
        .select("entry_year", "duration_days", "at_risk", "event_cars", "claim_free")
    )


def claim_frequency_by_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Compute claim frequency by brand, model and year from the extracts in ``data_dir``."""
    return compute_frequency_by_model(Extracts.read(spark, data_dir), as_of)


def no_claims_bonus_class(
    spark: SparkSession, data_dir: str, last_year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Compute the yearly no-claims bonus class of each car in ``data_dir``."""
    return compute_bonus_classes(
        CLAIMS.read(spark, data_dir), POLICIES.read(spark, data_dir), last_year
    )


def time_to_first_claim(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Estimate the probability that a newly insured car in ``data_dir`` remains claim-free, by days insured."""
    return compute_claim_free_survival(
        CLAIMS.read(spark, data_dir), POLICIES.read(spark, data_dir), as_of
    )
