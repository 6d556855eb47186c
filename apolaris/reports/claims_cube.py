"""Claim aggregates by city, time, brand and model. Totals inherit the claims fact's overcounting from join fan-out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.functions.dates import (
    WEEKDAY_NAMES,
    month_key_from_number,
    month_number_of,
)
from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import equi_join, lookup_join
from apolaris.periods import AS_OF_DAY, ACCOUNTING_START
from apolaris.plans.claims_fact import CLAIMS_FACT, Tables
from apolaris.plans.dimensions import BRANDS, CITIES, MODELS
from apolaris.plans.star import Star, join_claims_to_calendar, with_dimension_members


def _sum_claims() -> Column:
    return F.sum("qtde_sinistros").alias("claims")


def summarise_city_months(star: Tables) -> DataFrame:
    """Count claims, distinct cars and distinct clients per city and calendar month."""
    monthly = (
        join_claims_to_calendar(star, "ano", "mes", "nome_mes")
        .groupBy("sk_cidade", "ano", "mes", "nome_mes")
        .agg(
            _sum_claims(),
            F.count_distinct("sk_carro").alias("cars"),
            F.count_distinct("sk_cliente").alias("clients"),
        )
    )
    return with_dimension_members(monthly, star, CITIES).select(
        "sk_cidade", "cidade", *monthly.columns[1:]
    )


def roll_up_claims(star: Tables) -> DataFrame:
    """Roll up claims and distinct cars by year, brand and model, with each group's share of its parent.

    ``depth`` is the number of active grouping columns, which distinguishes a subtotal from a null dimension member.
    """
    levels = ["ano", BRANDS.fact_key, MODELS.fact_key]
    per_car = (
        join_claims_to_calendar(star, "ano")
        .groupBy(*levels, "sk_carro")
        .agg(_sum_claims())
    )
    totals = materialise(
        per_car.rollup(*levels).agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("claims").alias("claims"),
            F.count_distinct("sk_carro").alias("cars"),
        )
    )

    def get_path(depth: Column) -> Column:
        return F.slice(F.array(*levels), 1, depth).alias("path")

    depth = F.col("depth")
    parents = totals.filter(depth < len(levels)).select(
        get_path(depth), F.col("claims").alias("parent_claims")
    )
    groups = lookup_join(
        totals.withColumn("path", F.when(depth > 0, get_path(depth - 1))),
        parents,
        ["path"],
        "left",
    )
    return with_dimension_members(groups, star, BRANDS, MODELS).select(
        "depth",
        "ano",
        "marca",
        "modelo",
        "claims",
        "cars",
        F.try_divide("claims", "parent_claims").alias("share_of_parent"),
    )


def rank_models_by_city(star: Tables, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` models by claim count in each city, with their share of the city's claims."""
    model_totals = (
        star[CLAIMS_FACT]
        .groupBy("sk_cidade", BRANDS.fact_key, MODELS.fact_key)
        .agg(_sum_claims())
    )
    model_totals = materialise(model_totals.filter(F.col("claims") > 0))
    city_totals = model_totals.groupBy("sk_cidade").agg(
        F.sum("claims").alias("city_claims")
    )

    # Spark also applies the rank limit before the shuffle, so each task shuffles only a few rows for a large city.
    rank_window = Window.partitionBy("sk_cidade").orderBy(
        F.desc("claims"), BRANDS.fact_key, MODELS.fact_key
    )
    top_models = model_totals.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    enriched = with_dimension_members(
        equi_join(top_models, city_totals, ["sk_cidade"]), star, CITIES, BRANDS, MODELS
    )
    share = (F.col("claims") / F.col("city_claims")).alias("city_share")
    return enriched.select(
        "sk_cidade", "place", "cidade", "marca", "modelo", "claims", share
    )


def pivot_weekdays(star: Tables) -> DataFrame:
    """Pivot claim counts per city and year into one column per weekday."""
    weekday_sums = [
        F.sum(
            F.when(F.col("nome_dia_semana") == name, F.col("qtde_sinistros")).otherwise(
                0
            )
        ).alias(name)
        for name in WEEKDAY_NAMES
    ]
    yearly = (
        join_claims_to_calendar(star, "ano", "nome_dia_semana")
        .groupBy("sk_cidade", "ano")
        .agg(*weekday_sums, F.sum("qtde_sinistros").alias("total"))
    )
    return with_dimension_members(yearly, star, CITIES).select(
        "sk_cidade", "cidade", *yearly.columns[1:]
    )


def compute_brand_trends(
    star: Tables, first_month: date, last_month: date
) -> DataFrame:
    """Compute zero-filled monthly claims per brand, with YTD and trailing 12-month totals and year-over-year growth."""
    start = month_number_of(first_month)
    end = month_number_of(last_month)
    monthly = (
        star[CLAIMS_FACT]
        .groupBy(
            BRANDS.fact_key,
            F.floor(F.col("sk_data") / 100).cast("int").alias("month_key"),
        )
        .agg(_sum_claims())
    )
    month_spine = (
        BRANDS.keys(star[BRANDS.name])
        .withColumn("month", F.explode(F.sequence(F.lit(start - 12), F.lit(end))))
        .withColumn("month_key", month_key_from_number(F.col("month")))
        .withColumns(
            {
                "ano": F.floor(F.col("month") / 12).cast("int"),
                "mes": F.col("month") % 12 + 1,
            }
        )
    )
    zero_filled = equi_join(
        month_spine, monthly, [BRANDS.fact_key, "month_key"], "left"
    ).fillna(0, ["claims"])

    brand_window = Window.partitionBy(BRANDS.fact_key).orderBy("month")
    window_metrics = {
        "trailing_12": F.sum("claims").over(brand_window.rowsBetween(-11, 0)),
        "year_before": F.lag("claims", 12).over(brand_window),
        "year_to_date": F.sum("claims").over(
            Window.partitionBy(BRANDS.fact_key, "ano").orderBy("month")
        ),
    }
    growth = F.try_divide(F.col("claims") - F.col("year_before"), "year_before").alias(
        "growth"
    )
    return (
        zero_filled.withColumns(window_metrics)
        .filter(F.col("month") >= start)
        .select(
            BRANDS.fact_key,
            "marca",
            "ano",
            "mes",
            "claims",
            "year_to_date",
            "trailing_12",
            "year_before",
            growth,
        )
    )


def claims_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim, car and client counts per city and month, for the extracts in ``data_dir``."""
    return summarise_city_months(Star.read(spark, data_dir))


def claims_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim totals for drilling down from year to brand to model, for the extracts in ``data_dir``."""
    return roll_up_claims(Star.read(spark, data_dir))


def top_models_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three models by claim count in each city, for the extracts in ``data_dir``."""
    return rank_models_by_city(Star.read(spark, data_dir))


def claims_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims per city and year pivoted by weekday, for the extracts in ``data_dir``."""
    return pivot_weekdays(Star.read(spark, data_dir))


def brand_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    first_month: date = ACCOUNTING_START,
    last_month: date = AS_OF_DAY,
) -> DataFrame:
    """Return the monthly claims trend of each brand, for the extracts in ``data_dir``."""
    return compute_brand_trends(Star.read(spark, data_dir), first_month, last_month)
