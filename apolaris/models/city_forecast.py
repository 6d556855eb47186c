"""Top-down forecast of monthly claims per city.

Most cities have too few claims to estimate their own trend or seasonality. Both are therefore estimated on the
total across cities, and the forecast total is allocated by each city's historical share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.evaluation import materialise
from apolaris.periods import LAST_FULL_YEAR
from apolaris.plans.staging import filter_dated_claims
from apolaris.sources.extracts import CLAIMS

HISTORY_YEARS = 5
SEASON_YEARS = 3

# Cap on year-over-year growth. Larger changes suggest a portfolio opening or closing and are not extrapolated.
MAX_GROWTH_FACTOR = 1.25


def forecast_totals(history: np.ndarray) -> np.ndarray:
    """Forecast next year's monthly totals from a year-by-month matrix using last year's growth and recent seasonality."""
    recent = history[-SEASON_YEARS:]
    previous_total = history[-2].sum()
    last_total = history[-1].sum()
    if last_total == 0:
        return np.zeros(12)
    growth = (
        np.clip(last_total / previous_total, 1 / MAX_GROWTH_FACTOR, MAX_GROWTH_FACTOR)
        if previous_total
        else 1.0
    )
    return last_total * growth * recent.sum(axis=0) / recent.sum()


def forecast_city_claims(claims: DataFrame, year: int) -> DataFrame:
    """Return forecast and actual monthly claim row counts for each city seen in the five years before ``year``."""
    first_year = year - HISTORY_YEARS
    monthly_df = materialise(
        filter_dated_claims(claims)
        .filter(F.year("claim_date").between(first_year, year))
        .groupBy(
            "cidade",
            F.year("claim_date").alias("ano"),
            F.month("claim_date").alias("mes"),
        )
        .count()
    )
    is_history = F.col("ano") < year
    row_count = F.col("count")
    history = np.zeros((HISTORY_YEARS, 12))
    for past_year, month, total in (
        monthly_df.filter(is_history)
        .groupBy("ano", "mes")
        .agg(F.sum(row_count))
        .collect()
    ):
        history[past_year - first_year, month - 1] = total
    forecast_factors = F.lit(
        (forecast_totals(history) / max(history.sum(), 1)).tolist()
    )

    actuals = [
        F.sum(F.when(~is_history & (F.col("mes") == month), row_count).otherwise(0))
        for month in range(1, 13)
    ]
    return (
        monthly_df.groupBy("cidade")
        .agg(
            F.sum(F.when(is_history, row_count)).alias("past_rows"),
            F.array(*actuals).alias("actuals"),
        )
        .filter(F.col("past_rows") > 0)
        .select(
            "cidade", "past_rows", F.posexplode("actuals").alias("place", "actual_rows")
        )
        .select(
            "cidade",
            (F.col("place") + 1).alias("mes"),
            "actual_rows",
            (F.col("past_rows") * forecast_factors[F.col("place")]).alias(
                "forecast_rows"
            ),
        )
    )


def city_claims_forecast(
    spark: SparkSession, data_dir: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Return the monthly forecast and actuals in ``year`` for each city in ``data_dir``."""
    return forecast_city_claims(CLAIMS.read(spark, data_dir), year)
