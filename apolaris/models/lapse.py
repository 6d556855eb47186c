"""Predict policy lapses using logistic regression on features available at the end of each term."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.coverage.exposure import (
    DAYS_PER_YEAR,
    claim_days,
    get_latest_brand_and_model,
)
from apolaris.coverage.renewals import (
    GRACE_DAYS,
    TERM_COLUMNS,
    get_policy_terms,
    term_outcomes,
)
from apolaris.functions.dates import day_literal
from apolaris.operators.evaluation import materialise
from apolaris.operators.intervals import length_in_days, keep_longest_per_start
from apolaris.operators.joins import as_of_join, equi_join, lookup_join, salted_join
from apolaris.operators.skew import HotKeys
from apolaris.periods import LAST_FULL_YEAR
from apolaris.sources.extracts import CAR, Extracts

FEATURES = [
    "tenure",
    "is_first_term",
    "is_short",
    "is_outlasted",
    "had_claim",
    "claim_rate",
    "brand_lapse_rate",
]

# Smooth each brand's lapse rate with this many terms at the overall rate, so rare brands do not get extreme rates.
BRAND_PRIOR_TERMS = 200


def build_term_features(extracts: Extracts) -> DataFrame:
    """Return each term's ``lapsed`` label, brand and point-in-time features, which use no later terms or claims."""
    terms = get_policy_terms(extracts.policies)
    hot = HotKeys.of(terms, CAR)

    start_window = Window.partitionBy(CAR).orderBy("start_date")
    history = keep_longest_per_start(terms, [CAR]).select(
        CAR,
        "start_date",
        F.row_number().over(start_window).alias("starts"),
        F.min("start_date").over(start_window).alias("insured_since"),
        F.max("end_date").over(start_window).alias("insured_until"),
    )
    history = equi_join(
        history, get_latest_brand_and_model(extracts.cars).drop("modelo"), [CAR], "left"
    )
    claims = claim_days(extracts.claims).withColumn(
        "claims_so_far",
        F.row_number().over(Window.partitionBy(CAR).orderBy("claim_date")),
    )
    enriched_df = salted_join(
        term_outcomes(terms), history, [CAR, "start_date"], hot=hot
    )
    enriched_df = enriched_df.withColumn("last_day", F.date_sub("end_date", 1))
    enriched_df = as_of_join(
        enriched_df,
        claims,
        [CAR],
        "last_day",
        "claim_date",
        hot,
        hot.tasks(terms.sparkSession),
    )

    years_insured = F.datediff("end_date", "insured_since") / DAYS_PER_YEAR
    features = {
        "tenure": F.log("starts"),
        "is_first_term": F.col("starts") == 1,
        "is_short": length_in_days() < 0.75 * DAYS_PER_YEAR,
        "is_outlasted": F.col("insured_until") > F.col("end_date"),
        "had_claim": F.col("claim_date") >= F.col("start_date"),
        "claim_rate": F.log1p(F.col("claims_so_far") / (1 + years_insured)),
    }
    return enriched_df.select(
        *TERM_COLUMNS,
        (F.col("outcome") == "lapsed").alias("lapsed"),
        "marca",
        *[
            F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
            for name, value in features.items()
        ],
    )


def predict_lapses(extracts: Extracts, year: int) -> DataFrame:
    """Score the terms that end in ``year``, training only on terms whose outcome was known before that year."""
    is_training = F.col("end_date") < day_literal(
        date(year, 1, 1) - timedelta(days=GRACE_DAYS + 1)
    )
    is_holdout = F.year("end_date") == year
    terms = materialise(build_term_features(extracts).filter(is_training | is_holdout))

    training_count, lapse_count = (
        terms.filter(is_training).agg(F.count("*"), F.count_if("lapsed")).first()
    )
    overall_rate = (lapse_count + 1) / (training_count + 2)
    if lapse_count in (0, training_count):
        return terms.filter(is_holdout).select(
            *TERM_COLUMNS, "lapsed", F.lit(overall_rate).alias("lapse_probability")
        )

    brand_rate = (
        F.count_if(is_training & F.col("lapsed")) + BRAND_PRIOR_TERMS * overall_rate
    ) / (F.count_if(is_training) + BRAND_PRIOR_TERMS)
    brand_rates = terms.groupBy("marca").agg(brand_rate.alias("brand_lapse_rate"))
    labelled_df = lookup_join(terms, brand_rates, ["marca"]).withColumn(
        "label", F.col("lapsed").cast("double")
    )
    training_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        labelled_df.filter(is_training)
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_df)

    # Score manually: model.transform serialises its session to tasks, which fails in Spark 4.1 after observing metrics.
    log_odds = model.intercept + sum(
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return labelled_df.filter(is_holdout).select(
        *TERM_COLUMNS, "lapsed", (1 / (1 + F.exp(-log_odds))).alias("lapse_probability")
    )


def policy_lapse_model(
    spark: SparkSession, data_dir: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Return the lapse probability and actual outcome of each term in ``data_dir`` that ends in ``year``."""
    return predict_lapses(Extracts.read(spark, data_dir), year)
