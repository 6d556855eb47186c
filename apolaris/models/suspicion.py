"""Rank claims for fraud review by anomaly score.

There are no fraud labels, so the score is unsupervised (Li et al., 2022): each signal adds the negative log of its
empirical tail probability, the fraction of claims that are at least as extreme. A score of 5 corresponds to about
one claim in 150. A high score warrants review but does not establish fraud.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.coverage.claim_matching import build_policy_timeline
from apolaris.identity.duplicate_claims import get_latest_claims
from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import as_of_join, equi_join, lookup_join, salted_join
from apolaris.operators.ordering import number_rows
from apolaris.operators.rows import all_not_null, union_all
from apolaris.operators.skew import HotKeys
from apolaris.plans.staging import stage_claims
from apolaris.quality.validation import with_cpf_status
from apolaris.sources.extracts import CAR, CLIENT, Extracts

# Signals are binned on a log2 scale in steps of a quarter, which gives each at most a few hundred bins.
BINS_PER_DOUBLING = 4


class Signal(NamedTuple):
    """An anomaly signal for a claim. ``direction`` is 1 if high values are suspicious and -1 if low values are."""

    name: str
    aspect: str
    direction: int = 1

    def grade(self) -> Column:
        """Return the signal's log-scale bin index. Higher values are more suspicious."""
        log_value = F.log2(1 + F.col(self.name).cast("double"))
        return self.direction * F.floor(BINS_PER_DOUBLING * log_value).cast("int")


SIGNALS = [
    Signal("late_report", "timing"),
    Signal("future_date", "timing"),
    Signal("new_policy", "timing", -1),
    Signal("no_cover", "timing"),
    Signal("rare_city", "place", -1),
    Signal("unusual_city_for_car", "place"),
    Signal("frequent_claims", "car"),
    Signal("unknown_car", "car"),
    Signal("claim_prone_client", "client"),
    Signal("unverified_client", "client"),
]
SIGNAL_CATEGORIES = list(dict.fromkeys(signal.aspect for signal in SIGNALS))
CAR_HISTORY_COLUMNS = ["frequent_claims", "unusual_city_for_car", "registered"]


def join_claims_to_policies(extracts: Extracts) -> DataFrame:
    """Join the latest row per claim id, and every row without an id, to its policy's client and start date.

    The join co-locates each non-skewed car's claims, so ``CAR_HISTORY_COLUMNS`` are added here. Hot keys get nulls.
    """
    latest_df = get_latest_claims(extracts.claims)
    null_id_df = stage_claims(
        extracts.claims.filter(F.col("cod_sinistro").isNull())
    ).select(*latest_df.columns)
    timeline = build_policy_timeline(extracts.policies).select(
        CAR, "since", f"policy.{CLIENT}", "policy.start_date"
    )
    claims = latest_df.union(null_id_df)
    hot = HotKeys.of(extracts.claims, CAR)

    def join_timeline(
        car_filter: Column, salted_keys: HotKeys, num_tasks: int | None = None
    ) -> DataFrame:
        df = as_of_join(
            claims.filter(car_filter),
            timeline.filter(car_filter),
            [CAR],
            "claim_date",
            "since",
            salted_keys,
            num_tasks,
        )
        return df.drop("since")

    non_skewed_df = _with_car_history(
        join_timeline(hot.ways() == 1, HotKeys(), hot.tasks(claims.sparkSession)),
        extracts.cars,
    )
    return (
        union_all([non_skewed_df, join_timeline(hot.ways() > 1, hot)])
        if hot
        else non_skewed_df
    )


def _get_registered_cars(cars: DataFrame) -> DataFrame:
    return (
        cars.filter(all_not_null("id"))
        .select(F.col("id").alias(CAR), F.lit(True).alias("registered"))
        .distinct()
    )


def _with_car_history(claims: DataFrame, cars: DataFrame) -> DataFrame:
    """Add ``CAR_HISTORY_COLUMNS`` using per-car windows. The 365-day count is the difference of two running totals."""
    car_window = Window.partitionBy(CAR)
    count = F.count("*")
    day_window = car_window.orderBy("_day")
    rolling_count = count.over(day_window) - count.over(
        day_window.rangeBetween(Window.unboundedPreceding, -365)
    )
    city_rarity = count.over(car_window) / count.over(car_window.orderBy("claims_here"))
    return (
        equi_join(claims, _get_registered_cars(cars), [CAR], "left")
        .withColumns(
            {
                "_day": F.unix_date("claim_date"),
                "claims_here": count.over(Window.partitionBy(CAR, "cidade")),
            }
        )
        .withColumn(
            "frequent_claims", F.when(all_not_null(CAR, "claim_date"), rolling_count)
        )
        .withColumn("unusual_city_for_car", F.when(all_not_null(CAR), city_rarity))
        .drop("_day", "claims_here")
    )


def _with_hot_car_history(claims: DataFrame, cars: DataFrame) -> DataFrame:
    """Add ``CAR_HISTORY_COLUMNS`` using aggregates and salted joins, for cars with too many claims for one task."""
    features_by_keys = {
        (CAR,): _get_registered_cars(cars),
        (CAR, "claim_date"): _build_car_day_features(claims),
        (CAR, "cidade"): _build_car_city_features(claims),
    }
    df = claims
    for join_keys, features_df in features_by_keys.items():
        df = salted_join(
            df,
            features_df,
            join_keys,
            "left",
            hot=HotKeys.of(claims, *join_keys),
            null_safe=True,
        )
    return df


def _build_client_features(claims: DataFrame, extracts: Extracts) -> DataFrame:
    """Return the claim count, car count and valid-CPF flag for each client with a claim."""
    claim_counts = claims.groupBy(CLIENT).agg(F.count("*").alias("client_claims"))
    car_counts = extracts.policies.groupBy(CLIENT).agg(
        F.count_distinct(CAR).alias("client_cars")
    )
    cpf_flags = (
        with_cpf_status(extracts.clients)
        .groupBy(F.col("cod_cliente").alias(CLIENT))
        .agg(F.max(F.col("status") == "valid").alias("verified"))
    )
    return equi_join(
        equi_join(claim_counts, car_counts, [CLIENT]), cpf_flags, [CLIENT], "left"
    ).fillna(False)


def _build_car_day_features(claims: DataFrame) -> DataFrame:
    """Compute the rolling 365-day claim count per car and claim date. The window has at most one row per day."""
    daily_counts = (
        claims.filter(all_not_null(CAR, "claim_date"))
        .groupBy(CAR, "claim_date")
        .count()
    )
    rolling_window = (
        Window.partitionBy(CAR).orderBy(F.unix_date("claim_date")).rangeBetween(-364, 0)
    )
    return daily_counts.select(
        CAR, "claim_date", F.sum("count").over(rolling_window).alias("frequent_claims")
    )


def _build_car_city_features(claims: DataFrame) -> DataFrame:
    """Compute rarity per car and city: the inverse share of the car's claims in cities with the same count or lower.

    The window runs over a car's distinct per-city counts, so a car with n claims contributes O(sqrt(n)) rows.
    """
    city_counts = materialise(
        claims.filter(all_not_null(CAR))
        .groupBy(CAR, "cidade")
        .agg(F.count("*").alias("claims_here"))
    )
    car_window = Window.partitionBy(CAR)
    city_rarity = F.sum("claims").over(car_window) / F.sum("claims").over(
        car_window.orderBy("claims_here")
    )
    histogram_df = city_counts.groupBy(CAR, "claims_here").agg(
        F.sum("claims_here").alias("claims")
    )
    rarity_df = histogram_df.select(
        CAR, "claims_here", city_rarity.alias("unusual_city_for_car")
    )
    return salted_join(city_counts, rarity_df, [CAR, "claims_here"]).drop("claims_here")


def compute_claim_signals(extracts: Extracts) -> DataFrame:
    """Return each claim with one column per signal, null where the signal cannot be computed."""
    df = claims = materialise(join_claims_to_policies(extracts))
    if hot := HotKeys.of(extracts.claims, CAR):
        skewed_df = _with_hot_car_history(
            claims.filter(hot.ways() > 1).drop(*CAR_HISTORY_COLUMNS), extracts.cars
        )
        df = claims.filter(hot.ways() == 1).unionByName(skewed_df)
    df = lookup_join(
        df, claims.groupBy("cidade").agg(F.count("*").alias("city_claims")), ["cidade"]
    )
    client_features = _build_client_features(claims, extracts)
    df = salted_join(
        df,
        client_features,
        [CLIENT],
        "left",
        hot=HotKeys.of(claims, CLIENT),
        null_safe=True,
    )

    delay = F.datediff(F.col("recebido_em").cast("date"), "claim_date")
    return df.select(
        *claims.drop(*CAR_HISTORY_COLUMNS).columns,
        F.when(delay < 0, 0).otherwise(delay).alias("late_report"),
        F.when(delay > 0, 0).otherwise(-delay).alias("future_date"),
        F.datediff("claim_date", "start_date").alias("new_policy"),
        F.col("start_date").isNull().alias("no_cover"),
        F.col("city_claims").alias("rare_city"),
        "unusual_city_for_car",
        "frequent_claims",
        F.col("registered").isNull().alias("unknown_car"),
        (F.col("client_claims") / F.col("client_cars")).alias("claim_prone_client"),
        (~F.col("verified")).alias("unverified_client"),
    )


def compute_surprisals(binned_df: DataFrame) -> dict[str, Column]:
    """Return, per signal, the negative log of the fraction of claims at or above a row's bin, or 0 for a null bin."""
    long_df = binned_df.unpivot(
        [], [signal.name for signal in SIGNALS], "signal", "grade"
    ).filter(all_not_null("grade"))
    histograms = defaultdict(dict)
    for name, bin_id, claim_count in (
        long_df.groupBy("signal", "grade").count().collect()
    ):
        histograms[name][bin_id] = claim_count

    def build_surprisal(name: str) -> Column:
        histogram = histograms[name] or {0: 1}
        min_bin = min(histogram)
        total = sum(histogram.values())
        tail_counts = [
            sum(n for bin_id, n in histogram.items() if bin_id >= cutoff)
            for cutoff in range(min_bin, max(histogram) + 1)
        ]
        surprisal_by_bin = F.lit(
            [math.log(total / tail_count) for tail_count in tail_counts]
        )
        return F.coalesce(F.get(surprisal_by_bin, F.col(name) - min_bin), F.lit(0.0))

    return {signal.name: build_surprisal(signal.name) for signal in SIGNALS}


def score_claims(extracts: Extracts) -> DataFrame:
    """Return each claim's category scores, total score, top contributing signal and review rank."""
    binned_df = materialise(
        compute_claim_signals(extracts).withColumns(
            {signal.name: signal.grade() for signal in SIGNALS}
        )
    )
    category_scores = {
        category: sum(F.col(s.name) for s in SIGNALS if s.aspect == category)
        for category in SIGNAL_CATEGORIES
    }
    reasons = [
        F.struct(F.col(signal.name).alias("score"), F.lit(signal.name).alias("name"))
        for signal in SIGNALS
    ]
    scored_df = binned_df.withColumns(compute_surprisals(binned_df)).select(
        "linha",
        "cod_sinistro",
        CAR,
        CLIENT,
        "claim_date",
        "cidade",
        *[
            score.alias(f"{category}_score")
            for category, score in category_scores.items()
        ],
        sum(category_scores.values()).alias("score"),
        F.greatest(*reasons)["name"].alias("main_reason"),
    )
    return number_rows(scored_df, [F.desc("score"), "linha"], "review_rank")


def suspicious_claim_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the claims in ``data_dir`` by anomalies in their timing, location, car history and client history."""
    return score_claims(Extracts.read(spark, data_dir))
