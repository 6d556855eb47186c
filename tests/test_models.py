"""Model tests for holdout performance, edge cases and data leakage. Rows built here are synthetic."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from apolaris.definitions import build_statement
from apolaris.models.brand_imputation import impute_car_brand
from apolaris.models.city_forecast import city_claims_forecast, forecast_city_claims
from apolaris.models.claim_frequency import claim_frequency_model, predict_claim_days
from apolaris.models.lapse import build_term_features, policy_lapse_model
from apolaris.models.segments import FEATURE_COLUMNS, client_segments
from apolaris.models.suspicion import compute_claim_signals, suspicious_claim_scores
from apolaris.periods import AS_OF
from apolaris.sources.extracts import CLAIMS, Extracts
from tests.support import (
    to_sorted_tuples,
    assert_matches_sql,
    assert_rows,
    run_sql,
    shared_data_dir,
    write_extracts,
)

CAR_DAYS_SQL = """-- uses: car_years
SELECT carro_cod_carro, covered_days::INT AS covered_days, claim_days::INT AS claim_days
FROM car_years WHERE ano = 2020"""

ENDING_TERMS_SQL = """-- uses: term_outcomes
SELECT * EXCLUDE outcome, outcome = 'lapsed' AS lapsed FROM term_outcomes WHERE year(end_date) = 2020"""

CLIENT_COUNTS_SQL = """-- uses: client_summary
SELECT id_cliente AS sk_cliente, cars, policies, claims FROM client_summary WHERE cars > 0"""

CITY_MONTHS_SQL = """-- uses: staged_claims
SELECT cidade, mes::INT AS mes, count(*) FILTER (year(claim_date) = 2020 AND month(claim_date) = mes) AS actual_rows,
       count(*) FILTER (year(claim_date) BETWEEN 2015 AND 2019) / 60 AS monthly_mean
FROM (SELECT *, unnest(range(1, 13)) AS mes FROM staged_claims) GROUP BY cidade, mes HAVING monthly_mean > 0"""


def extracts_without_2020_claims(spark, data_dir: str) -> Extracts:
    claims = CLAIMS.read(spark, data_dir).where(
        ~F.col("data_sinistro").rlike("/202[01]")
    )
    return Extracts(
        lambda extract: claims if extract is CLAIMS else extract.read(spark, data_dir)
    )


def test_claim_frequency_model_beats_constant_rate_baseline(spark):
    cars = claim_frequency_model(spark, shared_data_dir("sf0.01")).toPandas()
    actual = cars.claim_days

    def poisson_deviance(predicted) -> float:
        return (
            2
            * (
                actual * np.log(actual.clip(lower=1) / predicted) - actual + predicted
            ).sum()
        )

    baseline = cars.covered_days * actual.sum() / cars.covered_days.sum()
    assert poisson_deviance(cars.expected_claim_days) < 0.8 * poisson_deviance(baseline)
    assert cars.expected_claim_days.sum() == pytest.approx(actual.sum(), rel=0.1)


def test_claim_day_predictions_ignore_target_year_claims(
    spark, crowded_spark, awkward_dir
):
    cars = claim_frequency_model(crowded_spark, awkward_dir)
    assert_matches_sql(
        cars.drop("expected_claim_days"), awkward_dir, build_statement(CAR_DAYS_SQL)
    )
    predictions = to_sorted_tuples(cars.drop("claim_days"))
    assert all(
        0 < predicted <= covered_days for _, covered_days, predicted in predictions
    )
    assert_rows(
        predict_claim_days(extracts_without_2020_claims(spark, awkward_dir), 2020).drop(
            "claim_days"
        ),
        predictions,
    )


def test_lapse_model_meets_auc_and_calibration_thresholds(spark):
    terms = policy_lapse_model(spark, shared_data_dir("sf0.01")).toPandas()
    ranks = terms.lapse_probability.rank()
    lapse_count = terms.lapsed.sum()
    roc_auc = (ranks[terms.lapsed].mean() - (lapse_count + 1) / 2) / (
        len(terms) - lapse_count
    )
    assert roc_auc >= 0.6
    assert terms.lapse_probability.mean() == pytest.approx(
        terms.lapsed.mean(), abs=0.05
    )


def test_every_expiring_term_has_lapse_probability(crowded_spark, awkward_dir):
    terms = policy_lapse_model(crowded_spark, awkward_dir).where(
        F.col("lapse_probability").between(0, 1)
    )
    assert_matches_sql(
        terms.drop("lapse_probability"), awkward_dir, build_statement(ENDING_TERMS_SQL)
    )


def test_lapse_model_ignores_future_data_and_scores_without_training_data(
    spark, tmp_path
):
    term = (1, "1/3/2019", "1/3/2020", 10, 1, AS_OF)
    successor = (2, "2/3/2019", "1/3/2021", 10, 1, AS_OF)
    single_term_dir = write_extracts(tmp_path / "alone", policies=[term])
    late_claim = (1, 1, "1/3/2020", None, 1, AS_OF)
    renewed_dir = write_extracts(
        tmp_path / "followed", policies=[term, successor], claims=[late_claim]
    )
    feature_dfs = [
        build_term_features(Extracts.read(spark, folder)).drop("lapsed")
        for folder in (single_term_dir, renewed_dir)
    ]
    single_term_features, renewed_features = (
        to_sorted_tuples(df)[0] for df in feature_dfs
    )
    assert single_term_features == renewed_features
    assert_rows(
        policy_lapse_model(spark, single_term_dir).select(
            "lapsed", "lapse_probability"
        ),
        [(True, 0.5)],
    )


def test_segments_are_compact_and_ordered_by_centroid_sum(spark):
    clients = client_segments(spark, shared_data_dir("sf0.01")).toPandas()
    features = np.log1p(clients[FEATURE_COLUMNS])
    centroids = features.groupby(clients.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.sum(axis=1).sort_values().index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == clients.segment).mean() >= 0.95
    assert (
        squared_distances[clients.index, clients.segment].sum()
        <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_segmentation_covers_all_clients_and_handles_single_client(
    spark, tmp_path, awkward_dir
):
    clients = client_segments(spark, awkward_dir).where(F.col("segment").between(0, 4))
    assert_matches_sql(
        clients.drop("segment"), awkward_dir, build_statement(CLIENT_COUNTS_SQL)
    )
    single_client_dir = write_extracts(
        tmp_path, policies=[(1, None, None, 10, 1, AS_OF)]
    )
    assert_rows(client_segments(spark, single_client_dir), [(10, 1, 1, 0, 0)])


def test_forecast_beats_city_mean_baseline(spark):
    data_dir = shared_data_dir("sf0.1")
    baseline = run_sql(data_dir, build_statement(CITY_MONTHS_SQL)).to_pandas()
    forecasts = (
        city_claims_forecast(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(baseline)
        .drop(columns="cidade")
    )
    assert len(forecasts) == len(baseline)

    def relative_mae(df) -> float:
        errors = (
            df[["forecast_rows", "monthly_mean"]]
            .sub(df.actual_rows, axis=0)
            .abs()
            .sum()
        )
        return errors.forecast_rows / errors.monthly_mean

    assert relative_mae(forecasts) < 1
    assert relative_mae(forecasts.groupby("mes").sum()) <= 0.5


def test_forecast_ignores_target_year_claims(spark, awkward_dir):
    forecast = to_sorted_tuples(
        city_claims_forecast(spark, awkward_dir).drop("actual_rows")
    )
    assert forecast and all(0 <= row[-1] < np.inf for row in forecast)
    assert_rows(
        forecast_city_claims(
            extracts_without_2020_claims(spark, awkward_dir).claims, 2020
        ).drop("actual_rows"),
        forecast,
    )


def test_brand_imputation_is_accurate_on_holdout_cars(spark):
    cars = impute_car_brand(spark, shared_data_dir("sf0.1")).toPandas()
    labelled = cars.dropna(subset="known_brand")
    assert cars.predicted_brand.notna().all()
    assert (labelled.predicted_brand == labelled.known_brand).mean() >= 0.93


def test_brand_imputation_uses_only_chassis_and_model(spark, tmp_path):
    def make_cars(received_at: datetime, first_line: int, *rows: tuple) -> list[tuple]:
        return [
            (line, None, *row, None, None, received_at)
            for line, row in enumerate(rows, first_line)
        ]

    training_cars = make_cars(
        datetime(2020, 1, 1),
        10,
        *[("fiat", "Uno", "9BD1460")] * 3,
        *[("Ford", "Ka", "9BFZK53")] * 2,
    )
    holdout_cars = make_cars(
        AS_OF, 1, ("Fiat", " ka", None), (" ", "new", "9bfzk53123"), (None, None, None)
    )
    predictions = impute_car_brand(
        spark, write_extracts(tmp_path / "taught", cars=training_cars + holdout_cars)
    )
    assert_rows(
        predictions.drop("id"),
        [(1, "FIAT", "FORD"), (2, None, "FORD"), (3, None, "FIAT")],
    )
    untrained_predictions = impute_car_brand(
        spark, write_extracts(tmp_path / "untaught", cars=holdout_cars)
    )
    assert_rows(untrained_predictions.select("predicted_brand"), [(None,)] * 3)


def test_injected_anomalies_rank_first_in_review_queue(spark, tmp_path):
    cars = range(1, 201)
    reported_at = datetime(2020, 6, 3)
    claims = {car: (car, car, "1/6/2020", "Natal", car, reported_at) for car in cars}
    policies = {
        car: (car, "1/1/2020", "1/1/2021", car, car, reported_at) for car in cars
    }
    claims[1] = (1, 1, "1/6/2020", "Natal", 1, AS_OF)
    claims[2] = (2, 2, "1/6/2020", "Lugar Nenhum", 2, reported_at)
    policies[3] = (3, "31/5/2020", "1/1/2021", 3, 3, reported_at)
    del policies[4]
    claims[6] = (6, 6, "1/12/2020", "Natal", 6, reported_at)
    # A synthetic taxpayer number with valid check digits.
    clients = [
        (car, None, "123" if car == 7 else "12345678909", reported_at) for car in cars
    ]
    car_records = [
        (car, car, "Fiat", "Uno", None, None, None, reported_at)
        for car in cars
        if car != 5
    ]
    data_dir = write_extracts(
        tmp_path, car_records, clients, policies.values(), claims.values()
    )
    queue = (
        suspicious_claim_scores(spark, data_dir)
        .where("review_rank <= 7")
        .select("cod_sinistro", "main_reason")
    )
    reasons = [
        "late_report",
        "rare_city",
        "new_policy",
        "no_cover",
        "unknown_car",
        "future_date",
        "unverified_client",
    ]
    assert_rows(queue, enumerate(reasons, 1))


def test_history_signals_are_computed_regardless_of_claims_per_car(
    crowded_spark, tmp_path
):
    claim_counts = {1: 250, 2: 251} | dict.fromkeys(range(10, 1500), 1)
    rows = [
        ("1/6/2020", "Natal", car)
        for car, count in claim_counts.items()
        for _ in range(count)
    ]
    rows += [
        ("2/6/2019", "Natal", 3),
        ("3/6/2019", "Natal", 3),
        ("3/6/2019", "Natal", 3),
        ("1/6/2020", None, 3),
    ]
    policies = [
        (car, "1/1/2019", None, min(car, 3) if car < 5 else car, car, AS_OF)
        for car in [*claim_counts, 3, 4]
    ]
    claims = [(i, i, *row, AS_OF) for i, row in enumerate(rows)]
    data_dir = write_extracts(tmp_path, policies=policies, claims=claims)

    signals = compute_claim_signals(Extracts.read(crowded_spark, data_dir)).where(
        "carro_cod_carro <= 3"
    )
    history = signals.select(
        "carro_cod_carro",
        "frequent_claims",
        "unusual_city_for_car",
        "claim_prone_client",
    )
    expected = [
        (1, 250, 1.0, 250.0),
        (2, 251, 1.0, 251.0),
        (3, 1, 1.0, 2.0),
        (3, 3, 1.0, 2.0),
        (3, 3, 4.0, 2.0),
    ]
    assert_rows(history.distinct(), expected)
    scores = dict(
        suspicious_claim_scores(crowded_spark, data_dir)
        .groupBy("carro_cod_carro")
        .avg("score")
        .collect()
    )
    assert scores[2] == pytest.approx(scores[1]) and scores[1] > scores[10] + 2


def test_every_claim_is_ranked_once(crowded_spark, awkward_rows, awkward_dir):
    queue = to_sorted_tuples(
        suspicious_claim_scores(crowded_spark, awkward_dir).select(
            "review_rank", "score"
        )
    )
    ids = [claim[1] for claim in awkward_rows["claims"]]
    ranks, scores = map(list, zip(*queue))
    assert ranks == list(range(1, len(set(ids) - {None}) + ids.count(None) + 1))
    assert scores == sorted(scores, reverse=True) and scores[-1] >= 0
