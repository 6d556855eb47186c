"""Hand-computed boundary cases for the business rules, independent of the SQL definitions. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from apolaris.coverage.attribution import client_claim_attribution
from apolaris.coverage.claim_matching import claims_to_policy_in_force
from apolaris.coverage.exposure import no_claims_bonus_class, time_to_first_claim
from apolaris.coverage.in_force import client_cohort_retention
from apolaris.coverage.monthly_cover import load_monthly_cover_fact
from apolaris.coverage.renewals import (
    car_ownership_transfers,
    get_policy_terms,
    term_outcomes,
)
from apolaris.coverage.spells import coverage_spells, overlapping_policies
from apolaris.periods import AS_OF
from apolaris.quality.arrivals import daily_arrival_volumes
from apolaris.quality.spelling import city_spelling_variants
from apolaris.reports.claims_cube import brand_monthly_trend, claims_rollup
from apolaris.reports.reporting_delay import (
    claim_reporting_triangle,
    unreported_claims_estimate,
)
from apolaris.sources.extracts import CAR, POLICIES
from tests.support import assert_rows, physical_plan, write_extracts

# Car 1: policy 2 is nested in policy 1, policy 3 starts on policy 1's end date, and policy 4 follows a one-day gap.
POLICY_ROWS = [
    (1, "1/1/2020", "1/1/2021", 10, 1, AS_OF),
    (2, "1/3/2020", "1/4/2020", 20, 1, AS_OF),
    (2, "15/3/2020", "3/4/2020", 20, 1, AS_OF),
    (3, "1/1/2021", "1/2/2021", 10, 1, AS_OF),
    (4, "2/2/2021", None, 10, 1, AS_OF),
    (5, "1/1/2020", "31/12/9999", 10, 2, AS_OF),
]
CLAIM_DAYS = [
    "31/12/2019",
    "1/3/2020",
    "3/4/2020",
    "1/1/2021",
    "1/2/2021",
    "31/12/9999",
]
CLAIM_ROWS = [(i, i, day, "Natal", 1, AS_OF) for i, day in enumerate(CLAIM_DAYS)]


def test_spells_merge_adjacent_policies_and_distinguish_open_end_from_max_date(
    spark, tmp_path
):
    expected = [
        (1, 1, date(2020, 1, 1), date(2021, 2, 1), 3, None),
        (1, 2, date(2021, 2, 2), None, 1, 1),
        (2, 1, date(2020, 1, 1), date.max, 1, None),
    ]
    assert_rows(
        coverage_spells(spark, write_extracts(tmp_path, policies=POLICY_ROWS)), expected
    )


def test_overlaps_count_each_day_once_and_ignore_adjacent_policies(spark, tmp_path):
    overlaps_df = overlapping_policies(
        spark, write_extracts(tmp_path, policies=POLICY_ROWS)
    )
    assert_rows(overlaps_df, [(1, 1, 2, date(2020, 3, 1), date(2020, 4, 2), 33)])


def test_claim_matches_outer_policy_after_nested_policy_ends(spark, tmp_path):
    data_dir = write_extracts(tmp_path, policies=POLICY_ROWS, claims=CLAIM_ROWS)
    matched_df = claims_to_policy_in_force(spark, data_dir).select(
        "linha", "cod_apolice"
    )
    assert_rows(matched_df, enumerate([None, 2, 1, 3, None, 4]))


def test_only_fact_attribution_double_counts_claims(spark, tmp_path):
    cars = [(i, 1, "Fiat", "Uno", None, None, None, AS_OF) for i in (1, 2)]
    data_dir = write_extracts(
        tmp_path, cars=cars, policies=POLICY_ROWS, claims=CLAIM_ROWS
    )
    assert_rows(
        client_claim_attribution(spark, data_dir), [(10, 12, 3.0, 3), (20, 12, 3.0, 1)]
    )


def test_successor_must_start_and_end_later_with_gap_of_at_most_30_days(
    spark, tmp_path
):
    candidates = {
        1: ("31/1/2020", "1/1/2021", 10, "renewed"),
        2: ("31/1/2020", "1/1/2021", 20, "transferred"),
        3: ("1/2/2020", "1/1/2021", 10, "lapsed"),
        4: ("1/1/2019", "1/1/2021", 10, "lapsed"),
        5: ("1/6/2019", "1/1/2020", 10, "lapsed"),
    }
    policies = [(None, "1/1/2019", "1/1/2020", 10, car, AS_OF) for car in candidates]
    policies += [
        (None, *candidate[:3], car, AS_OF) for car, candidate in candidates.items()
    ]
    terms_df = term_outcomes(
        get_policy_terms(
            POLICIES.read(spark, write_extracts(tmp_path, policies=policies))
        )
    )
    first_terms_df = terms_df.filter(
        "start_date = DATE '2019-01-01' AND end_date = DATE '2020-01-01'"
    )
    assert_rows(
        first_terms_df.select(CAR, "outcome"),
        [(car, candidate[3]) for car, candidate in candidates.items()],
    )


def test_spelling_suggestions_compare_full_strings_and_are_not_transitive(
    spark, tmp_path
):
    long_text = "KM 12 " * 300
    city_counts = {"OLINDA": 25, "OLIND": 5, "OLINT": 1, "Ó-LINDA": 6}
    city_counts |= {f"{long_text}A": 5, f"{long_text}B": 1, f"{long_text}XY": 1}
    cities = [city for city, count in city_counts.items() for _ in range(count)]
    data_dir = write_extracts(
        tmp_path,
        claims=[(i, None, None, city, None, AS_OF) for i, city in enumerate(cities)],
    )
    expected = [
        ("OLIND", "OLINDA"),
        ("OLINT", "OLIND"),
        (f"{long_text}B", f"{long_text}A"),
    ]
    assert_rows(
        city_spelling_variants(spark, data_dir).select("cidade", "suggested"), expected
    )


def test_flags_missing_and_doubled_daily_volumes(spark, tmp_path):
    volumes = dict.fromkeys(range(70), 30) | {60: 0, 62: 60}
    days = [
        datetime(2021, 1, 1) + timedelta(days=day)
        for day, count in volumes.items()
        for _ in range(count)
    ]
    data_dir = write_extracts(tmp_path, clients=[(1, None, None, day) for day in days])
    volumes_df = daily_arrival_volumes(spark, data_dir, as_of=days[-1])
    anomalies_df = volumes_df.filter("status IN ('low', 'high')").select(
        "arrival_date", "status"
    )
    assert_rows(anomalies_df, [(date(2021, 3, 2), "low"), (date(2021, 3, 4), "high")])


def test_stalled_and_empty_feeds_are_zero_filled_through_as_of_date(spark, tmp_path):
    days = [
        AS_OF - timedelta(days=days_ago)
        for days_ago in range(30, 100)
        for _ in range(30)
    ]
    data_dir = write_extracts(tmp_path, clients=[(1, None, None, day) for day in days])
    volumes = daily_arrival_volumes(spark, data_dir).collect()
    empty_days = sorted(
        row[1:]
        for row in volumes
        if row.table_name == "cargas_cliente" and not row.row_count
    )
    assert (len(empty_days), empty_days[0], empty_days[-1][0]) == (
        30,
        (date(2021, 6, 1), 0, 30, "low"),
        AS_OF.date(),
    )
    assert [row.row_count for row in volumes if row.table_name == "cargas_carro"] == [
        0
    ] * 100


def write_claims_by_brand(folder) -> str:
    """Write extracts with one Ford claim in 2020 and six Fiat claims: three in 2020, two in 2019, one before the calendar range."""
    brand_models = [("Fiat", "Uno"), ("Fiat", None), ("Ford", "Ka")]
    cars = [
        (car, car, *brand_model, None, None, None, AS_OF)
        for car, brand_model in enumerate(brand_models)
    ]
    claim_events = [
        (day, 0) for day in ("1/1/1999", "1/3/2019", "1/4/2019", "5/3/2020", "6/3/2020")
    ]
    claim_events += [("7/3/2020", 1), ("1/1/2020", 2)]
    claims = [
        (i, i, day, "Natal", car, AS_OF) for i, (day, car) in enumerate(claim_events)
    ]
    policies = [(1, None, None, 10, car, AS_OF) for car in range(3)]
    return write_extracts(folder, cars=cars, claims=claims, policies=policies)


def test_rollup_distinguishes_null_model_from_subtotal(spark, tmp_path):
    expected = [
        (0, None, None, None, 6, 3, None),
        (1, 2019, None, None, 2, 1, 2 / 6),
        (1, 2020, None, None, 4, 3, 4 / 6),
        (2, 2019, "FIAT", None, 2, 1, 1.0),
        (2, 2020, "FIAT", None, 3, 2, 3 / 4),
        (2, 2020, "FORD", None, 1, 1, 1 / 4),
        (3, 2019, "FIAT", "UNO", 2, 1, 1.0),
        (3, 2020, "FIAT", "UNO", 2, 1, 2 / 3),
        (3, 2020, "FIAT", None, 1, 1, 1 / 3),
        (3, 2020, "FORD", "KA", 1, 1, 1.0),
    ]
    assert_rows(claims_rollup(spark, write_claims_by_brand(tmp_path)), expected)


def test_trend_lookback_is_exactly_12_months(spark, tmp_path):
    trend = brand_monthly_trend(spark, write_claims_by_brand(tmp_path)).collect()
    fiat_rows = sorted(
        row[3:] for row in trend if (row.marca, row.ano) == ("FIAT", 2020)
    )
    assert len(trend) == 2 * 78
    assert fiat_rows[1:4] == [
        (2, 0, 0, 2, 0, None),
        (3, 3, 3, 4, 1, 2.0),
        (4, 0, 3, 3, 1, -1.0),
    ]


def test_triangle_counts_first_reports_and_chain_ladder_projects_ultimate_claims(
    spark, tmp_path
):
    reports = [
        (1, 4, 4),
        (2, 4, 4),
        (3, 4, 5),
        (4, 4, 6),
        (1, 4, 6),
        (5, 5, 5),
        (6, 5, 6),
        (7, 6, 6),
    ]
    claims = [
        (
            i,
            claim_id,
            f"1/{accident_month}/2021",
            None,
            1,
            datetime(2021, report_month, 1),
        )
        for i, (claim_id, accident_month, report_month) in enumerate(
            [*reports, (8, 6, 7), (9, 6, 5)]
        )
    ]
    data_dir = write_extracts(tmp_path, claims=claims)
    april = [(202104, 0, 2, 2), (202104, 1, 1, 3), (202104, 2, 1, 4)]
    may_and_june = [(202105, 0, 1, 1), (202105, 1, 1, 2), (202106, 0, 1, 1)]
    assert_rows(claim_reporting_triangle(spark, data_dir), april + may_and_june)
    expected = [
        (202104, 4, 1.0, 4.0),
        (202105, 2, 4 / 3, 8 / 3),
        (202106, 1, 5 / 3 * 4 / 3, 20 / 9),
    ]
    assert_rows(unreported_claims_estimate(spark, data_dir), expected)


def test_car_is_at_risk_only_during_first_coverage_spell(spark, tmp_path):
    policies = [
        (car, "1/1/2020", "16/1/2020" if car == 2 else "1/1/2021", 10, car, AS_OF)
        for car in range(1, 5)
    ]
    claim_events = [
        ("11/1/2020", 1),
        ("15/1/2020", 1),
        ("16/1/2020", 2),
        ("21/1/2020", 3),
        ("31/12/2019", 4),
    ]
    claims = [
        (i, None, day, None, car, AS_OF) for i, (day, car) in enumerate(claim_events)
    ]
    survival_df = time_to_first_claim(
        spark, write_extracts(tmp_path, policies=policies, claims=claims)
    )
    assert_rows(survival_df, [(2020, 10, 4, 1, 3 / 4), (2020, 20, 2, 1, 3 / 8)])


def test_bonus_class_is_clamped_and_skips_uninsured_years(spark, tmp_path):
    policies = [
        (1, "1/1/2003", "1/1/2016", 10, 1, AS_OF),
        (2, "1/1/2018", None, 10, 1, AS_OF),
    ]
    claim_years = [
        (1, 2015),
        (2, 2015),
        (2, 2015),
        (3, 2016),
        *[(claim_id, 2019) for claim_id in range(10, 21)],
    ]
    claims = [
        (i, claim_id, f"1/1/{year}", None, 1, AS_OF)
        for i, (claim_id, year) in enumerate(claim_years)
    ]
    classes_df = no_claims_bonus_class(
        spark, write_extracts(tmp_path, policies=policies, claims=claims)
    )
    claim_free_years = [(year, 0, min(year - 2002, 10)) for year in range(2003, 2015)]
    assert_rows(
        classes_df.drop(CAR),
        [*claim_free_years, (2015, 2, 8), (2018, 0, 9), (2019, 11, 0), (2020, 0, 1)],
    )


def test_cohort_retention_counts_reactivated_clients(spark, tmp_path):
    terms = [
        ("31/3/2021", "1/5/2021", 1),
        ("1/3/2021", "1/4/2021", 2),
        ("30/6/2021", None, 2),
        ("1/6/2021", None, 3),
    ]
    policies = [(1, *term, None, AS_OF) for term in terms]
    cohorts_df = client_cohort_retention(
        spark, write_extracts(tmp_path, policies=policies)
    )
    march_cohort = [
        (202103, months, 2, active, active / 2)
        for months, active in enumerate([2, 1, 0, 1])
    ]
    assert_rows(cohorts_df, [*march_cohort, (202106, 0, 1, 1, 1.0)])


def test_return_to_previous_owner_counts_as_transfer(spark, tmp_path):
    client_by_start_day = {1: 1, 5: 1, 11: 2, 12: None, 31: 1}
    policies = [
        (1, f"{day}/1/2020", None, client, 7, AS_OF)
        for day, client in client_by_start_day.items()
    ]
    transfers_df = car_ownership_transfers(
        spark, write_extracts(tmp_path, policies=policies)
    )
    assert_rows(
        transfers_df,
        [(7, 1, 1, 2, date(2020, 1, 11), 10), (7, 2, 2, 1, date(2020, 1, 31), 20)],
    )


def test_monthly_cover_is_allocated_by_day_and_supports_partition_pruning(
    spark, tmp_path
):
    fact_df = load_monthly_cover_fact(
        spark, write_extracts(tmp_path, policies=POLICY_ROWS, claims=CLAIM_ROWS)
    )
    april_df = fact_df.filter("cover_month = 202004")
    assert_rows(
        april_df.drop("cover_month"),
        [(20, 1, 2, False, 0), (10, 1, 28, True, 1), (10, 2, 30, True, 0)],
    )
    assert "PartitionFilters: [isnotnull(cover_month" in physical_plan(april_df)
