"""Check that shuffles stay small and rows per task stay bounded as the extracts grow. All rows are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apolaris.coverage.claim_matching import match_car_records, build_policy_timeline
from apolaris.coverage.in_force import count_in_force
from apolaris.coverage.monthly_cover import load_monthly_cover_fact
from apolaris.coverage.renewals import compute_renewal_rates
from apolaris.functions.text import (
    one_edit_coarse_signatures,
    one_edit_signatures,
    coarse_signature_index,
)
from apolaris.identity.linkage import prefilter_candidate_aliases
from apolaris.incremental.retention import mark_erased, pack_ids_into_bitmap
from apolaris.models.lapse import build_term_features
from apolaris.models.suspicion import compute_claim_signals
from apolaris.operators.rows import diff_snapshots
from apolaris.operators.skew import (
    ROWS_PER_KEY_SETTING,
    ROWS_PER_TASK_SETTING,
    SAMPLED_ROWS_AT_THRESHOLD,
    HotKeys,
)
from apolaris.plans.claims_fact import count_claims
from apolaris.plans.dimensions import CITIES
from apolaris.plans.staging import filter_dated_claims, build_coverage_intervals
from apolaris.sources.csv_tables import read_csv_table, write_csv_table
from apolaris.sources.extracts import Extracts
from apolaris.sources.store import DELETED, Increment, Table, TableStore
from apolaris.streaming.uncovered import COVERAGE, confirm_claim_coverage
from tests.support import to_sorted_tuples, assert_rows, physical_plan, write_extracts


def test_each_signature_maps_to_exactly_one_coarse_signature(spark):
    texts = [
        ("".join(letters),)
        for length in range(1, 10)
        for letters in product("AB", repeat=length)
    ]
    text = F.col("text")
    signatures = spark.createDataFrame(texts, "text string").select(
        text, F.posexplode(one_edit_signatures(text))
    )
    coarse_signature = F.get(
        F.array(*one_edit_coarse_signatures(text)),
        coarse_signature_index(text, F.col("pos")),
    )
    counts = signatures.groupBy("col").agg(
        F.count_distinct(coarse_signature).alias("outlines"),
        F.count_if(coarse_signature.isNull()),
    )
    assert_rows(counts.drop("col").distinct(), [(1, 0)])


def test_prefilter_keeps_only_untrusted_aliases_and_their_near_matches(spark):
    # The names and taxpayer numbers are synthetic.
    aliases = [
        (1, 10, False, "MARIASANTOS", "12345678900"),
        (2, 20, True, "MARIASSANTOS", "55566677788"),
        (3, 30, True, None, "12345678909"),
        (4, 40, True, "PEDROLIMA", "98765432100"),
    ]
    schema = "cod_cliente bigint, alias bigint, trusted boolean, spelling string, number string"
    assert_rows(
        prefilter_candidate_aliases(spark.createDataFrame(aliases, schema)).select(
            "alias"
        ),
        [(10,), (20,), (30,)],
    )


def test_stored_tables_use_zstd_compression(spark, tmp_path):
    table = Table("ids", "id bigint")
    stored = (
        TableStore(spark, str(tmp_path))
        .apply(Increment("first"), lambda _: {table: spark.range(2)})
        .read(table)
    )
    assert_rows(stored, [(0,), (1,)])
    assert all(file.endswith(".zstd.parquet") for file in stored.inputFiles())


@pytest.fixture(scope="module")
def fleet_size(spark) -> int:
    return spark.sparkContext.defaultParallelism + 3


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory, fleet_size) -> str:
    """Write extracts in which each car has one policy spanning a year boundary and one claim during its term."""
    cars = range(fleet_size)
    received_at = datetime(2019, 12, 1)
    return write_extracts(
        tmp_path_factory.mktemp("fleet"),
        cars=[(car, car, "A", "B", None, None, None, received_at) for car in cars],
        policies=[
            (car, "20/12/2019", "10/01/2020", car, car, received_at) for car in cars
        ],
        claims=[(car, car, "05/01/2020", "C", car, received_at) for car in cars],
    )


@pytest.fixture(scope="module")
def fleet(spark, fleet_dir) -> Extracts:
    """Read the fleet extracts in a session configured to sample every row and target one row per task."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_KEY_SETTING, str(SAMPLED_ROWS_AT_THRESHOLD))
    session.conf.set(ROWS_PER_TASK_SETTING, "1")
    return Extracts.read(session, fleet_dir)


def get_fixed_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each shuffle that adaptive query execution cannot coalesce."""
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", physical_plan(df))
    ]


def test_policy_timeline_uses_one_shuffle(fleet, fleet_size):
    timeline = build_policy_timeline(fleet.policies)
    assert physical_plan(timeline).count("hashpartitioning") == 1
    assert get_fixed_partition_counts(timeline) == [4 * fleet_size]


def test_per_key_processes_hot_and_regular_keys_once(crowded_spark):
    df = crowded_spark.createDataFrame(
        [(None,)] * 90 + [(1,)] * 80 + [(2,), (2,), (3,)], "key int"
    )
    hot_keys = HotKeys.of(df, "key")
    assert hot_keys and hot_keys.table_rows == 173
    assert_rows(
        hot_keys.per_key(df, lambda subset: subset.groupBy("key").count()),
        [(None, 90), (1, 80), (2, 2), (3, 1)],
    )


def test_monthly_cover_spans_year_boundary_and_is_gzipped(spark, fleet_dir, fleet_size):
    fact = load_monthly_cover_fact(spark, fleet_dir)
    months = [(201912, 12, True, 0), (202001, 9, False, 1)]
    assert_rows(
        fact,
        [
            (month, car, car, *measures)
            for month, *measures in months
            for car in range(fleet_size)
        ],
    )
    assert all(file.endswith(".csv.gz") for file in fact.inputFiles())


def test_claim_coverage_partitions_scale_with_row_count(fleet, fleet_size):
    result = confirm_claim_coverage(
        filter_dated_claims(fleet.claims),
        build_coverage_intervals(fleet.policies).select(*COVERAGE.columns),
    )
    assert get_fixed_partition_counts(result) == [8 * fleet_size]
    assert_rows(
        result.select("linha", "confirmed"), [(car, True) for car in range(fleet_size)]
    )


def test_match_car_records_prunes_unrequested_columns(fleet, fleet_size):
    matched = match_car_records(fleet.claims, fleet.cars, ["marca"])
    assert "placa" not in physical_plan(matched)
    assert_rows(
        matched.select("linha", "marca"), [(car, "A") for car in range(fleet_size)]
    )


def test_car_history_signals_avoid_per_signal_joins_and_match_hot_key_path(
    spark, crowded_spark, tmp_path
):
    days = [
        f"{date(2018, 1, 1) + timedelta(days=offset):%d/%m/%Y}"
        for offset in (0, 0, 1, 364, 365, 366)
    ] + [None]
    cities = ["A", "A", "A", "B", None]
    received_at = datetime(2020, 1, 1)
    claims = [
        (i, i, days[i % 7], cities[i % 5], [1, 2, None][i % 3], received_at)
        for i in range(120)
    ]
    data_dir = write_extracts(
        tmp_path, claims=claims, cars=[(1, 1, "A", "B", None, None, None, received_at)]
    )
    signals = compute_claim_signals(Extracts.read(spark, data_dir))
    # One join adds the city, two build the client features, and one attaches those features.
    assert physical_plan(signals).count("Join type") == 4
    assert_rows(
        signals,
        to_sorted_tuples(compute_claim_signals(Extracts.read(crowded_spark, data_dir))),
    )


def test_term_feature_partitions_scale_with_term_count(fleet, fleet_size):
    terms = build_term_features(fleet)
    partition_counts = get_fixed_partition_counts(terms)
    assert len(partition_counts) == 3 and min(partition_counts) == fleet_size
    assert_rows(terms.select("lapsed", "had_claim"), [(True, 1.0)] * fleet_size)


def test_snapshot_diff_uses_one_shuffle(spark, tmp_path):
    table = Table("values", "id bigint, value int", keys=("id",), bucket_by="id")
    store = TableStore(spark, str(tmp_path))
    first_batch, second_batch = (
        spark.createDataFrame(rows, f"{table.schema}, {DELETED} boolean")
        for rows in (
            [(None, 1, False), (2, None, False), (3, 3, False)],
            [(None, 9, False), (3, None, True), (4, 4, False), (5, None, True)],
        )
    )
    before = store.apply(Increment("first"), lambda _: {table: first_batch})
    after = store.apply(Increment("second"), lambda _: {table: second_batch})
    diff = after.compared_with(before, table)
    assert physical_plan(diff).count("hashpartitioning") == 1
    assert_rows(
        diff.select("id", "action"),
        [(None, "update"), (2, "unchanged"), (3, "delete"), (4, "insert")],
    )
    assert set(diff.collect()) == set(
        diff_snapshots(before.read(table), after.read(table), table.keys).collect()
    )


def test_renewal_rate_partitions_scale_with_term_count(fleet, fleet_size):
    rates = compute_renewal_rates(fleet.policies, date(2021, 1, 1))
    assert get_fixed_partition_counts(rates) == [4 * fleet_size] * 2
    assert_rows(rates, [(202001, fleet_size, 0, 0, fleet_size, 0.0)])


def test_count_in_force_partitions_scale_with_policy_count(fleet, fleet_size):
    daily_counts = count_in_force(fleet.policies, date(2020, 1, 9), date(2020, 1, 10))
    assert get_fixed_partition_counts(daily_counts) == [3 * fleet_size]
    assert_rows(
        daily_counts,
        [
            (date(2020, 1, 9), *[fleet_size] * 3, 0, 0),
            (date(2020, 1, 10), 0, 0, 0, 0, fleet_size),
        ],
    )


def test_id_bitmap_marks_exactly_the_erased_clients(spark):
    erased_ids = [-(2**63), -1, *range(0, 64, 3), 2**63 - 1]
    bitmap = pack_ids_into_bitmap(
        spark.createDataFrame(
            [(client_id,) for client_id in erased_ids], "client bigint"
        ),
        "client",
    )
    lookup_ids = [None, *erased_ids, *range(-70, 140)]
    marked = mark_erased(
        spark.createDataFrame([(client_id,) for client_id in lookup_ids], "id bigint"),
        "id",
        bitmap,
    )
    assert bitmap.count() == 4
    assert_rows(
        marked,
        [(client_id, client_id in erased_ids or None) for client_id in lookup_ids],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("common", [("Natal", None), ("Natal", "")])
def test_frequent_spellings_are_broadcast_when_full_lookup_exceeds_threshold(
    spark, how, common
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    cities = [
        *common * 50,
        None,
        "",
        " natal",
        "Olinda",
        *(f"Vila {i}" for i in range(20)),
    ]
    claims = session.createDataFrame(
        list(enumerate(cities)), "linha bigint, local_sinistro string"
    )
    dimension = CITIES.build(
        claims.filter(F.col("linha") != cities.index("Olinda")), date(2020, 1, 1)
    )
    joined = CITIES.add_key_by_spelling(claims, claims, dimension, how)
    assert "BroadcastHashJoin LeftAnti" in physical_plan(joined)
    city_keys = {city: cities.index(city) for city in cities} | {
        " natal": 0,
        "Olinda": None,
    }
    expected = [
        (line, city, city_keys[city])
        for line, city in enumerate(cities)
        if how == "left" or city != "Olinda"
    ]
    assert_rows(joined, expected)


def test_claims_are_counted_and_attributed_in_one_shuffle(fleet, fleet_size):
    fact = count_claims(fleet)
    assert physical_plan(fact).count("hashpartitioning") == 1
    assert get_fixed_partition_counts(fact) == [fleet_size]
    assert_rows(fact, [(20200105, 0, 0, 0, car, car, 1) for car in range(fleet_size)])


def test_claims_are_attributed_once_for_hot_and_regular_car_keys(
    crowded_spark, tmp_path
):
    cars = [1] * 90 + [3] * 80 + [None] * 70 + [2] * 3
    received_at = datetime(2020, 1, 1)
    data_dir = write_extracts(
        tmp_path,
        cars=[
            (line, car, "A", "B", None, None, None, received_at)
            for line, car in enumerate([1, 2, 2, 3])
        ],
        policies=[
            (1, None, None, client, car, received_at)
            for client, car in [(10, 1), (20, 1), (10, 2)]
        ],
        claims=[
            (line, line or None, "05/01/2020", "C", car, received_at)
            for line, car in enumerate(cars)
        ],
    )
    fact = count_claims(Extracts.read(crowded_spark, data_dir))
    assert_rows(
        fact.select("sk_cliente", "sk_carro", "qtde_sinistros"),
        [(10, 1, 89), (20, 1, 89), (10, 2, 6)],
    )


def test_repeated_csv_table_reads_reuse_shuffle_exchange(spark, tmp_path):
    df = spark.range(2)
    folder = str(tmp_path / "table")
    write_csv_table(df, folder)
    first, second = (
        read_csv_table(spark, folder, df.schema).groupBy("id").count() for _ in range(2)
    )
    unioned = first.union(second)
    assert sorted(unioned.collect()) == [(0, 1), (0, 1), (1, 1), (1, 1)]
    assert "ReusedExchange" in physical_plan(unioned)
