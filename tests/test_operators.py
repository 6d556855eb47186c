"""Check generic operators against brute-force results on skewed data where one key has a third of the rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from apolaris.operators.evaluation import materialise, get_materialised_size
from apolaris.operators.graph import build_shared_value_edges, with_component_aggregates
from apolaris.operators.intervals import aggregate_covering_intervals, merge_intervals
from apolaris.operators.joins import (
    as_of_join,
    left_many_to_many_join,
    lookup_join,
    salted_join,
)
from apolaris.operators.ordering import with_sequence_columns, number_rows
from apolaris.operators.series import build_cumulative_series
from apolaris.operators.skew import HotKeys
from apolaris.session import get_shared_folder, run_concurrently
from apolaris.sources.filesystem import get_size_bytes
from tests.support import assert_rows, find_connected_components, physical_plan

HOT_KEY = 7
RANDOM = random.Random(1)
ROWS = [
    (RANDOM.choice([HOT_KEY, None, RANDOM.randrange(200)]), value)
    for value in RANDOM.sample(range(5000), 900)
]


@pytest.fixture(scope="module")
def rows(crowded_spark):
    return materialise(crowded_spark.createDataFrame(ROWS, "key bigint, value int"))


def test_salting_distributes_only_hot_keys(rows):
    salted, _, salt_columns = HotKeys.of(rows, "key").salt(rows, rows)
    bucket_sizes = Counter(
        tuple(row) for row in salted.select("key", *salt_columns).collect()
    )
    assert {key for key, salt in bucket_sizes if salt} == {HOT_KEY, None}
    assert max(bucket_sizes.values()) < len(ROWS) / 16


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(crowded_spark, rows, how):
    right_df = crowded_spark.createDataFrame(
        [(HOT_KEY, "a"), (HOT_KEY, "b"), (None, "c"), (3, "d")],
        "key int, partner string",
    )
    assert_rows(
        salted_join(rows, right_df, ["key"], how),
        rows.join(right_df, "key", how).collect(),
    )


def test_join_with_skew_on_both_sides_emits_each_pair_once(rows):
    right_df = rows.filter("value < 2500").toDF("key", "partner")
    joined = left_many_to_many_join(rows, right_df, ["key"], HotKeys.of(rows, "key"))
    assert_rows(joined, rows.join(right_df, "key", "left").collect())


@pytest.mark.parametrize(("limit", "broadcast"), [("1m", True), ("100", False)])
def test_lookup_is_broadcast_only_within_threshold(spark, limit, broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    df = session.createDataFrame(ROWS, "key bigint, value int")
    joined = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert ("BroadcastHashJoin" in physical_plan(joined)) == broadcast
    key_counts = Counter(key for key, _ in ROWS)
    assert_rows(joined, [(key, value, key_counts[key]) for key, value in ROWS])


def test_broadcast_decision_uses_uncompressed_lookup_size(spark):
    lookup = materialise(
        spark.range(1000)
        .select("id", F.repeat(F.lit("x"), 100_000))
        .toDF("key", "text")
    )
    assert sum(get_size_bytes(spark, file) for file in lookup.inputFiles()) < 1_000_000
    assert get_materialised_size(lookup) == (1000, 100_016_000)
    joined = lookup_join(
        spark.createDataFrame(ROWS, "key bigint, value int"), lookup, ["key"]
    )
    assert "Broadcast" not in physical_plan(joined)


def test_materialised_size_includes_nested_values(spark):
    nested = spark.sql(
        "SELECT array(named_struct('a.b', 'xyz')) AS `c.d`, array(1, 2) AS pair, string(NULL) AS text"
    )
    assert get_materialised_size(materialise(nested)) == (
        1,
        (8 + 8 + 8 + 3) + (8 + 16) + 8,
    )


def test_as_of_join_matches_latest_version_at_or_before_row_time(crowded_spark, rows):
    versions = [(key, value) for key, value in ROWS[::9] if key is not None]
    versions_df = crowded_spark.createDataFrame(versions, "key bigint, since int")
    expected = [
        (
            key,
            as_of,
            max((s for k, s in versions if k == key and s <= as_of), default=None),
        )
        for key, as_of in ROWS
    ]
    assert_rows(as_of_join(rows, versions_df, ["key"], "value", "since"), expected)


@pytest.mark.parametrize("partitions", [1, 15, 40])
def test_row_numbers_do_not_depend_on_partitioning(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered = number_rows(
        session.range(0, 3000, 3, 4), [F.desc("id")], "number", first=11
    )
    assert (
        numbered._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .rdd()
        .isCheckpointed()
    )
    assert numbered.select(F.spark_partition_id()).distinct().count() == partitions
    assert [tuple(row) for row in numbered.collect()] == list(
        zip(range(2997, -1, -3), range(11, 1011))
    )


def test_row_number_lag_and_lead_are_correct_for_hot_and_regular_keys(rows):
    expected = []
    for key in {key for key, _ in ROWS}:
        values = [
            None,
            *sorted(value for row_key, value in ROWS if row_key == key),
            None,
        ]
        expected += [
            (key, values[i], i, values[i - 1], values[i + 1])
            for i in range(1, len(values) - 1)
        ]
    lag_lead_columns = {
        "previous": {"before": "value"},
        "following": {"after": "value"},
    }
    sequenced = with_sequence_columns(
        rows, HotKeys.of(rows, "key"), ["value"], **lag_lead_columns
    )
    assert_rows(sequenced, expected)


def test_merges_adjacent_nested_and_duplicate_intervals(spark):
    def day(offset: int) -> date:
        return date(2020, 1, 1) + timedelta(days=offset)

    spans = [(0, 10), (0, 10), (2, 3), (4, 5), (10, 12), (13, 14), (13, 20)]
    rows = [(1, day(start), day(end)) for start, end in spans]
    intervals = spark.createDataFrame(rows, "key int, start_date date, end_date date")
    assert_rows(
        merge_intervals(intervals, ["key"]),
        [(1, 1, day(0), day(12)), (1, 2, day(13), day(20))],
    )


@pytest.mark.parametrize(("best", "choose"), [(F.max, max), (F.min, min)])
def test_aggregates_covering_intervals_without_join(spark, best, choose):
    rng = random.Random(4)
    base_date = date(2019, 1, 1)
    starts = [base_date + timedelta(days=rng.randrange(300)) for _ in range(150)]
    intervals = [
        (i % 3, day, day + timedelta(days=rng.choice([1, 2, 3, 9, 70])), i)
        for i, day in enumerate(starts)
    ]
    intervals.append((2, date.min, date.max, 75))
    points = [
        (key, base_date + timedelta(days=offset))
        for key in range(4)
        for offset in range(-3, 400)
    ]
    result = aggregate_covering_intervals(
        spark.createDataFrame(points * 2, "key int, day date"),
        spark.createDataFrame(
            intervals, "key int, start_date date, end_date date, value int"
        ),
        ["key"],
        "day",
        "value",
        best,
    )
    values_by_point = {
        (key, day): [
            v for k, start, end, v in intervals if k == key and start <= day < end
        ]
        for key, day in points
    }
    assert_rows(
        result,
        [
            (*point, choose(values, default=None))
            for point, values in values_by_point.items()
        ],
    )
    assert "Join" not in physical_plan(result)


def test_cumulative_series_fills_gaps(spark):
    changes = spark.createDataFrame(
        [(1, 1, 2), (1, 1, 1), (1, 3, -1), (1, 9, 5)], "key int, step int, change int"
    )
    expected = [(1, 0, 0, 0), (1, 1, 3, 3), (1, 2, 0, 3), (1, 3, -1, 2), (1, 4, 0, 2)]
    assert_rows(build_cumulative_series(changes, ["key"], F.lit(4)), expected)


def test_connected_components_handle_long_chain_and_star_graphs(spark):
    node_values = [(node, node + step) for node in range(600) for step in (0, 1)]
    node_values += [(node, -1) for node in range(1000, 1400)]
    node_values += [(-5, -2), (2**62, -2), (2000, -3), (2001, None), (2002, None)]
    df = materialise(spark.createDataFrame(node_values, "node bigint, shared bigint"))
    edges = build_shared_value_edges(df, "node", ["shared"])
    assert edges.count() == 599 + 399 + 1
    result = with_component_aggregates(
        df.select("node").distinct(),
        "node",
        edges,
        F.min("node").alias("least"),
        F.count("*"),
    )
    assert_rows(
        result,
        [
            (node, min(component), len(component))
            for component in find_connected_components(node_values)
            for node in component
        ],
    )


def test_run_concurrently_waits_for_all_jobs_and_raises_first_error(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: {}["missing"],
            lambda: results.append(spark.range(3).count()),
        )
    assert results == [3]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_session)
