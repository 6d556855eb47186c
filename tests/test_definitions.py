"""Tests that every query with a SQL definition returns the same schema and rows as that definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from apolaris.catalogue import discover_queries
from apolaris.definitions import DEFINITIONS_DIR, load_definition, build_statement
from apolaris.operators.evaluation import materialise
from apolaris.plans import steps, steps_sql
from tests.support import assert_matches_sql, physical_plan, shared_data_dir

QUERIES = discover_queries()
STEPS = [name for name, query in QUERIES.items() if query.__module__ == steps.__name__]
JOBS = sorted(QUERIES.keys() & {path.stem for path in DEFINITIONS_DIR.rglob("*.sql")})

# "shared" uses the smallest shared dataset; "crowded" uses the edge-case ("awkward") data with all skew handling enabled.
CASES = [(name, setting) for name in JOBS for setting in ("shared", "crowded")] + [
    (name, "awkward") for name in STEPS
]

UNSCALABLE_NODES = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]


def assert_scalable(df: DataFrame) -> DataFrame:
    plan = physical_plan(df)
    assert [node for node in UNSCALABLE_NODES if node in plan] == []
    return df


@pytest.fixture(scope="module")
def inspected_steps(spark):
    """Check the plan of every write and checkpoint for unscalable nodes, since most of a job's joins run there."""
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: write(assert_scalable(df)))
        )
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df, eager: checkpoint(assert_scalable(df), eager),
        )
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, crowded_spark, awkward_dir, inspected_steps):
    """Yield a future per selected case. Cases run concurrently because a single one leaves most cores idle."""
    settings = {
        "shared": (spark, shared_data_dir("sf0.001")),
        "awkward": (spark, awkward_dir),
        "crowded": (crowded_spark, awkward_dir),
    }

    def check_query(name: str, setting: str) -> None:
        session, data_dir = settings[setting]
        result_df = QUERIES[name](session, data_dir)
        sql = (
            build_statement(getattr(steps_sql, name.upper()))
            if name in STEPS
            else load_definition(name)
        )
        assert_matches_sql(result_df, data_dir, sql)
        assert_scalable(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["setting"]): pool.submit(check_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "setting"), CASES)
def test_query_matches_sql_definition(outcomes, name, setting):
    outcomes[name, setting].result()


def test_plan_is_checked_before_materialisation(spark, inspected_steps):
    with pytest.raises(AssertionError, match="BroadcastNestedLoopJoin"):
        materialise(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def test_policy_fact_is_sorted_by_key(crowded_spark, awkward_dir):
    rows = steps.counted_policies_in_key_order(crowded_spark, awkward_dir).collect()
    keys = [(row.sk_cliente, row.sk_carro) for row in rows]
    assert len(keys) > 50 and keys == sorted(keys)


def test_profile_lists_every_column_of_empty_extracts(spark, empty_dir):
    rows = QUERIES["extract_column_profile"](spark, empty_dir).collect()
    assert len(rows) == 18
    assert {tuple(row)[2:] for row in rows} == {(0, 0, 0, 0, 0, None, None, 0)}


def test_validation_reports_empty_extracts_without_failing(spark, empty_dir):
    assert_matches_sql(
        QUERIES["validate_extracts"](spark, empty_dir),
        empty_dir,
        load_definition("validate_extracts"),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark):
    plan = physical_plan(
        QUERIES["repeat_claim_windows"](spark, shared_data_dir("sf0.001"))
    )
    assert (
        "ReadSchema: struct<cod_sinistro:bigint,data_sinistro:string,carro_cod_carro:bigint>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(cod_sinistro), IsNotNull(carro_cod_carro)]" in plan
    )
    assert plan.count("RLIKE") == 1


def test_top_models_per_city_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(
        QUERIES["top_models_per_city"](spark, shared_data_dir("sf0.001"))
    )
    assert "row_number(), 3, Partial" in plan
