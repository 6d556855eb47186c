"""Incremental merges match a full load, even when batches arrive out of order or are replayed."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from apolaris.definitions import load_definition, build_statement
from apolaris.incremental.backfill import DAILY_CLAIMS, backfill_claims
from apolaris.incremental.car_history import CAR_HISTORY, merge_car_history
from apolaris.incremental.claims_merge import SAVED_CLAIMS_FACT, merge_claims
from apolaris.incremental.members import (
    CURRENT_CLIENTS,
    MEMBER_TABLES,
    merge_members,
    upsert_clients,
)
from apolaris.incremental.policy_merge import SAVED_POLICY_FACT, merge_policies
from apolaris.periods import AS_OF
from apolaris.plans.dimensions import CITIES
from apolaris.sources.extracts import Extracts
from apolaris.sources.store import TableStore
from tests.support import (
    to_sorted_tuples,
    assert_matches_sql,
    assert_rows,
    write_extracts,
)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def delivery(spark, tmp_path_factory):
    return lambda **rows: Extracts.read(
        spark, write_extracts(tmp_path_factory.mktemp("delivery"), **rows)
    )


@pytest.fixture
def deliveries(delivery, awkward_rows) -> list[tuple[str, Extracts]]:
    """Split the edge-case rows into three batches, ignoring arrival time, and replay the second at the end."""
    splits = [
        {name: rows[offset::3] for name, rows in awkward_rows.items()}
        for offset in range(3)
    ]
    batches = [(f"part {index}", delivery(**rows)) for index, rows in enumerate(splits)]
    return [*batches, batches[1]]


def test_member_ids_are_stable_when_lower_line_numbers_arrive_late(store, delivery):
    first_batch = delivery(
        claims=[(5, 1, None, "Natal", 1, AS_OF), (6, 1, None, None, 1, AS_OF)]
    )
    merge_members(store, "a", first_batch, date(2020, 1, 1))
    late_batch = delivery(
        claims=[
            (line, 1, None, city, 1, AS_OF)
            for line, city in enumerate([" natal", None, ""], 1)
        ]
    )
    for name in ("b", "b", "b under another name"):
        cities = merge_members(store, name, late_batch, date(2021, 1, 1)).read(
            MEMBER_TABLES[CITIES]
        )
    assert_rows(
        cities,
        [
            ("NATAL", date(2020, 1, 1), 5),
            (None, date(2020, 1, 1), 6),
            ("", date(2021, 1, 1), 3),
        ],
    )


def test_client_upsert_keeps_latest_record_regardless_of_batch_order(
    store, deliveries, awkward_dir
):
    for name, extracts in deliveries:
        snapshot = upsert_clients(store, name, extracts.clients)
    sql = build_statement(
        "-- uses: upsert_dim_clientes\nSELECT * EXCLUDE action FROM upsert_dim_clientes"
    )
    assert_matches_sql(snapshot.read(CURRENT_CLIENTS), awkward_dir, sql)


def test_car_history_merges_late_arriving_records(store, deliveries, awkward_dir):
    for name, extracts in deliveries:
        snapshot = merge_car_history(store, name, extracts.cars)
    assert_matches_sql(
        snapshot.read(CAR_HISTORY), awkward_dir, load_definition("dim_carros_history")
    )


def test_merged_claims_fact_matches_full_rebuild(store, deliveries, awkward_dir):
    for name, extracts in deliveries:
        snapshot = merge_claims(store, name, extracts)
    sql = f"-- uses: described_claims_fact\nSELECT {', '.join(SAVED_CLAIMS_FACT.columns)} FROM described_claims_fact"
    assert_matches_sql(
        snapshot.read(SAVED_CLAIMS_FACT), awkward_dir, build_statement(sql)
    )
    assert snapshot.version == 3


def test_late_arriving_cars_and_policies_update_existing_claim(store, delivery):
    def merge_batch(name: str, **rows) -> list[tuple]:
        fact = merge_claims(store, name, delivery(**rows)).read(SAVED_CLAIMS_FACT)
        return to_sorted_tuples(fact.select("marca", "sk_cliente", "qtde_sinistros"))

    def make_car(
        line: int, car_id: int | None, brand: str | None, model: str | None
    ) -> tuple:
        return line, car_id, brand, model, None, None, None, AS_OF

    claim = (1, 1, "1/1/2020", "Natal", 5, AS_OF)
    policy = (1, None, None, 10, 5, AS_OF)
    assert (
        merge_batch(
            "unknown car",
            claims=[claim],
            policies=[policy],
            cars=[make_car(1, 6, None, "Ka")],
        )
        == []
    )
    assert merge_batch("null model", cars=[make_car(2, None, "Ford", None)]) == [
        (None, 10, 1)
    ]
    late_rows = {
        "cars": [make_car(3, 5, "Fiat", "Uno"), make_car(4, 5, "fiat", "uno")],
        "policies": [(2, None, None, 20, 5, AS_OF)],
    }
    assert merge_batch("its car and another client", **late_rows) == [
        ("FIAT", 10, 2),
        ("FIAT", 20, 2),
    ]


def test_policy_merge_expires_policies_and_preserves_surrogate_keys(
    store, deliveries, awkward_dir
):
    ids: set[tuple] = set()
    for (name, extracts), as_of in zip(
        deliveries, [datetime(2019, 6, 1), datetime(2020, 12, 31), AS_OF, AS_OF]
    ):
        fact = merge_policies(store, name, extracts.policies, as_of).read(
            SAVED_POLICY_FACT
        )
        previous_ids, ids = ids, set(
            to_sorted_tuples(fact.select("id_apolice", "sk_cliente", "sk_carro"))
        )
        assert previous_ids <= ids
        assert sorted(row[0] for row in ids) == list(range(1, len(ids) + 1))
    sql = build_statement(
        "-- uses: fato_apolices\nSELECT * EXCLUDE id_apolice FROM fato_apolices"
    )
    assert_matches_sql(fact.drop("id_apolice"), awkward_dir, sql)
    with pytest.raises(ValueError, match="cannot go back"):
        merge_policies(store, "back in time", extracts.policies, datetime(2020, 1, 1))


def test_backfill_rewrites_only_affected_month_partitions(store, delivery):
    def make_claims(*days: str):
        return delivery(
            claims=[(line, 1, day, "Natal", 1, AS_OF) for line, day in enumerate(days)]
        ).claims

    def get_file_mtimes(month: int) -> dict[Path, int]:
        partition_dir = Path(
            store.root, store.current().partitions(DAILY_CLAIMS)[month]
        )
        return {path: path.stat().st_mtime_ns for path in partition_dir.iterdir()}

    backfill_claims(store, "first", make_claims("1/1/2020", "1/2/2020", "2/2/2020"))
    january_mtimes = get_file_mtimes(202001)
    february_mtimes = get_file_mtimes(202002)
    for _ in range(2):
        summary = backfill_claims(
            store, "late", make_claims("1/2/2020", "1/3/2020", "no date")
        ).read(DAILY_CLAIMS)
    assert get_file_mtimes(202001) == january_mtimes
    assert get_file_mtimes(202002).keys().isdisjoint(february_mtimes)
    assert_rows(
        summary.select("claim_month", "claims"),
        [(202001, 1), (202002, 2), (202002, 1), (202003, 1)],
    )
