"""Tests for warehouse refresh, curation and client erasure. All personal data and numbers are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from apolaris.cli import main
from apolaris.errors import SavedTableError, SettingChangedError, UnbalancedLoadError
from apolaris.identity.resolution import client_identity_resolution
from apolaris.incremental.refresh import refresh_star_schema, refresh_warehouse
from apolaris.incremental.retention import erase_clients
from apolaris.periods import AS_OF, QUARTER_START, YEAR_START
from apolaris.plans.claims_fact import CLAIMS_FACT
from apolaris.plans.dimensions import VALUE_DIMENSIONS
from apolaris.plans.load import run_full_load
from apolaris.plans.policy_fact import POLICY_FACT
from apolaris.quality import curation
from apolaris.sources.extracts import CLAIMS, CLIENT, POLICIES, Extracts
from apolaris.sources.warehouse import Warehouse
from tests.support import assert_rows, run_sql_definition, write_extracts
from tests.test_load import DiskFullWarehouse


def test_incremental_refresh_matches_full_load_with_stable_ids(
    spark, tmp_path, awkward_rows, awkward_dir
):
    members = {}
    fact_ids = {CLAIMS_FACT: {}, POLICY_FACT: {}}
    last_ids = {CLAIMS_FACT: 0, POLICY_FACT: 0}
    load_dates = {
        YEAR_START: date(2020, 12, 31),
        QUARTER_START: date(2021, 3, 31),
        datetime.max: AS_OF.date(),
    }
    extracts = {name: rows for name, rows in awkward_rows.items() if name != "lines"}
    for cutoff, load_date in load_dates.items():
        rows_before_cutoff = {
            name: [row for row in rows if row[-1] < cutoff]
            for name, rows in extracts.items()
        }
        data_dir = write_extracts(tmp_path / str(load_date), **rows_before_cutoff)
        for table, member_id, member, cpf, _ in map(
            dict.values, run_sql_definition(data_dir, "load_dimensions")
        ):
            extra_keys = (
                (member_id, cpf) if table in ("dim_carros", "dim_clientes") else ()
            )
            members.setdefault(
                (table, member, *extra_keys),
                (table, member_id, member, cpf, load_date, *[None] * 8),
            )

        facts = {CLAIMS_FACT: {}, POLICY_FACT: {}}
        for row in run_sql_definition(data_dir, "described_claims_fact"):
            dim_keys = [
                members[dim.name, row[dim.member]][1] for dim in VALUE_DIMENSIONS
            ]
            key = row["sk_data"], *dim_keys, row["sk_cliente"], row["sk_carro"]
            facts[CLAIMS_FACT][key] = row["qtde_sinistros"], None
        for client_key, car_key, *counts, _ in map(
            dict.values, run_sql_definition(data_dir, POLICY_FACT)
        ):
            facts[POLICY_FACT][None, None, None, None, client_key, car_key] = counts
        for name, rows in facts.items():
            new_ids = {
                key: i
                for i, key in enumerate(
                    sorted(rows.keys() - fact_ids[name].keys()), last_ids[name] + 1
                )
            }
            fact_ids[name] = {
                key: fact_id
                for key, fact_id in (fact_ids[name] | new_ids).items()
                if key in rows
            }
            last_ids[name] += len(new_ids)

    expected = [row for row in members.values() if row[0] != "dim_calendario"]
    for name, ids in fact_ids.items():
        expected += [
            (name, fact_id, None, None, None, *key, *facts[name][key])
            for key, fact_id in ids.items()
        ]
    assert_rows(refresh_star_schema(spark, awkward_dir), expected)


def test_refresh_is_atomic_idempotent_and_never_reuses_ids(spark, tmp_path):
    def make_delivery(name: str, **rows) -> tuple[str, Extracts]:
        return name, Extracts.read(spark, write_extracts(tmp_path / name, **rows))

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    claims = [(1, 1, "1/1/2020", "Natal", 5, AS_OF), (2, 2, "soon", "Natal", 5, AS_OF)]
    blank_car = (1, *[None] * 6, AS_OF)
    first = make_delivery(
        "first",
        claims=claims,
        policies=[(1, None, "1/7/2021", 10, 5, AS_OF)],
        cars=[blank_car],
    )
    release = refresh_warehouse(warehouse, *first, AS_OF)
    assert_rows(release[CLAIMS_FACT], [(20200101, 1, 1, 1, 10, 5, 1, 1)])
    assert_rows(release.quarantined(CLAIMS.table).select("linha"), [(2,)])

    second = make_delivery(
        "second", cars=[(2, 5, "Fiat", "Uno", None, None, None, AS_OF)]
    )
    later = datetime(2021, 8, 1)
    with pytest.raises(OSError, match="no space left"):
        refresh_warehouse(DiskFullWarehouse(spark, warehouse.root), *second, later)
    assert warehouse.current() == release
    assert (
        main(
            [
                "refresh",
                f"{tmp_path}/second",
                warehouse.root,
                "--delivery",
                "second",
                "--as-of",
                str(later),
            ]
        )
        == 0
    )
    release = warehouse.current()
    assert_rows(release[CLAIMS_FACT], [(20200101, 1, 2, 2, 10, 5, 1, 2)])
    assert_rows(release[POLICY_FACT], [(10, 5, 1, 1, 1)])

    assert refresh_warehouse(warehouse, *first, AS_OF) == release
    with pytest.raises(SettingChangedError, match="cannot go back"):
        refresh_warehouse(warehouse, *make_delivery("third"), AS_OF)


def test_curated_claims_match_individual_quality_checks(spark, tmp_path, awkward_rows):
    def to_mojibake(text: str) -> str:
        return text.encode().decode("latin-1")

    def fix_mojibake(text: str | None) -> str | None:
        try:
            return text and text.encode("latin-1").decode()
        except UnicodeError:
            return text

    cities = ["Jaboatão"] * 3 + [to_mojibake("Jaboatão")] * 2 + ["Jabotao"]
    claims = awkward_rows["claims"] + [
        (-i, -i, "1/1/2020", city, -i, AS_OF) for i, city in enumerate(cities, 10)
    ]
    data_dir = write_extracts(tmp_path / "in", **awkward_rows | {"claims": claims})
    cleaned_dir = write_extracts(
        tmp_path / "mended",
        claims=[(*r[:3], fix_mojibake(r[3]), *r[4:]) for r in claims],
    )

    def index_by(key_col: str, query_name: str, input_dir: str = data_dir) -> dict:
        return {row[key_col]: row for row in run_sql_definition(input_dir, query_name)}

    staged = index_by("linha", "staged_claims", cleaned_dir)
    suggestions = index_by("cidade", "city_spelling_variants", cleaned_dir)
    cars = index_by("linha", "claims_car_as_of")
    policies = index_by("linha", "claims_to_policy_in_force")
    person_ids = {
        row.cod_cliente: row.person_id
        for row in client_identity_resolution(spark, data_dir).collect()
    }
    latest = {
        row[1]: row[0] for row in sorted(claims, key=lambda row: (row[-1], row[0]))
    }
    expected = []
    for claim_id in (
        latest.keys()
        - {None}
        - index_by("cod_sinistro", "duplicate_claim_candidates").keys()
    ):
        line_no, city, policy = (
            latest[claim_id],
            staged[latest[claim_id]]["cidade"],
            policies[latest[claim_id]],
        )
        if policy["status"] not in ("undated", "no_car"):
            car, city = cars[line_no], (
                suggestions[city]["suggested"] if city in suggestions else city
            )
            person_id = person_ids.get(policy[CLIENT], policy[CLIENT])
            attributes = (
                city,
                car["marca"],
                car["modelo"],
                policy["cod_apolice"],
                person_id,
            )
            expected.append(
                (
                    claim_id,
                    line_no,
                    int(f"{car['claim_date']:%Y%m%d}"),
                    car["carro_cod_carro"],
                    *attributes,
                )
            )

    assert_rows(
        curation.load_curated_claims(spark, data_dir, str(tmp_path / "out")), expected
    )
    assert [row[4] for row in expected if row[1] < 0] == ["JABOATÃO"] * 6
    quarantined_rows = (
        Warehouse(spark, str(tmp_path / "out"))
        .current()
        .quarantined(CLAIMS.table)
        .collect()
    )
    assert sorted(
        [row.linha for row in quarantined_rows] + [row[1] for row in expected]
    ) == sorted(staged)
    assert {row.reason for row in quarantined_rows} == {
        "no_id",
        "superseded",
        "undated",
        "no_car",
        "filed_twice",
    }


def test_curated_load_is_not_published_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    original_fn = curation.corrected_cities
    monkeypatch.setattr(
        curation, "corrected_cities", lambda claims_df: original_fn(claims_df).limit(0)
    )
    data_dir = write_extracts(
        tmp_path / "in", claims=[(1, 1, "1/1/2020", "Natal", 5, AS_OF)]
    )
    with pytest.raises(
        UnbalancedLoadError, match="0 rows loaded and 0 quarantined, but 1 read"
    ):
        curation.load_curated_claims(spark, data_dir, str(tmp_path / "out"))
    assert not Warehouse(spark, str(tmp_path / "out")).current().tables


def test_erased_client_data_remains_only_in_folders_marked_for_purge(spark, tmp_path):
    received_at = datetime(2016, 1, 1)
    cutoff = date(2018, 7, 1)
    erased_id = 987654321
    clients = [
        (erased_id, "Antiga Pessoa", "111", received_at),
        (2, "Ainda Segurada", "222", received_at),
    ]
    policies = [
        (1, None, "30/6/2018", erased_id, 5, received_at),
        (2, "x", "1/1/2017", erased_id, 5, received_at),
    ]
    policies.append((3, None, "1/7/2018", 2, 5, received_at))
    rows = {
        "cars": [(1, 5, *[None] * 5, received_at)],
        "claims": [(1, 1, "1/1/2017", "Natal", 5, received_at)],
    }
    extracts = Extracts.read(
        spark,
        write_extracts(tmp_path / "in", clients=clients, policies=policies, **rows),
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    initial_release = run_full_load(spark, extracts, warehouse, AS_OF, strict=False)

    with pytest.raises(OSError, match="no space left"):
        erase_clients(
            DiskFullWarehouse(spark, warehouse.root),
            extracts.clients,
            extracts.policies,
            cutoff,
        )
    assert warehouse.current() == initial_release
    assert (
        main(["erase", f"{tmp_path}/in", warehouse.root, "--cutoff", str(cutoff)]) == 0
    )
    release = warehouse.current()
    assert_rows(release[POLICY_FACT], [(2, 5, 1, 1, 1), (None, 5, 1, 1, 2)])
    assert_rows(
        release.quarantined(POLICIES.table).select("cod_apolice", CLIENT), [(2, None)]
    )
    assert release.notes["rows_changed"] == dict.fromkeys(
        [CLAIMS_FACT, POLICY_FACT, POLICIES.table, "dim_clientes"], 1
    )

    purge_dirs = tuple(
        f"{warehouse.root}/{folder}/" for folder in release.notes["to_purge"]
    )
    retained_files = [
        file
        for file in Path(warehouse.root).rglob("*.*")
        if not str(file).startswith(purge_dirs)
    ]
    assert not any(
        pii in file.read_bytes()
        for file in retained_files
        for pii in (b"ANTIGA", b"%d" % erased_id)
    )
    assert not any(
        f"{warehouse.root}/{table['folder']}".startswith(purge_dirs)
        for table in release.tables.values()
    )
    assert (
        erase_clients(warehouse, extracts.clients, extracts.policies, cutoff) == release
    )
    with pytest.raises(SavedTableError, match="not published by a refresh"):
        refresh_warehouse(warehouse, "june", extracts, AS_OF)
