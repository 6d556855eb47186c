"""Tests of graph queries against brute-force results, and of probabilistic linkage against held-out ground truth.

All names and taxpayer numbers are synthetic.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from apolaris.identity.linkage import link_clients, probabilistic_client_linkage
from apolaris.identity.networks import claim_risk_propagation, client_car_networks
from apolaris.identity.resolution import (
    client_identity_resolution,
    vehicle_identity_resolution,
)
from apolaris.periods import AS_OF
from apolaris.sources.extracts import CLIENTS, POLICIES
from tests.support import (
    to_sorted_tuples,
    assert_rows,
    find_connected_components,
    run_sql_definition,
    run_sql,
    shared_data_dir,
    write_extracts,
)


@pytest.fixture(params=["shared", "crowded"])
def case(request, spark, crowded_spark, awkward_dir):
    return (
        (spark, shared_data_dir("sf0.001"))
        if request.param == "shared"
        else (crowded_spark, awkward_dir)
    )


def read_links_and_claims(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    links = [
        tuple(row.values()) for row in run_sql_definition(data_dir, "insured_links")
    ]
    return links, to_sorted_tuples(
        run_sql(data_dir, "SELECT carro_cod_carro, cod_sinistro FROM cargas_sinistro")
    )


def test_client_identity_resolution_matches_brute_force(case):
    rows = [
        row
        for row in run_sql_definition(case[1], "staged_clients")
        if row["cod_cliente"] is not None
    ]
    normalised_rows = [
        (
            row["cod_cliente"],
            row["nome"],
            re.sub("[^0-9]", "", row["cpf"] or "").zfill(11),
        )
        for row in rows
    ]
    rows_with_cpf = [
        row for row in normalised_rows if len(row[2]) == 11 and len(set(row[2])) > 1
    ]
    edges = [(row["cod_cliente"], None) for row in rows]
    for (left_id, left_name, left_cpf), (
        right_id,
        right_name,
        right_cpf,
    ) in itertools.combinations(rows_with_cpf, 2):
        hamming_distance = sum(a != b for a, b in zip(left_cpf, right_cpf))
        if hamming_distance == 0 or (
            hamming_distance == 1 and left_name and left_name == right_name
        ):
            edges += [(left_id, (left_id, right_id)), (right_id, (left_id, right_id))]
    expected = [
        (client, min(component), len(component))
        for component in find_connected_components(edges)
        for client in component
    ]
    assert_rows(client_identity_resolution(*case), expected)


def test_vehicle_identity_resolution_matches_brute_force(case):
    edges = []
    for car, *identifiers in to_sorted_tuples(
        run_sql(
            case[1], "SELECT id, chassi, placa FROM cargas_carro WHERE id IS NOT NULL"
        )
    ):
        for identifier, length in zip(identifiers, (17, 7)):
            normalised = re.sub("[^A-Za-z0-9]", "", identifier or "").upper()
            edges.append((car, normalised if len(normalised) == length else None))
    expected = []
    for component in find_connected_components(edges):
        length_counts = Counter(
            map(
                len,
                {
                    identifier
                    for car, identifier in edges
                    if car in component and identifier
                },
            )
        )
        is_clone = len(component) > 1 and length_counts[17] > 1
        expected += [
            (
                car,
                min(component),
                len(component),
                length_counts[17],
                length_counts[7],
                is_clone,
            )
            for car in component
        ]
    assert_rows(vehicle_identity_resolution(*case), expected)


def test_swapped_plate_and_chassis_do_not_link_vehicles(spark, tmp_path):
    chassis, plate = "9BWZZZ377VT000001", "ABC1234"
    cars = [
        (1, 1, None, None, plate, chassis, None, AS_OF),
        (2, 2, None, None, chassis, plate, None, AS_OF),
    ]
    expected = [(1, 1, 1, 0, 0, False), (2, 2, 1, 1, 1, False)]
    assert_rows(
        vehicle_identity_resolution(spark, write_extracts(tmp_path, cars=cars)),
        expected,
    )


def test_client_car_networks_match_brute_force(case):
    links, claims = read_links_and_claims(case[1])
    claim_counts = Counter(car for car, _ in claims)
    expected = []
    for component in find_connected_components(links):
        cars = {car for client, car in links if client in component}
        network = (
            min(component),
            len(component),
            len(cars),
            sum(claim_counts[car] for car in cars),
        )
        expected += [(client, *network) for client in component]
    assert_rows(client_car_networks(*case), expected)


def test_risk_propagation_matches_brute_force(case):
    links, claims = read_links_and_claims(case[1])
    distinct_claim_counts = Counter(
        car for car, claim in set(claims) if claim is not None
    )
    cars_by_client = defaultdict(list)
    clients_by_car = defaultdict(list)
    for client, car in links:
        cars_by_client[client].append(car)
        clients_by_car[car].append(client)
    scores = base_scores = {
        car: math.log1p(distinct_claim_counts[car]) for car in clients_by_car
    }
    for _ in range(10):
        client_means = {
            client: fmean(scores[car] for car in cars)
            for client, cars in cars_by_client.items()
        }
        scores = {
            car: base_scores[car] / 2 + fmean(map(client_means.get, clients)) / 2
            for car, clients in clients_by_car.items()
        }
    assert_rows(
        claim_risk_propagation(*case),
        [(car, base_scores[car], scores[car]) for car in base_scores],
    )


def test_linkage_precision_and_recall_on_held_out_cpfs(spark):
    data_dir = shared_data_dir("sf0.1")
    valid_rows = [
        row
        for row in run_sql_definition(data_dir, "cpf_validation")
        if row["status"] == "valid" and row["cod_cliente"]
    ]
    ground_truth = {row["cod_cliente"]: row["cpf_digits"] for row in valid_rows}
    held_out_ids = set(sorted(ground_truth)[::10])
    unmasked_cpfs = {
        ground_truth[client] for client in ground_truth.keys() - held_out_ids
    }
    linkable_ids = {
        client for client in held_out_ids if ground_truth[client] in unmasked_cpfs
    }

    clients_df = CLIENTS.read(spark, data_dir).withColumn(
        "cpf", F.when(~F.col("cod_cliente").isin(held_out_ids), F.col("cpf"))
    )
    linked = {
        row.cod_cliente: row
        for row in link_clients(clients_df, POLICIES.read(spark, data_dir)).collect()
    }
    matched_ids = {client for client in held_out_ids if linked[client].master_cpf}
    true_positives = {
        client
        for client in matched_ids
        if linked[client].master_cpf == ground_truth[client]
    }
    assert len(linkable_ids) > 20
    assert len(true_positives) >= 0.8 * len(linkable_ids)
    assert len(true_positives) >= 0.85 * len(matched_ids)
    assert all(
        linked[row.master_id].master_id == row.master_id for row in linked.values()
    )


def test_linkage_disambiguates_name_matches_by_cpf_and_car_or_leaves_them_unlinked(
    spark, tmp_path
):
    people = [
        (1, "Ana Quaresma", "52998224725"),
        (2, "Ana Quaresma", "00000000191"),
        (3, "ana quaresma", "52998224726"),
        (4, "Ana Quarezma", None),
        (5, "Ana Quaresma", "isento"),
        (6, None, None),
        (7, "", "00000000000"),
        (None, "Ana", None),
    ]
    unrelated_clients = to_sorted_tuples(
        run_sql(
            shared_data_dir("sf0.001"), "FROM cargas_cliente WHERE cod_cliente > 10"
        )
    )
    data_dir = write_extracts(
        tmp_path,
        clients=[(*person, AS_OF) for person in people] + unrelated_clients,
        policies=[(None, None, None, client, 50, AS_OF) for client in (2, 4, 6)],
    )
    linked_df = probabilistic_client_linkage(spark, data_dir).filter("cod_cliente < 10")
    expected = [
        (1, 1, None),
        (2, 2, None),
        (3, 1, "same_name,close_cpf"),
        (4, 2, "similar_name,shared_car"),
    ]
    expected += [(unlinked_id, unlinked_id, None) for unlinked_id in (5, 6, 7)]
    assert_rows(linked_df.select("cod_cliente", "master_id", "evidence"), expected)
