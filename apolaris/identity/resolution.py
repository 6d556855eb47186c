"""Deterministic entity resolution for client and vehicle ids using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.cpf import cpf_digits, is_placeholder, masked_digit_variants
from apolaris.functions.text import normalise_alphanumeric, normalise_name
from apolaris.operators.evaluation import materialise, with_columns_once
from apolaris.operators.graph import build_shared_value_edges, with_component_aggregates
from apolaris.operators.joins import salted_join
from apolaris.operators.rows import all_not_null, union_all
from apolaris.sources.extracts import CARS, CLIENTS

# A chassis number or plate of any other length is a placeholder or a typo, and is excluded from matching.
CHASSIS_LENGTH = 17
PLATE_LENGTH = 7


def resolve_people(clients: DataFrame) -> DataFrame:
    """Cluster client ids by person, returning each id with its cluster's minimum id and size.

    Ids are linked if they have the same CPF, or the same name and CPFs that differ by one digit.
    """
    clients_with_id = clients.filter(all_not_null("cod_cliente"))
    records = with_columns_once(
        clients_with_id, number=cpf_digits("cpf"), name=normalise_name("nome")
    )
    records_with_cpf = records.filter(~is_placeholder(F.col("number")))
    records = materialise(
        records_with_cpf.select("cod_cliente", "number", "name").distinct()
    )

    # Only names with multiple CPFs need checking for typos, and there are few of them.
    named_records = records.filter(F.col("name") != "")
    ambiguous_names = (
        named_records.groupBy("name")
        .agg(F.count_distinct("number").alias("numbers"))
        .filter("numbers > 1")
    )
    masked_cpfs = salted_join(
        named_records, ambiguous_names, ["name"], "left_semi"
    ).select(
        "cod_cliente",
        "name",
        F.explode(masked_digit_variants(F.col("number"))).alias("masked"),
    )
    cpf_edges = build_shared_value_edges(records, "cod_cliente", ["number"])
    edges = cpf_edges.union(
        build_shared_value_edges(masked_cpfs, "cod_cliente", ["name", "masked"])
    )
    aggs = [F.min("cod_cliente").alias("person_id"), F.count("*").alias("id_count")]
    return with_component_aggregates(
        clients_with_id.select("cod_cliente").distinct(), "cod_cliente", edges, *aggs
    )


def resolve_vehicles(cars: DataFrame) -> DataFrame:
    """Assign each car id to a group connected by shared chassis numbers or plates.

    Multiple ids with one chassis number are duplicate registrations. Multiple ids and chassis numbers suggest a
    cloned plate.
    """
    cars_with_id = cars.filter(all_not_null("id")).withColumnRenamed("id", "id_carro")
    length = F.length("code")
    codes_by_length = F.create_map(
        F.lit(CHASSIS_LENGTH),
        normalise_alphanumeric("chassi"),
        F.lit(PLATE_LENGTH),
        normalise_alphanumeric("placa"),
    )
    exploded = cars_with_id.select(
        "id_carro", F.explode(codes_by_length).alias("due_length", "code")
    )
    valid_codes = materialise(
        exploded.filter(length == F.col("due_length"))
        .select("id_carro", "code")
        .distinct()
    )

    # All cars that share a code are in one group, so attributing it to the minimum car id counts it once per group.
    min_id_per_code = valid_codes.groupBy("code").agg(
        F.min("id_carro").alias("id_carro")
    )
    nodes = (
        union_all([min_id_per_code, cars_with_id.select("id_carro")])
        .groupBy("id_carro")
        .agg(
            F.count_if(length == CHASSIS_LENGTH).alias("chassis"),
            F.count_if(length == PLATE_LENGTH).alias("plates"),
        )
    )
    groups = with_component_aggregates(
        nodes,
        "id_carro",
        build_shared_value_edges(valid_codes, "id_carro", ["code"]),
        F.min("id_carro").alias("group_id"),
        F.count("*").alias("group_cars"),
        F.sum("chassis").alias("group_chassis"),
        F.sum("plates").alias("group_plates"),
    )
    is_suspected_clone = (F.col("group_cars") > 1) & (F.col("group_chassis") > 1)
    return groups.drop("chassis", "plates").withColumn(
        "suspected_clone", is_suspected_clone
    )


def client_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the client ids in ``data_dir`` by person."""
    return resolve_people(CLIENTS.read(spark, data_dir))


def vehicle_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the car ids in ``data_dir`` to detect duplicate registrations and cloned plates."""
    return resolve_vehicles(CARS.read(spark, data_dir))
