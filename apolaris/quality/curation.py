"""The curated claims star schema, with data quality corrections applied.

The standard claims fact counts every row for every client. The curated fact has one row per accident, with its
corrected city, the policy that covered it and the resolved policyholder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.coverage.claim_matching import match_car_records, match_policies
from apolaris.errors import UnbalancedLoadError
from apolaris.functions.dates import date_key
from apolaris.functions.text import ungarble
from apolaris.identity.duplicate_claims import get_latest_claims, find_duplicate_claims
from apolaris.identity.resolution import resolve_people
from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import equi_join, lookup_join, salted_join
from apolaris.plans.dimensions import VALUE_DIMENSIONS
from apolaris.plans.staging import with_city
from apolaris.plans.star import with_dimension_members
from apolaris.quality.spelling import suggest_city_spellings
from apolaris.session import create_scratch_folder, run_concurrently
from apolaris.sources.extracts import CAR, CLAIMS, CLIENT, Extracts
from apolaris.sources.quarantine import Quarantine
from apolaris.sources.warehouse import Release, Warehouse

CURATED_FACT = "fato_sinistros_curados"
PEOPLE = "mapa_pessoas"


def with_rejection_reason(claims: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each claim row. The reason is null for accepted rows."""
    duplicates = find_duplicate_claims(claims).select("cod_sinistro", "previous_claim")
    latest_claims = equi_join(
        get_latest_claims(claims), duplicates, ["cod_sinistro"], "left"
    )
    check_results = latest_claims.select(
        "linha", "claim_date", "previous_claim", F.lit(True).alias("is_current")
    )
    reason = (
        F.when(F.col("cod_sinistro").isNull(), "no_id")
        .when(F.col("is_current").isNull(), "superseded")
        .when(F.col("claim_date").isNull(), "undated")
        .when(F.col(CAR).isNull(), "no_car")
        .when(F.col("previous_claim").isNotNull(), "filed_twice")
    )
    return equi_join(claims, check_results, ["linha"], "left").select(
        *claims.columns, reason.alias("reason")
    )


def corrected_cities(claims: DataFrame) -> DataFrame:
    """Map each ``local_sinistro`` to a ``cidade`` by repairing mojibake, cleaning and standardising the spelling."""
    spelling_counts = claims.groupBy(
        F.col("local_sinistro").alias("as_written")
    ).count()
    decoded_city = F.coalesce(ungarble(F.col("as_written")), "as_written")
    repaired = materialise(spelling_counts.withColumn("local_sinistro", decoded_city))
    suggestions = lookup_join(
        with_city(repaired), suggest_city_spellings(repaired), ["cidade"], "left"
    )
    return suggestions.select("as_written", F.coalesce("suggested", "cidade")).toDF(
        "local_sinistro", "cidade"
    )


def publish_curated_claims(warehouse: Warehouse, extracts: Extracts) -> Release:
    """Publish the curated fact, its three dimensions and the client-to-person mapping as a separate warehouse.

    Rejected claims are quarantined with a reason. Nothing is published unless the loaded and quarantined row counts
    reconcile with the source row count.
    """
    spark = warehouse.spark
    run = warehouse.begin_run()
    checked_claims, cities, _ = run_concurrently(
        spark,
        lambda: materialise(with_rejection_reason(extracts.claims)),
        lambda: materialise(corrected_cities(extracts.claims)),
        lambda: run.save(
            PEOPLE, resolve_people(extracts.clients).select("cod_cliente", "person_id")
        ),
    )
    quarantined = Quarantine(run.quarantine_folder).hold(
        CLAIMS.table, checked_claims.filter(F.col("reason").isNotNull())
    )
    fact = denormalised = materialise(
        _build_denormalised_fact(
            checked_claims.filter(F.col("reason").isNull()),
            extracts,
            cities,
            run[PEOPLE],
        )
    )

    dimension_tables = {
        dim.name: denormalised.groupBy(dim.member).agg(
            F.min("linha").alias(dim.id_column)
        )
        for dim in VALUE_DIMENSIONS
    }
    run_concurrently(
        spark,
        *[partial(run.save, *dimension) for dimension in dimension_tables.items()],
    )
    for dimension in VALUE_DIMENSIONS:
        fact = dimension.add_key(fact, run[dimension.name]).drop(dimension.member)
    run.save(CURATED_FACT, fact)

    loaded_count, quarantined_count, source_count = run_concurrently(
        spark, run[CURATED_FACT].count, quarantined.count, extracts.claims.count
    )
    if loaded_count + quarantined_count != source_count:
        raise UnbalancedLoadError(
            CLAIMS.table,
            f"{loaded_count} rows loaded and {quarantined_count} quarantined, but {source_count} read",
        )
    return run.publish([CURATED_FACT, *dimension_tables, PEOPLE])


def _build_denormalised_fact(
    claims: DataFrame, extracts: Extracts, cities: DataFrame, people: DataFrame
) -> DataFrame:
    """Build the fact rows with dimension members in place of their surrogate keys."""
    car_columns = ["marca", "modelo"]
    cars = match_car_records(claims, extracts.cars, car_columns).select(
        "linha", "claim_date", *car_columns
    )
    policies = materialise(
        match_policies(claims, extracts.policies).select("linha", "cod_apolice", CLIENT)
    )
    policyholders = salted_join(
        policies, people.toDF(CLIENT, "person_id"), [CLIENT], "left"
    )
    claims_with_city = lookup_join(claims, cities, ["local_sinistro"])
    return equi_join(
        equi_join(claims_with_city, cars, ["linha"]), policyholders, ["linha"]
    ).select(
        "cod_sinistro",
        "linha",
        date_key("claim_date").alias("sk_data"),
        F.col(CAR).alias("sk_carro"),
        *[dim.member for dim in VALUE_DIMENSIONS],
        "cod_apolice",
        F.coalesce("person_id", CLIENT).alias("person_id"),
    )


def load_curated_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the curated claims star schema from ``data_dir`` and return its fact table with the dimension members."""
    warehouse = Warehouse(spark, output or create_scratch_folder(spark, "curated"))
    release = publish_curated_claims(warehouse, Extracts.read(spark, data_dir))
    return with_dimension_members(
        release[CURATED_FACT], release, *VALUE_DIMENSIONS
    ).select(
        "cod_sinistro",
        "linha",
        "sk_data",
        "sk_carro",
        "cidade",
        "marca",
        "modelo",
        "cod_apolice",
        "person_id",
    )
