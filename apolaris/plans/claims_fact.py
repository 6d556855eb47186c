"""The claims fact table: claim counts by day, city, brand, model, client and car.

A claim is allocated to every client who ever insured its car, once for each of that car's rows in the car extract.
Claims on uninsured cars are not allocated. The fact table's total therefore differs from the number of claims;
``quality.reconciliation`` accounts for the difference.
"""

from __future__ import annotations

from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.errors import BadDateError, EmptyFactError
from apolaris.functions.dates import date_key
from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import (
    many_to_many_join,
    left_many_to_many_join,
    lookup_join,
    salted_join,
)
from apolaris.operators.ordering import number_rows
from apolaris.operators.rows import all_not_null
from apolaris.operators.skew import HotKeys
from apolaris.periods import AS_OF_DAY
from apolaris.plans.dimensions import BRANDS, CITIES, MODELS
from apolaris.plans.staging import (
    clean_cars,
    filter_dated_claims,
    stage_claims,
    undated_claims,
)
from apolaris.session import run_concurrently
from apolaris.sources.extracts import CAR, CLAIMS, CLIENT, POLICIES, Extracts
from apolaris.sources.quarantine import Quarantine

CLAIMS_FACT = "fato_sinistros"
CLAIMS_GRAIN = [
    "sk_data",
    "sk_cidade",
    "sk_carro_marca",
    "sk_carro_modelo",
    "sk_cliente",
    "sk_carro",
]

# Fact tables reuse the source client and car ids, renamed to the warehouse column names.
SOURCE_KEYS = {CLIENT: "sk_cliente", CAR: "sk_carro"}


class Tables(Protocol):
    """Warehouse tables by name: a published release, a run in progress or a ``Star``."""

    def __getitem__(self, name: str) -> DataFrame: ...


def insured_links(policies: DataFrame) -> DataFrame:
    """Return the distinct car-client pairs that ever had a policy, regardless of policy dates."""
    return policies.filter(all_not_null(CAR, CLIENT)).select(CAR, CLIENT).distinct()


def car_variants(cars: DataFrame) -> DataFrame:
    """Return each car's cleaned brand and model combinations, with their extract row counts as ``copies``."""
    return (
        clean_cars(cars)
        .groupBy(F.col("id").alias(CAR), "marca", "modelo")
        .agg(F.count("*").alias("copies"))
    )


def join_links_to_variants(
    links: DataFrame, variants: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the rows that a claim on each car fans out to: one per client and variant.

    A car without variants has ``known`` set to false and counts as one copy with a null brand and model.
    """
    joined = salted_join(links, variants, [CAR], "left", hot=hot_keys)
    return joined.withColumns(
        {"known": F.col("copies").isNotNull(), "copies": F.coalesce("copies", F.lit(1))}
    )


def build_keyed_pairings(
    links: DataFrame, variants: DataFrame, dimensions: Tables, link_source: DataFrame
) -> DataFrame:
    """Materialise ``join_links_to_variants`` with brand and model keys, dropping rows with no dimension match.

    Hot car keys are detected on ``link_source``, the DataFrame that the links were derived from.
    """
    hot_keys, brands, models = run_concurrently(
        links.sparkSession,
        partial(HotKeys.of, link_source, CAR),
        lambda: materialise(BRANDS.keys(dimensions[BRANDS.name])),
        lambda: materialise(MODELS.keys(dimensions[MODELS.name])),
    )
    pairings = lookup_join(
        lookup_join(
            join_links_to_variants(links, variants, hot_keys), brands, ["marca"]
        ),
        models,
        ["modelo"],
    )
    return materialise(
        pairings.select(CAR, CLIENT, BRANDS.fact_key, MODELS.fact_key, "copies")
    )


def keyed_pairings(extracts: Extracts, dimensions: Tables) -> DataFrame:
    """Run ``build_keyed_pairings`` for all insured cars in the extracts."""
    return build_keyed_pairings(
        insured_links(extracts.policies),
        car_variants(extracts.cars),
        dimensions,
        extracts.policies,
    )


def filter_countable_claims(claims: DataFrame) -> DataFrame:
    """Return the staged claims that have a car and a valid date, adding the date key as ``sk_data``."""
    return filter_dated_claims(claims.filter(all_not_null(CAR))).withColumn(
        "sk_data", date_key("claim_date")
    )


def count_per_car_day(countable_claims: DataFrame, city_col: str) -> DataFrame:
    """Count claims with a non-null id per day, city and car. Also supports streaming DataFrames."""
    return countable_claims.groupBy("sk_data", city_col, CAR).agg(
        F.count("cod_sinistro").alias("claims")
    )


def allocate_claims(
    counts: DataFrame, pairings: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Fan out claim counts into fact rows. Both sides are already aggregated, so the resulting rows are unique."""
    allocated = many_to_many_join(
        counts, materialise(pairings), [CAR], hot_left=hot_keys
    )
    with_measure = allocated.withColumn(
        "qtde_sinistros", F.col("claims") * F.col("copies")
    )
    return with_measure.drop("claims", "copies").withColumnsRenamed(SOURCE_KEYS)


def count_and_allocate_claims(
    claims_with_city: DataFrame, pairings: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Count and allocate claims that already have a city key, using a single shuffle by car for both steps.

    Hot car keys skip that shuffle so that aggregation reduces their rows first.
    """
    is_hot = hot_keys.ways() > 1
    by_car = claims_with_city.filter(~is_hot).repartition(
        hot_keys.tasks(claims_with_city.sparkSession), CAR
    )
    non_skewed = allocate_claims(
        count_per_car_day(by_car, CITIES.fact_key), pairings, HotKeys()
    )
    if not hot_keys:
        return non_skewed
    hot_counts = count_per_car_day(claims_with_city.filter(is_hot), CITIES.fact_key)
    return non_skewed.unionByName(
        allocate_claims(hot_counts, pairings.filter(is_hot), hot_keys)
    )


def count_claims(extracts: Extracts, saved: Tables | None = None) -> DataFrame:
    """Build the fact rows without row ids, taking keys from the ``saved`` dimensions or else from the extracts.

    Frequent cities are resolved to keys before the first shuffle. Claim ids are only counted, so a non-null flag
    is shuffled in their place.
    """
    has_id = F.when(all_not_null("cod_sinistro"), True).alias("cod_sinistro")
    claims = filter_countable_claims(extracts.claims).select(
        "sk_data", "local_sinistro", CAR, has_id
    )
    claims_with_city, pairings, hot_keys = run_concurrently(
        claims.sparkSession,
        lambda: CITIES.add_key_by_spelling(
            claims, extracts.claims, saved and saved[CITIES.name]
        ),
        partial(keyed_pairings, extracts, saved or build_value_dimensions(extracts)),
        partial(HotKeys.of, extracts.claims, CAR),
    )
    return count_and_allocate_claims(claims_with_city, pairings, hot_keys).select(
        *CLAIMS_GRAIN, "qtde_sinistros"
    )


def build_claims_fact(extracts: Extracts, saved: Tables | None = None) -> DataFrame:
    """Build the fact table, numbered from 1 in key order. Raises ``EmptyFactError`` if no claim can be allocated."""
    empty_error = EmptyFactError(CLAIMS_FACT, "no dated claim is on an insured car")
    return number_rows(
        count_claims(extracts, saved), CLAIMS_GRAIN, "id_sinistro", if_empty=empty_error
    )


def quarantine_claims(claims: DataFrame, quarantine: Quarantine) -> None:
    """Quarantine every claim without a valid date, including those the fact table would exclude anyway."""
    quarantine.hold(CLAIMS.table, undated_claims(claims), BadDateError)


def build_value_dimensions(extracts: Extracts) -> Tables:
    """Build the brand and model dimensions directly from the extracts, for key lookups."""
    return {dim.name: dim.build(extracts.cars, AS_OF_DAY) for dim in (BRANDS, MODELS)}


def with_car_rows(claims: DataFrame, cars: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Left join each claim to every extract row for its car, adding the row number and cleaned brand and model."""
    cars_with_id = clean_cars(cars).filter(all_not_null("id"))
    car_rows = cars_with_id.select(
        F.col("id").alias(CAR), F.col("linha").alias("car_linha"), "marca", "modelo"
    )
    return left_many_to_many_join(claims, car_rows, [CAR], hot_keys)


def with_clients(
    claims: DataFrame, policies: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join each claim to every distinct client, including null, with a policy row for its car."""
    return left_many_to_many_join(
        claims,
        policies.filter(all_not_null(CAR)).select(CAR, CLIENT).distinct(),
        [CAR],
        hot_keys,
    )


def drill_through_claims(extracts: Extracts) -> DataFrame:
    """Return the fact table's detail rows before aggregation. All claims are kept; unmatched lookups yield nulls."""
    hot_keys = HotKeys.of(extracts.claims, CAR)
    dimensions = build_value_dimensions(extracts)
    with_city = CITIES.add_key_by_spelling(
        stage_claims(extracts.claims), extracts.claims, how="left"
    )
    claims = with_city.select(
        "linha",
        "cod_sinistro",
        date_key("claim_date").alias("sk_data"),
        CITIES.fact_key,
        CAR,
    )
    detail = with_clients(
        with_car_rows(claims, extracts.cars, hot_keys), extracts.policies, hot_keys
    )
    for dimension in (BRANDS, MODELS):
        detail = dimension.add_key(detail, dimensions[dimension.name], "left")
    return detail.withColumnsRenamed(SOURCE_KEYS).select(
        "linha", "car_linha", "cod_sinistro", *CLAIMS_GRAIN
    )


def build_bridge(policies: DataFrame) -> DataFrame:
    """Build the client-car bridge table, with policy row counts and weights that split each car among its clients."""
    pairs = policies.groupBy(CLIENT, CAR).agg(F.count("*").alias("policy_rows"))
    owner_counts = pairs.groupBy(CAR).agg(F.count(CLIENT).alias("owners"))
    weight = F.when(all_not_null(CLIENT), 1 / F.col("owners"))
    bridge = salted_join(
        pairs, owner_counts, [CAR], "left", hot=HotKeys.of(policies, CAR)
    )
    return bridge.select(
        CLIENT, CAR, "policy_rows", weight.alias("weight")
    ).withColumnsRenamed(SOURCE_KEYS)


def fato_sinistros(
    spark: SparkSession, data_dir: str, quarantine: Quarantine | None = None
) -> DataFrame:
    """Build the claims fact table from ``data_dir``. Undated claims are quarantined, which raises in strict mode."""
    extracts = Extracts.read(spark, data_dir)
    _, fact = run_concurrently(
        spark,
        partial(
            quarantine_claims,
            extracts.claims,
            quarantine or Quarantine.temporary(spark),
        ),
        partial(build_claims_fact, extracts),
    )
    return fact


def claim_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every claim in ``data_dir`` with its car rows, clients and dimension keys."""
    return drill_through_claims(Extracts.read(spark, data_dir))


def client_car_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted bridge table between the clients in ``data_dir`` and the cars they ever insured."""
    return build_bridge(POLICIES.read(spark, data_dir))
