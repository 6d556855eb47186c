"""Connected components and risk propagation on the bipartite graph of clients and every car they have insured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.evaluation import materialise
from apolaris.operators.graph import build_shared_value_edges, with_component_aggregates
from apolaris.operators.joins import equi_join, salted_join
from apolaris.operators.rows import all_not_null, union_all
from apolaris.operators.skew import HotKeys
from apolaris.plans.claims_fact import insured_links
from apolaris.sources.extracts import CAR, CLAIMS, CLIENT, POLICIES

PROPAGATION_STEPS = 10
OWN_SCORE_WEIGHT = 0.5


def find_networks(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Assign each client to a network connected by shared cars, with its client, car and claim row counts."""
    links = materialise(insured_links(policies))

    # All clients of a car are in one component, so attribute the car and its claims to the minimum client id.
    min_client_per_car = links.groupBy(CAR).agg(F.min(CLIENT).alias(CLIENT))
    car_claims = equi_join(
        min_client_per_car,
        claims.groupBy(CAR).agg(F.count("*").alias("claims")),
        [CAR],
        "left",
    )
    clients = (
        union_all([car_claims, links.select(CLIENT)])
        .groupBy(CLIENT)
        .agg(
            F.count(CAR).alias("cars"),
            F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"),
        )
    )
    return with_component_aggregates(
        clients,
        CLIENT,
        build_shared_value_edges(links, CLIENT, [CAR]),
        F.min(CLIENT).alias("network_id"),
        F.count("*").alias("network_clients"),
        F.sum("cars").alias("network_cars"),
        F.sum("claims").alias("network_claims"),
    ).drop("cars", "claims")


def propagate_risk(
    policies: DataFrame, claims: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Compute each insured car's own claim score and its risk score after propagation through shared clients.

    Each step scores a client as the mean of its cars, then scores a car as a weighted average of its own score and
    the mean of its clients. To handle skew, a fleet's links are salted and its mean is computed from partial sums.
    """
    own_score = F.log1p(F.count_distinct("cod_sinistro")).alias("own_score")
    claim_scores = claims.filter(all_not_null(CAR)).groupBy(CAR).agg(own_score)
    joined = salted_join(
        insured_links(policies),
        claim_scores,
        [CAR],
        "left",
        hot=HotKeys.of(policies, CAR),
    )
    links = materialise(joined.fillna(0.0, ["own_score"]))
    hot_cars = HotKeys.of(links, CAR)
    hot_clients = HotKeys.of(links, CLIENT)
    weighted_score = OWN_SCORE_WEIGHT * F.first("own_score") + (
        1 - OWN_SCORE_WEIGHT
    ) * F.avg("client_score")

    scored_links = links.withColumn("risk_score", F.col("own_score"))
    car_scores = scored_links.drop(CLIENT).distinct()
    for _ in range(steps):
        client_scores = scored_links.groupBy(CLIENT).agg(
            F.avg("risk_score").alias("client_score")
        )
        car_scores = materialise(
            salted_join(links, client_scores, [CLIENT], hot=hot_clients)
            .groupBy(CAR)
            .agg(
                F.first("own_score").alias("own_score"),
                weighted_score.alias("risk_score"),
            )
        )
        scored_links = salted_join(
            links, car_scores.drop("own_score"), [CAR], hot=hot_cars
        )
    return car_scores


def client_car_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of clients in ``data_dir`` who have insured the same cars, for fraud review."""
    return find_networks(POLICIES.read(spark, data_dir), CLAIMS.read(spark, data_dir))


def claim_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a risk score for each car in ``data_dir`` that accounts for its owners' other cars."""
    return propagate_risk(POLICIES.read(spark, data_dir), CLAIMS.read(spark, data_dir))
