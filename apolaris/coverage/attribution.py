"""Comparison of three methods for attributing claims to clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.coverage.claim_matching import match_policies
from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import salted_join
from apolaris.operators.rows import all_not_null, union_all
from apolaris.plans.claims_fact import Tables, build_bridge
from apolaris.plans.star import Star
from apolaris.reports.clients import claims_per_client
from apolaris.sources.extracts import CAR, CLIENT, Extracts


def attribute_claims(extracts: Extracts, star: Tables) -> DataFrame:
    """Count each client's claims three ways: from the fact table, by bridge weight, and by policy in force.

    The fact table attributes a claim in full to every client who ever insured the car. The other two methods count
    each claim at most once, so they show how much the fact table overcounts. All three use only rows with a valid
    date and a claim id.
    """
    claims = extracts.claims.filter(all_not_null("cod_sinistro"))
    matched = materialise(
        match_policies(claims, extracts.policies)
        .filter("status != 'undated'")
        .select(CAR, CLIENT)
    )
    claims_per_car = matched.groupBy(F.col(CAR).alias("sk_carro")).count()
    bridge = materialise(build_bridge(extracts.policies).filter(all_not_null("weight")))
    attributions = [
        claims_per_client(star).withColumnRenamed("claims", "fact_claims"),
        salted_join(bridge, claims_per_car, ["sk_carro"]).select(
            "sk_cliente", (F.col("weight") * F.col("count")).alias("shared_claims")
        ),
        matched.filter(all_not_null(CLIENT)).select(
            F.col(CLIENT).alias("sk_cliente"), F.lit(1).alias("covered_claims")
        ),
    ]
    combined = union_all(attributions)
    return (
        combined.groupBy("sk_cliente")
        .agg(*[F.sum(name).alias(name) for name in combined.columns[1:]])
        .fillna(0)
    )


def client_claim_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare claim counts per client in ``data_dir`` to show how much the claims fact overcounts."""
    extracts = Extracts.read(spark, data_dir)
    return attribute_claims(extracts, Star(spark, extracts))
