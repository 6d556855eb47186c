"""Reports with one row per client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.operators.joins import lookup_join
from apolaris.operators.ordering import number_rows
from apolaris.operators.rows import all_not_null
from apolaris.plans.claims_fact import CLAIMS_FACT, Tables
from apolaris.plans.policy_fact import POLICY_FACT
from apolaris.plans.star import Star


def policies_per_client(star: Tables) -> DataFrame:
    """Count each client's cars, policies and expired policies in the policy fact."""
    return (
        star[POLICY_FACT]
        .groupBy("sk_cliente")
        .agg(
            F.count("*").alias("cars"),
            F.sum("qtde_apolices").alias("policies"),
            F.sum("qtde_apolices_vigentes").alias("expired_policies"),
        )
    )


def claims_per_client(star: Tables) -> DataFrame:
    """Sum each client's claims in the claims fact."""
    return (
        star[CLAIMS_FACT]
        .groupBy("sk_cliente")
        .agg(F.sum("qtde_sinistros").alias("claims"))
    )


def summarise_clients(star: Tables) -> DataFrame:
    """Summarise the client dimension and both fact tables into one row per client.

    Each table is aggregated to one row per client before the join to avoid fan-out.
    """
    clients = (
        star["dim_clientes"]
        .filter(all_not_null("id_cliente"))
        .groupBy(F.col("id_cliente").alias("sk_cliente"))
        .agg(F.count("*").alias("dimension_rows"), F.min("nome").alias("nome"))
    )
    claim_stats = (
        star[CLAIMS_FACT]
        .groupBy("sk_cliente")
        .agg(
            F.sum("qtde_sinistros").alias("claims"),
            F.count_distinct("sk_cidade").alias("claim_cities"),
            F.max("sk_data").alias("last_claim_key"),
        )
    )
    return (
        clients.join(policies_per_client(star), "sk_cliente", "full")
        .join(claim_stats, "sk_cliente", "full")
        .fillna(
            0,
            [
                "dimension_rows",
                "cars",
                "policies",
                "expired_policies",
                "claims",
                "claim_cities",
            ],
        )
        .withColumnRenamed("sk_cliente", "id_cliente")
    )


def rank_clients(star: Tables) -> DataFrame:
    """Rank clients with claims by descending claim count, with the running total and cumulative share of claims.

    Tied clients contribute equal amounts, so the running total is derived from a client's row number and a lookup
    table of distinct claim counts. N claims yield at most sqrt(2N) distinct counts, and only those rows go through
    the single-partition window.
    """
    claims = F.col("claims")
    ranked = number_rows(
        claims_per_client(star).filter(claims > 0),
        [claims.desc(), "sk_cliente"],
        "place",
    )
    w_prior = Window.orderBy(claims.desc()).rowsBetween(Window.unboundedPreceding, -1)
    w_all = w_prior.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tie_groups = (
        ranked.groupBy("claims")
        .agg(F.min("place").alias("claims_rank"), F.sum(claims).alias("tied_claims"))
        .withColumns(
            {
                "claims_above": F.sum("tied_claims").over(w_prior),
                "total": F.sum("tied_claims").over(w_all),
            }
        )
    )
    running_total = F.coalesce("claims_above", F.lit(0)) + claims * (
        F.col("place") - F.col("claims_rank") + 1
    )
    return lookup_join(ranked, tie_groups, ["claims"]).select(
        "sk_cliente",
        "claims",
        "place",
        "claims_rank",
        running_total.alias("running_claims"),
        (running_total / F.col("total")).alias("running_share"),
    )


def client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cars, policies and claims of each client in ``data_dir``."""
    return summarise_clients(Star.read(spark, data_dir))


def client_claim_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Pareto analysis of claims by client, for the extracts in ``data_dir``."""
    return rank_clients(Star.read(spark, data_dir))
