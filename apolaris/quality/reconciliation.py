"""Star schema reconciliation: rejected claims, join fan-out and orphan foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.dates import month_key
from apolaris.operators.joins import equi_join, salted_join
from apolaris.operators.rows import all_not_null, union_all
from apolaris.operators.skew import HotKeys
from apolaris.plans.claims_fact import CLAIMS_FACT, Tables, insured_links
from apolaris.plans.policy_fact import POLICY_FACT
from apolaris.plans.staging import stage_claims
from apolaris.plans.star import FACT_MEASURES, Star
from apolaris.sources.extracts import CAR, CLAIMS, CLIENT, Extracts
from apolaris.sources.quarantine import Quarantine

# Foreign keys copied from the source without a dimension lookup, and the dimension columns they reference.
UNENFORCED_FOREIGN_KEYS = {
    CLAIMS_FACT: ["sk_carro", "sk_cliente", "sk_data"],
    POLICY_FACT: ["sk_carro", "sk_cliente"],
}
FOREIGN_KEY_TARGETS = {
    "sk_carro": ("dim_carros", "id_carro"),
    "sk_cliente": ("dim_clientes", "id_cliente"),
    "sk_data": ("dim_calendario", "id_calendario"),
}


def _has_null_members(cars: DataFrame) -> Column:
    """Check whether both a null brand and a null model exist, so unknown cars can be counted under those members."""
    return cars.agg(
        (F.count("marca") < F.count("*")) & (F.count("modelo") < F.count("*"))
    ).scalar()


def annotate_claims(extracts: Extracts) -> DataFrame:
    """Annotate each staged claim with its car's ``car_rows`` and ``clients`` counts and any rejection ``reason``."""
    car_ids = extracts.cars.filter(all_not_null("id")).select(F.col("id").alias(CAR))
    per_car = (
        union_all([car_ids, insured_links(extracts.policies)])
        .groupBy(CAR)
        .agg(
            F.count_if(F.col(CLIENT).isNull()).alias("car_rows"),
            F.count(CLIENT).alias("clients"),
        )
        .filter(F.col("clients") > 0)
    )
    rejection_reason = (
        F.when(F.col("data_sinistro").isNull(), "null_date")
        .when(F.col("claim_date").isNull(), "bad_date")
        .when(F.col(CAR).isNull(), "null_car")
        .when(F.col("clients").isNull(), "no_client")
        .when(
            (F.col("car_rows") == 0) & ~_has_null_members(extracts.cars), "unknown_car"
        )
        .when(F.col("cod_sinistro").isNull(), "null_claim_id")
    )
    claims = salted_join(
        stage_claims(extracts.claims),
        per_car,
        [CAR],
        "left",
        hot=HotKeys.of(extracts.claims, CAR),
    )
    return claims.withColumn("reason", rejection_reason)


def find_rejected_claims(extracts: Extracts) -> DataFrame:
    """Return the raw claim rows excluded from the fact total, each with the first matching rejection reason."""
    return (
        annotate_claims(extracts)
        .filter(all_not_null("reason"))
        .select("linha", *CLAIMS.columns, "reason")
    )


def reconcile_claims(extracts: Extracts, star: Tables) -> DataFrame:
    """Reconcile monthly source row counts, rejections and join fan-out against the claims fact total.

    The two sides are computed independently, so a release that no longer matches the extracts will not reconcile.
    """
    is_accepted = F.col("reason").isNull()
    car_fanout = F.greatest("car_rows", F.lit(1))
    source_counts = annotate_claims(extracts).select(
        month_key("claim_date").alias("claim_month"),
        F.lit(1).alias("raw_rows"),
        F.when(~is_accepted, 1).alias("lost_rows"),
        F.when(is_accepted, car_fanout - 1).alias("added_by_car_repeats"),
        F.when(is_accepted, car_fanout * (F.col("clients") - 1)).alias(
            "added_by_clients"
        ),
    )
    fact_counts = star[CLAIMS_FACT].select(
        F.floor(F.col("sk_data") / 100).cast("int").alias("claim_month"),
        F.col("qtde_sinistros").alias("fact_total"),
    )
    combined = union_all([source_counts, fact_counts])
    return combined.groupBy("claim_month").agg(
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in combined.columns[1:]
        ]
    )


def find_orphan_keys(star: Tables) -> DataFrame:
    """Return the orphan car, client and date keys in the fact tables, with their row counts and measure totals."""
    fact_keys = union_all(
        star[fact]
        .select(
            F.lit(fact).alias("table_name"),
            F.col(FACT_MEASURES[fact]).alias("measure"),
            *keys,
        )
        .unpivot(["table_name", "measure"], keys, "key_column", "key_value")
        for fact, keys in UNENFORCED_FOREIGN_KEYS.items()
    )
    key_totals = fact_keys.groupBy("table_name", "key_column", "key_value").agg(
        F.count("*").alias("fact_rows"), F.sum("measure").alias("measure_total")
    )
    dimension_keys = union_all(
        star[dimension]
        .select(F.lit(key).alias("key_column"), F.col(id_column).alias("key_value"))
        .distinct()
        for key, (dimension, id_column) in FOREIGN_KEY_TARGETS.items()
    )
    return equi_join(
        key_totals, dimension_keys, ["key_column", "key_value"], "left_anti"
    )


def rejected_claims(
    spark: SparkSession, data_dir: str, quarantine: Quarantine | None = None
) -> DataFrame:
    """Write the claims in ``data_dir`` excluded from the fact total to a quarantine table, and return that table."""
    rejected = find_rejected_claims(Extracts.read(spark, data_dir))
    return (quarantine or Quarantine.temporary(spark)).hold("rejected_claims", rejected)


def claims_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the claims fact with the source claim rows in ``data_dir``, by month."""
    extracts = Extracts.read(spark, data_dir)
    return reconcile_claims(extracts, Star(spark, extracts))


def dangling_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the star schema for ``data_dir``. An empty result means no violations."""
    return find_orphan_keys(Star.read(spark, data_dir))
