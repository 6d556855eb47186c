"""Detection of likely duplicate claims: one accident filed under different claim ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.ordering import with_sequence_columns
from apolaris.operators.rows import all_not_null, last_per_key
from apolaris.operators.skew import HotKeys
from apolaris.plans.staging import stage_claims, with_city
from apolaris.sources.extracts import CAR, CLAIMS


def get_latest_claims(
    claims: DataFrame, columns: Sequence[str] = (CAR, "cidade", "claim_date")
) -> DataFrame:
    """Return the staged ``columns`` of the latest row per claim id, since claims are resent with corrections."""
    order_by = ["recebido_em", "linha"]
    claims_with_id = claims.filter(all_not_null("cod_sinistro"))
    staged = stage_claims(claims_with_id).select("cod_sinistro", *order_by, *columns)
    hot_keys = HotKeys.of(claims_with_id, "cod_sinistro")
    return hot_keys.per_key(
        staged, lambda df: last_per_key(df, ["cod_sinistro"], order_by)
    )


def find_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Return claims dated at most one day after the previous claim for the same car and city."""
    latest_claims = (
        get_latest_claims(claims)
        .filter(all_not_null(CAR, "claim_date"))
        .drop("recebido_em", "linha")
    )
    ordered = with_sequence_columns(
        latest_claims,
        HotKeys.of(with_city(claims), CAR, "cidade"),
        ["claim_date", "cod_sinistro"],
        previous={"previous_claim": "cod_sinistro", "previous_date": "claim_date"},
    )
    return (
        ordered.withColumn("days_apart", F.datediff("claim_date", "previous_date"))
        .filter(F.col("days_apart") <= 1)
        .select(
            "cod_sinistro", "previous_claim", CAR, "cidade", "claim_date", "days_apart"
        )
    )


def duplicate_claim_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims in ``data_dir`` that may duplicate another claim under a new id."""
    return find_duplicate_claims(CLAIMS.read(spark, data_dir))
