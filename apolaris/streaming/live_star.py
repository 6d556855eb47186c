"""Streaming updates to the claims fact, the policy fact and the city dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import equi_join
from apolaris.periods import AS_OF
from apolaris.plans.claims_fact import (
    count_per_car_day,
    filter_countable_claims,
    allocate_claims,
    keyed_pairings,
)
from apolaris.plans.policy_fact import POLICY_GRAIN, count_policies
from apolaris.plans.staging import misdated_policies, undated_claims, with_city
from apolaris.plans.star import Star
from apolaris.sources.extracts import CLAIMS, POLICIES, Extracts
from apolaris.sources.store import Snapshot, Table
from apolaris.streaming.job import StreamJob, stream_extract

LIVE_CLAIMS_FACT = Table(
    "fato_sinistros",
    "sk_data int, cidade string, sk_carro_marca bigint, sk_carro_modelo bigint, sk_cliente bigint, sk_carro bigint, "
    "qtde_sinistros bigint",
    keys=(
        "sk_data",
        "cidade",
        "sk_carro_marca",
        "sk_carro_modelo",
        "sk_cliente",
        "sk_carro",
    ),
)
LIVE_POLICY_FACT = Table(
    "fato_apolices",
    "sk_cliente bigint, sk_carro bigint, qtde_apolices bigint, qtde_apolices_vigentes bigint, "
    "last_received timestamp_ntz",
    keys=tuple(POLICY_GRAIN),
)
LIVE_CITIES = Table(
    "dim_cidades",
    "cidade string, id_cidade bigint, first_received timestamp_ntz, claim_rows bigint",
    keys=("cidade",),
)


def start_claims_fact(job: StreamJob, claims: DataFrame, loaded: Extracts) -> StreamJob:
    """Allocate streaming claims to the cars and policies in ``loaded``, which must not change during the job.

    The stream counts claims per day, city and car; only the counts updated by a micro-batch are expanded into fact
    rows. Cities are keyed by name because their ids are not known in advance.
    """
    pairings = keyed_pairings(loaded, Star(job.spark, loaded))

    def compute_changes(counts: DataFrame, _: Snapshot) -> dict[Table, DataFrame]:
        return {LIVE_CLAIMS_FACT: allocate_claims(materialise(counts), pairings)}

    job.quarantine(undated_claims(claims))
    return job.maintain(
        count_per_car_day(filter_countable_claims(claims), "cidade"), compute_changes
    )


def start_policy_fact(
    job: StreamJob, policies: DataFrame, as_of: datetime
) -> StreamJob:
    """Count streaming policies per client and car.

    Expiry is evaluated at ``as_of``; restarting with a different value fails.
    """
    job.keep_setting("as_of", as_of.isoformat())
    counts = count_policies(
        policies, as_of, F.max("recebido_em").alias("last_received")
    )
    job.quarantine(misdated_policies(policies))
    return job.maintain(counts, lambda updates, _: {LIVE_POLICY_FACT: updates})


def start_city_dimension(job: StreamJob, claims: DataFrame) -> StreamJob:
    """Upsert the city dimension. A city's id is its lowest line number in its first micro-batch and never changes."""
    cities = (
        with_city(claims)
        .groupBy("cidade")
        .agg(
            F.min("linha").alias("first_linha"),
            F.min("recebido_em").alias("first_received"),
            F.count("*").alias("claim_rows"),
        )
    )

    def compute_changes(
        updates: DataFrame, snapshot: Snapshot
    ) -> dict[Table, DataFrame]:
        existing_ids = snapshot.read(LIVE_CITIES).select("cidade", "id_cidade")
        joined = equi_join(updates, existing_ids, ["cidade"], "left", null_safe=True)
        return {
            LIVE_CITIES: joined.withColumn(
                "id_cidade", F.coalesce("id_cidade", "first_linha")
            )
        }

    return job.maintain(cities, compute_changes)


def stream_claims_fact(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the claims available in ``data_dir`` and return the stored claims fact."""
    claims = stream_extract(spark, data_dir, CLAIMS)
    job = start_claims_fact(
        StreamJob(spark, job_dir), claims, Extracts.read(spark, data_dir)
    )
    return job.wait().read(LIVE_CLAIMS_FACT)


def stream_policy_fact(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Stream the policies available in ``data_dir`` and return the stored policy fact."""
    job = start_policy_fact(
        StreamJob(spark, job_dir), stream_extract(spark, data_dir, POLICIES), as_of
    )
    return job.wait().read(LIVE_POLICY_FACT)


def stream_city_dimension(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream the claims available in ``data_dir`` and return the stored city dimension."""
    job = start_city_dimension(
        StreamJob(spark, job_dir), stream_extract(spark, data_dir, CLAIMS)
    )
    return job.wait().read(LIVE_CITIES)
