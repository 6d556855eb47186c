"""Segment clients by their car, policy and claim counts."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.evaluation import has_rows, materialise
from apolaris.operators.joins import equi_join
from apolaris.plans.claims_fact import Tables
from apolaris.plans.star import Star
from apolaris.reports.clients import claims_per_client, policies_per_client
from apolaris.session import run_concurrently

FEATURE_COLUMNS = ["cars", "policies", "claims"]
NUM_RESTARTS = 4


def segment_clients(star: Tables, num_segments: int = 5) -> DataFrame:
    """Return the counts and k-means segment of each client in the policy fact. Segment 0 has the smallest clients.

    Counts are log-scaled. Many clients have identical counts, so clustering runs on the distinct points, weighted
    by their number of clients. The lowest-cost model from several restarts is used.
    """
    counts = equi_join(
        policies_per_client(star), claims_per_client(star), ["sk_cliente"], "left"
    )
    clients = materialise(
        counts.select("sk_cliente", *FEATURE_COLUMNS).fillna(0, ["claims"])
    )
    if not has_rows(clients):
        return clients.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array(*map(F.log1p, FEATURE_COLUMNS))).alias(
        "features"
    )
    points = materialise(
        clients.groupBy(*FEATURE_COLUMNS).count().orderBy(*FEATURE_COLUMNS)
    ).select(features, "count")
    params = {
        "k": num_segments,
        "weightCol": "count",
        "solver": "row",
        "maxIter": 50,
        "tol": 0.005,
    }
    estimators = [KMeans(seed=seed, **params) for seed in range(NUM_RESTARTS)]
    models = run_concurrently(
        clients.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = best_model.clusterCenters()
    cluster_order = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = (F.array_position(F.lit(cluster_order), F.col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(clients.select("*", features)).select(
        *clients.columns, segment.alias("segment")
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the clients in ``data_dir`` into five segments, from low-activity households to fleets."""
    return segment_clients(Star.read(spark, data_dir))
