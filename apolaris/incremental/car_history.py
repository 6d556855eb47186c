"""SCD Type 2 car dimension, with a new version for each change of brand, model, plate or colour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.evaluation import materialise
from apolaris.operators.ordering import with_sequence_columns
from apolaris.operators.rows import all_not_null, last_per_key
from apolaris.operators.skew import HotKeys
from apolaris.periods import YEAR_START
from apolaris.plans.staging import clean_cars
from apolaris.session import create_scratch_folder
from apolaris.sources.extracts import Extracts
from apolaris.sources.store import Increment, Snapshot, Table, TableStore

TRACKED_COLUMNS = ["marca", "modelo", "placa", "cor"]
_TRACKED_SCHEMA = ", ".join(f"{name} string" for name in TRACKED_COLUMNS)

CAR_HISTORY = Table(
    "dim_carros_history",
    f"id_carro bigint, version int, {_TRACKED_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "is_current boolean",
    keys=("id_carro", "version"),
    bucket_by="id_carro",
)

# Unchanged rows are stored too: a late-arriving row can turn one into a change back to earlier values.
CAR_OBSERVATIONS = Table(
    "car_sightings",
    f"id_carro bigint, recebido_em timestamp_ntz, linha bigint, {_TRACKED_SCHEMA}",
    bucket_by="id_carro",
)


def car_sightings(cars: DataFrame) -> DataFrame:
    """Return the cleaned tracked columns of each car row with a non-null id."""
    cars_with_id = clean_cars(cars).filter(all_not_null("id"))
    return cars_with_id.select(
        F.col("id").alias("id_carro"), "recebido_em", "linha", *TRACKED_COLUMNS
    )


def build_history(observations: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from observations, keeping the last row per car and received timestamp."""
    hot_cars = HotKeys.of(observations, "id_carro")
    packed = observations.select(
        "id_carro",
        F.col("recebido_em").alias("valid_from"),
        "linha",
        F.struct(*TRACKED_COLUMNS).alias("now"),
    )
    deduplicated = last_per_key(packed, ["id_carro", "valid_from"], ["linha"])
    changes = (
        with_sequence_columns(
            deduplicated, hot_cars, ["valid_from"], previous={"before": "now"}
        )
        .filter(~F.col("now").eqNullSafe(F.col("before")))
        .select("id_carro", "valid_from", "now.*")
    )
    return with_sequence_columns(
        changes, hot_cars, ["valid_from"], following={"valid_to": "valid_from"}
    ).select(
        "id_carro",
        F.col("position").cast("int").alias("version"),
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def merge_car_history(store: TableStore, batch_id: str, cars: DataFrame) -> Snapshot:
    """Rebuild the history of only the cars in the batch, and write the new, closed or shifted versions.

    Batches can be merged in any order.
    """
    incoming = car_sightings(cars)

    def compute_changes(snapshot: Snapshot) -> dict[Table, DataFrame]:
        if not snapshot.folders(CAR_HISTORY):
            return {CAR_OBSERVATIONS: incoming, CAR_HISTORY: build_history(incoming)}
        affected_ids = materialise(incoming.select("id_carro").distinct())
        history = build_history(
            snapshot.read(CAR_OBSERVATIONS, affected_ids).unionByName(incoming)
        )
        return {
            CAR_OBSERVATIONS: incoming,
            CAR_HISTORY: CAR_HISTORY.changes(
                snapshot.read(CAR_HISTORY, affected_ids), history
            ),
        }

    return store.apply(Increment(batch_id), compute_changes)


def dim_carros_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_START
) -> DataFrame:
    """Load the history of the cars received before ``cutoff``, merge the rest, and return the stored history."""
    store = TableStore(spark, create_scratch_folder(spark, "car-history"))
    initial, incremental = Extracts.read(spark, data_dir).split_at(cutoff)
    merge_car_history(store, "first load", initial.cars)
    return merge_car_history(store, "increment", incremental.cars).read(CAR_HISTORY)
