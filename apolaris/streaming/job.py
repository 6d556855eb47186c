"""Shared infrastructure for streaming jobs: checkpointing and exactly-once micro-batch writes.

Claims can be reported years late and must still be counted, so no job sets a watermark. Aggregations keep their
state on disk in RocksDB and write only the rows updated by each micro-batch.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from apolaris.errors import SettingChangedError
from apolaris.session import is_local_mode, create_scratch_folder
from apolaris.sources.extracts import Extract
from apolaris.sources.filesystem import create_record, has_record, read_record
from apolaris.sources.store import Increment, Snapshot, Table, TableStore

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum files per micro-batch, so that a failure reprocesses only part of a backlog.
FILES_PER_BATCH = 1000

BatchChanges = Callable[[DataFrame, Snapshot], Mapping[Table, DataFrame]]


def stream_extract(
    spark: SparkSession,
    data_dir: str,
    extract: Extract,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the existing and new files of the extract's Parquet table, using the declared schema.

    A missing column fails the batch with an error naming the file and column. Future files cannot be validated up
    front, so Spark is configured to fill missing columns with a random sentinel value instead of nulls.
    """
    schema = StructType.fromDDL(extract.schema)
    nonce = random.getrandbits(57)
    nonce_ts = datetime(3000, 1, 1) + timedelta(microseconds=nonce)
    sentinels = {
        "bigint": f"{-nonce - 2**62}L",
        "string": f"'{nonce}'",
        "timestamp_ntz": f"TIMESTAMP_NTZ '{nonce_ts}'",
    }
    missing_cols = []
    for field in schema:
        sentinel = field.metadata["EXISTS_DEFAULT"] = sentinels[
            field.dataType.simpleString()
        ]
        missing_cols.append(
            F.when(
                F.col(field.name) == F.expr(sentinel), f"{extract.table}.{field.name}"
            )
        )
    error_message = F.concat(
        "_metadata.file_path", F.lit(" lacks "), F.concat_ws(", ", *missing_cols)
    )

    # A glob matches the table whether it is a single file or a folder of files.
    table_glob = f"{data_dir}/{{{extract.table}.parquet}}"
    df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(table_glob)
    )
    validated = df.filter(
        F.assert_true(F.coalesce(*missing_cols).isNull(), error_message).isNull()
    )
    return validated.select(
        *[
            F.col(name).alias(name, metadata={"source": extract.table})
            for name in schema.names
        ]
    )


class StreamJob:
    """A streaming job whose tables, quarantine and checkpoints share a folder. Reusing the folder resumes the job.

    Without a trigger ``interval``, such as "1 minute", the job stops after processing all available data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        interval: str | None = None,
    ):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, "stream")
        self.quarantine_folder = f"{self.folder}/quarantine"
        self.store = TableStore(spark, f"{self.folder}/tables")
        self.queries: list[StreamingQuery] = []
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def keep_setting(self, name: str, value: str) -> None:
        """Persist a setting that the stored results depend on, and raise if a restart uses a different value."""
        folder = f"{self.folder}/settings"
        if not has_record(self.spark, folder, name):
            create_record(self.spark, folder, name, {"value": value})
        if (stored_value := read_record(self.spark, folder, name)["value"]) != value:
            raise SettingChangedError(
                self.folder,
                f"began with {name} {stored_value} and cannot go on with {value}",
            )

    def maintain(self, df: DataFrame, compute_changes: BatchChanges) -> StreamJob:
        """Start a query that commits ``compute_changes(batch, snapshot)`` for each micro-batch of ``df``."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            increment = Increment("stream", batch_id)
            if self.store.current().includes(increment):
                # This batch was committed before a crash, but must still be evaluated to update aggregation state.
                batch.write.format("noop").mode("append").save()
            else:
                self.store.apply(
                    increment, lambda snapshot: compute_changes(batch, snapshot)
                )

        return self._start(
            "tables", df.writeStream.outputMode("update").foreachBatch(write_batch)
        )

    def quarantine(self, df: DataFrame) -> StreamJob:
        """Start a query that appends ``df`` to the Parquet table in ``quarantine_folder``."""
        return self._start(
            "quarantine",
            df.writeStream.format("parquet").option("path", self.quarantine_folder),
        )

    def wait(self) -> Snapshot:
        """Await termination and return the latest snapshot. If any query fails, stop the others and raise."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.store.current()

    def stop(self) -> None:
        """Stop the job. An in-flight micro-batch is replayed on restart."""
        for query in self.queries:
            query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamJob:
        writer = writer.trigger(**self._trigger).option(
            "checkpointLocation", f"{self.folder}/progress/{name}"
        )
        settings = dict(STATE_SETTINGS)
        if is_local_mode(self.spark):
            # Each partition has its own state store, and Spark does not coalesce these as it does small shuffles.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _temporary_defaults(self.spark, settings):
            self.queries.append(writer.start())
        return self


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. A streaming query copies them at startup."""
    missing = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
