"""Atomic publishing of a set of CSV tables.

Each run writes its tables to its own folder. They become visible atomically once a release references them::

    <root>/releases/00000001.json                         release manifest; the latest lists the current tables
    <root>/runs/00000001.json                             run settings, persisted for restarts
    <root>/runs/00000001/finished/<table>.json            completion marker for the table
    <root>/runs/00000001/attempt-1/<table>/part-*.csv
    <root>/runs/00000001/attempt-1/quarantine/<name>/

Nothing is overwritten or deleted, so a failed run leaves the latest release intact.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from apolaris.errors import SavedTableError
from apolaris.session import run_concurrently
from apolaris.sources.csv_tables import read_csv_table, write_csv_table
from apolaris.sources.filesystem import (
    Journal,
    Record,
    create_record,
    read_record,
    list_record_names,
    get_size_bytes,
)


class Warehouse:
    """The root folder under which sets of tables are published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.releases = Journal(spark, f"{self.root}/releases")
        self.runs = Journal(spark, f"{self.root}/runs")

    def release(self, number: int) -> Release:
        """Return the release with the given number. Release 0 has no tables."""
        record = self.releases.read(number)
        return Release(
            self,
            number,
            record.get("tables", {}),
            record.get("quarantine"),
            record.get("notes", {}),
        )

    def current(self) -> Release:
        """Return the latest published release."""
        return self.release(self.releases.last_number())

    def begin_run(self, **settings: object) -> Run:
        """Start a run based on the current release and persist its settings."""
        record = {"follows_release": self.releases.last_number(), "settings": settings}
        return Run(self, self.runs.append(record, after=self.runs.last_number()))

    def reopen_run(self) -> Run | None:
        """Start a new attempt of the latest run. Return None if there is no run or it was already published."""
        number = self.runs.last_number()
        is_unpublished = (
            self.runs.read(number).get("follows_release") == self.releases.last_number()
        )
        return Run(self, number) if is_unpublished else None

    def publish(self, tables: Mapping[str, DataFrame]) -> Release:
        """Atomically replace the published tables with ``tables``. A failure leaves the current release unchanged."""
        run = self.begin_run()
        run_concurrently(
            self.spark, *[partial(run.save, name, df) for name, df in tables.items()]
        )
        return run.publish(tables)

    def write_files(self, df: DataFrame, folder: str, *partition_by: str) -> None:
        """Write a table's files to a folder under the root."""
        write_csv_table(df, f"{self.root}/{folder}", *partition_by)

    def measure_files(self, folder: str) -> int:
        """Return the size of a table's folder in bytes."""
        return get_size_bytes(self.spark, f"{self.root}/{folder}")

    def read_files(self, name: str, metadata: Record) -> DataFrame:
        """Read the table described by ``metadata``. Raise on a missing part file rather than return partial data."""
        if self.measure_files(metadata["folder"]) != metadata["bytes"]:
            raise SavedTableError(
                name,
                f"files in {self.root}/{metadata['folder']} are missing or altered",
            )
        return read_csv_table(
            self.spark,
            f"{self.root}/{metadata['folder']}",
            StructType.fromJson(metadata["schema"]),
        )


@dataclass(frozen=True)
class Release:
    """An immutable set of published tables. ``release[name]`` reads a table, even after newer releases exist."""

    warehouse: Warehouse
    number: int
    tables: Mapping[str, Record]
    quarantine_folder: str | None
    notes: Record

    def quarantined(self, table: str) -> DataFrame:
        """Return the rows of a source table that were quarantined by this release's run."""
        return self.warehouse.spark.read.parquet(
            f"{self.warehouse.root}/{self.quarantine_folder}/{table}"
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise SavedTableError(name, f"not published in {self.warehouse.root}")
        return self.warehouse.read_files(name, self.tables[name])


class Run:
    """A single attempt at writing a release. Also tracks the tables completed by earlier attempts of the run."""

    def __init__(self, warehouse: Warehouse, number: int):
        self.warehouse = warehouse
        self.number = number
        record = warehouse.runs.read(number)
        self.settings: Record = record["settings"]
        self.base = warehouse.release(record["follows_release"])

        spark = warehouse.spark
        run_folder = f"runs/{number:08d}"
        attempts = Journal(spark, f"{warehouse.root}/{run_folder}/attempts")
        self.attempt = attempts.append(
            {"application": spark.sparkContext.applicationId}, attempts.last_number()
        )
        self._folder = f"{run_folder}/attempt-{self.attempt}"
        self._progress = f"{warehouse.root}/{run_folder}/finished"
        self.finished = {
            name: read_record(spark, self._progress, name)
            for name in list_record_names(spark, self._progress)
        }

    @property
    def quarantine_folder(self) -> str:
        """The folder that holds this attempt's quarantined rows."""
        return f"{self.warehouse.root}/{self._folder}/quarantine"

    def save(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Write a table and mark it complete. It is not visible to readers until published."""
        folder = f"{self._folder}/{name}"
        self.warehouse.write_files(df, folder, *partition_by)
        metadata = {
            "folder": folder,
            "attempt": self.attempt,
            "bytes": self.warehouse.measure_files(folder),
            "schema": df.schema.jsonValue(),
            "partition_by": list(partition_by),
        }
        create_record(self.warehouse.spark, self._progress, name, metadata)
        self.finished[name] = metadata

    def __getitem__(self, name: str) -> DataFrame:
        return self.warehouse.read_files(name, self.finished[name])

    def publish(
        self, names: Iterable[str], keep: Iterable[str] = (), **notes: object
    ) -> Release:
        """Publish the completed tables in ``names``, carrying over the tables in ``keep`` from the base release.

        ``notes`` are stored in the release manifest. Fails if another run has published in the meantime.
        """
        tables = {name: self.base.tables[name] for name in keep} | {
            name: self.finished[name] for name in names
        }
        record = {
            "tables": tables,
            "quarantine": f"{self._folder}/quarantine",
            "notes": notes,
        }
        return self.warehouse.release(
            self.warehouse.releases.append(record, after=self.base.number)
        )
