"""Versioned Parquet tables with incremental updates.

An increment writes only the changed rows to new folders, then commits one journal record referencing those folders
and the increment. Applying an increment is therefore atomic across tables and idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apolaris.operators.evaluation import PARQUET_CODEC, materialise
from apolaris.operators.joins import equi_join, lookup_join
from apolaris.operators.rows import (
    change_action,
    diff_snapshots,
    last_per_key,
    union_all,
)
from apolaris.operators.skew import HotKeys
from apolaris.session import scratch_scope, run_concurrently
from apolaris.sources.filesystem import (
    Journal,
    Record,
    list_child_names,
    get_size_bytes,
)

DELETED = "_deleted"
FOLDER_NO = "_folder_no"

# When a table exceeds this many folders, the newest are compacted to keep reads cheap.
MOST_FOLDERS = 8

# To limit write amplification, compaction skips a folder over this many times the total size of all newer folders.
FOLD_RATIO = 4

# A store's bucket count is fixed at its first commit.
BUCKETS_SETTING = "spark.apolaris.storeBuckets"
DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class Table:
    """The schema and write mode of a stored table.

    With ``keys``, incoming rows are upserted, or delete the matching rows where ``_deleted`` is true. With
    ``partition``, an integer column, they overwrite the partitions they belong to. Otherwise they are appended.

    An unpartitioned table can be hash-bucketed on ``bucket_by``, which must be an immutable ID. Lookups by that ID
    then read only the matching buckets.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partition: str | None = None
    bucket_by: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def bucket(self, count: int) -> Column:
        """Return an expression that hashes each row into one of ``count`` buckets."""
        return F.pmod(F.xxhash64(F.col(self.bucket_by).cast("bigint")), F.lit(count))

    def changes(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the upserts and deletes that turn the stored rows ``old`` into ``new``."""
        diff_df = diff_snapshots(old, new.select(*self.columns), self.keys).filter(
            F.col("action") != "unchanged"
        )
        return diff_df.select(
            *self.keys, "new.*", (F.col("action") == "delete").alias(DELETED)
        )


class Increment(NamedTuple):
    """An increment's identifier: a delivery name, or a stream name and batch number."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Snapshot:
    """A store's tables at a given version. Remains readable after later commits."""

    store: TableStore
    version: int
    record: Record

    @property
    def notes(self) -> Record:
        """The commit metadata recorded by the last increment."""
        return self.record.get("notes", {})

    @property
    def buckets(self) -> int:
        """The number of buckets used by bucketed tables."""
        return self.record.get("buckets") or int(
            self.store.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    def includes(self, increment: Increment) -> bool:
        """Return whether the increment has been applied."""
        return (
            self.record.get("applied", {}).get(increment.source, -1) >= increment.number
        )

    def folders(self, table: Table) -> list[str]:
        """Return the table's folders relative to the store root, oldest first."""
        return self.record.get("tables", {}).get(table.name, [])

    def partitions(self, table: Table) -> dict[int, str]:
        """Map each partition value of a partitioned table to its folder."""
        return _index_by_partition(self.folders(table))

    def read_partitions(
        self, table: Table, partition_values: Iterable[int]
    ) -> DataFrame:
        """Read the given partitions without opening files in any others."""
        folders = self.partitions(table)
        return self.store.scan(
            table, *[folders[value] for value in partition_values if value in folders]
        ).drop(DELETED)

    def read(self, table: Table, filter_df: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined to ``filter_df`` on all of that DataFrame's columns.

        ``filter_df`` must have distinct rows and, for a keyed table, only key columns. A keyed table's base folder
        (the first and largest) is only anti-joined against later changes, rather than deduplicated with them.
        """
        folders = self.folders(table)
        lookup_df = (
            materialise(filter_df) if filter_df is not None and folders else None
        )
        buckets = None
        if lookup_df is not None and table.bucket_by in lookup_df.columns:
            buckets = {
                bucket
                for (bucket,) in lookup_df.select(table.bucket(self.buckets))
                .distinct()
                .collect()
            }

        def apply_filter(df: DataFrame) -> DataFrame:
            return (
                df
                if lookup_df is None
                else lookup_join(df, lookup_df, lookup_df.columns, "left_semi")
            )

        if table.keys and len(folders) > 1:
            base_df = apply_filter(self.store.scan(table, folders[0], buckets=buckets))
            changes_df = _get_latest_changes(
                table,
                apply_filter(self.store.scan_in_order(table, folders[1:], buckets)),
            )
            unchanged_df = equi_join(
                base_df,
                changes_df.select(*table.keys),
                table.keys,
                "left_anti",
                null_safe=True,
            )
            result_df = unchanged_df.unionByName(changes_df)
        else:
            result_df = apply_filter(self.store.scan(table, *folders, buckets=buckets))
        return result_df.filter(~F.col(DELETED)).drop(DELETED)

    def compared_with(self, earlier: Snapshot, table: Table) -> DataFrame:
        """Diff a keyed table against an earlier snapshot of the same store, as ``diff_snapshots`` does.

        The snapshots share most of their rows, so each folder is read and shuffled only once for both.
        """
        folders_by_side = {"old": earlier.folders(table), "new": self.folders(table)}
        if not folders_by_side["old"]:
            return diff_snapshots(earlier.read(table), self.read(table), table.keys)
        folders = list(dict.fromkeys(folders_by_side["old"] + folders_by_side["new"]))
        value_cols = [name for name in table.columns if name not in table.keys]

        def get_latest_values(side: str) -> Column:
            in_snapshot = F.col(FOLDER_NO).isin(
                [folders.index(folder) for folder in folders_by_side[side]]
            )
            latest = F.max(
                F.when(in_snapshot, F.struct(FOLDER_NO, *value_cols, DELETED))
            )
            return F.when(
                ~latest[DELETED],
                F.struct(*[latest[name].alias(name) for name in value_cols]),
            ).alias(side)

        stored_df = self.store.scan_in_order(table, folders)
        hot_keys = HotKeys.of(
            stored_df,
            *([table.bucket_by] if table.bucket_by in table.keys else table.keys),
        )
        comparison_df = hot_keys.per_key(
            stored_df,
            lambda df: df.groupBy(*table.keys).agg(
                *map(get_latest_values, folders_by_side)
            ),
        )
        return comparison_df.filter(F.coalesce(*folders_by_side).isNotNull()).select(
            "*", change_action(value_cols)
        )


class TableStore:
    """A set of tables under one root folder that are committed together atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._journal = Journal(spark, f"{root}/versions")

    def current(self) -> Snapshot:
        """Return the latest snapshot. All tables are empty before the first commit."""
        return self.at(self._journal.last_number())

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at ``version``, which counts the increments applied."""
        return Snapshot(self, version, self._journal.read(version))

    def apply(
        self,
        increment: Increment,
        compute_changes: Callable[[Snapshot], Mapping[Table, DataFrame]],
        **notes: object,
    ) -> Snapshot:
        """Compute changes from the current snapshot and commit them. No-op if the increment is already applied."""
        before = self.current()
        if before.includes(increment):
            return before
        with scratch_scope():
            changes = compute_changes(before)
            folders = run_concurrently(
                self.spark,
                *[partial(self._extend, before, *item) for item in changes.items()],
            )
        record = {
            "applied": before.record.get("applied", {})
            | {increment.source: increment.number},
            "tables": before.record.get("tables", {})
            | {
                table.name: table_folders
                for table, table_folders in zip(changes, folders)
            },
            "buckets": before.buckets,
            "notes": notes,
        }
        return Snapshot(
            self, self._journal.append(record, after=before.version), record
        )

    def scan(
        self, table: Table, *folders: str, buckets: set[int] | None = None
    ) -> DataFrame:
        """Read the given table folders, optionally pruned to ``buckets``, keeping the ``_deleted`` tombstone flag."""
        schema, paths = f"{table.schema}, {DELETED} boolean", [
            f"{self.root}/{folder}" for folder in folders
        ]
        if buckets is not None:
            paths = [
                bucket_path
                for path in paths
                for bucket_path in self._parts(path, buckets)
            ]
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in StructType.fromDDL(schema)
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def scan_in_order(
        self, table: Table, folders: list[str], buckets: set[int] | None = None
    ) -> DataFrame:
        """Scan the folders, tagging each row with ``_folder_no`` so that changes can be ordered chronologically."""
        folder_dfs = [self.scan(table, folder, buckets=buckets) for folder in folders]
        return union_all(
            df.withColumn(FOLDER_NO, F.lit(index))
            for index, df in enumerate(folder_dfs)
        )

    def _parts(self, path: str, buckets: set[int]) -> list[str]:
        """Return the paths of the given buckets under ``path``. An unbucketed folder must be read in full."""
        bucket_paths = _index_by_partition(
            [
                f"{path}/{name}"
                for name in list_child_names(self.spark, path)
                if "=" in name
            ]
        )
        return (
            [
                bucket_path
                for bucket, bucket_path in bucket_paths.items()
                if bucket in buckets
            ]
            if bucket_paths
            else [path]
        )

    def _extend(self, before: Snapshot, table: Table, df: DataFrame) -> list[str]:
        """Write ``df`` to a new folder and return the table's updated folder list, compacting if needed."""
        flagged_df = (
            df if DELETED in df.columns else df.withColumn(DELETED, F.lit(False))
        )
        new_folder = self._write(
            table, flagged_df.select(*table.columns, DELETED), before.buckets
        )
        if table.partition:
            partition_folders = [
                f"{new_folder}/{name}"
                for name in list_child_names(self.spark, f"{self.root}/{new_folder}")
                if "=" in name
            ]
            return list(
                (
                    before.partitions(table) | _index_by_partition(partition_folders)
                ).values()
            )
        folders = [*before.folders(table), new_folder]
        return (
            self._compact(table, folders, before.buckets)
            if len(folders) > MOST_FOLDERS
            else folders
        )

    def _write(self, table: Table, df: DataFrame, buckets: int) -> str:
        folder = f"{table.name}/{uuid.uuid4().hex}"
        writer = df.write
        if table.partition or table.bucket_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            partition_col = (
                F.col(table.partition) if table.partition else table.bucket(buckets)
            )
            writer = (
                df.withColumn("part", partition_col)
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        writer.parquet(f"{self.root}/{folder}", compression=PARQUET_CODEC)
        return folder

    def _compact(self, table: Table, folders: list[str], buckets: int) -> list[str]:
        """Compact the newest two or more folders into one and return the updated folder list."""
        sizes = [
            get_size_bytes(self.spark, f"{self.root}/{folder}") for folder in folders
        ]
        start_index = 0
        while start_index < len(folders) - 2 and sizes[start_index] > FOLD_RATIO * sum(
            sizes[start_index + 1 :]
        ):
            start_index += 1
        df = self.scan_in_order(table, folders[start_index:])
        df = (
            _get_latest_changes(table, df)
            if table.keys
            else df.drop(FOLDER_NO).hint("rebalance")
        )
        return [
            *folders[:start_index],
            self._write(
                table, df if start_index else df.filter(~F.col(DELETED)), buckets
            ),
        ]


def _index_by_partition(folders: list[str]) -> dict[int, str]:
    return {int(folder.rpartition("=")[2]): folder for folder in folders}


def _get_latest_changes(table: Table, changes_df: DataFrame) -> DataFrame:
    return last_per_key(changes_df, table.keys, [FOLDER_NO]).select(
        *table.columns, DELETED
    )
