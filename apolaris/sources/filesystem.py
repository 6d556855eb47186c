"""Helpers for file listings, Parquet footers and JSON metadata records on any Hadoop-compatible file system."""

from __future__ import annotations

import bisect
import itertools
import json
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

from apolaris.errors import ConcurrentCommitError

Record = dict[str, Any]

# Lets a running stream discover new hidden folders up to this many levels beyond the maximum depth at startup.
EXTRA_GLOB_DEPTH = 3

FOOTER_BATCH_SIZE = 64


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, without scheme or host."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().getPath()


def build_recursive_glob(spark: SparkSession, folder: str) -> str:
    """Build a glob matching ``folder`` and its hidden subfolders (``_`` or ``.`` prefix), which Spark would skip."""
    fs, path = _get_filesystem_and_path(spark, folder)
    root = re.sub(r"[][{}*?\\]", r"\\\g<0>", fs.makeQualified(path).toString())
    depth = next(
        level
        for level in itertools.count(1)
        if not fs.globStatus(_get_filesystem_and_path(spark, root + "/*" * level)[1])
    )
    return (
        root
        + "{,"
        + ",".join(
            "/*" * level + "/[_.]*" for level in range(depth - 1 + EXTRA_GLOB_DEPTH)
        )
        + "}"
    )


def find_missing_columns(
    spark: SparkSession, parquet_uris: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Return the columns missing from at least one of the Parquet files. Only footers are read."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    uri_cls = jvm.java.net.URI
    path_cls = getattr(jvm, "org.apache.hadoop.fs.Path")
    read_footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter
    schema_only = getattr(
        jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS

    def find_missing_in_file(uri: str) -> set[str]:
        schema = (
            read_footer(hadoop_conf, path_cls(uri_cls(uri)), schema_only)
            .getFileMetaData()
            .getSchema()
        )
        return set(columns) - {
            schema.getFieldName(index).lower()
            for index in range(schema.getFieldCount())
        }

    with ThreadPoolExecutor(FOOTER_BATCH_SIZE) as pool:
        return sorted(set().union(*pool.map(find_missing_in_file, parquet_uris)))


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on application exit or by calling ``remove``."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.location = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._files, self._path = _get_filesystem_and_path(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in ``folder``, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def has_record(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named JSON record exists."""
    fs, path = _get_filesystem_and_path(spark, f"{folder}/{name}.json")
    return fs.exists(path)


def list_record_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the JSON records in ``folder``."""
    return [
        name.removesuffix(".json")
        for name in list_child_names(spark, folder)
        if name.endswith(".json")
    ]


def read_record(spark: SparkSession, folder: str, name: str) -> Record:
    """Read a JSON record written by ``create_record``."""
    fs, path = _get_filesystem_and_path(spark, f"{folder}/{name}.json")
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_record(spark: SparkSession, folder: str, name: str, record: Record) -> None:
    """Write a JSON record atomically by renaming a hidden temporary file. Never overwrites an existing record."""
    fs, temp_path = _get_filesystem_and_path(
        spark, f"{folder}/.{uuid.uuid4().hex}.draft"
    )
    _, target_path = _get_filesystem_and_path(spark, f"{folder}/{name}.json")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(record, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise ConcurrentCommitError(f"{folder}/{name}.json was written by another job")


class Journal:
    """A commit log of sequentially numbered records in one folder. The latest record is the current version.

    Table data is written to new folders first and then referenced by the next record, so commits are atomic and
    never overwrite files that a reader may be using.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def last_number(self) -> int:
        """Return the latest version, or 0 if empty. Versions are contiguous, so binary search avoids a full listing."""

        def is_unused(version: int) -> bool:
            return not has_record(self.spark, self.folder, f"{version:08d}")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def read(self, version: int) -> Record:
        """Read the record for ``version``. Version 0 is empty."""
        return read_record(self.spark, self.folder, f"{version:08d}") if version else {}

    def append(self, record: Record, after: int) -> int:
        """Commit ``record`` as version ``after + 1``. Fails if another job has already committed that version."""
        create_record(self.spark, self.folder, f"{after + 1:08d}", record)
        return after + 1
