"""Materialise DataFrames so that Spark computes them once and their size is known."""

from __future__ import annotations

from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from apolaris.session import create_scratch_space, get_shared_folder
from apolaris.sources.filesystem import TemporaryFolder

# Spark stores each fixed-width value, or the offset of a variable-length one, in a slot of this many bytes.
SLOT_BYTES = 8

PARQUET_CODEC = "zstd"


class TableSize(NamedTuple):
    """A table's row count and uncompressed size in bytes."""

    rows: int
    bytes: int


_SIZE_CACHE: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()
_MATERIALISED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss, and collects size metrics during the write.
    A DataFrame already materialised by this function is returned unchanged.
    """
    if df in _SIZE_CACHE:
        return df
    folder = create_scratch_space(df.sparkSession, "rows")
    observation = Observation()
    path = f"{folder.location}/table"
    observed_df = df.observe(
        observation,
        F.count("*").alias("rows"),
        F.sum(row_size_bytes(df)).alias("bytes"),
    )
    observed_df.write.parquet(path, compression=PARQUET_CODEC)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    metrics = observation.get
    _SIZE_CACHE[stored_df], _MATERIALISED_FOLDERS[stored_df] = (
        TableSize(metrics["rows"], metrics["bytes"] or 0),
        folder,
    )
    return stored_df


def delete_materialised(df: DataFrame) -> None:
    """Delete the files that ``materialise`` wrote for ``df``. Call only when nothing will read them again."""
    _MATERIALISED_FOLDERS.pop(df).remove()


def row_size_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size of each row in bytes."""
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
    return sum(
        (
            _value_size_bytes(column, field.dataType)
            for column, field in zip(columns, df.schema)
        ),
        F.lit(0),
    )


def _value_size_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _value_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(0),
        )
    elif isinstance(data_type, MapType):
        payload_bytes = F.octet_length(value.cast("string"))
    elif not isinstance(data_type, ArrayType):
        return SLOT_BYTES
    elif isinstance(
        data_type.elementType, (StringType, BinaryType, StructType, MapType, ArrayType)
    ):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _value_size_bytes(x, data_type.elementType),
        )
    else:
        payload_bytes = F.array_size(value) * SLOT_BYTES
    return F.coalesce(payload_bytes, F.lit(0)) + SLOT_BYTES


def get_materialised_size(df: DataFrame) -> TableSize | None:
    """Return the size of a DataFrame produced by ``materialise``, or None for any other DataFrame."""
    return _SIZE_CACHE.get(df)


def has_rows(df: DataFrame) -> bool:
    """Check whether ``df`` has any rows. Stops at the first non-empty partition, whereas ``isEmpty`` opens them all."""
    size = get_materialised_size(df)
    return bool(size.rows if size else df.select(F.lit(1)).take(1))


def checkpoint_lazily(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder on first use, preserving its partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint(eager=False)


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Spark inlines a plain projection's expressions into every filter and join condition that uses them. Wrapping
    them in a generator prevents this.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )
