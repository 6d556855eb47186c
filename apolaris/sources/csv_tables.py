"""The warehouse CSV format: UTF-8, semicolon-delimited, with a header. Values round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Multiline CSV files are not splittable, so cap each file at a size that one task can read efficiently.
ROWS_PER_FILE = 5_000_000

# Spark reads "" as null unless nullValue is overridden, so use a sentinel that cannot occur in the data.
# All reads share one sentinel, because Spark only reuses work between reads of a table with identical options.
NULL_MARKER = uuid.uuid4().hex


def write_csv_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a table as CSV to a new folder. Nulls are written as empty fields and empty strings as ``""``.

    A partitioned table repeats its keys for every period and is many times its source's size, so its files are gzipped.
    """
    df.write.options(
        **CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).partitionBy(list(partition_by)).csv(
        path, compression="gzip" if partition_by else None
    )


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_csv_table``, failing on a mismatched header or a malformed value."""
    return (
        spark.read.schema(schema)
        .options(
            **CSV_OPTIONS, nullValue=NULL_MARKER, enforceSchema=False, mode="FAILFAST"
        )
        .option(
            "multiLine", any(isinstance(field.dataType, StringType) for field in schema)
        )
        .csv(path)
        .select(*schema.names)
    )
