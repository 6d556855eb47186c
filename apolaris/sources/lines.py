"""Read source files as one row per line: ``arquivo`` (file), ``linha`` (line number) and ``conteudo`` (raw bytes)."""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import lookup_join
from apolaris.sources.extracts import EXTRACTS
from apolaris.sources.filesystem import absolute_path, build_recursive_glob

ARCHIVE_TABLE = "linhas_csv"
LINE_SCHEMA = "linha bigint, arquivo string, conteudo binary"
ENCODING = "ISO-8859-1"


def read_archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived delivery lines from the Parquet table in ``folder``."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/{ARCHIVE_TABLE}.parquet")


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the lines of all extract files under ``folder``. Large files are read in parallel splits."""
    return number_lines(scan_splits(spark, spark.read, folder))


def scan_splits(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read undecoded lines under ``folder``, each with its relative file path, file size and split offset."""
    file_names = ",".join(f"{extract.kind}.csv" for extract in EXTRACTS)
    reader = reader.options(
        lineSep="\n", recursiveFileLookup=True, pathGlobFilter=f"{{{file_names}}}"
    )

    encoded_path = F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(
        path, F.lit(len(absolute_path(spark, folder).rstrip("/")) + 2)
    )
    return reader.text(build_recursive_glob(spark, folder)).select(
        relative_path.alias("arquivo"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("line"),
    )


def number_lines(splits_df: DataFrame) -> DataFrame:
    """Assign per-file line numbers to the output of ``scan_splits`` without shuffling the lines.

    Lines within a split are read sequentially, so one offset per split converts row IDs to line numbers. The IDs
    are materialised first, because splits may be assigned to different tasks on recomputation.

    Hadoop strips the UTF-8 byte-order mark (BOM), which is valid text in Latin-1. It is restored when the file size
    exceeds the total size of its lines by the BOM length, allowing for a missing trailing newline.
    """
    indexed_df = materialise(
        splits_df.withColumn("place", F.monotonically_increasing_id())
    )
    line = F.col("line")
    file_window = Window.partitionBy("arquivo")
    split_stats_df = indexed_df.groupBy("arquivo", "file_size", "split").agg(
        F.count("*").alias("lines"),
        F.max("place").alias("last_place"),
        F.sum(F.length(line) + 1).alias("bytes"),
    )
    offset = F.sum("lines").over(file_window.orderBy("split")) - F.col("last_place")
    has_bom = F.col("file_size") - F.sum("bytes").over(file_window) >= len(BOM_UTF8) - 1
    offsets_df = split_stats_df.select(
        "arquivo", "split", offset.alias("shift"), has_bom.alias("is_marked")
    )

    line_number = F.col("place") + F.col("shift")
    text = F.when(
        F.endswith(line, F.lit(b"\r")), F.substr(line, F.lit(1), F.length(line) - 1)
    ).otherwise(line)
    content = F.when(
        F.col("is_marked") & (line_number == 1), F.concat(F.lit(BOM_UTF8), text)
    ).otherwise(text)
    joined_df = lookup_join(indexed_df, offsets_df, ["arquivo", "split"])
    return joined_df.select(
        line_number.alias("linha"), "arquivo", content.alias("conteudo")
    )
