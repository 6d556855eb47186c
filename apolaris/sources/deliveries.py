"""Parse raw CSV lines into typed records.

Branch offices deliver semicolon-delimited Latin-1 files with a header and usually one record per line. Columns are
resolved from each file's own header, since files may have reordered, extra or missing columns. Spark's CSV reader
applies one schema to all files and silently repairs malformed quoting, so lines are parsed with column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.errors import RejectedLinesError
from apolaris.operators.evaluation import materialise, with_columns_once
from apolaris.operators.joins import lookup_join
from apolaris.operators.ordering import number_rows, number_within
from apolaris.operators.rows import first_per_key
from apolaris.session import run_concurrently
from apolaris.sources.extracts import CAR, CLIENT, EXTRACTS, Extract, Extracts
from apolaris.sources.lines import (
    ARCHIVE_TABLE,
    ENCODING,
    read_archived_lines,
    read_file_lines,
)
from apolaris.sources.quarantine import Quarantine
from apolaris.sources.quoting import TIDY_LINE, merge_multiline_records, split_fields

# Field values that are parsed as null.
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

INTEGER_PATTERN = r"\A-?[0-9]++\z"

REJECTION_REASONS = ["broken_quoting", "too_many_fields", "bad_id"]
FILE_ORDER = ["arquivo", "linha"]

# Unified record columns for all extract kinds. Each extract's own ID column maps to record_id.
ID_COLUMNS = ["record_id", CLIENT, CAR]
TEXT_COLUMNS = [
    field.column
    for extract in EXTRACTS
    for field in extract.fields
    if field.type == "string"
]
RECORD_COLUMNS = [*ID_COLUMNS, *TEXT_COLUMNS]


def parse_and_validate_lines(lines: DataFrame, multiline: bool = False) -> DataFrame:
    """Parse lines from the four extract kinds into typed records with a validation ``outcome``.

    The outcome is blank, header, accepted or one of ``REJECTION_REASONS``. Also adds the file's ``kind``,
    ``last_linha``, ``fields`` (null if unparseable) and ``header_width``.

    By default each line is one record, and each field must be fully quoted or contain no quotes. With ``multiline``,
    quoted fields may span lines and stray quotes are literal text, so the only quoting error is ``unclosed``.
    """
    kind_by_file = F.create_map(
        *[
            F.lit(text)
            for extract in EXTRACTS
            for text in (f"{extract.kind}.csv", extract.kind)
        ]
    )
    single_line_cols = {"last_linha": F.col("linha"), "is_closed": F.lit(True)}
    decoded_df = with_columns_once(
        (
            merge_multiline_records(lines)
            if multiline
            else lines.withColumns(single_line_cols)
        ),
        kind=F.try_element_at(kind_by_file, F.substring_index("arquivo", "/", -1)),
        text=F.decode("conteudo", ENCODING),
    ).filter(F.col("kind").isNotNull())
    text = F.col("text")
    is_blank = ~text.rlike(r"[^ \t]")
    is_parseable = (
        F.col("is_closed") if multiline else ~text.contains('"') | text.rlike(TIDY_LINE)
    )
    fields = F.when(is_parseable, split_fields(text))

    with_header_df = lookup_join(
        decoded_df,
        _map_header_columns(decoded_df.filter(~is_blank), fields),
        ["arquivo"],
        "left",
    )
    raw_values = {
        name: F.get("fields", F.col("header_places")[name]) for name in RECORD_COLUMNS
    }
    parsed_df = with_columns_once(with_header_df, fields=fields).withColumns(
        {
            name: F.when(~value.isin(NULL_TOKENS), value)
            for name, value in raw_values.items()
        }
    )

    ids = {
        name: F.when(F.col(name).rlike(INTEGER_PATTERN), F.col(name).try_cast("bigint"))
        for name in ID_COLUMNS
    }
    typed_df = with_columns_once(
        parsed_df, **{f"typed_{name}": value for name, value in ids.items()}
    )
    has_invalid_id = F.greatest(
        *[
            F.col(name).isNotNull() & F.col(f"typed_{name}").isNull()
            for name in ID_COLUMNS
        ]
    )
    outcome = (
        F.when(is_blank, "blank")
        .when(~F.col("is_closed"), "unclosed")
        .when(F.col("linha") == F.col("header_linha"), "header")
        .when(
            F.col("fields").isNull() | F.col("header_width").isNull(), "broken_quoting"
        )
        .when(F.array_size("fields") > F.col("header_width"), "too_many_fields")
        .when(has_invalid_id, "bad_id")
        .otherwise("accepted")
    )
    return typed_df.select(
        *lines.columns,
        "last_linha",
        "kind",
        "fields",
        "header_width",
        outcome.alias("outcome"),
        *[F.col(f"typed_{name}").alias(name) for name in ID_COLUMNS],
        *TEXT_COLUMNS,
    )


def _map_header_columns(non_blank_df: DataFrame, fields: Column) -> DataFrame:
    """Return one row per file with the header's line number, its field count and the index of each record column."""
    header_by_kind = {name: [] for name in RECORD_COLUMNS}
    for extract in EXTRACTS:
        for field in extract.fields:
            name = "record_id" if field.column == extract.id_column else field.column
            header_by_kind[name] += [F.lit(extract.kind), F.lit(field.header)]
    column_indexes = [
        (
            F.array_position(
                "names", F.try_element_at(F.create_map(*pairs), F.col("kind"))
            )
            - 1
        )
        .cast("int")
        .alias(name)
        for name, pairs in header_by_kind.items()
    ]
    headers_df = first_per_key(
        non_blank_df.select(*FILE_ORDER, "kind", "text", "is_closed"),
        ["arquivo"],
        ["linha"],
    )
    return headers_df.withColumn("names", fields).select(
        "arquivo",
        F.col("linha").alias("header_linha"),
        F.array_size("names").alias("header_width"),
        F.struct(*column_indexes).alias("header_places"),
    )


class Delivery:
    """A delivery that is parsed and materialised once, then split into accepted and rejected records.

    ``judged`` contains all records except headers and blank lines, including any extra columns of
    ``parse_and_validate_lines`` listed in ``keep``.
    """

    def __init__(
        self, lines: DataFrame, multiline: bool = False, keep: Sequence[str] = ()
    ):
        outcome = F.col("outcome")
        lineage_cols = ["kind", *FILE_ORDER, "last_linha"]
        rejected_content = F.when(outcome != "accepted", F.col("conteudo")).alias(
            "conteudo"
        )
        validated_df = materialise(
            parse_and_validate_lines(lines, multiline).select(
                *lineage_cols, outcome, rejected_content, *RECORD_COLUMNS, *keep
            )
        )
        self.judged = validated_df.filter(~outcome.isin("blank", "header"))
        self.accepted = validated_df.filter(outcome == "accepted").select(
            "kind", *FILE_ORDER, *RECORD_COLUMNS
        )
        self.rejected = self.judged.filter(outcome != "accepted").select(
            *lineage_cols, outcome.alias("reason"), "conteudo"
        )

    def quarantine_rejected(self, quarantine: Quarantine) -> None:
        """Quarantine the rejected lines with their source file and rejection reason."""
        quarantine.hold(ARCHIVE_TABLE, self.rejected, RejectedLinesError)

    def records(self, extract: Extract) -> DataFrame:
        """Return the accepted records of one extract, with their source file and line number."""
        extract_df = self.accepted.filter(F.col("kind") == extract.kind)
        return extract_df.withColumnRenamed("record_id", extract.id_column).select(
            *FILE_ORDER, *extract.columns
        )

    def extracts(self) -> Extracts:
        """Return the accepted records from all files as the four source extracts."""
        return records_as_extracts(self.accepted.sparkSession, self.records)


def records_as_extracts(
    spark: SparkSession, get_records: Callable[[Extract], DataFrame]
) -> Extracts:
    """Convert records with file and line columns into extracts, renumbering ``linha`` across all files."""

    def build_extract(extract: Extract) -> DataFrame:
        if not extract.positioned:
            return get_records(extract).select(*extract.columns)
        numbered_df = number_rows(get_records(extract), FILE_ORDER, "record_no")
        return numbered_df.select(F.col("record_no").alias("linha"), *extract.columns)

    extract_dfs = run_concurrently(
        spark, *[partial(build_extract, extract) for extract in EXTRACTS]
    )
    return Extracts.of(dict(zip(EXTRACTS, extract_dfs)))


def scan_records(delivery: Delivery, quarantine: Quarantine) -> DataFrame:
    """Quarantine rejected records and return the accepted ones, with ``record_no`` assigned per kind in file order."""
    _, numbered_df = run_concurrently(
        delivery.accepted.sparkSession,
        partial(delivery.quarantine_rejected, quarantine),
        partial(number_within, delivery.accepted, ["kind"], FILE_ORDER, "record_no"),
    )
    return numbered_df.select("kind", "record_no", "arquivo", *RECORD_COLUMNS)


def scan_folder(
    spark: SparkSession, folder: str, quarantine: Quarantine, multiline: bool = False
) -> DataFrame:
    """Read typed records from the raw CSV files under ``folder``."""
    return scan_records(Delivery(read_file_lines(spark, folder), multiline), quarantine)


def scan_csv_latin1(
    spark: SparkSession, data_dir: str, quarantine: Quarantine | None = None
) -> DataFrame:
    """Read typed records from the deliveries archived in ``data_dir``."""
    return scan_records(
        Delivery(read_archived_lines(spark, data_dir)),
        quarantine or Quarantine.temporary(spark),
    )


def scan_csv_multiline(
    spark: SparkSession, data_dir: str, quarantine: Quarantine | None = None
) -> DataFrame:
    """Parse the archive in ``data_dir`` as multiline CSV and return each record's line range, status and fields."""
    delivery = Delivery(
        read_archived_lines(spark, data_dir), multiline=True, keep=["fields"]
    )
    delivery.quarantine_rejected(quarantine or Quarantine.temporary(spark))
    return delivery.judged.select(
        "arquivo",
        F.col("linha").alias("first_linha"),
        "last_linha",
        F.col("outcome").alias("status"),
        F.when(F.col("outcome") == "accepted", F.col("record_id")).alias("record_id"),
        F.coalesce("fields", F.array()).alias("fields"),
    )
