"""Per-file audit of CSV deliveries, for reporting export problems to branch offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.text import decode_multibyte_utf8
from apolaris.sources.deliveries import REJECTION_REASONS, parse_and_validate_lines
from apolaris.sources.extracts import EXTRACTS
from apolaris.sources.lines import read_archived_lines


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its schema drift, line counts by validation outcome and likely UTF-8 line count."""
    outcome = F.col("outcome")
    has_missing_fields = (outcome == "accepted") & (
        F.array_size("fields") < F.col("header_width")
    )
    counts = {
        "blank_lines": F.count_if(outcome == "blank"),
        "data_lines": F.count_if(~outcome.isin("blank", "header")),
        **{
            name: F.count_if(outcome == name)
            for name in (*REJECTION_REASONS, "accepted")
        },
        "short_lines": F.count_if(has_missing_fields),
        "utf8_lines": F.count(decode_multibyte_utf8(F.col("conteudo"))),
    }
    file_stats = (
        parse_and_validate_lines(lines)
        .groupBy("arquivo", "kind")
        .agg(
            F.flatten(
                F.collect_list(F.when(outcome == "header", F.col("fields")))
            ).alias("header"),
            *[count.alias(name) for name, count in counts.items()],
        )
    )

    actual = F.transform("header", lambda name: F.coalesce(name, F.lit("")))
    expected = F.coalesce(
        *[
            F.when(
                F.col("kind") == spec.kind,
                F.lit(sorted(field.header for field in spec.fields)),
            )
            for spec in EXTRACTS
        ]
    )
    return file_stats.select(
        "arquivo",
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
        F.array_size(
            F.filter(actual, lambda name: ~F.array_contains(expected, name))
        ).alias("extra_columns"),
        *counts,
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the CSV deliveries archived in ``data_dir``."""
    return audit_files(read_archived_lines(spark, data_dir))
