"""Exactly-once ingestion of CSV files from a landing folder into four typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apolaris.operators.rows import union_all
from apolaris.sources.deliveries import Delivery, records_as_extracts
from apolaris.sources.extracts import EXTRACTS, Extracts
from apolaris.sources.lines import number_lines, scan_splits
from apolaris.sources.store import Snapshot, Table
from apolaris.streaming.job import FILES_PER_BATCH, StreamJob

RECORD_TABLES = {
    spec: Table(spec.table, f"arquivo string, linha bigint, {spec.field_schema}")
    for spec in EXTRACTS
}
REJECTED_LINES = Table(
    "rejected_lines",
    "kind string, arquivo string, linha bigint, reason string, conteudo binary",
)

# By default Spark skips files a week older than the newest it has seen, but late deliveries keep their old timestamps.
MAX_FILE_AGE = "36500d"


def start_ingest(
    job: StreamJob, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamJob:
    """Ingest complete files moved into ``landing_dir``. Records and rejected lines are committed atomically."""
    reader = job.spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )

    def compute_changes(splits: DataFrame, _: Snapshot) -> dict[Table, DataFrame]:
        delivery = Delivery(number_lines(splits))
        records = {
            table: delivery.records(extract) for extract, table in RECORD_TABLES.items()
        }
        return records | {REJECTED_LINES: delivery.rejected}

    return job.maintain(scan_splits(job.spark, reader, landing_dir), compute_changes)


def ingested_extracts(snapshot: Snapshot) -> Extracts:
    """Return all ingested records as extracts, so that a load does not have to parse the files again."""
    return records_as_extracts(
        snapshot.store.spark, lambda extract: snapshot.read(RECORD_TABLES[extract])
    )


def summarise_ingested(
    snapshot: Snapshot, group_by: Column | str = "arquivo"
) -> DataFrame:
    """Return accepted and rejected counts and id statistics per file, or per ``group_by`` expression on its path."""
    accepted = [
        snapshot.read(table).select(
            "arquivo",
            F.lit(extract.kind).alias("kind"),
            F.col(extract.id_column).alias("id"),
        )
        for extract, table in RECORD_TABLES.items()
    ]
    return (
        union_all(
            [
                *accepted,
                snapshot.read(REJECTED_LINES).select("arquivo", "kind", "reason"),
            ]
        )
        .groupBy(group_by, "kind")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count("reason").alias("rejected"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
