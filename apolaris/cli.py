"""Command-line interface. Rejected or failed jobs exit with a non-zero status so that schedulers can detect them."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from apolaris.catalogue import discover_queries
from apolaris.coverage.monthly_cover import publish_coverage_fact
from apolaris.errors import LoadError
from apolaris.incremental.refresh import refresh_warehouse
from apolaris.incremental.retention import erase_clients
from apolaris.plans.load import (
    ArchivedFiles,
    RawFiles,
    resume_load,
    run_dimension_stage,
    run_fact_stage,
    run_full_load,
)
from apolaris.quality.curation import publish_curated_claims
from apolaris.session import build_session
from apolaris.sources.extracts import Extracts
from apolaris.sources.warehouse import Warehouse
from apolaris.streaming.ingest import start_ingest
from apolaris.streaming.job import StreamJob

log = logging.getLogger("apolaris")

LOAD_COMMANDS = {
    "load": run_full_load,
    "dimensions": run_dimension_stage,
    "facts": run_fact_stage,
}
RAW_FORMATS = {"csv": RawFiles, "archive": ArchivedFiles}

# Commands that update a warehouse from a directory of Parquet extracts.
MAINTENANCE_COMMANDS = {
    "refresh": "Add a delivery to the published tables without moving an id.",
    "curate": "Publish the claims star that holds each accident once.",
    "cover": "Publish the monthly cover fact beside the other tables.",
    "erase": "Publish the tables without the clients who were inactive before a day.",
}


def _get_docstring_summary(function: object) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        "apolaris", description="Load and analyse a car-insurance warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    for name, job in {**LOAD_COMMANDS, "resume": resume_load}.items():
        load = subparsers.add_parser(name, help=_get_docstring_summary(job))
        load.add_argument("source", help="folder of extracts")
        load.add_argument("output", help="warehouse folder")
        load.add_argument(
            "--format",
            choices=[*RAW_FORMATS, "parquet"],
            default="csv",
            help="(default: csv)",
        )
        load.add_argument(
            "--multiline",
            action="store_true",
            help="quoted CSV fields may hold line breaks",
        )
        if name in LOAD_COMMANDS:
            load.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                help="such as 2021-06-30T12:00 (default: now)",
            )
            load.add_argument(
                "--lenient",
                action="store_true",
                help="quarantine unusable rows and carry on",
            )

    maintenance = {
        name: subparsers.add_parser(name, help=summary)
        for name, summary in MAINTENANCE_COMMANDS.items()
    }
    for job in maintenance.values():
        job.add_argument("source", help="folder of Parquet extracts")
        job.add_argument("output", help="warehouse folder")
    for name in ("refresh", "cover"):
        maintenance[name].add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="(default: now)",
        )
    maintenance["refresh"].add_argument(
        "--delivery", required=True, help="its name, by which it is applied only once"
    )
    maintenance["erase"].add_argument(
        "--cutoff", required=True, type=date.fromisoformat, help="such as 2018-07-01"
    )

    ingest = subparsers.add_parser("ingest", help=_get_docstring_summary(start_ingest))
    ingest.add_argument("landing_dir", help="folder in which CSV files land")
    ingest.add_argument("job_dir", help="folder for the tables and the progress")
    ingest.add_argument(
        "--interval",
        help='keep watching, such as "1 minute" (default: stop once caught up)',
    )

    query = subparsers.add_parser(
        "query", help="Run a query on a folder of Parquet extracts."
    )
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="as shown by the list command",
    )
    query.add_argument("data_dir", help="folder of Parquet extracts")
    query.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: show its first rows)",
    )

    subparsers.add_parser("list", help="List the queries.")
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a command that requires a Spark session."""
    if options.command == "query":
        result = discover_queries()[options.name](spark, options.data_dir)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show()
    elif options.command == "ingest":
        start_ingest(
            StreamJob(spark, options.job_dir, options.interval), options.landing_dir
        ).wait()
    elif options.command in MAINTENANCE_COMMANDS:
        _run_maintenance_command(
            Warehouse(spark, options.output),
            Extracts.read(spark, options.source),
            options,
        )
    else:
        raw_format = RAW_FORMATS.get(options.format)
        source = (
            raw_format(options.source, options.multiline)
            if raw_format
            else options.source
        )
        if options.command == "resume":
            resume_load(spark, source, options.output)
        else:
            LOAD_COMMANDS[options.command](
                spark, source, options.output, options.as_of, strict=not options.lenient
            )


def _run_maintenance_command(
    warehouse: Warehouse, extracts: Extracts, options: argparse.Namespace
) -> None:
    if options.command == "refresh":
        refresh_warehouse(warehouse, options.delivery, extracts, options.as_of)
    elif options.command == "curate":
        publish_curated_claims(warehouse, extracts)
    elif options.command == "cover":
        publish_coverage_fact(warehouse, extracts, options.as_of.date())
    elif purge_dirs := erase_clients(
        warehouse, extracts.clients, extracts.policies, options.cutoff
    ).notes.get("to_purge"):
        log.warning(
            "the erasure is complete once these are removed from %s: %s",
            warehouse.root,
            ", ".join(purge_dirs),
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{_get_docstring_summary(query)}")
        return 0
    try:
        run(SparkSession.getActiveSession() or build_session(), options)
    except LoadError as error:
        log.error("refused: %s", error)
        return 1
    return 0
