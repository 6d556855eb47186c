"""Warehouse load jobs: run a full load, run a single stage, or resume an interrupted load.

Each job is atomic: it either publishes all its tables or raises and leaves the previous release in place.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from apolaris.errors import SourceChangedError
from apolaris.plans.claims_fact import CLAIMS_FACT, build_claims_fact, quarantine_claims
from apolaris.plans.dimensions import (
    DIMENSIONS,
    VALUE_DIMENSIONS,
    build_dimension,
    require_rows,
)
from apolaris.plans.policy_fact import (
    POLICY_FACT,
    build_policy_fact,
    quarantine_policies,
)
from apolaris.plans.star import FACTS
from apolaris.session import run_concurrently
from apolaris.sources.deliveries import Delivery
from apolaris.sources.extracts import (
    CARS,
    CLAIMS,
    CLIENTS,
    EXTRACTS,
    POLICIES,
    Extracts,
)
from apolaris.sources.filesystem import get_size_bytes
from apolaris.sources.lines import read_archived_lines, read_file_lines
from apolaris.sources.quarantine import Quarantine
from apolaris.sources.warehouse import Release, Run, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawFiles:
    """A folder of Latin-1 CSV extracts, searched recursively. If ``multiline``, quoted fields may span lines."""

    folder: str
    multiline: bool = False

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the lines of all files in the folder."""
        return read_file_lines(spark, self.folder)


class ArchivedFiles(RawFiles):
    """A folder of raw CSV lines archived as a Parquet table."""

    def lines(self, spark: SparkSession) -> DataFrame:
        return read_archived_lines(spark, self.folder)


# A load reads a folder of Parquet extracts, raw files, or DataFrames supplied by the caller.
Source = str | RawFiles | Extracts


def run_full_load(
    spark: SparkSession,
    source: Source,
    output: str | Warehouse,
    as_of: datetime | None = None,
    strict: bool = True,
) -> Release:
    """Rebuild and publish all eight tables for the ``as_of`` timestamp, which defaults to now.

    Rejected lines and rows with invalid dates are quarantined; if ``strict``, they also fail the load.
    """
    return _start(spark, source, output, (*DIMENSIONS, *FACTS), as_of, strict)


def run_dimension_stage(
    spark: SparkSession,
    source: Source,
    output: str | Warehouse,
    as_of: datetime | None = None,
    strict: bool = True,
) -> Release:
    """Rebuild and publish the six dimensions.

    The new release omits existing fact tables, because surrogate keys may have changed.
    """
    return _start(spark, source, output, DIMENSIONS, as_of, strict)


def run_fact_stage(
    spark: SparkSession,
    source: Source,
    output: str | Warehouse,
    as_of: datetime | None = None,
    strict: bool = True,
) -> Release:
    """Build both fact tables against the published dimensions and publish them together.

    The dimensions must come from the same extracts: claims with no matching city, brand or model are dropped.
    """
    return _start(spark, source, output, FACTS, as_of, strict)


def resume_load(
    spark: SparkSession, source: Source, output: str | Warehouse
) -> Release:
    """Resume an interrupted load with its original timestamp and settings, reusing its completed tables.

    If the last load was published, this is a no-op that returns the current release.
    """
    warehouse = _warehouse(spark, output)
    run = warehouse.reopen_run()
    if run is None or "tables" not in run.settings:
        return warehouse.current()
    for name, size in _get_source_sizes(spark, source).items():
        if run.finished and run.settings["source_bytes"].get(name) != size:
            raise SourceChangedError(
                name, "has changed since the load began; start a new one"
            )
    return _complete_load(spark, source, run)


def _warehouse(spark: SparkSession, output: str | Warehouse) -> Warehouse:
    return output if isinstance(output, Warehouse) else Warehouse(spark, output)


def _get_source_sizes(spark: SparkSession, source: Source) -> dict[str, int]:
    """Return the source's stored sizes in bytes, used to detect added or removed rows when resuming a load."""
    if isinstance(source, RawFiles):
        return {"raw files": get_size_bytes(spark, source.folder)}
    if isinstance(source, Extracts):
        return {}
    return {
        extract.table: get_size_bytes(spark, extract.location(source))
        for extract in EXTRACTS
    }


def _open(spark: SparkSession, source: Source, quarantine: Quarantine) -> Extracts:
    if isinstance(source, RawFiles):
        delivery = Delivery(source.lines(spark), source.multiline)
        return run_concurrently(
            spark, partial(delivery.quarantine_rejected, quarantine), delivery.extracts
        )[-1]
    return source if isinstance(source, Extracts) else Extracts.read(spark, source)


def _start(
    spark: SparkSession,
    source: Source,
    output: str | Warehouse,
    tables: Sequence[str],
    as_of: datetime | None,
    strict: bool,
) -> Release:
    run = _warehouse(spark, output).begin_run(
        tables=tables,
        as_of=(as_of or datetime.now()).isoformat(),
        strict=strict,
        source_bytes=_get_source_sizes(spark, source),
    )
    return _complete_load(spark, source, run)


def _complete_load(spark: SparkSession, source: Source, run: Run) -> Release:
    """Validate the source, write the run's pending dimensions and then its pending facts, and publish."""
    tables = run.settings["tables"]
    as_of = datetime.fromisoformat(run.settings["as_of"])
    reused_dims = {name: run.base[name] for name in DIMENSIONS if name not in tables}
    quarantine = Quarantine(run.quarantine_folder, run.settings["strict"])
    required = [
        CARS,
        CLAIMS,
        *([] if reused_dims else [CLIENTS]),
        *([POLICIES] if POLICY_FACT in tables else []),
    ]
    extracts = _open(spark, source, quarantine).require(*required)

    def save_table(name: str) -> None:
        if name == CLAIMS_FACT:
            df = build_claims_fact(extracts, reused_dims or run)
        elif name == POLICY_FACT:
            df = build_policy_fact(extracts.policies, as_of)
        else:
            df = build_dimension(spark, name, extracts, as_of.date())
        run.save(name, df)
        log.info("saved %s", name)

    def build_save_tasks(stage_tables: Sequence[str]) -> list[Callable[[], None]]:
        return [
            partial(save_table, name)
            for name in stage_tables
            if name in tables and name not in run.finished
        ]

    if reused_dims:
        input_checks = [
            partial(dim.require_unique, reused_dims[dim.name])
            for dim in VALUE_DIMENSIONS
        ]
    else:
        input_checks = [
            partial(require_rows, extracts.open(extract), extract)
            for extract in (CARS, CLIENTS, CLAIMS)
        ]
    date_checks = (
        _build_date_checks(extracts, quarantine) if CLAIMS_FACT in tables else []
    )

    # In strict mode date checks can fail the load, so they run first. Otherwise they run alongside the fact writes.
    run_concurrently(spark, *input_checks, *(date_checks if quarantine.strict else []))
    run_concurrently(spark, *build_save_tasks(DIMENSIONS))
    run_concurrently(
        spark, *build_save_tasks(FACTS), *([] if quarantine.strict else date_checks)
    )
    release = run.publish(tables, keep=reused_dims)
    log.info("published release %d in %s", release.number, run.warehouse.root)
    return release


def _build_date_checks(
    extracts: Extracts, quarantine: Quarantine
) -> list[Callable[[], None]]:
    return [
        partial(quarantine_claims, extracts.claims, quarantine),
        partial(quarantine_policies, extracts.policies, quarantine),
    ]
