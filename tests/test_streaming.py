"""Tests that streaming results match batch queries across micro-batches, restarts and crashes."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from apolaris.definitions import load_definition
from apolaris.errors import SettingChangedError
from apolaris.periods import AS_OF
from apolaris.plans.staging import misdated_policies, undated_claims
from apolaris.sources.extracts import CLAIMS, POLICIES, Extracts
from apolaris.sources.store import Snapshot, TableStore
from apolaris.streaming import live_claims, live_star, uncovered
from apolaris.streaming.ingest import (
    ingested_extracts,
    start_ingest,
    summarise_ingested,
)
from apolaris.streaming.job import StreamJob, stream_extract
from tests.support import (
    to_sorted_tuples,
    assert_matches_sql,
    assert_rows,
    run_sql_definition,
    write_files,
    write_rows,
)


class CrashingStore(TableStore):
    """Table store that fails after committing a batch, before the stream checkpoints it."""

    def apply(self, *args, **notes):
        super().apply(*args, **notes)
        raise OSError("crashed after the commit")


def run_with_crash_and_restart(spark, job_dir, write_batch, start_job) -> Snapshot:
    """Process one batch and stop, crash on the second, then restart with a third batch pending."""
    write_batch(0)
    start_job(StreamJob(spark, job_dir)).wait()

    write_batch(1)
    crashing_job = StreamJob(spark, job_dir)
    crashing_job.store = CrashingStore(spark, crashing_job.store.root)
    with pytest.raises(StreamingQueryException, match="crashed after the commit"):
        start_job(crashing_job).wait()

    write_batch(2)
    snapshot = start_job(StreamJob(spark, job_dir)).wait()
    assert snapshot.version == 3
    return snapshot


@pytest.fixture
def job_dir(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def streamed(spark, tmp_path, job_dir, awkward_rows):
    """Return a function that runs a job on the edge-case claims and policies in three out-of-order batches."""

    def write_batch(batch_id: int) -> None:
        write_rows(tmp_path, CLAIMS.table, awkward_rows["claims"][batch_id::3])
        write_rows(tmp_path, POLICIES.table, awkward_rows["policies"][batch_id::3])

    def run_job(start_job, *extracts, **options) -> Snapshot:
        def start_with_streams(job: StreamJob) -> StreamJob:
            return start_job(
                job,
                *[
                    stream_extract(spark, str(tmp_path), extract)
                    for extract in extracts
                ],
                **options,
            )

        return run_with_crash_and_restart(
            spark, job_dir, write_batch, start_with_streams
        )

    return run_job


@pytest.mark.parametrize(
    ("start", "table", "name"),
    [
        (
            live_claims.start_latest_claims,
            live_claims.LATEST_CLAIMS,
            "stream_latest_claims",
        ),
        (
            live_claims.start_weekly_claims,
            live_claims.WEEKLY_CLAIMS,
            "stream_city_weekly_claims",
        ),
        (
            live_claims.start_claim_episodes,
            live_claims.EPISODES,
            "stream_claim_episodes",
        ),
    ],
)
def test_claim_stream_views_match_batch_queries(
    streamed, awkward_dir, start, table, name
):
    assert_matches_sql(
        streamed(start, CLAIMS).read(table), awkward_dir, load_definition(name)
    )


def test_claims_fact_matches_batch_query(spark, streamed, job_dir, awkward_dir):
    extracts = Extracts.read(spark, awkward_dir)
    fact_df = streamed(live_star.start_claims_fact, CLAIMS, loaded=extracts).read(
        live_star.LIVE_CLAIMS_FACT
    )
    assert_matches_sql(fact_df, awkward_dir, load_definition("stream_claims_fact"))
    assert_rows(
        spark.read.parquet(f"{job_dir}/quarantine"),
        to_sorted_tuples(undated_claims(extracts.claims)),
    )


def test_policy_fact_matches_batch_query(spark, streamed, job_dir, awkward_dir):
    fact_df = streamed(live_star.start_policy_fact, POLICIES, as_of=AS_OF).read(
        live_star.LIVE_POLICY_FACT
    )
    assert_matches_sql(fact_df, awkward_dir, load_definition("stream_policy_fact"))
    misdated_df = misdated_policies(POLICIES.read(spark, awkward_dir))
    assert_rows(
        spark.read.parquet(f"{job_dir}/quarantine"), to_sorted_tuples(misdated_df)
    )


def test_policy_stream_rejects_changed_as_of_and_missing_columns(
    spark, tmp_path, job_dir
):
    policy = (1, "1/1/2021", "1/1/2022", 10, 5, AS_OF)
    folder = tmp_path / f"{POLICIES.table}.parquet"
    write_rows(tmp_path, POLICIES.table, [policy])
    live_star.stream_policy_fact(spark, str(tmp_path), job_dir)

    pq.write_table(
        pq.read_table(folder).select(["data_inicio_vigencia", "cod_apolice"]),
        folder / "drifted.parquet",
    )
    with pytest.raises(SettingChangedError, match="cannot go on with 2023"):
        live_star.stream_policy_fact(
            spark, str(tmp_path), job_dir, as_of=datetime(2023, 1, 1)
        )
    with pytest.raises(
        StreamingQueryException,
        match=r"drifted.parquet lacks \S+vigencia, \S+cliente, \S+, \S+_em",
    ):
        live_star.stream_policy_fact(spark, str(tmp_path), job_dir)
    assert StreamJob(spark, job_dir).store.current().version == 1


def test_city_dimension_keeps_id_from_first_seen_batch(
    streamed, awkward_rows, awkward_dir
):
    batch_by_line = {row[0]: i % 3 for i, row in enumerate(awkward_rows["claims"])}
    rows_by_city = defaultdict(list)
    for row in run_sql_definition(awkward_dir, "staged_claims"):
        rows_by_city[row["cidade"]].append(
            (batch_by_line[row["linha"]], row["linha"], row["recebido_em"])
        )
    expected = [
        (city, min(rows)[1], min(row[2] for row in rows), len(rows))
        for city, rows in rows_by_city.items()
    ]
    assert_rows(
        streamed(live_star.start_city_dimension, CLAIMS).read(live_star.LIVE_CITIES),
        expected,
    )


def test_alerts_are_retracted_when_on_time_policy_is_processed_later(
    streamed, awkward_dir
):
    alerts_df = streamed(uncovered.start_uncovered_claims, CLAIMS, POLICIES).read(
        uncovered.ALERTS
    )
    assert_matches_sql(
        alerts_df.drop("recebido_em"),
        awkward_dir,
        load_definition("stream_uncovered_claims"),
    )


def test_policy_arrival_grace_period_is_one_week_inclusive(spark, tmp_path):
    write_rows(
        tmp_path,
        CLAIMS.table,
        [(car, car, "5/3/2021", None, car, datetime(2021, 3, 10, 9)) for car in (1, 2)],
    )
    arrivals = {1: datetime(2021, 3, 17, 9), 2: datetime(2021, 3, 17, 9, 0, 1)}
    write_rows(
        tmp_path,
        POLICIES.table,
        [(None, "5/3/2021", None, None, *arrival) for arrival in arrivals.items()],
    )
    assert_rows(
        uncovered.stream_uncovered_claims(spark, str(tmp_path)),
        [(2, 2, 2, date(2021, 3, 5))],
    )


def test_late_claim_merges_two_stored_episodes(spark, tmp_path, job_dir):
    def process_claims(*days: int):
        write_rows(
            tmp_path,
            CLAIMS.table,
            [(day, None, f"{day}/1/2020", None, 1, AS_OF) for day in days],
        )
        episodes_df = live_claims.stream_claim_episodes(spark, str(tmp_path), job_dir)
        return [
            (start.day, end.day, row_count)
            for _, start, end, row_count in to_sorted_tuples(episodes_df)
        ]

    assert process_claims(1, 15, 23) == [(1, 1, 1), (15, 15, 1), (23, 23, 1)]
    assert process_claims(8) == [(1, 15, 3), (23, 23, 1)]


def test_job_with_trigger_interval_ingests_new_files(spark, tmp_path, job_dir):
    def write_claim(line_no: int) -> None:
        write_rows(
            tmp_path, CLAIMS.table, [(line_no, 7, "1/1/2020", "Natal", 1, AS_OF)]
        )

    write_claim(1)
    job = StreamJob(spark, job_dir, interval="100 milliseconds")
    live_claims.start_latest_claims(
        job, stream_extract(spark, str(tmp_path), CLAIMS, files_per_batch=1)
    )
    try:
        job.queries[0].processAllAvailable()
        write_claim(2)
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert_rows(
        job.store.current()
        .read(live_claims.LATEST_CLAIMS)
        .select("linha", "rows_seen"),
        [(2, 2)],
    )


def test_landing_files_are_ingested_exactly_once(
    spark, tmp_path, job_dir, awkward_rows, awkward_dir
):
    paths = sorted({path for _, path, _ in awkward_rows["lines"]}, reverse=True)
    landing_dir = tmp_path / "landing"

    def write_batch(batch_id: int) -> None:
        write_files(
            landing_dir,
            [line for line in awkward_rows["lines"] if line[1] in paths[batch_id::3]],
        )

    snapshot = run_with_crash_and_restart(
        spark, job_dir, write_batch, lambda job: start_ingest(job, str(landing_dir))
    )
    assert_matches_sql(
        summarise_ingested(snapshot), awkward_dir, load_definition("ingested_files")
    )
    cars = [
        row
        for row in run_sql_definition(awkward_dir, "scan_csv_latin1")
        if row["kind"] == "CargasCarro"
    ]
    expected = [(row["record_no"], row["record_id"], row["marca"]) for row in cars]
    assert_rows(
        ingested_extracts(snapshot).cars.select("linha", "id", "marca"), expected
    )
