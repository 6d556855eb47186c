"""Tests for source file ingestion, CSV serialisation, publishing and the incremental table store."""

from __future__ import annotations

import csv
import io
import itertools
import random

import pytest
from pyspark.sql import functions as F

from apolaris.definitions import load_definition
from apolaris.errors import ConcurrentCommitError, RejectedLinesError, SavedTableError
from apolaris.operators.evaluation import materialise
from apolaris.session import run_concurrently
from apolaris.sources import quoting
from apolaris.sources import store as store_module
from apolaris.sources.csv_tables import read_csv_table, write_csv_table
from apolaris.sources.deliveries import scan_csv_latin1, scan_csv_multiline, scan_folder
from apolaris.sources.filesystem import Journal, get_size_bytes
from apolaris.sources.lines import read_file_lines
from apolaris.sources.quarantine import Quarantine
from apolaris.sources.store import DELETED, Increment, Table, TableStore
from apolaris.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_rows, write_extracts, write_files

KEYED_TABLE = Table("keyed", "key string, value bigint", keys=("key",))


def test_folder_scan_matches_archive_scan(spark, tmp_path, awkward_rows, awkward_dir):
    folder = write_files(tmp_path / "dia [1]+é", awkward_rows["lines"])
    records_df = scan_folder(spark, folder, Quarantine.temporary(spark))
    assert_matches_sql(records_df, awkward_dir, load_definition("scan_csv_latin1"))


@pytest.mark.parametrize("ending", [b"\n", b"\r\n"])
def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, ending):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    paths = ["a/CargasCarro.csv", "b/CargasCarro.csv"]
    lines = [
        (line_no, path, b"%d;\xe3" % line_no * (line_no % 4))
        for path in paths
        for line_no in range(1, 600)
    ]
    assert_rows(read_file_lines(session, write_files(tmp_path, lines, ending)), lines)


def test_long_quoted_fields_are_not_truncated(spark, tmp_path):
    name = 'a;"' * 100_000
    lines = [b"Nome;CodCliente", b'"%s";1' % name.replace('"', '""').encode()]
    data_dir = write_extracts(
        tmp_path, lines=[(i, "CargasCliente.csv", line) for i, line in enumerate(lines)]
    )
    assert_rows(
        scan_csv_latin1(spark, data_dir).select("record_id", "nome"), [(1, name)]
    )


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_multiline_scan_parses_quoted_line_breaks(request, tmp_path, session):
    session = request.getfixturevalue(session)
    names = ["plain", "two\nlines", 'a "quoted"\n\n;word;\n"', "\nSão\n"] * 30
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(
        [("CodCliente", "Nome"), *enumerate(names, 1)]
    )
    # The last line deliberately has an unclosed quote.
    (tmp_path / "CargasCliente.csv").write_bytes(
        buffer.getvalue().encode("latin-1") + b'999;"open'
    )
    records_df = scan_folder(
        session, str(tmp_path), Quarantine.temporary(session), multiline=True
    )
    assert_rows(
        records_df.select("record_no", "record_id", "nome"),
        [(i, i, name) for i, name in enumerate(names, 1)],
    )


def test_multiline_scan_handles_long_records_and_stray_quotes(spark, tmp_path):
    long_name = "\n".join(f"{i};inner" for i in range(20_000))
    names = ['a"b', *["good"] * 500, 'c"d', long_name, "last"]
    lines = [
        f'{i};"{name}"' if name == long_name else f"{i};{name}"
        for i, name in enumerate(names, 1)
    ]
    (tmp_path / "CargasCliente.csv").write_text("\n".join(["CodCliente;Nome", *lines]))
    records_df = scan_folder(
        spark,
        str(tmp_path),
        Quarantine(str(tmp_path / "held"), strict=True),
        multiline=True,
    )
    assert_rows(records_df.select("record_no", "nome"), enumerate(names, 1))


def test_multiline_scan_matches_sequential_reader_across_blocks(
    crowded_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quoting, "LINES_PER_BLOCK", 7)
    rng, lines, expected = random.Random(3), [], []
    for file_no in range(30):
        # Deliberately malformed lines.
        texts = [
            "".join(rng.choices(['"', '"', ";", "7", "a", " "], k=rng.randrange(6)))
            for _ in range(60)
        ]
        texts[0] = '"CodCliente' if file_no == 0 else "CodCliente;Nome"
        texts = [
            text.replace('"', "") if file_no == 0 < i else text
            for i, text in enumerate(texts)
        ]
        path, offset = f"{file_no}/CargasCliente.csv", 100 * file_no
        lines += [(offset + i, path, text.encode()) for i, text in enumerate(texts)]

        reader = csv.reader([f"{text}\n" for text in [*texts, "end"]], delimiter=";")
        start = 0
        for fields in reader:
            record_id = int(fields[0]) if fields and fields[0].isdigit() else None
            if start < len(texts) < reader.line_num:
                expected.append(
                    (
                        path,
                        offset + start,
                        offset + len(texts) - 1,
                        "unclosed",
                        None,
                        [],
                    )
                )
            elif 0 < start < len(texts) and texts[start].strip():
                status = (
                    "too_many_fields"
                    if fields[2:]
                    else "bad_id" if fields[0] and not record_id else "accepted"
                )
                line_span = path, offset + start, offset + reader.line_num - 1
                expected.append(
                    (
                        *line_span,
                        status,
                        record_id if status == "accepted" else None,
                        fields,
                    )
                )
            start = reader.line_num
    assert_rows(
        scan_csv_multiline(crowded_spark, write_extracts(tmp_path, lines=lines)),
        expected,
    )


def test_strict_scan_raises_and_quarantines_rejected_lines(spark, tmp_path):
    # The last three lines are deliberately corrupted for the test.
    lines = [b"CodCliente;Nome", b"1;NA", b'2;a"b', b"3;a;b", b"4.0;a"]
    data_dir = write_extracts(
        tmp_path, lines=[(i, "CargasCliente.csv", line) for i, line in enumerate(lines)]
    )
    with pytest.raises(RejectedLinesError, match="3 unusable rows"):
        scan_csv_latin1(
            spark, data_dir, Quarantine(str(tmp_path / "held"), strict=True)
        )
    quarantined_df = spark.read.parquet(str(tmp_path / "held" / "linhas_csv")).select(
        "conteudo", "reason"
    )
    assert_rows(
        quarantined_df, zip(lines[2:], ["broken_quoting", "too_many_fields", "bad_id"])
    )


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    tokens = ['"', ";", "\\", "\n", "\r", " ", "\t", "#", "\x00", "ã", "NA"]
    texts = [None, "NULL", "007", "x" * 100_000]
    texts += [
        "".join(combination)
        for length in range(4)
        for combination in itertools.product(tokens, repeat=length)
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, place bigint, last string")
    write_csv_table(df, str(tmp_path / "table"))
    assert_rows(read_csv_table(spark, str(tmp_path / "table"), df.schema), rows)


def test_publish_replaces_all_tables_atomically(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    old_release = warehouse.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="write failed"):
        warehouse.publish(
            {
                "a": spark.range(2),
                "b": spark.range(1).select(F.raise_error("write failed").cast("int")),
            }
        )
    assert warehouse.current().tables == old_release.tables

    warehouse.publish({"b": spark.range(3)})
    assert (old_release["b"].count(), warehouse.current()["b"].count()) == (1, 3)
    with pytest.raises(SavedTableError):
        warehouse.current()["a"]


def test_missing_part_file_raises_on_read(spark, tmp_path):
    release = Warehouse(spark, str(tmp_path)).publish(
        {"a": spark.range(0, 4, numPartitions=2)}
    )
    next(tmp_path.rglob("part-*.csv")).unlink()
    with pytest.raises(SavedTableError, match="missing or altered"):
        release["a"]


def test_publish_fails_after_concurrent_commit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    stale_run = warehouse.begin_run()
    warehouse.publish({"a": spark.range(1)})
    with pytest.raises(ConcurrentCommitError):
        stale_run.publish([])


def test_journal_finds_latest_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    for number in range(10):
        assert journal.last_number() == number
        journal.append({"number": number + 1}, after=number)
    assert journal.read(7) == {"number": 7}


@pytest.mark.parametrize("base_rows", [3, 20_000])
def test_compaction_preserves_upserts_and_deletes(
    spark, tmp_path, monkeypatch, base_rows
):
    monkeypatch.setattr(store_module, "MOST_FOLDERS", 3)
    store = TableStore(spark, str(tmp_path))
    rng = random.Random(2)
    base_df = spark.range(base_rows).select(
        F.col("id").cast("string").alias("key"), F.col("id").alias("value")
    )
    base_snapshot = store.apply(Increment("base"), lambda _: {KEYED_TABLE: base_df})
    expected = {str(value): value for value in range(base_rows)}

    for batch_id in range(6):
        rows = [
            (key, 100 + batch_id, rng.random() < 0.4)
            for key in rng.sample([None, "", "0", "1", "2", "new"], 3)
        ]
        changes_df = spark.createDataFrame(
            rows, f"{KEYED_TABLE.schema}, {DELETED} boolean"
        ).coalesce(1)
        snapshot = store.apply(
            Increment("changes", batch_id), lambda _: {KEYED_TABLE: changes_df}
        )
        for key, value, is_deleted in rows:
            expected[key] = value
            if is_deleted:
                del expected[key]
        assert_rows(snapshot.read(KEYED_TABLE), expected.items())
        assert len(snapshot.folders(KEYED_TABLE)) <= 3
    assert (
        snapshot.folders(KEYED_TABLE)[0] == base_snapshot.folders(KEYED_TABLE)[0]
    ) == (base_rows > 3)
    assert base_snapshot.read(KEYED_TABLE).count() == base_rows


def test_key_lookup_prunes_buckets_after_bucket_config_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_FOLDERS", 2)
    table = Table("cars", "id bigint, value bigint", keys=("id",), bucket_by="id")
    for batch_id in range(3):
        session = spark.newSession()
        session.conf.set(store_module.BUCKETS_SETTING, 5 + batch_id)
        batch_df = session.range(0, 1000, 10**batch_id).withColumn(
            "value", F.lit(batch_id).cast("bigint")
        )
        snapshot = TableStore(session, str(tmp_path)).apply(
            Increment("stream", batch_id), lambda _: {table: batch_df}
        )
    matched_df = snapshot.read(table, session.range(100, 101))
    assert_rows(matched_df, [(100, 2)])
    assert (
        len(
            {
                file.split("/")[-2]
                for file in matched_df.inputFiles()
                if "/cars/" in file
            }
        )
        == 1
    )
    assert len({file.split("/")[-2] for file in snapshot.read(table).inputFiles()}) == 5


def test_increment_is_atomic_and_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    log_table = Table("log", "id bigint")
    failing_df = spark.range(1).withColumns(
        {"key": F.lit("a"), "value": F.raise_error("write failed").cast("bigint")}
    )
    with pytest.raises(Exception, match="write failed"):
        store.apply(
            Increment("june"),
            lambda _: {log_table: spark.range(2), KEYED_TABLE: failing_df},
        )
    assert store.current().read(log_table).isEmpty()
    for _ in range(2):
        store.apply(Increment("june"), lambda _: {log_table: spark.range(2)})
    assert_rows(store.current().read(log_table), [(0,), (1,)])


def test_compaction_preserves_duplicates_in_append_only_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_FOLDERS", 2)
    store = TableStore(spark, str(tmp_path))
    log_table = Table("log", "id bigint")
    for batch_id in range(4):
        snapshot = store.apply(
            Increment("stream", batch_id), lambda _: {log_table: spark.range(2)}
        )
    assert len(snapshot.folders(log_table)) <= 2
    assert_rows(snapshot.read(log_table), [(0,), (1,)] * 4)


def test_increment_cleans_up_only_its_own_scratch_tables(spark, tmp_path):
    log_table = Table("log", "id bigint")
    external_df = materialise(spark.range(1))
    scratch_dfs = []

    def build_changes(_):
        scratch_dfs.extend(
            run_concurrently(spark, *[lambda: materialise(external_df.distinct())] * 2)
        )
        return {log_table: scratch_dfs[0]}

    snapshot = TableStore(spark, str(tmp_path)).apply(Increment("june"), build_changes)
    assert [get_size_bytes(spark, df.inputFiles()[0]) for df in scratch_dfs] == [0, 0]
    assert_rows(snapshot.read(log_table), external_df.collect())
