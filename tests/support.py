"""Shared test helpers for building small extracts and comparing results with SQL definitions."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from apolaris.definitions import load_definition
from apolaris.sources.extracts import EXTRACTS
from apolaris.sources.lines import ARCHIVE_TABLE, LINE_SCHEMA

SCHEMAS = {extract.table: extract.schema for extract in EXTRACTS} | {
    ARCHIVE_TABLE: LINE_SCHEMA
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def shared_data_dir(name: str) -> str:
    """Return the directory of the named shared test dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def write_rows(folder: Path | str, table: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a source table in ``folder`` as one Parquet file, written atomically for streaming readers."""
    fields = [field.split() for field in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = part_path.with_name(f".{part_path.name}")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        temp_path,
    )
    temp_path.rename(part_path)


def write_extracts(
    folder: Path, cars=(), clients=(), policies=(), claims=(), lines=()
) -> str:
    """Write all five source tables and return their directory."""
    for table, rows in zip(SCHEMAS, (cars, clients, policies, claims, lines)):
        write_rows(folder, table, rows)
    return str(folder)


def write_files(
    folder: Path, lines: Iterable[tuple], line_ending: bytes = b"\n"
) -> str:
    """Write ``(linha, arquivo, conteudo)`` rows as raw files and return their directory."""
    for _, name, content in sorted(lines):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        with (folder / name).open("ab") as file:
            file.write(content + line_ending)
    return str(folder)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    """Return connected components from ``(node, value)`` pairs, linking nodes that share a non-null value."""
    component_by_node, first_node_by_value = {}, {}
    for node, value in edges:
        component = component_by_node.setdefault(node, {node})
        if value is not None:
            component |= component_by_node[first_node_by_value.setdefault(value, node)]
            component_by_node |= dict.fromkeys(component, component)
    return list(
        {min(component): component for component in component_by_node.values()}.values()
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, rounding floats in the sort key."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def run_sql_definition(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL definition and return its rows as dictionaries."""
    return run_sql(data_dir, load_definition(name)).to_pylist()


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            matches = [
                (
                    math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                    if isinstance(a, float) and b is not None
                    else a == b
                )
                for a, b in zip(actual_row, expected_row, strict=True)
            ]
            assert all(
                matches
            ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert_rows(actual, to_sorted_tuples(expected))
