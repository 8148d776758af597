"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
}


def data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(table_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``table_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(table_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically by value."""
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[Iterable[Any]]) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=_sort_key)


def assert_same_rows(
    actual: Iterable[Iterable[Any]], expected: Iterable[Iterable[Any]]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, table_dir: str) -> None:
    """Assert that ``df`` matches the column names, types and rows of ``sql`` run on ``table_dir``."""
    with connect_duckdb(table_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_same_rows(df.collect(), expected.fetchall())


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def _sort_key(value: Any) -> tuple:
    if isinstance(value, list | tuple):
        return (1, [_sort_key(entry) for entry in value])
    if isinstance(value, float):
        return (1, round(value, 9))
    return (0,) if value is None else (1, value)
