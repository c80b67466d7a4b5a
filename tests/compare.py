"""Assertions that compare results as multisets of rows, against each other or against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from daylake.sources.snapshot import SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a snapshot directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``result`` has the same columns, types and rows as ``sql`` run on a snapshot."""
    actual = result.toArrow()
    expected = pa.table(connect(data_dir).sql(sql))
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    assert_same_rows(
        _multiset_difference(actual, expected), _multiset_difference(expected, actual)
    )


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs hold the same multiset of rows, within floating-point tolerance."""
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for one, other in zip(left, right):
        assert len(one) == len(other) and all(
            map(_values_match, one, other)
        ), f"{one} != {other}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _multiset_difference(left: pa.Table, right: pa.Table) -> list[tuple]:
    """Return the rows of ``left EXCEPT ALL right``, using exact equality."""
    connection = duckdb.connect()
    connection.register("one_side", left).register("other_side", right)
    return connection.sql("FROM one_side EXCEPT ALL FROM other_side").fetchall()


def _sort_rows(rows: DataFrame | list) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
