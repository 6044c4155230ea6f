"""Helpers for comparing Spark results with DuckDB results on the same snapshot."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse import schemas


def run_sql(sql: str, snapshot: str) -> pa.Table:
    """Run `sql` in DuckDB with the snapshot's tables registered as views."""
    with duckdb.connect() as conn:
        for name in schemas.TABLES:
            path = Path(snapshot, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, snapshot: str) -> None:
    """Assert that `result` has the schema and rows returned by `sql`, ignoring row order."""
    assert_same_rows(result, run_sql(sql, snapshot))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, counting duplicates and tolerating float rounding."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in table.column_names if name not in float_cols]

    def sort_key(row: dict) -> tuple:
        rounded = [
            "" if row[name] is None else f"{row[name] + 0.0:.7e}" for name in float_cols
        ]
        return [repr(row[name]) for name in exact_cols], rounded

    return sorted(table.to_pylist(), key=sort_key)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
