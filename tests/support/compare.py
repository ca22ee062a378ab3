"""Helpers to compare Spark, DuckDB and plain Python results as unordered lists of dicts."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from plantlake import definitions


def to_records(rows) -> list[dict]:
    """Convert rows to dicts, with Spark and Arrow timestamps as naive UTC datetimes."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if not isinstance(rows, pa.Table):
        return list(rows)
    utc_columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in rows.columns
    ]
    return pa.table(utc_columns, rows.column_names).to_pylist()


def values(rows, *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for multiple columns."""
    selected = [tuple(row[name] for name in columns) for row in to_records(rows)]
    selected.sort(key=lambda row: [(value is not None, value) for value in row])
    return selected if len(columns) > 1 else [value for (value,) in selected]


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }
    assert len(actual) == len(expected)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run DuckDB SQL on the tables of an extract."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return to_records(pa.table(connection.sql(sql)))


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    """Run the reference SQL for the named result and return its rows."""
    return run_sql(data_dir, definitions.build_statement(name))


def _sort_key(row: dict) -> list[str]:
    return [
        f"{row[name]:.3f}" if isinstance(row[name], float) else str(row[name])
        for name in row
    ]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
