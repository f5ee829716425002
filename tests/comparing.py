"""Comparing a query's rows with those of its SQL statement."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from commentlens.sources.schemas import TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB over the tables of a data folder."""
    with duckdb.connect() as database:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                database.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return database.sql(statement).to_arrow_table()


def to_sorted_rows(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """The rows as tuples, in a fixed order that does not hinge on fractions."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    values = [table[name].to_pylist() for name in columns or table.column_names]

    def order(row: tuple) -> list:
        exact_first = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is None, type(value).__name__, value) for value in exact_first]

    return sorted(zip(*values), key=order)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """The same columns, types and rows, with fractions equal up to rounding."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    expected = expected.cast(
        pa.schema([(field.name, field.type) for field in actual.schema])
    )
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        if got != wanted:
            assert got == tuple(
                pytest.approx(value, abs=1e-12) if isinstance(value, float) else value
                for value in wanted
            )


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
