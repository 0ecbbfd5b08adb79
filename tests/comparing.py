"""Helpers for comparing query results with expected rows or with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlens import plain_sql
from cohortlens.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    sql = plain_sql.expand_definitions(sql)
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if name in sql:
                connection.from_arrow(
                    pq.read_table(Path(data_dir, f"{name}.parquet"))
                ).create(name)
        return pa.table(connection.sql(sql))


def labelled_students(data_dir: str) -> pd.DataFrame:
    """Return a data folder's labelled students with all features, computed without Spark."""
    students = run_sql("SELECT * FROM $labelled_students", data_dir).to_pandas()
    return pd.get_dummies(students, prefix_sep="=", dtype=float)


def assert_matches_sql(result: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that the result's schema and rows match those of the query's reference SQL."""
    expected = run_sql(plain_sql.of(query), data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(to_tuples(result), to_tuples(expected))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 12) for value in row if isinstance(value, float)]


def _close(got: Any, wanted: Any) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
