"""Helpers for comparing results with each other and with reference SQL, ignoring row order."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from ledgerwatch.plans.catalog import load_reference_sql
from ledgerwatch.schemas import TABLES


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def to_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that both inputs have the same columns and rows, comparing floats with a tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, job_name: str) -> None:
    """Assert that ``df`` matches the result of the job's reference SQL."""
    assert_same_rows(to_dicts(df), run_sql(data_dir, load_reference_sql(job_name)))
