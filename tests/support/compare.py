"""Helpers for comparing results as multisets of rows and running reference SQL on DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from planfold.sources.tables import SCHEMAS
from planfold.sql_specs import build_spec_sql

TABLES = ("unit_economics", *SCHEMAS)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, ignoring order but counting duplicates.

    Floats are compared with a tolerance for rounding error; all other values must match exactly.
    """
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_meets_spec(result_df: DataFrame, spec_name: str, data_dir: str) -> None:
    columns, rows = run_sql(data_dir, build_spec_sql(spec_name))
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else _canonical(value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=sort_key)


def _canonical(value: object) -> str:
    return repr(
        value.as_integer_ratio() if hasattr(value, "as_integer_ratio") else value
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
