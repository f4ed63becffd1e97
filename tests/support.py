"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.statements import add_current_row_ctes
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import Source

START = datetime(2025, 3, 1, tzinfo=UTC)
TICK = timedelta(microseconds=1)


def timestamp_at(**offset) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def make_source_df(
    spark: SparkSession, source: Source, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the source table's schema, filling omitted columns with nulls."""
    values = [[row.get(column) for column in source.columns] for row in rows]
    return create_local_df(spark, values, source.schema)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6f}" for value in row if isinstance(value, float)
    ]


def _plain(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timezone-aware UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted((tuple(map(_plain, row)) for row in zip(*values)), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance of 1e-9."""
    actual = collect_sorted_rows(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_pattern).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a SQL query with the current-row CTEs available and return its sorted rows."""
    return collect_sorted_rows(run_sql(data_dir, add_current_row_ctes(query)))


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str | Path, query: str
) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query result."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names, actual.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final executed plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner: type, method: str, after: int = 0) -> Iterator[None]:
    """Patch a method to run normally for the first ``after`` calls and raise ``Stopped`` on later calls."""
    original = getattr(owner, method)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= after:
            raise Stopped
        return original(*args, **kwargs)

    with patch.object(owner, method, wrapper):
        yield
