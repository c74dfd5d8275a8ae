"""Test helpers for comparing results as multisets of rows."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from beatmart.sources.tables import SCHEMAS
from beatmart.sql import equivalent_sql


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    # Compare floats last and at reduced precision so floating-point error does not reorder rows.
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return [
        repr(value) if not isinstance(value, float) else "" for value in row
    ], floats


def sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, in a deterministic order based only on their values."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-10)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order but counting duplicates.

    Column names must also match when `expected` is a DataFrame or an Arrow table.
    """
    if isinstance(expected, (DataFrame, pa.Table)):
        assert actual.schema.names == expected.schema.names, expected.schema.names
    actual, expected = sorted_rows(actual), sorted_rows(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        )
    ]
    count_message = f"{len(actual)} rows, expected {len(expected)}"
    assert (
        not mismatches
    ), f"{count_message}; {len(mismatches)} differ, first {mismatches[0]}"
    assert len(actual) == len(expected), count_message


def sql_rows(query_name: str, data_dir: str) -> list[dict]:
    """Run the library's SQL for the named query and return the rows as dicts."""
    return run_sql(equivalent_sql(query_name), data_dir).to_pylist()


def wkt_rings(wkt: str) -> list[list[tuple[float, ...]]]:
    """Parse well-formed WKT into a list of coordinates for each ring."""
    rings = re.findall(r"\(([^()]+)\)", wkt)
    return [
        [tuple(map(float, pair.split())) for pair in ring.split(",")] for ring in rings
    ]


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise Stop
