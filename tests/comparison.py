"""Helpers for comparing a job's result with its reference SQL."""

import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import DataFrame

from estate_analytics.model import PLANNING_TABLES, RAW_TABLES
from estate_analytics.specifications import FACTS_SQL_PATH, load_specification

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in (*RAW_TABLES, *PLANNING_TABLES):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may use the shared definitions in ``facts.sql``."""
    with connect(data_dir) as connection:
        return connection.sql(
            f"{FACTS_SQL_PATH.read_text('utf-8')} SELECT * FROM ({sql})"
        ).fetchall()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float columns first, so that floating-point noise cannot reorder them."""

    def sort_key(row: tuple):
        non_float_key = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame into a sorted list of tuples."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets. Floats are compared with a tolerance, all other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row} in place of {expected_row}"
    assert len(actual) == len(expected)


def assert_meets_specification(
    job: Callable, result_df: DataFrame, data_dir: str
) -> int:
    """Assert that the result matches the schema and rows of the job's reference SQL, and return the row count."""
    with connect(data_dir) as connection:
        reference = connection.sql(load_specification(job))
        types = [str(column_type).lower() for column_type in reference.types]
        assert result_df.dtypes == [
            (name, DUCKDB_TYPES.get(dtype, dtype))
            for name, dtype in zip(reference.columns, types)
        ]
        expected = reference.fetchall()
    assert_same_rows(collect_sorted_rows(result_df), expected)
    return len(expected)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-14)
    return found == wanted


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
