"""Helpers for comparing Spark results against DuckDB or plain Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fleetmart.sources.schema import TABLES
from fleetmart.sources.versions import VersionedFolder


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def to_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Index records by key and assert that keys are unique. Single-column keys are scalars rather than tuples."""
    records = to_records(df)
    records_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in records
    }
    assert len(records_by_key) == len(records)
    return records_by_key


def get_current_output_path(spark: SparkSession, output_dir: Path) -> Path:
    return Path(VersionedFolder(spark, str(output_dir)).current())


def read_report(spark: SparkSession, output_dir: Path, name: str) -> pd.DataFrame:
    """Read a CSV table from a job's current output, using pandas so the reader is independent of the writer."""
    part_files = sorted(
        (get_current_output_path(spark, output_dir) / f"{name}.csv").glob("*.csv")
    )
    return pd.concat(map(pd.read_csv, part_files), ignore_index=True)


def _row_sort_key(row: tuple) -> list:
    """Build a sort key that uses doubles only as tiebreakers, since they may differ by rounding."""
    exact_values = (None if isinstance(value, float) else value for value in row)
    return [
        *((value is None, value) for value in exact_values),
        [value for value in row if isinstance(value, float)],
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected and type(found) is type(expected)


def assert_same_rows(found: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual_rows = sorted(
        (tuple(row.values()) for row in to_records(found)), key=_row_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{found.columns}\n{actual_row} is not\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(found: DataFrame, data_dir: str, query: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert found.columns == expected.columns
        assert_same_rows(found, expected.fetchall())
