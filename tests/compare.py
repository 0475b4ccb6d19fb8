"""Helpers for comparing a job's output with its SQL definition executed in DuckDB."""

from datetime import UTC, datetime
from math import isclose
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from jazida.sources.lakehouse import Lakehouse
from jazida.sources.schemas import RAW_SCHEMAS

# Spark-to-DuckDB type mapping. Types not listed here are simply uppercased.
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "array<string>": "VARCHAR[]",
}


def connect(data_dir: str | Path):
    """Open a DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in {entry.stem for entry in Path(data_dir).iterdir()} & {
        *RAW_SCHEMAS,
        "documents",
    }:
        table_dir = Path(data_dir, name)
        files = (
            table_dir / "*.parquet"
            if table_dir.exists()
            else table_dir.with_suffix(".parquet")
        )
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def run_sql(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a query against the raw tables in ``data_dir`` and return its rows."""
    return connect(data_dir).sql(sql).fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps normalized to UTC."""
    return _sort_rows(df.collect())


def read_data_file_contents(lake: Lakehouse) -> dict[Path, str]:
    """Read every data file, including files that no table version references."""
    files = Path(lake.root).rglob("*.parquet")
    return {file: str(pq.ParquetFile(file).read().to_pylist()) for file in files}


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the query, ignoring row order."""
    connection = connect(data_dir)
    expected_schema = [row[:2] for row in connection.sql(f"DESCRIBE {sql}").fetchall()]
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ]
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    actual = collect_sorted(result_df)
    expected = _sort_rows(connection.sql(sql).fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows) -> list[tuple]:
    def to_utc(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def nulls_first_key(row: tuple) -> list:
        return [(value is not None, value) for value in row]

    return sorted((tuple(map(to_utc, row)) for row in rows), key=nulls_first_key)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
