"""Helpers for comparing query results regardless of row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.definitions import get_definition_sql
from cupel.operators import joins
from cupel.sources.raw import SCHEMAS, raw_path

# Session config that forces small tables through the code paths used for very large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    joins.SALT_THRESHOLD_CONF: "0",
    joins.ROWS_PER_SALT_CONF: "10",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view registered for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(raw_path(data_dir, name))
        parquet_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(parquet_glob)).create_view(name)
    return connection


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(get_definition_sql(name)).to_arrow_table()


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns and rows match, counting duplicates and ignoring row order."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(map(_normalize_value, table.to_pylist()))
        for table in (actual, expected)
    )
    extra = sorted(actual_rows - expected_rows, key=str)
    missing = sorted(expected_rows - actual_rows, key=str)
    diff_count = len(extra) + len(missing)
    assert (
        diff_count == 0
    ), f"{diff_count} differ; surplus {extra[:2]}, missing {missing[:2]}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    column_names = columns or df.columns
    rows = [tuple(row) for row in df.select(*column_names).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a key-to-value dict, asserting that the keys are unique."""
    rows = df.select(key_column, value_column).collect()
    values_by_key = dict(rows)
    assert len(values_by_key) == len(rows)
    return values_by_key


def _to_arrow(data: pa.Table | DataFrame) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _normalize_value(value: object) -> object:
    """Make a value hashable, rounding floats to 12 digits as summation order varies by engine."""
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
