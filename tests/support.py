"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlytics.schemas import INPUT_TABLES

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "varchar[]": "array<string>",
    "timestamp": "timestamp_ntz",
}


class Stopped(Exception):
    """Raised to simulate a killed process."""


def stop(*_ignored) -> None:
    raise Stopped


def table(spark: SparkSession, schema: StructType | str, records) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def write_parquet(path: Path, schema: StructType, records) -> str:
    """Write tuples or dicts to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, records), path)
    return str(path)


def write_tables(data_dir: Path, **records_by_table) -> str:
    """Write all input tables to ``data_dir``; tables not provided are written empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(
            data_dir / f"{name}.parquet", schema, records_by_table.get(name, [])
        )
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(map(tuple, selected_df.collect()))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = table(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in rows(input_df.select("place", function(input_df["value"])))
    ]


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def max_rows_per_task(df: DataFrame) -> int:
    """Return the largest partition's row count, with AQE and auto-broadcast off to expose skew."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(df.sparkSession, overrides):
        return max(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(rows(df), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_arrow_table(schema: StructType, records) -> pa.Table:
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def _sort_rows(records) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(records, key=sort_key)
