"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reeltally.queries.sql import load_sql
from reeltally.schemas import Table


def march_date(day: int) -> date:
    return date(2024, 3, day)


def clone_session(spark: SparkSession, overrides: dict[str, object]) -> SparkSession:
    """Return a copy of the session with config overrides applied, so other tests are unaffected."""
    session = spark.newSession()
    inherited_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in (inherited_conf | overrides).items():
        session.conf.set(name, value)
    return session


def create_arrow_table(table: Table, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples in column order. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_df(
    spark: SparkSession, table: Table, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since engines may differ in the final digits."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or "*").collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return type(left) is type(right) and left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).execute(load_sql(query_name))
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())
