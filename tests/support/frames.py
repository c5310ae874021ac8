"""Helpers for building and comparing small DataFrames."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.sources.tables import SCHEMAS

START_TIME = datetime(2026, 1, 1, tzinfo=UTC)

Values = Sequence[float | None]


def hour(offset: float) -> datetime:
    return START_TIME + timedelta(hours=offset)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def create_series_df(
    spark: SparkSession, values_by_station: Mapping[int, Values]
) -> DataFrame:
    """Create a DataFrame of hourly PM2.5 series with the rows deliberately out of order."""
    rows = [
        (station_id, hour(i), value)
        for station_id, values in values_by_station.items()
        for i, value in enumerate(values)
    ]
    return create_df(spark, "pm25_series", rows[1::2] + rows[::2][::-1])


def make_reading_rows(
    station_id: int, first_hour: float = 0, **measures: Values
) -> list[tuple]:
    """Build hourly readings in long format with no arrival delay. ``None`` values produce no row."""
    return [
        (
            station_id,
            hour(first_hour + i).strftime("%Y-%m-%dT%H:%M:%SZ"),
            name,
            float(value),
            hour(first_hour + i),
        )
        for name, values in measures.items()
        for i, value in enumerate(values)
        if value is not None
    ]


def records(result: DataFrame | pa.Table, *sort_cols: str) -> list[dict]:
    """Collect the rows as dicts sorted by ``sort_cols``, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(table.to_pylist(), key=lambda row: [row[name] for name in sort_cols])


def collect_column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by station and timestamp."""
    return [row[name] for row in records(df, "station_id", "timestamp")]


def values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    left, right = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert left.column_names == right.column_names
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    fields_floats_last = sorted(
        left.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        left.sort_by(sort_keys).to_pylist(), right.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
