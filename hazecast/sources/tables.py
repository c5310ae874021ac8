"""Input table schemas and readers. Each table is a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.frames import null_non_finite

_BYTES_PER_BATCH = 256 * 1024**3

_HISTORY_SCHEMA = (
    "station_id BIGINT, timestamp TIMESTAMP, pm25 DOUBLE, temperature DOUBLE, relativehumidity DOUBLE, "
    "wind_speed DOUBLE, wind_direction DOUBLE, surface_pressure DOUBLE, target_24h_mean DOUBLE"
)

SCHEMAS = {
    "stations": "station_id BIGINT, station_name STRING, latitude DOUBLE, longitude DOUBLE",
    "sensors": "sensor_id BIGINT, station_id BIGINT, parameter STRING",
    "measurement_payloads": (
        "response_id BIGINT, sensor_id BIGINT, fetched_at TIMESTAMP, datetime_from TIMESTAMP, "
        "datetime_to TIMESTAMP, attempt INT, status_code INT, payload STRING"
    ),
    "weather_payloads": (
        "response_id BIGINT, station_id BIGINT, fetched_at TIMESTAMP, start_date DATE, end_date DATE, "
        "status_code INT, payload STRING"
    ),
    "readings": "station_id BIGINT, timestamp STRING, parameter STRING, value DOUBLE, received_at TIMESTAMP",
    "weather_hours": (
        "weather_id BIGINT, station_id BIGINT, timestamp TIMESTAMP, wind_speed DOUBLE, wind_direction INT, "
        "surface_pressure DOUBLE"
    ),
    "station_history": _HISTORY_SCHEMA,
    "history_batches": f"row_id BIGINT, chunk_no INT, {_HISTORY_SCHEMA}",
    "pm25_series": "station_id BIGINT, timestamp TIMESTAMP, pm25 DOUBLE",
    "forecast_log": "forecast_id BIGINT, station_id BIGINT, timestamp TIMESTAMP, model_version INT, prediction DOUBLE",
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without cleaning any values."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, replacing NaN and infinite values with null."""
    return null_non_finite(read_raw(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like ``read_table``, but as a stream that picks up new files. A backlog is split into micro-batches."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    # Resolve the table with a batch read to fail fast; a stream would wait forever on a mistyped path.
    reader = spark.readStream.schema(read_raw(spark, data_dir, name).schema).options(
        **rate_limit_options
    )
    # The file source requires a plain path to be a directory; a glob can also match a single file.
    return null_non_finite(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))
