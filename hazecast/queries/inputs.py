"""Queries that parse and validate API responses and sensor readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import readings
from hazecast.operators.periods import Chunks, Period
from hazecast.plans import audits, ingestion, polling
from hazecast.queries import DEFAULT_AS_OF
from hazecast.session import configure
from hazecast.sources import responses
from hazecast.sources.tables import read_raw, read_table
from hazecast.storage.workspace import Workspace


def _read_measurement_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(configure(spark), data_dir, "measurement_payloads")


def _read_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(configure(spark), data_dir, "weather_payloads")


def parse_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid measurement responses into one row per entry, including malformed entries."""
    return responses.parse_measurements(_read_measurement_payloads(spark, data_dir))


def parse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed weather response into one row per hour."""
    return responses.parse_weather(_read_weather_payloads(spark, data_dir))


def label_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join entries with valid timestamps to sensor metadata to produce long-format readings."""
    return responses.join_sensor_metadata(
        parse_measurements(spark, data_dir), read_raw(spark, data_dir, "sensors")
    )


def sensor_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls and readings per polled sensor, as reported by every run that processes responses."""
    calls_df = responses.parse_calls(_read_measurement_payloads(spark, data_dir))
    return polling.count_sensor_rows(calls_df, read_raw(spark, data_dir, "sensors"))


def silent_sensors(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find polled sensors with no readings in the live period, and report the reason and last reading time."""
    calls_df = responses.parse_calls(_read_measurement_payloads(spark, data_dir))
    return polling.find_silent_sensors(
        calls_df, read_raw(spark, data_dir, "sensors"), Period.ending(as_of)
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods to refetch per sensor because their API calls failed or reached the page limit."""
    return polling.plan_refetch(
        responses.validate_calls(_read_measurement_payloads(spark, data_dir))
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per sensor and requested period whether an API call succeeded and whether it reached the page limit."""
    return responses.summarize_request_outcomes(
        _read_measurement_payloads(spark, data_dir)
    )


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for every stored response and quarantine the unusable responses."""
    return ingestion.validate_and_quarantine_responses(
        _read_measurement_payloads(spark, data_dir),
        _read_weather_payloads(spark, data_dir),
        Workspace.fresh(spark),
    )


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert timestamps to UTC, lowercase parameter names and quarantine readings without a valid timestamp."""
    return ingestion.normalize_and_quarantine_readings(
        read_raw(spark, data_dir, "readings"), Workspace.fresh(spark)
    )


def pivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per station and timestamp, averaging each sensor measure."""
    return readings.pivot_readings(read_raw(spark, data_dir, "readings"))


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and coordinates for each station's weather request."""
    return audits.plan_weather_requests(
        read_raw(spark, data_dir, "readings"), read_table(spark, data_dir, "stations")
    )


def chunk_bounds(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the bounds of each backfill chunk with its reading and station counts."""
    return audits.plan_backfill(read_raw(spark, data_dir, "readings"), Chunks(as_of))
