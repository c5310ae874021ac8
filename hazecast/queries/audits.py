"""Data quality and monitoring queries for the input data and feature jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.periods import Chunks, Period
from hazecast.plans import audits, monitoring
from hazecast.plans.training import training_set_from_readings
from hazecast.queries import DEFAULT_AS_OF
from hazecast.queries.common import load_readings_and_weather
from hazecast.sources.tables import read_raw, read_table


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per station at each stage, from raw readings to labelled features."""
    return audits.row_counts(read_raw(spark, data_dir, "readings"))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per station and count the readings that miss the live period."""
    return audits.count_late_readings(read_raw(spark, data_dir, "readings"))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily number of stations and station-hours with PM2.5 data. A drop indicates an outage."""
    return audits.estimate_daily_coverage(read_raw(spark, data_dir, "readings"))


def approx_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each station's raw PM2.5 readings."""
    return audits.estimate_value_quantiles(read_raw(spark, data_dir, "readings"))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gap in the PM2.5 series and how many of its rows the limited fill imputes."""
    return audits.build_gap_report(read_table(spark, data_dir, "pm25_series"))


def window_span_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per station how often a 24-row window has the time span of 24 hourly readings."""
    return audits.window_span_audit(read_raw(spark, data_dir, "station_history"))


def chunk_edge_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the rows per station that a chunked backfill drops or changes compared with continuous windows."""
    return audits.compute_chunk_edge_drift(
        read_raw(spark, data_dir, "readings"), Chunks(as_of)
    )


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sensor rows per station with no match or multiple matches in the weather join."""
    series_df = read_raw(spark, data_dir, "pm25_series")
    return audits.compute_weather_coverage(
        series_df, read_raw(spark, data_dir, "weather_hours")
    )


def cold_start_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the rows per station that a refresh without context rows drops or computes incorrectly."""
    return audits.compute_cold_start_drift(
        read_raw(spark, data_dir, "readings"), Period.ending(as_of)
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical PM2.5 values per station, which indicate a faulty sensor."""
    return monitoring.stuck_stretches(read_table(spark, data_dir, "station_history"))


def reporting_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's reporting gaps longer than six hours. Row-based windows span these gaps."""
    return monitoring.outages(read_raw(spark, data_dir, "readings"))


def input_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the shift in each model input's mean between earlier training rows and the live period."""
    training_df = training_set_from_readings(
        *load_readings_and_weather(spark, data_dir)
    )
    return monitoring.compute_input_drift(training_df, Period.ending(as_of))


def forecast_accuracy(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Evaluate each published model version's logged forecasts against the labels available a day later."""
    log_df = read_raw(spark, data_dir, "forecast_log")
    history_df = read_raw(spark, data_dir, "station_history")
    return monitoring.compute_forecast_accuracy(log_df, history_df, as_of)
