"""Queries that apply a single time series operator to a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from hazecast.columns import (
    CLIMATE_INTERACTION,
    HUMIDITY,
    KEY,
    LAG_1,
    MEASURES,
    PM25,
    TEMPERATURE,
    TIMESTAMP,
    WIND_INTERACTION,
)
from hazecast.functions.times import floor_hour
from hazecast.operators import fills, frames, weather, windows
from hazecast.sources.tables import read_raw, read_table


def _read_history(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    return read_table(spark, data_dir, "station_history").select(*KEY, *measures)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill up to three consecutive nulls in temperature and humidity."""
    return fills.forward_fill(
        _read_history(spark, data_dir, TEMPERATURE, HUMIDITY), (TEMPERATURE, HUMIDITY)
    )


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill up to three rows from each side of a PM2.5 gap and flag them with ``was_filled``."""
    series_df = read_table(spark, data_dir, "pm25_series").withColumn(
        "was_missing", isnull(PM25)
    )
    was_filled = col("was_missing") & col(PM25).isNotNull()
    return fills.fill_short_gaps(series_df).select(
        *KEY, PM25, was_filled.alias("was_filled")
    )


def fill_all_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all six measures with no fill limit, as in training and serving."""
    return fills.fill_all_gaps(_read_history(spark, data_dir, *MEASURES), MEASURES)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample variance of PM2.5 over a trailing 24-row window."""
    statistics = {"n_values": windows.window_count, **windows.ROLLING_FEATURES}
    return windows.rolling_stats(_read_history(spark, data_dir, PM25), statistics).drop(
        PM25
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag PM2.5 by 1, 6 and 24 rows and backward-fill each lag column."""
    return windows.lag_features(_read_history(spark, data_dir, PM25)).drop(PM25)


def forward_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training label and the number of values it averages."""
    statistics = {**windows.LABEL, "n_values": windows.window_count}
    return windows.forward_target(
        read_table(spark, data_dir, "pm25_series"), statistics
    ).drop(PM25)


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join sensor rows to weather on station and hour. Multiple matches produce multiple rows."""
    series_df = read_table(spark, data_dir, "pm25_series")
    return weather.join_weather(series_df, read_raw(spark, data_dir, "weather_hours"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's UTC hour, day of week and timestamp truncated to the hour."""
    keys_df = read_raw(spark, data_dir, "pm25_series").select(*KEY)
    return frames.with_calendar(keys_df).withColumn("hour_start", floor_hour(TIMESTAMP))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both interaction features with nulls as zero (as in ingestion) and with nulls propagated (strict)."""
    strict_names = {
        WIND_INTERACTION: "pm25_wind_strict",
        CLIMATE_INTERACTION: "temp_humidity_strict",
    }
    lagged_df = windows.lag_features(
        _read_history(spark, data_dir, *MEASURES), {LAG_1: 1}
    )
    strict_df = frames.with_interactions(lagged_df).withColumnsRenamed(strict_names)
    return frames.with_interactions(strict_df, null_as_zero=True).select(
        *KEY, *strict_names, *strict_names.values()
    )


def add_default_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures, using defaults for weather columns that are entirely null for a station."""
    return weather.fill_unmeasured_weather(_read_history(spark, data_dir, *MEASURES))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that have a label and a value for every model input stored in the table."""
    return frames.complete_cases(read_raw(spark, data_dir, "station_history"))
