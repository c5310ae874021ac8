"""Join sensor rows to weather data by station and clock hour."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, count, lit, when

from hazecast.columns import (
    HUMIDITY,
    KEY,
    PRESSURE,
    STATION,
    TEMPERATURE,
    TIMESTAMP,
    WEATHER_MEASURES,
    WIND_DIRECTION,
    WIND_SPEED,
)
from hazecast.functions.times import floor_hour
from hazecast.functions.values import finite
from hazecast.operators.batches import dedup_keep_first
from hazecast.operators.frames import absent, existing_columns
from hazecast.operators.periods import Period, filter_time_range
from hazecast.operators.stations import join_per_station
from hazecast.session import materialize

WEATHER_ID = "weather_id"

# Default values for weather measures that are missing entirely.
DEFAULT_WEATHER = {
    TEMPERATURE: 15.0,
    HUMIDITY: 70.0,
    WIND_SPEED: 5.0,
    WIND_DIRECTION: 180.0,
    PRESSURE: 1013.25,
}

_HOUR = "_hour"
_STATION_HOUR = [STATION, _HOUR]


def cast_weather(weather: DataFrame) -> DataFrame:
    """Cast the weather measures to double, replacing non-finite values with null."""
    measures = existing_columns(weather, WEATHER_MEASURES)
    return weather.withColumns(
        {name: finite(col(name).cast("double")) for name in measures}
    )


def prefilter_weather(weather: DataFrame, period: Period) -> DataFrame:
    """Filter weather to ``period`` with a one-hour margin, to cover every clock hour that overlaps it."""
    return filter_time_range(weather, period.widened(timedelta(hours=1)))


def _dedup_order(weather: DataFrame) -> Sequence[Column | str]:
    if WEATHER_ID in weather.columns:
        return [WEATHER_ID]
    if "response_id" in weather.columns:
        return [bitwise_not("response_id"), "entry_no"]
    return ["_reported", *existing_columns(weather, WEATHER_MEASURES)]


def deduplicate_hourly_weather(weather: DataFrame) -> DataFrame:
    """Deduplicate weather by station and clock hour, truncating timestamps to the hour.

    For loaded rows, keep the lowest ``weather_id``. For parsed responses, keep the highest
    ``response_id``, then the lowest ``entry_no``. Otherwise, keep the earliest timestamp.
    """
    hourly_df = weather.withColumns(
        {"_reported": col(TIMESTAMP), TIMESTAMP: floor_hour(TIMESTAMP)}
    )
    return dedup_keep_first(hourly_df, KEY, _dedup_order(weather)).drop("_reported")


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn(_HOUR, floor_hour(TIMESTAMP))


def filter_by_station_hours(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the rows whose station and clock hour appear in ``reference_df``."""
    station_hours_df = _with_hour(reference_df).select(*_STATION_HOUR).distinct()
    return (
        _with_hour(df)
        .join(station_hours_df, _STATION_HOUR, "left_semi")
        .select(*df.columns)
    )


def join_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join ``df`` to all weather rows with the same station and clock hour.

    Implemented as the union of an inner join and an anti join. Adaptive query execution cannot split skewed
    partitions on the right side of a left join, so a heavily duplicated hour would end up in a single task.
    """
    left_df = _with_hour(df)
    right_df = _with_hour(cast_weather(weather)).drop(TIMESTAMP)
    unmatched_df = left_df.join(
        right_df.select(*_STATION_HOUR).distinct(), _STATION_HOUR, "left_anti"
    )
    return (
        left_df.join(right_df, _STATION_HOUR)
        .unionByName(unmatched_df, allowMissingColumns=True)
        .drop(_HOUR)
    )


def attach_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join ``df`` to deduplicated weather by station and clock hour, preserving the row count."""
    hourly_df = cast_weather(deduplicate_hourly_weather(weather)).withColumnRenamed(
        TIMESTAMP, _HOUR
    )
    return _with_hour(df).join(hourly_df, _STATION_HOUR, "left").drop(_HOUR)


def add_default_weather(
    df: DataFrame, defaults: Mapping[str, float] = DEFAULT_WEATHER
) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    return df.withColumns({name: lit(defaults[name]) for name in absent(df, defaults)})


def fill_unmeasured_weather(
    df: DataFrame, defaults: Mapping[str, float] = DEFAULT_WEATHER
) -> DataFrame:
    """Impute default values for measures that are entirely null for a station.

    In a multi-station table, an all-null measure is equivalent to a missing column. ``n_defaults`` counts
    each station's imputed measures. Partially null measures are left unchanged.
    """
    counts_df = df.groupBy(STATION).agg(*(count(name).alias(name) for name in defaults))
    fills = {
        f"_default_{name}": when(col(name) == 0, value)
        for name, value in defaults.items()
    }
    defaults_df = (
        counts_df.withColumns(fills)
        .select(STATION, *fills)
        .dropna(how="all", subset=list(fills))
    )
    return (
        join_per_station(df, materialize(defaults_df), "left")
        .withColumns(
            {
                name: coalesce(name, default_col)
                for name, default_col in zip(defaults, fills)
            }
        )
        .withColumn(
            "n_defaults",
            sum(col(default_col).isNotNull().cast("int") for default_col in fills),
        )
        .drop(*fills)
    )
