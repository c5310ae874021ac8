"""Long readings ``(station_id, timestamp, parameter, value)`` and their wide form.

``timestamp`` may be ISO text, as sensors send it, or an instant already.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    dense_rank,
    explode,
    lower,
    unix_micros,
    when,
)

from hazecast.columns import KEY, SENSOR_MEASURES, STATION, TIMESTAMP
from hazecast.functions.times import hours_between, parse_instant, utc_date
from hazecast.functions.values import finite
from hazecast.operators.periods import LIVE_DAYS, Period, filter_time_range
from hazecast.operators.stations import join_per_station
from hazecast.session import materialize

RECEIVED_AT = "received_at"

# A reading that arrives later than this has already left the live period.
MAX_DELAY_HOURS = 24 * LIVE_DAYS


def _has_text_timestamps(readings: DataFrame) -> bool:
    return dict(readings.dtypes)[TIMESTAMP] == "string"


def parse_reading_timestamp(readings: DataFrame) -> Column:
    """The instant that a reading names, or null if it names none."""
    return (
        parse_instant(col(TIMESTAMP))
        if _has_text_timestamps(readings)
        else col(TIMESTAMP)
    )


def parse_readings(readings: DataFrame) -> DataFrame:
    """Parse timestamps, lower-case parameters and turn non-finite values into nulls, keeping every row."""
    # Exploding a one-element array keeps later filters from each getting their own copy of the parser.
    timed = readings.withColumn(
        TIMESTAMP, explode(array(parse_reading_timestamp(readings)))
    )
    return timed.withColumns(
        {"parameter": lower("parameter"), "value": finite(col("value"))}
    )


def drop_null_timestamps(readings: DataFrame) -> DataFrame:
    """The parsed readings that have an instant."""
    return readings.filter(col(TIMESTAMP).isNotNull())


def normalize_readings(readings: DataFrame) -> DataFrame:
    """The readings with a valid timestamp, parsed."""
    return drop_null_timestamps(parse_readings(readings))


def get_invalid_timestamp_readings(readings: DataFrame) -> DataFrame:
    """The rows that ``normalize_readings`` drops, unchanged."""
    return readings.filter(parse_reading_timestamp(readings).isNull())


def is_usable(parameters: Sequence[str] = SENSOR_MEASURES) -> Column:
    """True for a parsed reading that has an instant and a value for one of ``parameters``."""
    return (
        col(TIMESTAMP).isNotNull()
        & col("value").isNotNull()
        & col("parameter").isin(*parameters)
    )


def get_usable_readings(
    readings: DataFrame, parameters: Sequence[str] = SENSOR_MEASURES
) -> DataFrame:
    """The parsed readings that features are built from."""
    return parse_readings(readings).filter(is_usable(parameters))


def arrival_delay_hours() -> Column:
    """How long after its instant a parsed reading was received."""
    return hours_between(TIMESTAMP, RECEIVED_AT)


def prefilter_readings(readings: DataFrame, period: Period) -> DataFrame:
    """A cheap superset of the readings in ``period``, chosen by a filter that reaches the file scan.

    ISO text sorts by its local date, which is at most one day off the UTC date.
    """
    if not _has_text_timestamps(readings):
        return filter_time_range(readings, period)
    first = (period.start - timedelta(days=1)).date().isoformat()
    beyond = (period.end + timedelta(days=2)).date().isoformat()
    return readings.filter((col(TIMESTAMP) >= first) & (col(TIMESTAMP) < beyond))


def get_readings_around_last_value(
    readings: DataFrame, parameter: str, instants: int
) -> DataFrame:
    """Each station's usable readings at the ``instants`` up to its last value of ``parameter``, and as many after it.

    A station without such a value has none. Both passes reduce every input partition before they shuffle it.
    """
    usable = get_usable_readings(readings)
    last = (
        get_usable_readings(readings, [parameter])
        .groupBy(STATION)
        .agg(F.max(TIMESTAMP).alias("_last"))
    )
    offset = unix_micros(TIMESTAMP) - unix_micros("_last")
    nearest_first = Window.partitionBy(STATION, offset > 0).orderBy(F.abs(offset))
    ranked = join_per_station(usable, materialize(last)).withColumn(
        "_rank", dense_rank().over(nearest_first)
    )
    return ranked.filter(col("_rank") <= instants).select(*usable.columns)


def parameter_value(parameter: str) -> Column:
    """A parsed reading's value if it measures ``parameter``, else null."""
    return when(col("parameter") == parameter, col("value"))


def parameter_means(parameters: Sequence[str] = SENSOR_MEASURES) -> list[Column]:
    """One aggregate per parameter: the mean of its values among parsed readings."""
    return [avg(parameter_value(name)).alias(name) for name in parameters]


def pivot_readings(
    readings: DataFrame, parameters: Sequence[str] = SENSOR_MEASURES
) -> DataFrame:
    """One row per station and instant, with the mean of each parameter's values there.

    Conditional averages need one shuffle where ``pivot`` needs two, and copies are combined before it.
    """
    return (
        get_usable_readings(readings, parameters)
        .groupBy(*KEY)
        .agg(*parameter_means(parameters))
    )


def get_time_bounds(df: DataFrame) -> DataFrame:
    """Each station's first and last instant, and their UTC dates."""
    return (
        df.groupBy(STATION)
        .agg(
            F.min(TIMESTAMP).alias("first_timestamp"),
            F.max(TIMESTAMP).alias("last_timestamp"),
        )
        .withColumns(
            {
                "start_date": utc_date("first_timestamp"),
                "end_date": utc_date("last_timestamp"),
            }
        )
    )
