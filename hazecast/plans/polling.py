"""Reports on measurement API calls: per-sensor counts, sensors with no data and time ranges to refetch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lead,
    lit,
    lower,
    posexplode,
    when,
)

from hazecast.columns import STATION, TIMESTAMP
from hazecast.operators.periods import Period
from hazecast.sources.responses import PAGE_LIMIT, is_valid_call, is_first_call_row


def _join_sensor_catalog(sensor_stats: DataFrame, sensors: DataFrame) -> DataFrame:
    return sensors.select(
        "sensor_id", STATION, lower("parameter").alias("parameter")
    ).join(sensor_stats, "sensor_id")


def count_sensor_rows(parsed_calls: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count calls, failed calls, readings and non-null values for each polled sensor in the catalog.

    Expects ``parse_calls`` output. Sensors that returned no data are included with zero readings.
    """
    return count_calls_and_readings(
        parsed_calls.withColumn("is_call", is_first_call_row()), sensors
    )


def count_calls_and_readings(df: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the ``count_sensor_rows`` report, counting ``is_call`` rows as calls and timestamped rows as readings."""
    is_call = col("is_call")
    has_timestamp = col(TIMESTAMP).isNotNull()
    counts = df.groupBy("sensor_id").agg(
        count_if(is_call).alias("n_calls"),
        count_if(is_call & ~is_valid_call()).alias("n_failed"),
        count_if(has_timestamp).alias("n_readings"),
        count_if(has_timestamp & col("value").isNotNull()).alias("n_values"),
        F.max(TIMESTAMP).alias("last_timestamp"),
    )
    return _join_sensor_catalog(counts, sensors)


def request_overlaps(period: Period) -> Column:
    """Return a predicate for calls whose requested time range overlaps ``period``."""
    start, end = period.bounds
    return (col("datetime_from") < end) & (col("datetime_to") > start)


def find_silent_sensors(
    parsed_calls: DataFrame, sensors: DataFrame, period: Period
) -> DataFrame:
    """Find polled sensors in the catalog with no value in ``period``, with the time of their last value before it.

    Expects ``parse_calls`` output. ``reason`` is ``not_asked`` if no call overlaps the period, ``failed`` if no
    overlapping call was valid, and ``no_data`` otherwise.
    """
    is_overlapping_call = is_first_call_row() & request_overlaps(period)
    reading_time = when(col("value").isNotNull(), col(TIMESTAMP))
    sensor_stats = parsed_calls.groupBy("sensor_id").agg(
        count_if(is_overlapping_call).alias("n_calls"),
        count_if(is_overlapping_call & is_valid_call()).alias("n_good"),
        count_if(period.contains(reading_time)).alias("n_live"),
        F.max(when(reading_time < period.start, reading_time)).alias("last_reading"),
    )
    reason = (
        when(col("n_calls") == 0, "not_asked")
        .when(col("n_good") == 0, "failed")
        .otherwise("no_data")
    )
    silent_df = sensor_stats.filter(col("n_live") == 0).select(
        "sensor_id", "n_calls", reason.alias("reason"), "last_reading"
    )
    return _join_sensor_catalog(silent_df, sensors)


def plan_refetch(calls: DataFrame) -> DataFrame:
    """Find each sensor's maximal time intervals that were requested but not covered by a complete response.

    Expects ``validate_calls`` output. A response is complete if it is valid and below the page limit. ``n_calls``
    counts the calls overlapping the interval. ``at_limit`` is true if any of them was truncated, in which case the
    interval needs shorter requests.

    Uses a sweep line over each sensor's distinct request boundaries, so repeated calls are aggregated before the
    shuffle and no pairwise comparison is needed.
    """
    predicates = {
        "any": lit(True),
        "full": col("n_entries") < PAGE_LIMIT,
        "cut": col("n_entries") >= PAGE_LIMIT,
    }
    boundary_events = calls.filter(col("datetime_from") < col("datetime_to")).select(
        "sensor_id",
        "n_entries",
        posexplode(array("datetime_from", "datetime_to")).alias("side", "bound"),
    )
    boundary_counts = boundary_events.groupBy("sensor_id", "bound").agg(
        *(
            count_if(predicate & (col("side") == side)).alias(f"{kind}_{event}")
            for kind, predicate in predicates.items()
            for side, event in enumerate(("starts", "ends"))
        )
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("bound")

    def running_total(name: str, inclusive: bool) -> Column:
        return F.sum(name).over(sensor_window) - (0 if inclusive else col(name))

    def needs_refetch(after: bool) -> Column:
        is_requested, is_covered = (
            running_total(f"{kind}_starts", after)
            > running_total(f"{kind}_ends", after)
            for kind in ("any", "full")
        )
        return is_requested & ~is_covered

    boundary_states = boundary_counts.select(
        "sensor_id",
        "bound",
        needs_refetch(after=True).alias("opens"),
        needs_refetch(after=False).alias("was_open"),
        *(
            running_total(f"{kind}_starts", inclusive=False).alias(f"{kind}_started")
            for kind in ("any", "cut")
        ),
        *(
            running_total(f"{kind}_ends", inclusive=True).alias(f"{kind}_ended")
            for kind in ("any", "cut")
        ),
    )

    def count_overlapping_calls(kind: str) -> Column:
        return lead(f"{kind}_started").over(sensor_window) - col(f"{kind}_ended")

    intervals = boundary_states.filter(col("opens") != col("was_open")).select(
        "sensor_id",
        "opens",
        col("bound").alias("refetch_from"),
        lead("bound").over(sensor_window).alias("refetch_to"),
        count_overlapping_calls("any").alias("n_calls"),
        (count_overlapping_calls("cut") > 0).alias("at_limit"),
    )
    return intervals.filter("opens").drop("opens")
