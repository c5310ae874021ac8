"""Data quality and model monitoring: stuck sensors, outages, input drift and forecast accuracy."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from hazecast.columns import (
    KEY,
    MODEL_INPUTS,
    PM25,
    PREDICTION,
    STATION,
    TARGET,
    TIMESTAMP,
)
from hazecast.functions.metrics import error_metrics
from hazecast.functions.times import as_utc, hours_between
from hazecast.operators.batches import dedup_keep_first
from hazecast.operators.frames import null_non_finite, existing_columns
from hazecast.operators.periods import Period
from hazecast.operators.readings import pivot_readings
from hazecast.operators.runs import find_runs
from hazecast.operators.series import Series, per_series

MIN_STUCK_ROWS = 6
OUTAGE_AFTER_HOURS = 6
LABEL_COMPLETE_AFTER = timedelta(hours=24)


@per_series
def stuck_stretches(
    rows: DataFrame,
    column: str = PM25,
    min_rows: int = MIN_STUCK_ROWS,
    *,
    series: Series
) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive rows with the same value in ``column``."""

    def compare_to_previous(window: WindowSpec) -> dict[str, Column]:
        return {
            "repeats": col(column) == lag(column).over(window),
            "since": lag(TIMESTAMP).over(window),
        }

    flagged_df = series.with_windows(
        rows.select(*KEY, column), compare_to_previous, before=1
    )
    run_aggregates = [F.min("since").alias("stuck_start"), F.min(column).alias(column)]
    return (
        find_runs(flagged_df, col("repeats"), run_aggregates, series=series)
        .select(
            STATION,
            "stuck_start",
            col("run_end").alias("stuck_end"),
            (col("n_rows") + 1).alias("n_rows"),
            column,
            col("closes_series").alias("ongoing"),
        )
        .filter(col("n_rows") >= min_rows)
    )


@per_series
def outages(
    readings: DataFrame, after_hours: float = OUTAGE_AFTER_HOURS, *, series: Series
) -> DataFrame:
    """Find gaps longer than ``after_hours`` between a station's consecutive usable readings.

    Hours without readings have no row, so fills, windows and labels silently span these gaps.
    """

    def lag_timestamp(window: WindowSpec) -> dict[str, Column]:
        return {"last_seen": lag(TIMESTAMP).over(window)}

    reading_times = series.computed_once(pivot_readings(readings).select(*KEY))
    return (
        series.with_windows(reading_times, lag_timestamp, before=1)
        .select(STATION, "last_seen", col(TIMESTAMP).alias("resumed_at"))
        .withColumn("silent_hours", hours_between("last_seen", "resumed_at"))
        .filter(col("silent_hours") > after_hours)
    )


def compute_input_drift(rows: DataFrame, live_period: Period) -> DataFrame:
    """Compute the ``shift`` in each model input's mean during ``live_period``, in historical standard deviations.

    Tree models cannot extrapolate, so a large shift calls for retraining.
    """
    is_past = col(TIMESTAMP) < live_period.start

    def summarize_input(name: str) -> Column:
        past_value = when(is_past, col(name))
        live_value = when(~is_past, col(name))
        return struct(
            lit(name).alias("input"),
            count(past_value).alias("n_past"),
            count(live_value).alias("n_live"),
            avg(past_value).alias("past_mean"),
            stddev_pop(past_value).alias("past_sd"),
            avg(live_value).alias("live_mean"),
        )

    summaries = array(
        *map(summarize_input, existing_columns(rows, MODEL_INPUTS))
    ).alias("summaries")
    input_stats = (
        rows.filter(col(TIMESTAMP) <= live_period.end)
        .agg(summaries)
        .select(inline("summaries"))
    )
    return input_stats.withColumn(
        "shift", try_divide(col("live_mean") - col("past_mean"), "past_sd")
    )


def compute_forecast_accuracy(
    forecast_log: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute error metrics per model version by comparing logged forecasts with the labels in ``history``.

    Only the first finite forecast per key and version is used, since revisions have look-ahead bias. A forecast is
    pending if its 24-hour horizon has not elapsed by ``as_of``; otherwise it is scored, or counted as unlabelled.
    """
    valid_df = null_non_finite(
        forecast_log.select(*KEY, "model_version", "forecast_id", PREDICTION)
    ).dropna(subset=PREDICTION)
    forecasts = dedup_keep_first(valid_df, (*KEY, "model_version"), ["forecast_id"])
    horizon_elapsed = col(TIMESTAMP) <= as_utc(as_of) - LABEL_COMPLETE_AFTER
    labels = null_non_finite(history.select(*KEY, TARGET)).filter(horizon_elapsed)
    return (
        forecasts.join(labels, list(KEY), "left")
        .groupBy("model_version")
        .agg(
            count("*").alias("n_forecasts"),
            count_if(~horizon_elapsed).alias("n_pending"),
            count(TARGET).alias("n_scored"),
            count_if(horizon_elapsed & col(TARGET).isNull()).alias("n_unlabelled"),
            *error_metrics(col(TARGET), col(PREDICTION)),
        )
    )
