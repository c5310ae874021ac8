"""Data quality reports and audits of the feature jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    least,
    lit,
    lower,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from hazecast.columns import (
    FILL_LIMIT,
    HUMIDITY,
    KEY,
    LAGS,
    PM25,
    ROLLING_MEAN,
    ROLLING_VAR,
    STATION,
    TARGET,
    TEMPERATURE,
    TIMESTAMP,
    WIND_SPEED,
    WINDOW_ROWS,
)
from hazecast.functions.times import (
    EPOCH,
    epoch_hour,
    hours_between,
    utc_date,
    year_month,
)
from hazecast.functions.values import finite
from hazecast.operators.batches import dedup_keep_first
from hazecast.operators.periods import CHUNK, Chunks, Period, filter_time_range
from hazecast.operators.readings import (
    MAX_DELAY_HOURS,
    arrival_delay_hours,
    is_usable,
    normalize_readings,
    parameter_means,
    parse_readings,
    prefilter_readings,
    get_time_bounds,
    get_usable_readings,
)
from hazecast.operators.runs import find_runs
from hazecast.operators.series import Series, per_series
from hazecast.plans.features import (
    FEATURE_CONTEXT_ROWS,
    build_features,
    build_chunked_features,
    derive_features,
    is_feature_row,
    live_features,
    is_latest_chunk_for_key,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
LATE_AFTER_HOURS = 1

# Absolute tolerance for floating-point error when comparing computed values.
_TOLERANCE = 1e-6

# Feature columns that depend on neighbouring rows, keyed by the short names used in drift reports.
_WINDOWED_COLUMNS = {
    "mean": ROLLING_MEAN,
    "target": TARGET,
    "var": ROLLING_VAR,
    **{name.removeprefix("pm25_"): name for name in LAGS},
    "pm25": PM25,
    "temperature": TEMPERATURE,
    "humidity": HUMIDITY,
}

# HyperLogLog sketches use 2^14 registers, for a standard error below 1%.
_SKETCH_BITS = 14


def plan_weather_requests(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the weather request date range and coordinates for each station with usable readings."""
    coordinates_df = stations.select(STATION, "latitude", "longitude")
    return get_time_bounds(get_usable_readings(readings)).join(
        coordinates_df, STATION, "left"
    )


def plan_backfill(readings: DataFrame, chunks: Chunks) -> DataFrame:
    """Return each chunk's bounds with its reading and distinct station counts, ignoring invalid timestamps."""
    chunked_df = chunks.assign(
        normalize_readings(prefilter_readings(readings, chunks.period))
    )
    counts_df = chunked_df.groupBy(CHUNK).agg(
        count("*").alias("n_readings"), count_distinct(STATION).alias("n_stations")
    )
    return chunks.bounds(readings.sparkSession).join(counts_df, CHUNK, "left").fillna(0)


@per_series
def row_counts(readings: DataFrame, *, series: Series) -> DataFrame:
    """Count rows per station at each pipeline stage, from raw readings to labelled features.

    To parse the readings only once, each station's unusable readings are aggregated into a separate one-row series.
    """
    is_used = col("used")
    pivoted_df = (
        parse_readings(readings)
        .withColumn("used", is_usable())
        .groupBy(
            STATION,
            is_used,
            when(is_used, col(TIMESTAMP)).otherwise(EPOCH).alias(TIMESTAMP),
        )
        .agg(
            count("*").alias("n_raw"),
            count(TIMESTAMP).alias("n_timed"),
            *parameter_means(),
        )
    )
    features_df = derive_features(pivoted_df, series=series.within("used"))
    return features_df.groupBy(STATION).agg(
        F.sum("n_raw").alias("n_raw"),
        F.sum("n_timed").alias("n_timed"),
        F.sum(when(is_used, col("n_raw")).otherwise(0)).alias("n_used"),
        count_if(is_used).alias("n_instants"),
        count_if(is_used & is_feature_row()).alias("n_live"),
        count_if(is_used & is_feature_row(labelled=True)).alias("n_labelled"),
    )


def count_late_readings(readings: DataFrame) -> DataFrame:
    """Count each station's late-arriving readings and those that arrived too late for the live period."""
    delay = col("delay")
    delays_df = normalize_readings(readings).select(
        STATION, arrival_delay_hours().alias("delay")
    )
    return delays_df.groupBy(STATION).agg(
        count("*").alias("n_readings"),
        count_if(delay > LATE_AFTER_HOURS).alias("n_late"),
        count_if(delay > MAX_DELAY_HOURS).alias("n_missed"),
        F.max(delay).alias("max_delay_hours"),
    )


def estimate_daily_coverage(readings: DataFrame, parameter: str = PM25) -> DataFrame:
    """Count readings of ``parameter`` per UTC day, with approximate distinct station and station-hour counts.

    Only one HyperLogLog sketch per day and input partition is shuffled; exact counts would shuffle every pair.
    """

    def approx_distinct(*columns: Column | str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    by_day = get_usable_readings(readings, [parameter]).groupBy(
        utc_date(TIMESTAMP).alias("utc_date")
    )
    return by_day.agg(
        count("*").alias("n_readings"),
        approx_distinct(STATION).alias("n_stations"),
        approx_distinct(STATION, epoch_hour(TIMESTAMP)).alias("n_station_hours"),
    )


def estimate_value_quantiles(
    readings: DataFrame,
    parameter: str = PM25,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate quantiles of raw ``parameter`` values per station, with a rank error of at most ``1 / accuracy``."""
    values_df = readings.filter(
        (lower("parameter") == parameter) & finite(col("value")).isNotNull()
    )
    quantiles_df = values_df.groupBy(STATION).agg(
        count("*").alias("n_values"),
        percentile_approx("value", list(quantiles.values()), accuracy).alias(
            "estimates"
        ),
    )
    quantile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return quantiles_df.select(STATION, "n_values", *quantile_cols)


def build_gap_report(
    rows: DataFrame, column: str = PM25, limit: int = FILL_LIMIT
) -> DataFrame:
    """Report each run of consecutive nulls in ``column`` and how many of them ``fill_short_gaps`` fills."""
    n_sides = (~col("opens_series")).cast("int") + (~col("closes_series")).cast("int")
    n_filled = least(col("n_rows"), limit * n_sides)
    return find_runs(rows.select(*KEY, column), col(column).isNull()).select(
        STATION,
        col("run_start").alias("gap_start"),
        col("run_end").alias("gap_end"),
        "n_rows",
        n_sides.alias("n_sides"),
        n_filled.alias("n_filled"),
        (col("n_rows") - n_filled).alias("n_open"),
    )


@per_series
def window_span_audit(rows: DataFrame, *, series: Series) -> DataFrame:
    """Count each station's full windows whose time span equals, exceeds or falls short of 24 hourly readings."""
    offset, span = WINDOW_ROWS - 1, col("span")

    def build_span_expr(window: WindowSpec) -> dict[str, Column]:
        return {"span": hours_between(lag(TIMESTAMP, offset).over(window), TIMESTAMP)}

    spans_df = series.with_windows(rows.select(*KEY), build_span_expr, before=offset)
    return spans_df.groupBy(STATION).agg(
        count(span).alias("n_windows"),
        count_if(span == offset).alias("n_exact"),
        count_if(span > offset).alias("n_longer"),
        count_if(span < offset).alias("n_shorter"),
        F.max(span).alias("max_span_hours"),
    )


def _join_and_group_by_station(
    expected_df: DataFrame, actual_df: DataFrame
) -> GroupedData:
    """Left join expected to actual features by key and group by station. Actual values are in the ``found`` struct."""
    actual_struct_df = actual_df.select(
        *KEY, struct(*_WINDOWED_COLUMNS.values()).alias("found")
    )
    return expected_df.join(actual_struct_df, list(KEY), "left").groupBy(STATION)


def _abs_difference(column: str) -> Column:
    return F.abs(col(column) - col("found")[column])


def _count_mismatches(short_name: str) -> Column:
    """Count matched rows whose expected and actual values differ. A null on only one side is a mismatch."""
    column = _WINDOWED_COLUMNS[short_name]
    is_null_mismatch = col(column).isNull() != col("found")[column].isNull()
    is_mismatch = col("found").isNotNull() & (
        is_null_mismatch | (_abs_difference(column) > _TOLERANCE)
    )
    return count_if(is_mismatch).alias(f"n_{short_name}_differs")


def _drift_aggregates() -> list[Column]:
    target_diff = _abs_difference(TARGET)
    return [
        count("*").alias("n_rows"),
        count_if(col("found").isNull()).alias("n_lost"),
        *map(_count_mismatches, ("mean", "target")),
        F.max(when(target_diff > _TOLERANCE, target_diff).otherwise(0.0)).alias(
            "max_target_diff"
        ),
    ]


def compute_chunk_edge_drift(readings: DataFrame, chunks: Chunks) -> DataFrame:
    """Measure per-station drift from resetting windows at chunk boundaries: lost rows, changed means and labels.

    Weather does not affect these metrics, so it is not joined.
    """
    expected_df = filter_time_range(
        build_features(readings, labelled=True), chunks.period
    )
    return _join_and_group_by_station(
        expected_df,
        build_chunked_features(readings, None, chunks).filter(
            is_latest_chunk_for_key(chunks)
        ),
    ).agg(*_drift_aggregates())


def compute_cold_start_drift(readings: DataFrame, period: Period) -> DataFrame:
    """Measure per-station drift from refreshing ``period`` without context rows.

    Counts lost rows, lost labels, and value mismatches in every filled or windowed column.
    """
    by_station = _join_and_group_by_station(
        live_features(readings, None, period, FEATURE_CONTEXT_ROWS),
        live_features(readings, None, period),
    )
    n_labels_lost = count_if(
        col(TARGET).isNotNull() & col("found")[TARGET].isNull()
    ).alias("n_labels_lost")
    other_features = (
        name for name in _WINDOWED_COLUMNS if name not in ("mean", "target")
    )
    return by_station.agg(
        *_drift_aggregates(), n_labels_lost, *map(_count_mismatches, other_features)
    )


def compute_weather_coverage(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Count each station's rows with no weather match, multiple matches, or only matches without wind speed.

    Both sides are pre-aggregated by clock hour, so duplicate hours do not cause join fan-out.
    """
    hour = epoch_hour(TIMESTAMP).alias("hour")
    sensor_counts_df = rows.groupBy(STATION, hour).agg(count("*").alias("n_rows"))
    weather_counts_df = weather.groupBy(STATION, hour).agg(
        count("*").alias("n_matches"), count(finite(col(WIND_SPEED))).alias("n_winds")
    )

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    hourly_counts_df = sensor_counts_df.join(
        weather_counts_df, [STATION, "hour"], "left"
    )
    return hourly_counts_df.groupBy(STATION).agg(
        F.sum("n_rows").alias("n_rows"),
        count_rows_if(col("n_matches").isNull()).alias("n_unmatched"),
        count_rows_if(col("n_matches") > 1).alias("n_multiplied"),
        count_rows_if(col("n_winds") == 0).alias("n_no_wind"),
        F.sum(col("n_rows") * coalesce("n_matches", lit(1))).alias("n_joined"),
    )


def preview_upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Count, per month, the rows an upsert would insert, replace or keep, and the labels it would remove or add."""
    has_label = col(TARGET).isNotNull()
    existing_has_label = col("had_label")
    update_has_label = col("gets_label")
    joined_df = existing_df.select(*KEY, has_label.alias("had_label")).join(
        dedup_keep_first(updates_df).select(*KEY, has_label.alias("gets_label")),
        list(KEY),
        "full",
    )
    return joined_df.groupBy(year_month(TIMESTAMP).alias("year_month")).agg(
        count_if(existing_has_label.isNull()).alias("n_inserted"),
        count_if(existing_has_label.isNotNull() & update_has_label.isNotNull()).alias(
            "n_replaced"
        ),
        count_if(update_has_label.isNull()).alias("n_kept"),
        count_if(existing_has_label & ~update_has_label).alias("n_labels_lost"),
        count_if(~existing_has_label & update_has_label).alias("n_labels_gained"),
    )
