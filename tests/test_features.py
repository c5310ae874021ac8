from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from hazecast.columns import FEATURE_COLUMNS, LAGS, ROLLING_MEAN, ROLLING_VAR, TARGET
from hazecast.operators.periods import Chunks, Period, filter_time_range
from hazecast.operators.readings import pivot_readings
from hazecast.operators.weather import join_weather
from hazecast.plans.features import (
    FEATURE_CONTEXT_ROWS,
    build_features,
    build_chunked_features,
    feature_schema,
    live_features,
)
from tests.support.frames import (
    assert_same_rows,
    collect_column,
    create_df,
    hour,
    make_reading_rows,
    records,
    create_series_df,
)


def create_linear_readings_df(spark, n_hours: int):
    measures = {
        "pm25": range(1, n_hours + 1),
        "temperature": [15 + 0.1 * i for i in range(n_hours)],
        "relativehumidity": [60] * n_hours,
    }
    return create_df(spark, "readings", make_reading_rows(1, **measures))


def test_feature_values_for_linear_hourly_series(spark, either_layout):
    rows = records(build_features(create_linear_readings_df(spark, 25)), "timestamp")
    checked_columns = (ROLLING_MEAN, ROLLING_VAR, *LAGS, TARGET, "hour", "day_of_week")
    assert len(rows) == 25
    assert {
        i: tuple(rows[i][name] for name in checked_columns) for i in (0, 1, 5, 23, 24)
    } == {
        0: (1, 0, 1, 1, 1, 25, 0, 3),
        1: (1.5, 0.5, 1, 1, 1, 25, 1, 3),
        5: (3.5, 3.5, 5, 1, 1, 25, 5, 3),
        23: (12.5, 50, 23, 18, 1, 25, 23, 3),
        24: (13.5, 50, 24, 19, 1, None, 0, 4),
    }


def test_short_series_has_feature_rows_but_no_labels(spark):
    features_df = build_features(create_linear_readings_df(spark, 3))
    assert collect_column(features_df, "pm25_lag_1h") == [1, 1, 2]
    assert collect_column(features_df, "pm25_lag_6h") == [None] * 3
    assert build_features(create_linear_readings_df(spark, 3), labelled=True).isEmpty()


def test_temperature_is_forward_filled_three_rows_and_never_backward_filled(spark):
    readings_df = create_df(
        spark, "readings", make_reading_rows(1, pm25=range(7), temperature=[None, 15])
    )
    assert collect_column(build_features(readings_df), "temperature") == [
        None,
        15,
        15,
        15,
        15,
        None,
        None,
    ]


def test_empty_input_returns_full_schema(spark):
    features_df = build_features(
        create_df(spark, "readings", []), create_df(spark, "weather_hours", [])
    )
    assert features_df.isEmpty()
    assert features_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in feature_schema()
    ]


def test_weather_columns_are_omitted_without_weather_data(spark):
    assert build_features(create_linear_readings_df(spark, 2)).columns == list(
        FEATURE_COLUMNS[:-5]
    )


def test_pivot_averages_duplicates_across_parameter_case_and_utc_offsets(spark):
    rows = [
        (1, "2026-01-01T00:00:00Z", "pm25", 10.0, hour(0)),
        (1, "2026-01-01T00:00:00Z", "pm25", 10.0, hour(0)),
        (1, "2026-01-01T01:00:00+01:00", "PM25", 40.0, hour(0)),
        (1, "2026-01-01T00:00:00Z", "pm25 ", 99.0, hour(0)),
        (1, "2026-01-01T05:00:00Z", "pm25", float("nan"), hour(5)),
    ]
    assert [
        tuple(row.values())
        for row in records(pivot_readings(create_df(spark, "readings", rows)))
    ] == [(1, hour(0), 20.0, None, None)]


def test_weather_joins_on_station_and_truncated_hour(spark):
    readings_df = create_df(spark, "readings", make_reading_rows(1, 0.5, pm25=[12, 12]))
    weather_rows = [
        (2, 1, hour(0), 9.0, 10, 990.0),
        (1, 1, hour(0.75), 3.0, 20, None),
        (3, 2, hour(1), 9.0, 30, 990.0),
    ]
    weather_df = create_df(spark, "weather_hours", weather_rows)
    features_df = build_features(readings_df, weather_df)
    assert collect_column(features_df, "timestamp") == [hour(0.5), hour(1.5)]
    assert collect_column(features_df, "wind_speed") == [3.0, None]
    assert collect_column(features_df, "surface_pressure") == [None, None]
    assert collect_column(features_df, "pm25_wind_interaction") == [3.0, 12.0]
    assert collect_column(features_df, "temp_humidity_interaction") == [0.0, 0.0]
    assert collect_column(
        build_features(readings_df, weather_df.drop("weather_id")), "wind_speed"
    ) == [9.0, None]
    assert join_weather(create_series_df(spark, {1: [5, 6]}), weather_df).count() == 3


def test_rolling_windows_reset_in_each_chunk(spark, either_layout):
    features_df = build_chunked_features(
        create_linear_readings_df(spark, 120), None, Chunks(hour(100), count=2, days=2)
    )
    assert collect_column(features_df, "timestamp") == [hour(i) for i in range(4, 100)]
    assert collect_column(features_df, "chunk_no") == [1] * 48 + [0] * 48
    assert [
        i + 4
        for i, value in enumerate(collect_column(features_df, ROLLING_VAR))
        if value == 0
    ] == [4, 52]


def test_row_on_shared_boundary_is_assigned_to_both_chunks(spark):
    epsilon = timedelta(microseconds=1)
    timestamps = [
        hour(0) - epsilon,
        hour(0),
        hour(24) - epsilon,
        hour(24),
        hour(24) + epsilon,
        hour(48),
        hour(48) + epsilon,
    ]
    series_df = create_df(
        spark,
        "pm25_series",
        [(i, timestamp, None) for i, timestamp in enumerate(timestamps)],
    )
    assigned_df = (
        Chunks(hour(48), count=2, days=1)
        .assign(series_df)
        .select("station_id", "chunk_no")
    )
    assert sorted(map(tuple, assigned_df.collect())) == [
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, 0),
        (5, 0),
    ]


def test_backfill_requires_at_least_one_chunk():
    with pytest.raises(ValueError, match="at least one chunk"):
        Chunks(hour(0), count=0)


def test_context_rows_are_included_in_windows_regardless_of_age(spark, either_layout):
    rows = make_reading_rows(1, -5_000, pm25=range(40)) + make_reading_rows(
        1, -3, pm25=range(30)
    )
    readings_df = create_df(
        spark,
        "readings",
        rows
        + make_reading_rows(2, -60, pm25=range(90))
        + make_reading_rows(3, 2, pm25=[4, 5]),
    )
    period = Period(hour(0), hour(48))
    with_context_df = live_features(readings_df, None, period, FEATURE_CONTEXT_ROWS)
    assert_same_rows(
        with_context_df, filter_time_range(build_features(readings_df), period)
    )
    without_context_df = live_features(readings_df, None, period).filter(
        col("timestamp") == period.start
    )
    assert collect_column(without_context_df, ROLLING_VAR) == [0, 0]
