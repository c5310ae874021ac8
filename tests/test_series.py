"""Tests comparing the series operators with plain Python reference implementations, on whole and split series."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnull, timestamp_seconds, unix_seconds, when

from hazecast.columns import LAGS, PM25, ROLLING_MEAN, ROLLING_VAR, TARGET
from hazecast.operators import fills, latest, windows
from hazecast.operators.runs import find_runs
from hazecast.operators.series import (
    SplitSeries,
    WholeSeries,
    number_rows,
    split_by_series_length,
)
from hazecast.operators.stations import filter_by_stations
from tests.support import plain
from tests.support.frames import collect_column, hour, records, create_series_df

_ = None

segment_strategy = st.one_of(
    st.lists(st.integers(-999, 500).map(float), min_size=1, max_size=30),
    st.sampled_from([1, 2, 3, 4, 6, 7, 8, 24, 30]).map(lambda length: [None] * length),
)
series_strategy = st.lists(segment_strategy, min_size=1, max_size=6).map(
    lambda segments: [v for segment in segments for v in segment]
)
network_strategy = st.lists(series_strategy, min_size=12, max_size=12)
layout_strategy = st.sampled_from(
    [WholeSeries(), *(SplitSeries(block_rows=n, n_partitions=3) for n in (1, 7, 40))]
)
hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

OPERATORS = {
    "forward_fill": (
        lambda df, series: fills.forward_fill(df, [PM25], series=series),
        {PM25: plain.forward_fill},
    ),
    "fill_short_gaps": (fills.fill_short_gaps, {PM25: plain.fill_both_ways}),
    "fill_all_gaps": (
        lambda df, series: fills.fill_all_gaps(df, [PM25], series=series),
        {PM25: plain.fill_all},
    ),
    "rolling_stats": (
        windows.rolling_stats,
        {ROLLING_MEAN: plain.rolling_mean, ROLLING_VAR: plain.rolling_variance},
    ),
    "lag_features": (
        windows.lag_features,
        {name: lambda x, k=k: plain.lag(x, k) for name, k in LAGS.items()},
    ),
    "forward_target": (windows.forward_target, {TARGET: plain.target}),
    "number_rows": (number_rows, {"row_no": lambda x: range(1, len(x) + 1)}),
}


def create_sub_hourly_df(spark, network):
    """Create series with a reading every seven minutes, so that each clock hour contains several rows."""
    df = create_series_df(spark, dict(enumerate(network)))
    return df.withColumn(
        "timestamp", timestamp_seconds(unix_seconds("timestamp") / 60 * 7)
    )


@pytest.mark.parametrize("name", OPERATORS)
@hypothesis_settings
@given(network=network_strategy, series=layout_strategy)
def test_operator_matches_reference_implementation(spark, name, network, series):
    operator, reference_fns = OPERATORS[name]
    result = records(
        operator(create_sub_hourly_df(spark, network), series=series),
        "station_id",
        "timestamp",
    )
    for output_col, reference_fn in reference_fns.items():
        expected = [value for values in network for value in reference_fn(values)]
        assert [row[output_col] for row in result] == pytest.approx(expected)


@hypothesis_settings
@given(network=network_strategy, series=layout_strategy)
def test_find_runs_matches_reference_implementation(spark, network, series):
    runs_df = find_runs(
        create_series_df(spark, dict(enumerate(network))), isnull(PM25), series=series
    )
    assert [
        tuple(row.values()) for row in records(runs_df, "station_id", "run_start")
    ] == [
        (
            station_id,
            hour(first),
            hour(last),
            last - first + 1,
            first == 0,
            last == len(values) - 1,
        )
        for station_id, values in enumerate(network)
        for first, last in plain.find_null_runs(values)
    ]


def test_fill_short_gaps_combines_forward_and_backward_fill_limits(
    spark, either_layout
):
    df = create_series_df(
        spark,
        {1: [_, _, _, _, 1, _, _, _, _, _, _, _, 9, _, _, _, _, _, _, 5, _, _, _, _]},
    )
    expected = [_, 1, 1, 1, 1, 1, 1, 1, _, 9, 9, 9, 9, 9, 9, 9, 5, 5, 5, 5, 5, 5, 5, _]
    assert collect_column(fills.fill_short_gaps(df), PM25) == expected


def test_label_windows_are_truncated_at_series_boundaries(spark, either_layout):
    labels = collect_column(
        windows.forward_target(
            create_series_df(spark, {1: range(1, 51), 2: range(24)})
        ),
        TARGET,
    )
    assert [labels[i] for i in (0, 1, 23, 48, 49)] == [25, 25.5, 36.5, 50, None]
    assert labels[50:] == [None] * 24


def test_constant_values_have_zero_variance_after_spike(spark):
    variances = collect_column(
        windows.rolling_stats(create_series_df(spark, {1: [1e9] + [0.1] * 30})),
        ROLLING_VAR,
    )
    assert variances[24:] == [0.0] * 7


def test_latest_row_preserves_nulls(spark):
    latest_df = latest.latest_row(create_series_df(spark, {1: [4, 5, _], 2: [7]}))
    assert [tuple(row.values()) for row in records(latest_df, "station_id")] == [
        (1, hour(2), None),
        (2, hour(0), 7),
    ]


def test_latest_change(spark):
    changes_df = latest.latest_change(
        create_series_df(spark, {1: [1, 9, 6.5], 2: [7], 3: [_]})
    )
    assert collect_column(changes_df, "pm25_change") == [-2.5, 0, None]


def test_last_rows_includes_last_non_null_value(spark):
    tail_df = latest.last_rows(
        create_series_df(spark, {1: [1, 2, 3, _, _, _, _]}), 2, values_of=[PM25]
    )
    assert collect_column(tail_df, "timestamp") == [hour(2), hour(5), hour(6)]


def collect_station_layouts(df):
    return [
        ({row.station_id for row in subset_df.collect()}, type(layout))
        for subset_df, layout in split_by_series_length(df)
    ]


def test_only_long_series_are_split(spark, large_data_plans):
    df = create_series_df(spark, {1: range(20), 2: range(21), 3: [5]})
    assert collect_station_layouts(df) == [({1, 3}, WholeSeries), ({2}, SplitSeries)]


def test_skewed_station_is_split_below_row_limit(spark):
    df = spark.range(18_000).select(
        when(col("id") < 6_000, 9).otherwise(col("id") % 4).alias("station_id")
    )
    assert collect_station_layouts(df) == [
        ({0, 1, 2, 3}, WholeSeries),
        ({9}, SplitSeries),
    ]


def test_long_series_are_detected_when_too_many_to_collect(spark, large_data_plans):
    df = spark.range(1_200 * 21 + 1).selectExpr(
        "id DIV 21 AS station_id", "timestamp_seconds(id) AS timestamp"
    )
    assert collect_station_layouts(df) == [
        ({1_200}, WholeSeries),
        (set(range(1_200)), SplitSeries),
    ]
    assert collect_column(number_rows(df), "row_no") == [*range(1, 22)] * 1_200 + [1]


@pytest.mark.parametrize("n_wanted", [0, 3, 1_500])
def test_filter_by_stations(spark, either_layout, n_wanted):
    df = spark.range(4_000).selectExpr(
        "id % 2000 AS station_id", "timestamp_seconds(id) AS timestamp"
    )
    filtered_df = filter_by_stations(df, spark.range(n_wanted).toDF("station_id"))
    assert filtered_df.columns == df.columns
    assert collect_column(filtered_df, "station_id") == sorted([*range(n_wanted)] * 2)
