import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from hazecast.columns import KEY, MODEL_INPUTS, ROLLING_MEAN, TARGET
from hazecast.errors import MissingInputs
from hazecast.models.forecaster import Boosting
from hazecast.operators.frames import normalize_frame
from hazecast.operators.latest import latest_row
from hazecast.plans import serving
from hazecast.plans.training import prepare_training_set
from hazecast.queries.common import publish_history_model
from hazecast.sources.tables import read_raw
from hazecast.storage.snapshots import write_snapshot
from tests.support.frames import (
    assert_same_rows,
    collect_column,
    create_df,
    hour,
    records,
    create_series_df,
)


def test_pm25_only_series_gets_all_model_inputs_from_defaults(spark):
    rows = records(
        serving.repair_features(create_series_df(spark, {1: [math.nan, *range(5, 34)]}))
    )
    assert all(row[name] is not None for row in rows for name in MODEL_INPUTS)
    assert {
        (
            row["wind_direction"],
            row["surface_pressure"],
            row["temp_humidity_interaction"],
        )
        for row in rows
    } == {(180, 1013.25, 1050)}
    assert all(row["pm25_wind_interaction"] == row["pm25_lag_1h"] / 6 for row in rows)


def test_repair_preserves_window_features_and_recomputes_interaction_and_calendar_features(
    spark,
):
    stale_features = {
        "PM25_LAG_1H": 12.0,
        ROLLING_MEAN: 77.0,
        "pm25_wind_interaction": -1.0,
        "Hour": 99,
    }
    stored_df = create_series_df(spark, {1: [1, 3]}).withColumns(
        {name: lit(value) for name, value in stale_features.items()}
    )
    latest_record = records(serving.repair_features(stored_df), "timestamp")[-1]
    assert (latest_record[ROLLING_MEAN], latest_record["pm25_rolling_24h_var"]) == (
        77,
        2,
    )
    assert (latest_record["pm25_wind_interaction"], latest_record["hour"]) == (2, 1)


def test_defaults_for_existing_columns_are_opt_in_and_only_fill_all_null_series(spark):
    stored_df = create_series_df(spark, {1: [None], 2: [None, 4]}).withColumn(
        "temperature", col("pm25")
    )
    assert collect_column(serving.repair_features(stored_df), "temperature") == [
        None,
        4,
        4,
    ]
    assert collect_column(
        serving.repair_features(stored_df, assume_weather=True), "temperature"
    ) == [15, 4, 4]


def test_serve_requires_only_snapshot(spark, workspace):
    write_snapshot(create_series_df(spark, {1: [2, 4.5]}), workspace.snapshot_path)
    reports = serving.serve(workspace)
    (conditions,) = records(reports["conditions"])
    assert list(reports) == ["forecasts", "conditions", "trend"]
    expected = ["4.50 µg/m³", "2.50", "15.0 °C", "70.0 %", "5.0 km/h", "1013 hPa"]
    assert [conditions[name] for name in serving.MEASUREMENT_FORMATS] == expected


@pytest.mark.parametrize(
    ("definition", "value"),
    [
        ("Timestamp TIMESTAMP", hour(5)),
        ("index TIMESTAMP_NTZ", datetime(2026, 1, 1, 5)),
        ("__index_level_0__ STRING", "2026-01-01 06:00:00+01:00"),
    ],
)
def test_stored_index_is_normalized_to_timestamp(spark, definition, value):
    assert records(
        normalize_frame(
            create_df(spark, f"STATION_ID BIGINT, {definition}", [(1, value)])
        )
    ) == [{"station_id": 1, "timestamp": hour(5)}]


@pytest.mark.parametrize(
    "schema", ["station_id BIGINT, pm25 BIGINT", "station_id BIGINT, index BIGINT"]
)
def test_missing_time_column_raises(spark, schema):
    with pytest.raises(ValueError, match="time"):
        normalize_frame(create_df(spark, schema, [(1, 2)]))


def test_latest_inputs_match_full_history_repair(spark, odd_data):
    history_df = read_raw(spark, odd_data, "station_history")
    assert serving.get_scoring_context(history_df).count() < history_df.count()
    assert_same_rows(
        serving.get_latest_inputs(history_df),
        latest_row(serving.repair_features(history_df)),
    )


def test_missing_features_are_reported_and_block_scoring(spark, odd_data, workspace):
    no_pm25_df = create_series_df(spark, {1: range(30)}).drop("pm25")
    (report,) = records(
        serving.find_missing_features(serving.get_latest_inputs(no_pm25_df))
    )
    expected = [name for name in MODEL_INPUTS if name.startswith("pm25")]
    assert (report["missing"], report["n_missing"], report["can_score"]) == (
        ",".join(expected),
        6,
        False,
    )

    model = publish_history_model(
        workspace, odd_data, Boosting(n_estimators=1, max_depth=1)
    )
    with pytest.raises(MissingInputs) as exc_info:
        serving.build_forecast_report(no_pm25_df, model)
    assert exc_info.value.columns == expected


def test_report_without_model_has_baseline_but_no_forecast(spark):
    (report,) = records(
        serving.format_forecasts(
            serving.build_forecast_report(create_series_df(spark, {1: [2, 4]}), None)
        )
    )
    non_null_fields = {
        name: value for name, value in report.items() if value is not None
    }
    assert non_null_fields == {
        "station_id": 1,
        "timestamp": hour(1),
        "baseline": 3.0,
        "baseline_text": "3.00 µg/m³",
    }


def test_recent_trend_forward_fills_from_before_window_start(spark, either_layout):
    trend_df = serving.recent_trend(
        create_series_df(spark, {1: [7, *[None] * 40, 9], 2: [None, 3]}), days=1
    )
    assert collect_column(trend_df, "pm25") == [*[7] * 24, 9, 3, 3]


@pytest.mark.parametrize("chart", [serving.recent_trend, serving.history_series])
def test_chart_rows_are_sorted_by_key(spark, odd_data, either_layout, chart):
    keys = [
        tuple(row.values())
        for row in records(
            chart(read_raw(spark, odd_data, "station_history")).select(*KEY)
        )
    ]
    assert keys == sorted(keys)


def test_training_imputes_first_lag_only_for_wind_interaction(spark):
    schema = f"station_id BIGINT, timestamp TIMESTAMP, PM25_LAG_1H DOUBLE, wind_speed DOUBLE, {TARGET} DOUBLE"
    rows = [
        (1, hour(0), None, 1.0, 5.0),
        (1, hour(1), 8.0, None, 5.0),
        (1, hour(2), 8.0, 3.0, None),
    ]
    features_df = create_df(spark, schema, rows)
    assert collect_column(
        prepare_training_set(features_df), "pm25_wind_interaction"
    ) == [4.0, 4.0]
    assert collect_column(
        prepare_training_set(features_df.drop("wind_speed")), "timestamp"
    ) == [hour(1)]
