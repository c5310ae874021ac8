import math
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from hazecast.columns import ROLLING_VAR, TARGET
from hazecast.operators.periods import ALL_TIME, Chunks
from hazecast.plans import ingestion
from hazecast.plans.features import FEATURE_CONTEXT_ROWS, build_features
from hazecast.queries.common import load_parsed_responses
from hazecast.queries.inputs_sql import LABEL_SENSORS, PARSE_WEATHER, SENSOR_ROW_COUNTS
from hazecast.sources.responses import parse_weather
from hazecast.sources.tables import read_raw
from hazecast.storage.keyed_table import KeyedTable
from hazecast.storage.parsed import ParsedResponseStore
from tests.support.failures import Stopped, stop_at
from tests.support.frames import (
    assert_same_rows,
    collect_column,
    create_df,
    hour,
    make_reading_rows,
    records,
    run_sql,
)
from tests.support.jobs import at_the_same_time


@pytest.fixture
def readings(spark):
    return create_df(
        spark, "readings", make_reading_rows(1, pm25=[i * i % 17 for i in range(150)])
    )


def test_backfill_reports_chunk_row_counts_and_writes_no_snapshot(readings, workspace):
    for _ in range(2):
        summary = ingestion.backfill(
            readings, None, workspace, Chunks(hour(130), count=5, days=2)
        )
        assert summary == ingestion.RunSummary(130, {0: 48, 1: 48, 2: 34})
        assert collect_column(workspace.feature_table().read(), "timestamp") == [
            hour(i) for i in range(130)
        ]
    assert not Path(workspace.snapshot_path).exists()


def test_empty_runs_create_table_without_data_files(readings, workspace):
    assert ingestion.backfill(readings, None, workspace, Chunks(hour(20))).n_rows == 0
    assert ingestion.refresh(readings, None, workspace, hour(-1)).n_rows == 0
    assert workspace.live_features().isEmpty()
    assert not list(Path(str(workspace.root)).rglob("*.parquet"))


def test_refresh_preserves_rows_outside_its_period(readings, workspace):
    ingestion.backfill(readings, None, workspace, Chunks(hour(100)))
    before = records(workspace.feature_table().read(), "timestamp")
    ingestion.refresh(readings, None, workspace, hour(110), days=1)
    after = records(workspace.feature_table().read(), "timestamp")

    assert after[:86] == before[:86]
    assert after[86:] == records(workspace.live_features(), "timestamp")
    assert after[86][ROLLING_VAR] == 0 and after[-1][TARGET] is None


def test_incremental_refreshes_with_context_match_full_recompute(readings, workspace):
    for as_of in (72, 110, 149):
        ingestion.refresh(
            readings,
            None,
            workspace,
            hour(as_of),
            days=3,
            context_rows=FEATURE_CONTEXT_ROWS,
        )
    assert_same_rows(workspace.feature_table().read(), build_features(readings))
    assert collect_column(workspace.live_features(), "timestamp")[0] == hour(77)


def test_refresh_without_weather_writes_nulls_to_existing_weather_columns(
    spark, readings, workspace
):
    weather_df = create_df(
        spark, "weather_hours", [(i, 1, hour(i), 3.0, 90, 1000.0) for i in range(60)]
    )
    ingestion.refresh(readings, weather_df, workspace, hour(24), days=1)
    ingestion.refresh(readings, None, workspace, hour(26), days=1)
    assert (
        collect_column(workspace.feature_table().read(), "wind_speed")
        == [3.0] * 2 + [None] * 25
    )


def test_failed_refresh_can_be_retried(readings, workspace):
    ingestion.refresh(readings, None, workspace, hour(60), days=2)
    with stop_at(KeyedTable, "_publish"), pytest.raises(Stopped):
        ingestion.refresh(readings, None, workspace, hour(70), days=2)
    ingestion.refresh(readings, None, workspace, hour(70), days=2)
    assert collect_column(workspace.feature_table().read(), "timestamp") == [
        hour(i) for i in range(12, 71)
    ]


def test_replayed_runs_exclude_readings_arriving_after_as_of_time(spark, workspace):
    late_reading = (1, "2026-01-01T05:30:00Z", "pm25", 99.0, hour(41.5))
    readings_df = create_df(
        spark, "readings", [*make_reading_rows(1, pm25=range(50)), late_reading]
    )
    summaries = ingestion.replay_runs(
        readings_df, None, workspace, [hour(40), hour(41), hour(42)]
    )
    assert [summary.n_rows for summary in summaries] == [40, 42, 44]
    assert (
        collect_column(workspace.feature_table().read(), "run_as_of") == [hour(42)] * 44
    )


def test_readings_with_invalid_timestamps_are_quarantined_unchanged(spark, workspace):
    rows = [
        (1, "2026-02-30T00:00:00Z", "PM25", math.inf, hour(0)),
        *make_reading_rows(1, PM25=[4]),
    ]
    assert collect_column(
        ingestion.normalize_and_quarantine_readings(
            create_df(spark, "readings", rows), workspace
        ),
        "parameter",
    ) == ["pm25"]
    quarantined = records(spark.read.parquet(workspace.quarantine_path("readings")))
    assert [tuple(row.values()) for row in quarantined] == rows[:1]


def test_readings_are_counted_per_sensor(odd_data, workspace):
    load_parsed_responses(workspace, odd_data)
    assert_same_rows(
        workspace.report("sensor_rows"), run_sql(odd_data, SENSOR_ROW_COUNTS)
    )


def test_each_response_is_parsed_once_across_runs(spark, odd_data, workspace):
    response_dfs = [
        read_raw(spark, odd_data, name)
        for name in ("measurement_payloads", "weather_payloads")
    ]
    sensors_df = read_raw(spark, odd_data, "sensors")
    ingestion.parse_stored_responses(
        *(df.filter("response_id NOT IN (11, 20)") for df in response_dfs),
        sensors_df,
        workspace
    )
    added_ids = []
    original_add = ParsedResponseStore.add

    def record_ids_and_add(store, ledger, rows) -> None:
        added_ids.append({row.response_id for row in ledger.collect()})
        original_add(store, ledger, rows)

    for _ in range(2):
        with mock.patch.object(ParsedResponseStore, "add", record_ids_and_add):
            readings_df, weather_df = ingestion.parse_stored_responses(
                *response_dfs, sensors_df, workspace
            )
        assert added_ids == [{11, 20}] * 2
        assert_same_rows(
            readings_df, run_sql(odd_data, LABEL_SENSORS).select(readings_df.columns)
        )
        assert_same_rows(weather_df, run_sql(odd_data, PARSE_WEATHER))


def test_retry_after_partial_write_does_not_duplicate_parsed_rows(
    spark, odd_data, workspace
):
    responses_df = read_raw(spark, odd_data, "weather_payloads")
    schemas = (
        responses_df.select("response_id").schema,
        parse_weather(responses_df).schema,
    )
    store = workspace.parsed_responses("weather", *schemas)
    with stop_at(DataFrameWriter, "parquet", call=2), pytest.raises(Stopped):
        store.add(responses_df, parse_weather(responses_df))
    assert store.rows(ALL_TIME).isEmpty()
    store.add(store.unparsed(responses_df), parse_weather(store.unparsed(responses_df)))
    assert_same_rows(store.rows(ALL_TIME), run_sql(odd_data, PARSE_WEATHER))


def test_initial_backfill_skips_caching_and_later_backfill_counts_only_its_rows(
    readings, workspace
):
    with mock.patch.object(ingestion, "cached", side_effect=Stopped):
        first_run = ingestion.backfill(
            readings, None, workspace, Chunks(hour(96), count=2, days=2)
        )
    second_run = ingestion.backfill(
        readings, None, workspace, Chunks(hour(140), count=1, days=2)
    )
    assert (first_run, second_run) == (
        ingestion.RunSummary(96, {0: 48, 1: 48}),
        ingestion.RunSummary(48, {0: 48}),
    )


def test_refresh_writes_snapshot_and_table_concurrently(readings, workspace):
    with at_the_same_time((ingestion, "write_snapshot"), (KeyedTable, "upsert")):
        assert (
            ingestion.refresh(readings, None, workspace, hour(30), days=1).n_rows == 25
        )
    assert_same_rows(workspace.live_features(), workspace.feature_table().read())


def test_replay_computes_next_run_concurrently_with_previous_upsert(
    readings, workspace
):
    with at_the_same_time((KeyedTable, "upsert"), (ingestion, "live_features")):
        ingestion.replay_runs(readings, None, workspace, [hour(40), hour(41)])
    assert (
        collect_column(workspace.feature_table().read(), "run_as_of") == [hour(41)] * 42
    )


def test_replay_writes_no_further_runs_after_failure(readings, workspace):
    with stop_at(KeyedTable, "upsert", call=2), pytest.raises(Stopped):
        ingestion.replay_runs(readings, None, workspace, [hour(40), hour(41), hour(42)])
    assert (
        collect_column(workspace.feature_table().read(), "run_as_of") == [hour(40)] * 40
    )
    assert collect_column(workspace.live_features(), "run_as_of") == [hour(41)] * 42
