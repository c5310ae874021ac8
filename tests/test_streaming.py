"""Tests that streaming jobs match the batch results regardless of arrival order and restarts."""

import json
import random
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from hazecast.cli import STREAMS
from hazecast.models.forecaster import Boosting
from hazecast.plans.serving import build_forecast_report
from hazecast.queries import streams_sql
from hazecast.queries.common import (
    publish_history_model,
    load_history_table,
    streamed_readings,
    streamed_responses,
)
from hazecast.sources.tables import read_raw, stream_table
from hazecast.storage.keyed_table import KeyedTable
from hazecast.storage.workspace import Workspace
from hazecast.streaming.serving import maintain_risk_alerts
from tests.support.failures import stop_at
from tests.support.frames import (
    assert_same_rows,
    collect_column,
    hour,
    make_reading_rows,
    records,
    run_sql,
)
from tests.support.jobs import at_the_same_time
from tests.support.odd_tables import create_arrow_table

EXPECTED_OUTPUTS = {
    "responses": ("sensor_readings", streams_sql.STREAM_INGEST_RESPONSES),
    "batches": ("history", streams_sql.STREAM_UPSERT),
    "weather": ("rows_with_weather", streams_sql.STREAM_JOIN_WEATHER),
    "pivot": ("wide_readings", streams_sql.STREAM_PIVOT),
    "features": ("features", streams_sql.STREAM_REFRESH),
    "response-features": ("features", streams_sql.STREAM_FEATURES_FROM_RESPONSES),
    "conditions": ("conditions", streams_sql.STREAM_CURRENT_CONDITIONS),
    "alerts": ("risk_alerts", streams_sql.STREAM_RISK_CHANGES),
}
SMALL_MODEL_PARAMS = Boosting(n_estimators=2, max_depth=2)


class StreamingInputDir:
    """A streaming source directory whose tables are appended to one Parquet file at a time."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder

    def deliver(self, name: str, rows: pa.Table | list[tuple]) -> None:
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = (
            rows if isinstance(rows, pa.Table) else create_arrow_table(name, rows)
        )
        pq.write_table(arrow_table, table_dir / "_incomplete")
        (table_dir / "_incomplete").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    def stream(self, spark, name: str):
        return stream_table(spark, str(self.folder), name, files_per_batch=1)


@pytest.fixture
def inbox(tmp_path) -> StreamingInputDir:
    return StreamingInputDir(tmp_path / "inbox")


def split_out_of_order_batches(data_dir: str, name: str) -> Iterator[pa.Table]:
    """Split a table into three batches: most of the newer half, most of the older half, and a few late rows.

    The batch order is reversed for ``weather_hours``.
    """
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    table = table.sort_by(
        next(
            c
            for c in ("received_at", "timestamp", "response_id")
            if c in table.column_names
        )
    )
    late_indices = random.Random(3).sample(range(table.num_rows), 12)
    other_indices = [i for i in range(table.num_rows) if i not in late_indices]
    batch_indices = [
        other_indices[len(other_indices) // 2 :],
        other_indices[: len(other_indices) // 2],
        late_indices,
    ]
    return map(
        table.take, batch_indices[::-1] if name == "weather_hours" else batch_indices
    )


def run_out_of_order_with_restarts(
    job: str, data_dir: str, inbox: StreamingInputDir, workspace: Workspace
) -> None:
    """Restart the job for each input batch, and inject a failure partway through the second batch."""
    spark, (start_query, streaming_tables, static_tables) = (
        workspace.spark,
        STREAMS[job],
    )

    def process_available() -> None:
        sources = [inbox.stream(spark, name) for name in streaming_tables]
        start_query(
            *sources,
            *(partial(read_raw, spark, data_dir, name) for name in static_tables),
            workspace,
        ).awaitTermination()

    for batch_no, batches in enumerate(
        zip(*(split_out_of_order_batches(data_dir, name) for name in streaming_tables))
    ):
        for name, batch in zip(streaming_tables, batches):
            inbox.deliver(name, batch)
        if batch_no == 1:
            with stop_at(KeyedTable, "_publish"), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                process_available()
        process_available()


@pytest.mark.parametrize("job", EXPECTED_OUTPUTS)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, odd_data, inbox, workspace, job
):
    if job == "batches":
        workspace.get_or_create_table(
            "history", read_raw(spark, odd_data, "history_batches").schema
        )
        load_history_table(workspace, odd_data)
    run_out_of_order_with_restarts(job, odd_data, inbox, workspace)
    table_name, reference_sql = EXPECTED_OUTPUTS[job]
    expected = run_sql(odd_data, reference_sql)
    assert_same_rows(
        workspace.table(table_name).read().select(*expected.column_names), expected
    )


def test_streaming_forecasts_match_batch_report(spark, odd_data, inbox, workspace):
    model = publish_history_model(workspace, odd_data, SMALL_MODEL_PARAMS)
    run_out_of_order_with_restarts("forecasts", odd_data, inbox, workspace)
    expected_df = build_forecast_report(
        read_raw(spark, odd_data, "station_history"), model
    )
    assert any(collect_column(expected_df, "prediction"))
    assert_same_rows(workspace.table("forecasts").read(), expected_df)


def test_late_row_updates_alert_across_long_gap(spark, inbox, workspace):
    def ingest_and_get_alerts(rows: list[tuple]) -> list[tuple]:
        inbox.deliver("pm25_series", rows)
        maintain_risk_alerts(
            inbox.stream(spark, "pm25_series"), workspace
        ).awaitTermination()
        alerts = records(workspace.table("risk_alerts").read(), "timestamp")
        return [
            (row["timestamp"], row["previous_band"], row["risk_band"]) for row in alerts
        ]

    null_rows = [(1, hour(48 * i), None) for i in range(1, 100)]
    assert ingest_and_get_alerts([(1, hour(0), 5.0), *null_rows]) == [
        (hour(0), None, "Safe")
    ]
    assert ingest_and_get_alerts([(1, hour(5_000), 40.0)]) == [
        (hour(0), None, "Safe"),
        (hour(5_000), "Safe", "High Risk"),
    ]
    assert ingest_and_get_alerts([(1, hour(2_001), 30.0)]) == [
        (hour(0), None, "Safe"),
        (hour(2_001), "Safe", "High Risk"),
    ]


def test_weather_arriving_three_days_late_backfills_features(spark, inbox, workspace):
    def ingest_and_get_features(readings: list[tuple], weather: list[tuple]):
        inbox.deliver("readings", readings)
        inbox.deliver("weather_hours", weather)
        streamed_readings(workspace, str(inbox.folder)).start().awaitTermination()
        return workspace.feature_table().read()

    assert (
        collect_column(
            ingest_and_get_features(make_reading_rows(1, pm25=[8] * 120), []),
            "pm25_wind_interaction",
        )
        == [8] * 120
    )
    backfilled_df = ingest_and_get_features(
        make_reading_rows(1, 120, pm25=[8]),
        [(i, 1, hour(i), 3.0, 90, 1000.0) for i in range(48)],
    )
    assert collect_column(backfilled_df, "wind_speed") == [3] * 48 + [None] * 73
    assert collect_column(backfilled_df, "pm25_wind_interaction") == [2] * 48 + [8] * 73


def test_missing_input_table_fails_fast(spark, inbox):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        inbox.stream(spark, "readings")


def test_micro_batch_writes_weather_and_measurements_concurrently(odd_data, workspace):
    updater = streamed_responses(workspace, odd_data)
    with at_the_same_time((updater, "_take_weather"), (updater, "_take_measurements")):
        updater.start().awaitTermination()
    assert_same_rows(
        updater.features.read(),
        run_sql(odd_data, streams_sql.STREAM_FEATURES_FROM_RESPONSES),
    )
