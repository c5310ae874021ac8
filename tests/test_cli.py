import inspect

import pytest

from hazecast.cli import available_queries, build_parser, main
from hazecast.queries import features_sql, serving_sql, streams_sql
from tests.support.frames import assert_same_rows, collect_column, run_sql

AS_OF_ARGS = ("--as-of", "2026-03-01T01:00:00+01:00")
SMALL_MODEL_ARGS = ("--n-estimators", "2", "--max-depth", "2", "--folds", "0")


@pytest.fixture
def run(workspace):
    return lambda *args: main([*args, "--workspace", str(workspace.root)])


def test_stages_run_independently_from_stored_data(run, odd_data, workspace):
    assert run("features", "--backfill", "--data", odd_data, *AS_OF_ARGS) == 0
    assert_same_rows(
        workspace.live_features(),
        run_sql(odd_data, features_sql.BACKFILL_FROM_RESPONSES),
    )
    assert run("features", "--data", odd_data, *AS_OF_ARGS) == 0
    assert_same_rows(
        workspace.live_features(),
        run_sql(odd_data, features_sql.REFRESH_FROM_RESPONSES),
    )

    assert run("serve") == 0
    assert set(collect_column(workspace.report("forecasts"), "prediction")) == {None}
    assert run("train", *SMALL_MODEL_ARGS) == run("serve") == run("models") == 0
    assert any(collect_column(workspace.report("forecasts"), "prediction"))
    assert (
        workspace.report("history").count() == workspace.feature_table().read().count()
    )
    assert workspace.report("trend").count() == workspace.live_features().count()
    assert (
        workspace.report("conditions").count() == workspace.report("forecasts").count()
    )


def test_train_and_serve_without_weather(run, odd_data, workspace):
    assert (
        run(
            "features",
            "--source",
            "readings",
            "--no-weather",
            "--data",
            odd_data,
            *AS_OF_ARGS
        )
        == 0
    )
    assert run("train", *SMALL_MODEL_ARGS) == run("serve") == 0
    assert "wind_speed" not in workspace.models.load().inputs
    assert any(collect_column(workspace.report("forecasts"), "prediction"))


def test_train_fails_with_clear_message_when_table_is_missing(run, caplog):
    assert run("train", "--table-version", "2") == 1
    assert "no table 'features' in version 2" in caplog.text


@pytest.mark.parametrize("source", ["responses", "readings"])
def test_screen_quarantines_invalid_records(spark, run, odd_data, workspace, source):
    assert run("screen", "--source", source, "--data", odd_data) == 0
    assert not spark.read.parquet(workspace.quarantine_path(source)).isEmpty()


def test_stream_supports_once_flag(run, odd_data, workspace):
    assert run("stream", "alerts", "--once", "--data", odd_data) == 0
    assert_same_rows(
        workspace.table("risk_alerts").read(),
        run_sql(odd_data, streams_sql.STREAM_RISK_CHANGES),
    )


@pytest.mark.parametrize("source", ["responses", "readings"])
def test_unattended_stream_supports_once_flag(run, odd_data, workspace, source):
    assert (
        run(
            "unattended",
            "--once",
            "--source",
            source,
            "--data",
            odd_data,
            *SMALL_MODEL_ARGS
        )
        == run("accuracy")
        == 0
    )
    predictions = collect_column(
        workspace.table("live_forecasts").read().dropna(subset="prediction"),
        "prediction",
    )
    assert 0 < len(predictions) == workspace.report("accuracy").first().n_forecasts


def test_streams_run_hourly_by_default():
    assert (
        build_parser()
        .parse_args(["stream", "features", "--data", "d", "--workspace", "w"])
        .every
        == "1 hour"
    )


def test_query_writes_result_to_output_path(spark, odd_data, tmp_path):
    output_path = str(tmp_path / "daily")
    assert (
        main(["query", "daily_history", "--data", odd_data, "--output", output_path])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path), run_sql(odd_data, serving_sql.DAILY_HISTORY)
    )


def test_every_query_has_docstring_and_accepts_spark_and_data_dir():
    for query in available_queries().values():
        assert query.__doc__ and list(inspect.signature(query).parameters)[:2] == [
            "spark",
            "data_dir",
        ]
