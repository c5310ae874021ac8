"""Tests for physical plan properties that cannot be verified from query results on small datasets."""

import contextlib
import io
import re
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from hazecast import session
from hazecast.columns import KEY, MODEL_INPUTS, PM25, TARGET
from hazecast.models import per_station
from hazecast.operators.fills import fill_all_gaps
from hazecast.operators.periods import Period
from hazecast.operators.series import MAX_SERIES_ROWS, number_rows
from hazecast.operators.stations import MAX_BROADCAST_STATIONS, join_per_station
from hazecast.operators.windows import lag_features, rolling_stats
from hazecast.plans.features import live_features
from hazecast.queries import DEFAULT_AS_OF, inputs, series, serving, training
from hazecast.queries.common import load_readings_and_weather
from hazecast.sources.responses import parse_measurements
from hazecast.sources.tables import read_raw
from tests.support.frames import create_series_df, settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
PARSING_QUERIES = [
    inputs.label_sensors,
    inputs.parse_weather,
    inputs.request_outcomes,
    inputs.sensor_row_counts,
    inputs.silent_sensors,
    inputs.refetch_plan,
]


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles", "sorts"),
    [
        (inputs.pivot_readings, 1, 0),
        (series.add_default_weather, 0, 0),
        (serving.repair_features, 1, 1),
        (training.prepare_training_set, 4, 3),
    ],
)
def test_number_of_shuffles_and_sorts(spark, small_data, query, shuffles, sorts):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan_nodes = operators(query(spark, small_data))
    assert (plan_nodes.count("Exchange"), plan_nodes.count("Sort")) == (shuffles, sorts)


@pytest.mark.parametrize(
    "query",
    [serving.repair_features, serving.high_risk_episodes, training.time_series_folds],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_data, either_layout, query
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition",
        explain_plan(query(spark, small_data)),
    )


@pytest.mark.parametrize("query", PARSING_QUERIES)
def test_payload_is_parsed_once(spark, small_data, query):
    assert explain_plan(query(spark, small_data)).count("parseJson") == 1


def test_payloads_are_repartitioned_only_if_cores_would_be_idle(
    spark, small_data, tmp_path
):
    n_cores = spark.sparkContext.defaultParallelism
    single_file_df = read_raw(spark, small_data, "measurement_payloads")
    assert parse_measurements(single_file_df).rdd.getNumPartitions() == n_cores

    replicated_df = single_file_df.withColumn(
        "copy", explode(sequence(lit(1), lit(n_cores)))
    ).drop("copy")
    replicated_df.repartition(n_cores).write.parquet(
        str(tmp_path / "measurement_payloads.parquet")
    )
    assert "Exchange" not in operators(inputs.parse_measurements(spark, str(tmp_path)))


def test_live_period_is_pushed_down_to_both_scans_and_timestamps_are_parsed_once(
    spark, small_data
):
    period = Period.ending(DEFAULT_AS_OF)
    plan = explain_plan(
        live_features(*load_readings_and_weather(spark, small_data), period)
    )
    # The plan renders timestamps in pushed filters in the system time zone.
    weather_start = (
        f"{(period.start - timedelta(hours=1)).astimezone():%Y-%m-%d %H:%M:%S}.0"
    )
    assert re.findall(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp,(.*?)\)", plan
    ) == ["2026-02-14", weather_start]
    assert plan.count("RLIKE") == 1


def test_scan_prunes_unused_columns(spark, small_data):
    assert re.findall(
        "ReadSchema: (.*)", explain_plan(series.rolling_stats(spark, small_data))
    ) == ["struct<station_id:bigint,timestamp:timestamp,pm25:double>"]


def test_station_model_binning_selects_rows_before_shuffle(spark):
    df = spark.range(9_000).select(
        *(col("id").alias(name) for name in (*KEY, *MODEL_INPUTS, TARGET))
    )
    models_df = per_station._init_models(
        df, per_station._single_task_quantiles(df), depth=1
    )
    # All rows are selected: their values are partially aggregated before the shuffle, and no group limit applies.
    assert "partial_collect_list" in explain_plan(
        models_df
    ) and "WindowGroupLimit" not in operators(models_df)


def test_latest_rows_are_selected_before_shuffle(spark, small_data):
    plan_nodes = operators(serving.missing_features(spark, small_data))
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


def test_current_risk_selects_readings_before_shuffle(spark, small_data):
    plan_nodes = operators(serving.current_risk(spark, small_data))
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


@pytest.mark.parametrize("query", [series.lag_features, serving.high_risk_episodes])
def test_long_series_windows_are_computed_once(
    spark, small_data, large_data_plans, query
):
    # The only file scan is for regular stations; those with long series are read from their checkpoint.
    assert explain_plan(query(spark, small_data)).count("ReadSchema") == 1


@pytest.mark.parametrize(
    "operator",
    [number_rows, rolling_stats, lag_features, lambda df: fill_all_gaps(df, [PM25])],
)
def test_skewed_station_is_distributed_across_tasks(spark, operator):
    skewed_df = spark.range(120_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 100).alias("station_id"),
        timestamp_seconds(col("id") * 10).alias("timestamp"),
        col("id").cast("double").alias(PM25),
    )
    with settings(spark, {MAX_SERIES_ROWS: 1_000}), mock.patch(
        "hazecast.session._MAX_ROWS_PER_TASK", 5_000
    ):
        result_pdf = (
            operator(skewed_df).withColumn("task", spark_partition_id()).toPandas()
        )
    assert (
        result_pdf[result_pdf.station_id == -1].task.value_counts().max() < 40_000 / 3
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(3, True), (2, False)])
def test_station_table_is_broadcast_only_within_limit(spark, limit, broadcast):
    with settings(spark, NO_AUTOMATIC_BROADCAST | {MAX_BROADCAST_STATIONS: limit}):
        joined_df = join_per_station(
            create_series_df(spark, {1: [1], 5: [2]}), spark.range(3).toDF("station_id")
        )
        assert ("BroadcastExchange" in operators(joined_df)) == broadcast
        assert joined_df.count() == 1


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR)
    assert checkpoint_dir in session.get_checkpoint_dir(spark)
    assert session.scratch_folder(spark, "trial").startswith(checkpoint_dir)


def test_read_only_report_does_not_require_scratch_dir(spark, small_data):
    with mock.patch(
        "hazecast.storage.workspace.scratch_folder", side_effect=RuntimeError
    ):
        assert not serving.current_conditions(spark, small_data).isEmpty()


def test_parser_does_not_modify_session_config(spark, small_data):
    (conf_key,) = session.REQUIRED_SETTINGS
    with settings(spark, {conf_key: "false"}):
        parse_measurements(read_raw(spark, small_data, "measurement_payloads"))
        assert spark.conf.get(conf_key) == "false"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR):
        session.get_checkpoint_dir(mock_spark)
