"""Tests that the task count scales with the input while the rows per task stay bounded."""

from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from hazecast.models.forecaster import stage_for_fitting
from hazecast.queries import common, serving
from hazecast.storage.keyed_table import KeyedTable
from tests.support.failures import Stopped
from tests.support.frames import create_df, make_reading_rows
from tests.support.jobs import stages_run


@pytest.fixture
def backlog(spark, tmp_path) -> str:
    create_df(spark, "readings", make_reading_rows(1, pm25=range(48))).write.parquet(
        str(tmp_path / "readings.parquet")
    )
    return str(tmp_path)


@pytest.fixture
def writing_stages(spark):
    """Record the per-stage task counts of every table write, with merges limited to one row per task."""
    original_overwrite = KeyedTable._overwrite
    task_counts = []

    def overwrite_spy(*args):
        with stages_run(spark) as write_task_counts:
            original_overwrite(*args)
        task_counts.extend(write_task_counts)

    with mock.patch("hazecast.operators.batches._MAX_ROWS_PER_TASK", 1):
        with mock.patch.object(KeyedTable, "_overwrite", overwrite_spy):
            yield task_counts


@pytest.mark.parametrize("rows_per_core", [400, 2_400])
def test_training_partition_size_is_bounded(spark, rows_per_core):
    ids_df = spark.range(rows_per_core * spark.sparkContext.defaultParallelism)
    with mock.patch("hazecast.models.forecaster._MAX_ROWS_PER_TASK", 400):
        staged_df = stage_for_fitting(
            ids_df.selectExpr("1 AS station_id", "timestamp_seconds(id) AS timestamp")
        )
    partition_sizes = [
        n_rows
        for _, n_rows in staged_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ids_df.count() and max(partition_sizes) < 1.25 * 400


@pytest.mark.parametrize(
    "query",
    [
        serving.model_roundtrip,
        serving.predict,
        serving.forecast_bare_series,
        serving.forecast_report,
    ],
)
def test_serving_model_is_trained_on_bounded_partitions(spark, odd_data, query):
    training_df = spark.range(120).selectExpr(
        "1 AS station_id", "timestamp_seconds(id) AS timestamp"
    )
    with (
        mock.patch("hazecast.models.forecaster._MAX_ROWS_PER_TASK", 10),
        mock.patch.object(
            common, "training_set_from_history", return_value=training_df
        ),
        mock.patch.object(common, "fit_forecaster", side_effect=Stopped) as mock_fit,
        pytest.raises(Stopped),
    ):
        query(spark, odd_data)
    assert mock_fit.call_args.args[0].rdd.getNumPartitions() == 13
