"""Shared loading and setup helpers for the queries."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazecast.errors import NotEnoughData
from hazecast.models.forecaster import (
    COMPACT_MLLIB_PARAMS,
    Boosting,
    Forecaster,
    fit_forecaster,
    stage_for_fitting,
)
from hazecast.operators.periods import ALL_TIME, Period
from hazecast.plans.ingestion import parse_stored_responses
from hazecast.plans.training import training_set_from_history
from hazecast.session import configure
from hazecast.sources.tables import read_raw, read_table, stream_table
from hazecast.storage.keyed_table import KeyedTable
from hazecast.storage.workspace import Workspace
from hazecast.streaming.features import FeaturesFromReadings, FeaturesFromResponses
from hazecast.streaming.ingest import HISTORY

log = logging.getLogger(__name__)

_RESPONSES = ("measurement_payloads", "weather_payloads")

ReadingsAndWeather = tuple[DataFrame, DataFrame]


def load_readings_and_weather(spark: SparkSession, data_dir: str) -> ReadingsAndWeather:
    """Load the long-format readings and hourly weather from ``data_dir``."""
    return read_raw(spark, data_dir, "readings"), read_raw(
        spark, data_dir, "weather_hours"
    )


def load_parsed_responses(
    workspace: Workspace, data_dir: str, period: Period = ALL_TIME
) -> ReadingsAndWeather:
    """Parse the stored responses in ``data_dir`` into readings and weather for ``period``."""
    spark = configure(workspace.spark)
    return parse_stored_responses(
        *(read_raw(spark, data_dir, name) for name in (*_RESPONSES, "sensors")),
        workspace,
        period
    )


def streamed_readings(
    workspace: Workspace, data_dir: str, files_per_batch: int | None = None
) -> FeaturesFromReadings:
    """Build a streaming job that updates the feature table from the long-format readings in ``data_dir``."""
    readings_stream = stream_table(
        workspace.spark, data_dir, "readings", files_per_batch
    )
    return FeaturesFromReadings(
        readings_stream,
        partial(read_raw, workspace.spark, data_dir, "weather_hours"),
        workspace,
    )


def streamed_responses(
    workspace: Workspace, data_dir: str, files_per_batch: int | None = None
) -> FeaturesFromResponses:
    """Build a streaming job that updates the feature table from the stored responses in ``data_dir``."""
    spark = configure(workspace.spark)
    streams = (
        stream_table(spark, data_dir, name, files_per_batch) for name in _RESPONSES
    )
    return FeaturesFromResponses(
        *streams, partial(read_raw, spark, data_dir, "sensors"), workspace
    )


def load_history_table(workspace: Workspace, data_dir: str) -> KeyedTable:
    """Upsert ``station_history`` from ``data_dir`` into the workspace's ``history`` table and return that table."""
    history_df = read_table(workspace.spark, data_dir, "station_history")
    table = workspace.get_or_create_table(HISTORY, history_df.schema)
    table.upsert(history_df)
    return table


def publish_history_model(
    workspace: Workspace, data_dir: str, boosting: Boosting = COMPACT_MLLIB_PARAMS
) -> Forecaster | None:
    """Fit a model on the imputed history and publish it. Return None if there is not enough training data."""
    training_df = stage_for_fitting(
        training_set_from_history(
            read_raw(workspace.spark, data_dir, "station_history")
        )
    )
    try:
        model = fit_forecaster(training_df, boosting)
    except NotEnoughData as exc:
        log.warning("No model was fitted. %s", exc)
        return None
    workspace.models.publish(workspace.models.save(model))
    return model
