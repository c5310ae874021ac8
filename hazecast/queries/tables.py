"""Queries on the keyed history table and the batches that update it."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazecast.columns import KEY, MEASURES, TARGET
from hazecast.operators import batches
from hazecast.operators.frames import empty_frame
from hazecast.operators.periods import CHUNK, LIVE_DAYS, Period, filter_time_range
from hazecast.plans import audits, ingestion
from hazecast.queries import DEFAULT_AS_OF
from hazecast.queries.common import load_history_table
from hazecast.sources.tables import read_table
from hazecast.storage import snapshots
from hazecast.storage.workspace import Workspace
from hazecast.streaming.ingest import HISTORY


def read_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as version 1 of a named table and read it back with its month partition column."""
    workspace = Workspace.fresh(spark, partition_by="month")
    load_history_table(workspace, data_dir)
    return workspace.table(HISTORY, version=1).read(show_partition=True)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the incoming batches by key, keeping the newest chunk's row and counting versions per key."""
    deduped_df = batches.dedup_keep_first(
        read_table(spark, data_dir, "history_batches"), count_as="n_versions"
    )
    return deduped_df.select(*KEY, "row_id", CHUNK, *MEASURES, TARGET, "n_versions")


def upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming batches into the history table and return its contents."""
    table = load_history_table(Workspace.fresh(spark), data_dir)
    ingestion.upsert_batches(table, read_table(spark, data_dir, "history_batches"))
    return table.read()


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by month the changes ``upsert_features`` would make, without writing anything."""
    history = read_table(spark, data_dir, "station_history")
    return audits.preview_upsert(
        history, read_table(spark, data_dir, "history_batches")
    )


def write_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = LIVE_DAYS,
) -> DataFrame:
    """Write the previous day's snapshot, overwrite it with the ``as_of`` snapshot, and read it back."""
    history = read_table(spark, data_dir, "station_history")
    path = Workspace.fresh(spark).snapshot_path
    for snapshot_time in (as_of - timedelta(days=1), as_of):
        snapshots.write_snapshot(
            filter_time_range(history, Period.ending(snapshot_time, days)), path
        )
    return snapshots.read_live_features(
        spark, [path], lambda: empty_frame(spark, history.schema)
    )
