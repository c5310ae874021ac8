"""Spark session setup and helpers for persisting intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Duplicate keys are valid JSON, and the last value is used. By default, Spark would reject the whole payload.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Performance and housekeeping settings; these never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_ROWS_PER_TASK = 2_000_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to a session. No other function modifies session configuration."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_spark(
    app_name: str = "hazecast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Configure and return the active session, creating one with ``RECOMMENDED_SETTINGS`` and ``settings`` if needed."""
    builder = SparkSession.builder.appName(app_name).config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which all executors can access.

    The directory is created under ``spark.checkpoint.dir``, which is required except in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hazecast-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    base_dir = spark.conf.get(CHECKPOINT_DIR, None) or get_checkpoint_dir(spark)
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def compute_num_partitions(
    spark: SparkSession,
    n_rows: int,
    min_rows_per_task: int,
    max_rows_per_task: int | None = None,
) -> int:
    """Choose a partition count for work that scales with row count: one per core, within rows-per-task limits.

    Adaptive query execution sizes partitions by compressed bytes, which yields too few for such workloads.
    """
    target_partitions = min(
        n_rows // min_rows_per_task, spark.sparkContext.defaultParallelism
    )
    return max(
        2, target_partitions, n_rows // (max_rows_per_task or _MAX_ROWS_PER_TASK) + 1
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_and_reread(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of ``materialize`` for iterative state.

    A checkpoint inherits its plan's size estimate, which every join multiplies until arithmetic on huge estimates
    dominates planning time. Reading from Parquet resets the estimate to the actual size.
    """
    path = scratch_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently to keep executors busy between short jobs."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
