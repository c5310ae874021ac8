"""Parquet outputs that are fully overwritten on each write: the live snapshot, reports and quarantined rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazecast.errors import IncompleteSnapshot
from hazecast.operators.frames import normalize_frame
from hazecast.storage.files import STAGING_OPTIONS, HadoopPath

# Spark keeps this directory under the output path until the write is committed.
_SPARK_TEMP_DIR = "_temporary"
_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", _SPARK_TEMP_DIR)
_COMPLETE_MARKER = "_complete.json"


def _check_safe_to_overwrite(target: HadoopPath) -> None:
    if target.is_file() or not all(
        name.startswith(_SPARK_OUTPUT_PREFIXES) for name in target.children()
    ):
        raise FileExistsError(
            f"{target} is not the output of an earlier run, so it is not replaced."
        )


def _get_staging_path(snapshot_path: HadoopPath) -> HadoopPath:
    return HadoopPath(snapshot_path.spark, f"{snapshot_path}.staged")


def overwrite_output(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df``. Raise ``FileExistsError`` if it holds anything other than Spark output."""
    _check_safe_to_overwrite(HadoopPath(df.sparkSession, path))
    df.write.mode("overwrite").parquet(path)


def write_snapshot(df: DataFrame, path: str) -> int:
    """Overwrite the snapshot at ``path`` and return the number of rows written. An empty ``df`` leaves it unchanged.

    Data is first written to a sibling staging directory. Once it is fully staged, readers use that copy until the
    overwrite finishes, so a run interrupted at any point leaves a complete snapshot, either the old or the new one.
    """
    snapshot_path = HadoopPath(df.sparkSession, path)
    _check_safe_to_overwrite(snapshot_path)
    stale_dirs = _get_staging_path(snapshot_path).staged(_COMPLETE_MARKER)
    staging_dir = _get_staging_path(snapshot_path).new_staging_folder()
    df.write.mode("append").options(**STAGING_OPTIONS).parquet(str(staging_dir))
    staged_df = df.sparkSession.read.schema(df.schema).parquet(str(staging_dir))
    if n_rows := staged_df.count():
        (staging_dir / _COMPLETE_MARKER).create_json(n_rows)
        for stale_dir in stale_dirs:
            stale_dir.settle()
        overwrite_output(staged_df, path)
    staging_dir.discard(_COMPLETE_MARKER)
    return n_rows


def read_live_features(
    spark: SparkSession,
    snapshot_paths: Sequence[str],
    read_fallback: Callable[[], DataFrame],
) -> DataFrame:
    """Read and normalize the first existing snapshot, or the result of ``read_fallback`` if none exists.

    Only a missing snapshot triggers a fallback. An empty one returns no rows, and an incomplete or corrupt one raises.
    """
    for path in snapshot_paths:
        snapshot_path = HadoopPath(spark, path)
        read_path = [
            snapshot_path,
            *_get_staging_path(snapshot_path).staged(_COMPLETE_MARKER),
        ][-1]
        if read_path.children(_SPARK_TEMP_DIR):
            raise IncompleteSnapshot(
                f"The snapshot at {path} is unfinished; wait for its refresh or repeat it."
            )
        if read_path.exists():
            return normalize_frame(spark.read.parquet(str(read_path)))
    return normalize_frame(read_fallback())
