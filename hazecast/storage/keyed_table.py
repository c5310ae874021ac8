"""Parquet tables with a primary key.

A table is a standard partitioned Parquet directory that any tool can read. A write replaces only the
affected partitions, using Spark's dynamic partition overwrite.

That overwrite is not atomic, and an interruption could lose existing rows, so the new data is first
written to a staging directory. Until the overwrite completes, readers load those partitions from
staging, and the next writer retries the overwrite. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StringType, StructField, StructType

from hazecast.columns import KEY, TIMESTAMP
from hazecast.errors import TableNotFound
from hazecast.functions.times import EPOCH, epoch_day, add_clamped, utc_date, year_month
from hazecast.operators.frames import conform_to_schema, empty_frame
from hazecast.operators.periods import Period, filter_days, filter_time_range
from hazecast.session import cached
from hazecast.storage.files import STAGING_OPTIONS, HadoopPath

_SINGLE_PARTITION = "all"

# Maps each partitioning scheme to its partition column name and value expression.
PARTITIONINGS: dict[str, tuple[str, Callable[[], Column]]] = {
    "month": ("year_month", lambda: year_month(TIMESTAMP)),
    "day": ("utc_date", lambda: utc_date(TIMESTAMP)),
    "none": ("scope", lambda: lit(_SINGLE_PARTITION)),
}

# Rebalance writes into ranges of this many days, so each task writes few files and a large month spans several tasks.
# Adaptive query execution splits any range that is still too large.
_MAX_DAYS_PER_WRITE = 2

_DEFINITION_FILE = "_table.json"
_STAGING_DIR = "_staged"
_STAGED_PARTITIONS_FILE = "_partitions.json"


class KeyedTable:
    """A Parquet table with one row per primary key.

    History tables are partitioned by the UTC ``day`` or ``month`` of ``timestamp``, which must be part of the key.
    Daily partitions limit an upsert to the affected days; monthly partitions suit tables too small to fill a file
    per day. Tables that hold only the current state of each station use ``none``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.location = HadoopPath(spark, path)
        if not (self.location / _DEFINITION_FILE).exists():
            raise TableNotFound(f"There is no table at {path}.")
        definition = (self.location / _DEFINITION_FILE).read_json()
        self.schema = StructType.fromJson(definition["schema"])
        self.keys: list[str] = definition["keys"]
        self.partition_column, build_partition_expr = PARTITIONINGS[
            definition["partition_by"]
        ]
        self._partition = build_partition_expr()
        self._by_time = definition["partition_by"] != "none"

    @classmethod
    def get_or_create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = KEY,
        partition_by: str = "day",
    ) -> KeyedTable:
        """Open a table, creating an empty one if it does not exist. An existing table keeps its definition."""
        if partition_by not in PARTITIONINGS:
            raise ValueError(
                f"A table is partitioned by one of {list(PARTITIONINGS)}, not by {partition_by!r}."
            )
        definition_path = HadoopPath(spark, path) / _DEFINITION_FILE
        if not definition_path.exists():
            nullable_schema = StructType(
                [StructField(field.name, field.dataType) for field in schema]
            )
            definition_path.create_json(
                {
                    "schema": nullable_schema.jsonValue(),
                    "keys": list(keys),
                    "partition_by": partition_by,
                }
            )
        return cls(spark, path)

    def partitions(self) -> list[str]:
        """Return the table's partition values, sorted."""
        return sorted(self._homes())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``, sorted."""
        partitions_df = df.select(self._partition.alias("value")).distinct()
        return sorted(
            value
            for (value,) in partitions_df.select(col("value").cast("string")).collect()
        )

    def read(
        self, partitions: Iterable[str] | None = None, show_partition: bool = False
    ) -> DataFrame:
        """Read the given partitions, or all by default. The result is valid until the next write to the table."""
        base_paths = self._homes()
        selected_partitions = sorted(
            base_paths if partitions is None else base_paths.keys() & set(partitions)
        )
        df = empty_frame(self.spark, self._stored_schema)
        for base_path in set(base_paths.values()):
            if values := [
                value for value in selected_partitions if base_paths[value] is base_path
            ]:
                df = df.unionByName(self._scan(base_path, values))
        return df if show_partition else df.drop(self.partition_column)

    def read_period(self, period: Period) -> DataFrame:
        """Read the rows in ``period`` without listing files in other partitions."""
        return filter_time_range(
            self.read(period.among(self.partitions()) if self._by_time else None),
            period,
        )

    def read_days(self, days: Collection[int]) -> DataFrame:
        """Read the rows for the given UTC epoch days, scanning only the matching partitions."""
        dates = {
            add_clamped(EPOCH, timedelta(days=day)).date().isoformat() for day in days
        }
        months = {date.rpartition("-")[0] for date in dates}
        return filter_days(self.read(dates | months if self._by_time else None), days)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``. Not supported for time-partitioned tables."""
        if self._by_time:
            raise ValueError(
                f"The table at {self.location} holds history, which is only ever upserted."
            )
        self.rewrite([_SINGLE_PARTITION], lambda _existing_df: df)

    def upsert(self, df: DataFrame, keep: Column | None = None) -> None:
        """Upsert ``df``, replacing all columns of rows with a matching key. Keys in ``df`` must be unique.

        If ``keep`` is given, rows where it is false or null delete the matching row and are not inserted.
        """

        def apply_upsert(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(incoming_df, self.keys, "left_anti")
            upserts_df = incoming_df if keep is None else incoming_df.filter(keep)
            return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)

        self.merge(df, apply_upsert)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``."""
        if not self.partitions() and not self._unpublished():
            # An initial load does not need the affected partitions up front, so the input is read only once.
            self._overwrite(self._laid_out(merge_fn(self.read(), df)), self.location)
            return
        with cached(df) as incoming_df:
            self.rewrite(
                self.partitions_of(incoming_df),
                lambda existing_df: merge_fn(existing_df, incoming_df),
            )

    def rewrite(
        self, partitions: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite ``partitions`` with ``transform(existing_df)``. All output rows must belong to those partitions."""
        if not partitions:
            return
        self._finish_stopped_write()
        existing_partitions = sorted(set(partitions) & set(self.partitions()))
        output_df = self._laid_out(transform(self.read(existing_partitions)))
        if not existing_partitions:
            self._overwrite(output_df, self.location)
            return
        staging_dir = (self.location / _STAGING_DIR).new_staging_folder()
        self._overwrite(output_df, staging_dir)
        (staging_dir / _STAGED_PARTITIONS_FILE).create_json(list(partitions))
        self._publish(staging_dir)
        staging_dir.discard(_STAGED_PARTITIONS_FILE)

    @property
    def _stored_schema(self) -> StructType:
        return StructType(
            [*self.schema, StructField(self.partition_column, StringType())]
        )

    def _folder(self, base_path: HadoopPath, value: str) -> str:
        return str(base_path / f"{self.partition_column}={value}")

    def _scan(self, base_path: HadoopPath, partitions: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", str(base_path)
        )
        return reader.parquet(*(self._folder(base_path, value) for value in partitions))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and rebalance it for even file sizes regardless of partition size."""
        unknown_columns = [name for name in df.columns if name not in self.schema.names]
        if unknown_columns:
            raise ValueError(
                f"The table at {self.location} has no columns {unknown_columns}; use a new version."
            )
        partitioned_df = conform_to_schema(df, self.schema).withColumn(
            self.partition_column, self._partition
        )
        rebalance_key = (
            floor(epoch_day(TIMESTAMP) / _MAX_DAYS_PER_WRITE)
            if self._by_time
            else F.hash(*self.keys)
        )
        return (
            partitioned_df.withColumn("_together", rebalance_key)
            .hint("rebalance", "_together")
            .drop("_together")
        )

    def _overwrite(self, df: DataFrame, base_path: HadoopPath) -> None:
        writer = df.sortWithinPartitions(self.partition_column, *self.keys).write.mode(
            "overwrite"
        )
        writer = (
            writer if base_path is self.location else writer.options(**STAGING_OPTIONS)
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.partition_column
        ).parquet(str(base_path))

    def _publish(self, staging_dir: HadoopPath) -> None:
        staged_partitions = staging_dir.partition_values(self.partition_column)
        if staged_partitions:
            self._overwrite(self._scan(staging_dir, staged_partitions), self.location)
        # Dynamic partition overwrite skips partitions with no output rows, so clear those explicitly.
        empty_partitions = set(
            (staging_dir / _STAGED_PARTITIONS_FILE).read_json()
        ) - set(staged_partitions)
        for value in empty_partitions & set(
            self.location.partition_values(self.partition_column)
        ):
            empty_df = empty_frame(self.spark, self.schema)
            empty_df.write.mode("overwrite").parquet(self._folder(self.location, value))

    def _unpublished(self) -> HadoopPath | None:
        """Return the staging directory that is fully written but not yet published to the table, if any."""
        return next(
            iter((self.location / _STAGING_DIR).staged(_STAGED_PARTITIONS_FILE)), None
        )

    def _finish_stopped_write(self) -> None:
        if staging_dir := self._unpublished():
            self._publish(staging_dir)
            staging_dir.settle()

    def _homes(self) -> dict[str, HadoopPath]:
        """Map each partition to the base path (table or staging) that holds its current data."""
        base_paths = dict.fromkeys(
            self.location.partition_values(self.partition_column), self.location
        )
        if staging_dir := self._unpublished():
            for value in (staging_dir / _STAGED_PARTITIONS_FILE).read_json():
                base_paths.pop(value, None)
            base_paths |= dict.fromkeys(
                staging_dir.partition_values(self.partition_column), staging_dir
            )
        return base_paths
