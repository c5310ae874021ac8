"""Shared storage directory for pipeline jobs. Each job reads the output of its upstream job from here."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast.columns import KEY, STATION
from hazecast.errors import TableNotFound
from hazecast.session import scratch_folder
from hazecast.storage.files import HadoopPath
from hazecast.storage.keyed_table import KeyedTable
from hazecast.storage.parsed import ParsedResponseStore
from hazecast.storage.registry import ModelRegistry
from hazecast.storage.run_log import RunLog
from hazecast.storage.snapshots import read_live_features, overwrite_output

FEATURE_TABLE = "features"


class Workspace:
    """Defines the directory layout for all stored data::

        tables/<name>/v<version>/   keyed tables, including the feature table
        parsed/<name>/              parsed response cache
        snapshot/                   output of the latest live run
        models/version=<n>/         forecasters
        runs/                       one record per training run
        reports/<name>/             forecasts, chart data and row counts
        quarantine/<name>/          invalid input records
        streams/<name>/             streaming checkpoints

    ``table_name`` and ``table_version`` select the feature table. New tables are partitioned by day or month.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_name: str = FEATURE_TABLE,
        table_version: int = 1,
        partition_by: str = "day",
    ) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root)
        self.table_name = table_name
        self.table_version = table_version
        self.partition_by = partition_by
        self.snapshot_path = str(self.root / "snapshot")
        self.models = ModelRegistry(spark, str(self.root / "models"))
        self.runs = RunLog(spark, str(self.root / "runs"))

    @classmethod
    def fresh(cls, spark: SparkSession, partition_by: str = "day") -> Workspace:
        """Create an empty workspace in the cluster's shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, "workspace"), partition_by=partition_by)

    def table(self, name: str, version: int = 1) -> KeyedTable:
        """Open an existing table."""
        try:
            return KeyedTable(self.spark, self._table_path(name, version))
        except TableNotFound:
            raise TableNotFound(
                f"{self.root} has no table {name!r} in version {version}."
            ) from None

    def get_or_create_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str] = KEY,
        version: int = 1,
        by: str | None = None,
    ) -> KeyedTable:
        """Open a table, creating an empty one if it does not exist. ``by`` overrides the workspace's partitioning."""
        path = self._table_path(name, version)
        return KeyedTable.get_or_create(
            self.spark, path, schema, keys, by or self.partition_by
        )

    def get_or_create_station_table(self, name: str, schema: StructType) -> KeyedTable:
        """Open or create a table with one row per station."""
        return self.get_or_create_table(name, schema, keys=[STATION], by="none")

    def feature_table(self, create_with: StructType | None = None) -> KeyedTable:
        """Open the configured feature table, creating it if it is missing and ``create_with`` provides a schema."""
        if create_with is None:
            return self.table(self.table_name, self.table_version)
        return self.get_or_create_table(
            self.table_name, create_with, version=self.table_version
        )

    def live_features(self) -> DataFrame:
        """Read the live snapshot, falling back to the full feature table if no snapshot exists."""
        return read_live_features(
            self.spark, [self.snapshot_path], lambda: self.feature_table().read()
        )

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report and read it back from storage."""
        path = str(self.root / "reports" / name)
        overwrite_output(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def report(self, name: str) -> DataFrame:
        """Read a stored report."""
        return self.spark.read.parquet(str(self.root / "reports" / name))

    def parsed_responses(
        self, name: str, ledger_schema: StructType, row_schema: StructType
    ) -> ParsedResponseStore:
        """Return the store of previously parsed responses for a service."""
        return ParsedResponseStore(
            self.spark, str(self.root / "parsed" / name), ledger_schema, row_schema
        )

    def quarantine_path(self, name: str) -> str:
        """Return the quarantine path for an input's invalid rows."""
        return str(self.root / "quarantine" / name)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream."""
        return str(self.root / "streams" / name)

    def _table_path(self, name: str, version: int) -> str:
        return str(self.root / "tables" / name / f"v{version}")
