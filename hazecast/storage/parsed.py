"""Persistent cache of parsed responses, so that each stored response is parsed only once."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from hazecast.columns import TIMESTAMP
from hazecast.functions.times import year_month
from hazecast.operators.frames import empty_frame
from hazecast.operators.periods import Period, filter_time_range
from hazecast.storage.files import HadoopPath

_RUN, _MONTH = "run_id", "year_month"


class ParsedResponseStore:
    """Two append-only tables: a ledger with one entry per parsed response, and the timestamped parsed rows.

    A ``response_id`` must uniquely identify a response. Each run appends its rows before its ledger entries.
    Rows are visible only once their run is in the ledger, so output from an interrupted run is ignored and recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ledger_schema: StructType,
        row_schema: StructType,
    ) -> None:
        self.spark = spark
        self._ledger = HadoopPath(spark, path) / "ledger"
        self._rows = HadoopPath(spark, path) / "rows"
        self._ledger_schema = ledger_schema
        self._row_schema = row_schema

    def ledger(self) -> DataFrame:
        return self._read(
            self._ledger_schema, [self._ledger] if self._ledger.exists() else []
        )

    def rows(self, period: Period) -> DataFrame:
        """Read the committed rows in ``period``, listing only matching month partitions. Files are sorted by time."""
        month_paths = [
            self._rows / f"{_MONTH}={month}"
            for month in period.among(self._rows.partition_values(_MONTH))
        ]
        period_df = filter_time_range(self._read(self._row_schema, month_paths), period)
        return period_df.join(self.ledger(), ["response_id", _RUN], "left_semi").select(
            *self._row_schema.names
        )

    def unparsed(self, responses_df: DataFrame) -> DataFrame | None:
        """Return responses missing from the ledger, or ``None``. An ID range filter avoids reading older payloads."""
        parsed_ids_df = self.ledger().select("response_id")
        new_ids_df = responses_df.select("response_id").join(
            parsed_ids_df, "response_id", "left_anti"
        )
        min_id, max_id = new_ids_df.agg(
            F.min("response_id"), F.max("response_id")
        ).first()
        if min_id is None:
            return None
        return responses_df.filter(col("response_id").between(min_id, max_id)).join(
            parsed_ids_df, "response_id", "left_anti"
        )

    def add(self, ledger_df: DataFrame, parsed_df: DataFrame) -> None:
        run_id_col = lit(uuid.uuid4().hex).alias(_RUN)
        partitioned_df = parsed_df.select(
            *self._row_schema.names, run_id_col, year_month(TIMESTAMP).alias(_MONTH)
        )
        sorted_df = partitioned_df.hint("rebalance", _MONTH).sortWithinPartitions(
            _MONTH, TIMESTAMP
        )
        sorted_df.write.mode("append").partitionBy(_MONTH).parquet(str(self._rows))
        ledger_df.select(*self._ledger_schema.names, run_id_col).hint(
            "rebalance"
        ).write.mode("append").parquet(str(self._ledger))

    def _read(self, schema: StructType, paths: list[HadoopPath]) -> DataFrame:
        stored_schema = StructType([*schema, StructField(_RUN, StringType())])
        if not paths:
            return empty_frame(self.spark, stored_schema)
        return self.spark.read.schema(stored_schema).parquet(*map(str, paths))
