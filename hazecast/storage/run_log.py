"""Append-only log of training and baseline runs."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hazecast.operators.frames import conform_to_schema, empty_frame
from hazecast.storage.files import HadoopPath

RUN_SCHEMA = (
    "run_id STRING, recorded_at TIMESTAMP, model STRING, version INT, window_rows INT, "
    "n_estimators INT, learning_rate DOUBLE, max_depth INT, subsample DOUBLE, colsample_bytree DOUBLE, "
    "random_state INT, features STRING, n_features INT, n_train_rows BIGINT, last_timestamp TIMESTAMP, "
    "label_sd DOUBLE, train_rmse DOUBLE, cv_r2_mean DOUBLE, cv_rmse_mean DOUBLE, cv_mae_mean DOUBLE"
)


class RunLog:
    """A table with one row per run. Columns that do not apply to the run type are null."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(RUN_SCHEMA)

    def append(self, record_df: DataFrame) -> DataFrame:
        """Append the single-row ``record_df`` with a new ``run_id`` and return the stored record."""
        run_id = uuid.uuid4().hex
        run_df = record_df.withColumns(
            {"run_id": lit(run_id), "recorded_at": lit(datetime.now(UTC))}
        )
        conform_to_schema(run_df, self.schema).write.mode("append").parquet(self.path)
        return self.read().filter(col("run_id") == run_id)

    def read(self) -> DataFrame:
        """Read all run records."""
        if not HadoopPath(self.spark, self.path).exists():
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)
