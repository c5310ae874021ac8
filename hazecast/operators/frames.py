"""Row-level transformations for normalizing data, deriving features and filtering incomplete rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, translate
from pyspark.sql.types import StructType

from hazecast.columns import (
    CLIMATE_INTERACTION,
    DAY_OF_WEEK,
    HOUR,
    HUMIDITY,
    KEY,
    LAG_1,
    MODEL_INPUTS,
    TARGET,
    TEMPERATURE,
    TIMESTAMP,
    WIND_INTERACTION,
    WIND_SPEED,
)
from hazecast.functions.times import assume_utc, day_of_week, hour_of_day, parse_instant
from hazecast.functions.values import (
    all_finite,
    finite,
    temp_humidity_interaction,
    wind_interaction,
)

# Column names that pandas uses when storing an unnamed index.
_INDEX_COLUMNS = ("index", "__index_level_0__")


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` present in ``df``, in the given order."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def absent(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` missing from ``df``, in the given order."""
    available = set(df.columns)
    return [name for name in columns if name not in available]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*(name.lower() for name in df.columns))


def normalize_timestamp(df: DataFrame) -> DataFrame:
    """Convert ``timestamp`` to ``TimestampType``, falling back to a stored pandas index if the column is missing.

    Values without a time zone are treated as UTC. Rows with unparseable timestamp strings are dropped.
    """
    candidates = existing_columns(df, (TIMESTAMP, *_INDEX_COLUMNS))
    if not candidates:
        raise ValueError(
            f"Found neither a timestamp nor a stored index among the columns {df.columns}."
        )
    df = df.withColumnRenamed(candidates[0], TIMESTAMP)
    raw_col = col(TIMESTAMP)
    dtype = dict(df.dtypes)[TIMESTAMP]
    if dtype == "timestamp":
        return df
    if dtype in ("timestamp_ntz", "date"):
        return df.withColumn(TIMESTAMP, assume_utc(raw_col.cast("timestamp_ntz")))
    if dtype == "string":
        return df.withColumn(
            TIMESTAMP, parse_instant(translate(raw_col, " ", "T"))
        ).dropna(subset=TIMESTAMP)
    raise ValueError(f"Column {candidates[0]} holds {dtype} values, not times.")


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite(col(name))
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def normalize_frame(df: DataFrame) -> DataFrame:
    """Normalize column names, timestamps and non-finite values to the format the operators expect."""
    return null_non_finite(normalize_timestamp(normalize_columns(df)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with nulls."""
    padded_df = df.withColumns({name: lit(None) for name in absent(df, schema.names)})
    return padded_df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return conform_to_schema(spark.range(0), schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sort_by_time(df: DataFrame) -> DataFrame:
    """Order rows by station and time. Use it on final output only; no operator needs sorted input."""
    return df.orderBy(*KEY)


def with_calendar(df: DataFrame) -> DataFrame:
    """Add or replace the UTC hour and day-of-week columns."""
    return df.withColumns(
        {HOUR: hour_of_day(TIMESTAMP), DAY_OF_WEEK: day_of_week(TIMESTAMP)}
    )


def with_interactions(df: DataFrame, null_as_zero: bool = False) -> DataFrame:
    """Add or replace each interaction feature whose two source columns are present in ``df``.

    Ingestion sets ``null_as_zero``. Training and serving impute first and propagate any remaining nulls.
    """
    formulas = {
        WIND_INTERACTION: (wind_interaction, LAG_1, WIND_SPEED),
        CLIMATE_INTERACTION: (temp_humidity_interaction, TEMPERATURE, HUMIDITY),
    }
    return df.withColumns(
        {
            name: formula(col(left_col), col(right_col), null_as_zero)
            for name, (formula, left_col, right_col) in formulas.items()
            if not absent(df, (left_col, right_col))
        }
    )


def select_features(
    df: DataFrame, feature_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Select the key columns, the available feature columns in model order, and the label."""
    return df.select(*KEY, *existing_columns(df, feature_cols), TARGET)


def complete_cases(
    df: DataFrame, feature_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Apply ``select_features`` and keep rows where the label and every selected feature are finite."""
    return select_features(df, feature_cols).where(
        all_finite([*existing_columns(df, feature_cols), TARGET])
    )
