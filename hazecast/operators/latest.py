"""Selection of the latest rows per station. Each input partition is reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lag,
    max_by,
    row_number,
)

from hazecast.columns import KEY, PM25, STATION, TIMESTAMP
from hazecast.operators.series import WholeSeries


def latest_row(df: DataFrame) -> DataFrame:
    """Return the latest row for each station, preserving null values."""
    agg_exprs = [
        max_by(name, TIMESTAMP).alias(name) for name in df.columns if name not in KEY
    ]
    return (
        df.groupBy(STATION)
        .agg(F.max(TIMESTAMP).alias(TIMESTAMP), *agg_exprs)
        .select(*df.columns)
    )


def last_rows(df: DataFrame, n_rows: int, values_of: Sequence[str] = ()) -> DataFrame:
    """Return each station's latest ``n_rows`` rows, plus the last earlier non-null row per ``values_of`` column.

    These rows are sufficient for an unlimited fill of the latest rows. Applying this to a previous result plus
    new rows is equivalent to applying it to all rows, so the result can also be used as streaming state.
    """
    # A top-k per null pattern includes all required rows, and Spark applies it before the shuffle.
    null_pattern_window = Window.partitionBy(STATION, *map(isnull, values_of)).orderBy(
        desc(TIMESTAMP)
    )
    latest_df = df.withColumn(
        "_keep", row_number().over(null_pattern_window) <= n_rows
    ).filter("_keep")
    if values_of:
        station_window = Window.partitionBy(STATION).orderBy(desc(TIMESTAMP))
        latest_df = latest_df.withColumn(
            "_earlier", row_number().over(station_window) > n_rows
        )
        should_keep = ~col("_earlier")
        for name in values_of:
            is_fill_candidate = col("_earlier") & col(name).isNotNull()
            should_keep |= is_fill_candidate & (
                count_if(is_fill_candidate).over(station_window) == 1
            )
        latest_df = latest_df.withColumn("_keep", should_keep).filter("_keep")
    return latest_df.select(*df.columns)


def latest_change(df: DataFrame, column: str = PM25) -> DataFrame:
    """Return each station's latest row with ``<column>_change``, the delta from the previous value (0 if missing)."""
    previous = coalesce(lag(column).over(WholeSeries().window), column)
    return latest_row(
        last_rows(df, 2).withColumn(f"{column}_change", col(column) - previous)
    )
