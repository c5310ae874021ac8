"""Find runs of consecutive rows that satisfy a condition (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from hazecast.columns import TIMESTAMP
from hazecast.operators.series import Series, per_series


@per_series
def find_runs(
    df: DataFrame,
    condition: Column,
    aggregates: Sequence[Column] = (),
    *,
    series: Series
) -> DataFrame:
    """Return one row per maximal run of consecutive rows that satisfy ``condition``.

    The output has the series keys, ``run_start``, ``run_end``, ``n_rows`` and ``aggregates``. The flags
    ``opens_series`` and ``closes_series`` indicate whether the run includes the first or last row of its series.
    """
    breaks_df = df.withColumn("_break", when(condition, None).otherwise(col(TIMESTAMP)))
    bounds_df = series.nearest(
        breaks_df, earlier={"_break_before": "_break"}, later={"_break_after": "_break"}
    )
    return (
        bounds_df.filter(col("_break").isNull())
        .groupBy(*series.keys, "_break_before", "_break_after")
        .agg(
            F.min(TIMESTAMP).alias("run_start"),
            F.max(TIMESTAMP).alias("run_end"),
            count("*").alias("n_rows"),
            col("_break_before").isNull().alias("opens_series"),
            col("_break_after").isNull().alias("closes_series"),
            *aggregates,
        )
        .drop("_break_before", "_break_after")
    )
