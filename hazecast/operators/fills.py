"""Forward and backward filling of nulls in a time series. Fill limits are measured in rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import coalesce, first, last

from hazecast.columns import FILL_LIMIT, PM25
from hazecast.operators.series import Series, per_series


@per_series
def forward_fill(
    df: DataFrame, columns: Sequence[str], limit: int = FILL_LIMIT, *, series: Series
) -> DataFrame:
    """Forward-fill at most ``limit`` consecutive nulls in each column."""

    def build_fill_exprs(window: WindowSpec) -> dict[str, Column]:
        return {
            name: last(name, True).over(window.rowsBetween(-limit, 0))
            for name in columns
        }

    return series.with_windows(df, build_fill_exprs, before=limit)


@per_series
def fill_short_gaps(
    df: DataFrame, column: str = PM25, limit: int = FILL_LIMIT, *, series: Series
) -> DataFrame:
    """Forward-fill up to ``limit`` nulls in each gap, then backward-fill up to ``limit`` more."""

    def build_fill_exprs(window: WindowSpec) -> dict[str, Column]:
        prev_value = last(column, True).over(window.rowsBetween(-limit, 0))
        next_value = first(column, True).over(window.rowsBetween(0, limit))
        return {column: coalesce(prev_value, next_value)}

    return series.with_windows(df, build_fill_exprs, before=limit, after=limit)


@per_series
def fill_all_gaps(
    df: DataFrame, columns: Sequence[str], *, series: Series
) -> DataFrame:
    """Forward-fill nulls, then backward-fill any that remain, with no limit."""
    if not columns:
        return df
    prev_cols = {f"_earlier_{name}": name for name in columns}
    next_cols = {f"_later_{name}": name for name in columns}
    exprs = {
        name: coalesce(prev_col, next_col)
        for name, prev_col, next_col in zip(columns, prev_cols, next_cols)
    }
    return (
        series.nearest(df, prev_cols, next_cols).withColumns(exprs).select(*df.columns)
    )
