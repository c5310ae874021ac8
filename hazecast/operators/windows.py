"""Rolling statistics, lag features and the training label. Rows with null values count towards the window size."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, coalesce, count, lag, lead, lit, var_samp

from hazecast.columns import LAGS, PM25, ROLLING_MEAN, ROLLING_VAR, TARGET, WINDOW_ROWS
from hazecast.operators.series import Series, WholeSeries, per_series

Statistic = Callable[[str, WindowSpec], Column]


def window_mean(column: str, frame: WindowSpec) -> Column:
    """Return the mean of the non-null values in ``frame``, or null if there are none."""
    return avg(column).over(frame)


def window_variance(column: str, frame: WindowSpec) -> Column:
    """Return the sample variance of the non-null values in ``frame``, or 0 if there are fewer than two."""
    return coalesce(var_samp(column).over(frame), lit(0.0))


def window_count(column: str, frame: WindowSpec) -> Column:
    """Count the non-null values in ``frame``."""
    return count(column).over(frame).cast("int")


ROLLING_FEATURES: Mapping[str, Statistic] = {
    ROLLING_MEAN: window_mean,
    ROLLING_VAR: window_variance,
}
LABEL: Mapping[str, Statistic] = {TARGET: window_mean}


@per_series
def rolling_stats(
    df: DataFrame,
    statistics: Mapping[str, Statistic] = ROLLING_FEATURES,
    column: str = PM25,
    rows: int = WINDOW_ROWS,
    *,
    series: Series,
) -> DataFrame:
    """Add named statistics of ``column`` over a trailing window of ``rows`` rows (fewer at the start of a series)."""

    def build_rolling_exprs(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - rows, 0)
        return {
            name: statistic(column, frame) for name, statistic in statistics.items()
        }

    return series.with_windows(df, build_rolling_exprs, before=rows - 1)


def rolling_mean(df: DataFrame, *, series: Series | None = None) -> DataFrame:
    """Add only the rolling mean of PM2.5, which serves as both the current level and the baseline forecast."""
    return rolling_stats(df, {ROLLING_MEAN: window_mean}, series=series)


@per_series
def lag_features(
    df: DataFrame, lags: Mapping[str, int] = LAGS, column: str = PM25, *, series: Series
) -> DataFrame:
    """Add row-based lags of ``column``, backward-filling nulls in each lag column.

    The first ``k`` rows of lag ``k`` therefore repeat the first value. It stays null in series of at most ``k`` rows.
    """
    if not lags:
        return df

    def build_lag_exprs(window: WindowSpec) -> dict[str, Column]:
        return {name: lag(column, offset).over(window) for name, offset in lags.items()}

    lagged_df = series.computed_once(
        series.with_windows(df, build_lag_exprs, before=max(lags.values()))
    )
    return series.nearest(lagged_df, earlier={}, later={name: name for name in lags})


@per_series
def forward_target(
    df: DataFrame,
    statistics: Mapping[str, Statistic] = LABEL,
    column: str = PM25,
    horizon: int = WINDOW_ROWS,
    *,
    series: Series,
) -> DataFrame:
    """Add named statistics of ``column`` over the next ``horizon`` rows; by default, the training label.

    The window is truncated at both ends of a series: the first ``horizon`` values do not contribute to
    any label, and the last row's label is null.
    """

    def add_labels(rows: DataFrame, block: WholeSeries) -> DataFrame:
        frame = block.window.rowsBetween(1 - horizon, 0)
        return (
            rows.withColumn("_ahead", lead(column, horizon).over(block.window))
            .withColumns(
                {
                    name: statistic("_ahead", frame)
                    for name, statistic in statistics.items()
                }
            )
            .drop("_ahead")
        )

    return series.in_blocks(df, add_labels, before=horizon - 1, after=horizon)
