"""Build feature table rows from long-format readings and weather data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from hazecast.columns import (
    DAY_OF_WEEK,
    FEATURE_COLUMNS,
    FILL_LIMIT,
    HOUR,
    HUMIDITY,
    PM25,
    SENSOR_FEATURES,
    STATION,
    TARGET,
    TEMPERATURE,
    TIMESTAMP,
    WINDOW_ROWS,
)
from hazecast.operators.fills import fill_short_gaps, forward_fill
from hazecast.operators.frames import existing_columns, with_calendar, with_interactions
from hazecast.operators.latest import last_rows
from hazecast.operators.periods import (
    CHUNK,
    USUAL_CONTEXT,
    Chunks,
    Period,
    filter_time_range,
)
from hazecast.operators.readings import pivot_readings, prefilter_readings
from hazecast.operators.series import Series, WholeSeries, per_series
from hazecast.operators.stations import filter_by_stations
from hazecast.operators.weather import attach_weather, prefilter_weather
from hazecast.operators.windows import forward_target, lag_features, rolling_stats
from hazecast.session import materialize

# Rows of context needed on each side of a feature row: a full window, plus the rows used to fill its last value.
FEATURE_CONTEXT_ROWS = WINDOW_ROWS + FILL_LIMIT

_COLUMN_TYPES = {
    STATION: LongType(),
    TIMESTAMP: TimestampType(),
    HOUR: IntegerType(),
    DAY_OF_WEEK: IntegerType(),
}


def feature_schema(with_weather: bool = True) -> StructType:
    """Return the schema for a new feature table. Weather is optional, as all-null columns would block training."""
    columns = FEATURE_COLUMNS if with_weather else SENSOR_FEATURES
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, DoubleType())) for name in columns]
    )


def is_feature_row(labelled: bool = False) -> Column:
    """Return a predicate for rows that belong in the feature table. Non-null PM2.5 implies a non-null rolling mean."""
    has_pm25 = col(PM25).isNotNull()
    return has_pm25 & col(TARGET).isNotNull() if labelled else has_pm25


def drop_unusable(features: DataFrame, labelled: bool = False) -> DataFrame:
    """Drop rows without PM2.5 and, if ``labelled``, those without a label."""
    return features.filter(is_feature_row(labelled))


@per_series
def derive_features(
    wide: DataFrame, weather: DataFrame | None = None, *, series: Series
) -> DataFrame:
    """Compute features for every pivoted row. Weather and interaction columns are omitted if ``weather`` is None.

    Rows whose PM2.5 is still null after filling count toward window frames and are returned, but their
    other values are not meaningful. Use ``drop_unusable`` to remove them.
    """

    def add_window_features(df: DataFrame, block: WholeSeries) -> DataFrame:
        df = forward_fill(df, (TEMPERATURE, HUMIDITY), series=block)
        df = fill_short_gaps(df, series=block)
        df = forward_target(df, series=block)
        df = lag_features(df, series=block)
        return rolling_stats(df, series=block)

    # Join weather first, while the rows are narrow, so the result also stays partitioned by series.
    df = series.computed_once(
        wide if weather is None else attach_weather(wide, weather)
    )
    df = with_calendar(
        series.in_blocks(
            df,
            add_window_features,
            before=FEATURE_CONTEXT_ROWS,
            after=FEATURE_CONTEXT_ROWS,
        )
    )
    if weather is not None:
        df = with_interactions(df, null_as_zero=True)
    passthrough_columns = (name for name in wide.columns if name not in FEATURE_COLUMNS)
    return df.select(*existing_columns(df, FEATURE_COLUMNS), *passthrough_columns)


@per_series
def build_features(
    readings: DataFrame,
    weather: DataFrame | None = None,
    labelled: bool = False,
    *,
    series: Series
) -> DataFrame:
    """Build features from all ``readings``, computing windows over each station's full history."""
    return drop_unusable(
        derive_features(pivot_readings(readings), weather, series=series), labelled
    )


def build_chunked_features(
    readings: DataFrame, weather: DataFrame | None, chunks: Chunks
) -> DataFrame:
    """Build labelled features for every chunk, tagged with ``chunk_no``. Windows restart in each chunk.

    The chunk is an extra window partition key, so a single query plan computes all chunks.
    """
    filtered_weather = (
        None if weather is None else prefilter_weather(weather, chunks.period)
    )

    @per_series
    def derive_per_chunk(df: DataFrame, *, series: Series) -> DataFrame:
        return derive_features(
            chunks.assign(pivot_readings(df)),
            filtered_weather,
            series=series.within(CHUNK),
        )

    return drop_unusable(
        derive_per_chunk(prefilter_readings(readings, chunks.period)), labelled=True
    )


def is_latest_chunk_for_key(chunks: Chunks) -> Column:
    """Return a predicate that deduplicates ``build_chunked_features`` output, keeping the latest chunk per key.

    No shuffle is needed. Chunks overlap only at their boundary timestamp, which is last in the older chunk
    and has no label there, so the older chunk never has a boundary key that the newer one lacks.
    """
    return col(CHUNK) == chunks.newest


def live_features(
    readings: DataFrame,
    weather: DataFrame | None,
    period: Period,
    context_rows: int = 0,
) -> DataFrame:
    """Build features for ``period``, including unlabelled rows.

    ``context_rows`` earlier rows per station are used as window lookback and are not returned; the default is none.
    Pass ``FEATURE_CONTEXT_ROWS`` to give the first rows of the period complete windows.
    """
    filtered_weather = None if weather is None else prefilter_weather(weather, period)

    @per_series
    def derive_without_context(df: DataFrame, *, series: Series) -> DataFrame:
        return derive_features(
            filter_time_range(pivot_readings(df), period),
            filtered_weather,
            series=series,
        )

    if not context_rows:
        return drop_unusable(
            derive_without_context(prefilter_readings(readings, period))
        )
    features = derive_features(
        _pivot_with_context(readings, period, context_rows), filtered_weather
    )
    return drop_unusable(filter_time_range(features, period))


def _pivot_with_context(
    readings: DataFrame, period: Period, context_rows: int
) -> DataFrame:
    """Return pivoted rows for ``period`` plus each station's preceding ``context_rows`` rows, regardless of age.

    Older readings are parsed only for stations with too few recent rows.
    """
    is_before = col(TIMESTAMP) < period.start
    scan_period = Period(period.start - USUAL_CONTEXT, period.end)
    recent = materialize(
        filter_time_range(
            pivot_readings(prefilter_readings(readings, scan_period)), scan_period
        )
    )
    coverage = recent.groupBy(STATION).agg(
        count_if(is_before).alias("n_before"), bool_or(~is_before).alias("live")
    )
    sparse_stations = coverage.filter(col("live") & (col("n_before") < context_rows))
    older = pivot_readings(filter_by_stations(readings, sparse_stations)).filter(
        col(TIMESTAMP) < scan_period.start
    )
    context = materialize(
        last_rows(recent.filter(is_before).unionByName(older), context_rows)
    )
    return recent.filter(~is_before).unionByName(context)
