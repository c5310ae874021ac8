"""Health-risk reports based on the 24-row rolling mean of PM2.5."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
)

from hazecast.columns import KEY, PM25, ROLLING_MEAN, STATION, TIMESTAMP, WINDOW_ROWS
from hazecast.functions.risk import HIGH_RISK, advice, band_of_mean
from hazecast.functions.times import as_utc, hours_between
from hazecast.operators.latest import last_rows, latest_change, latest_row
from hazecast.operators.readings import get_readings_around_last_value
from hazecast.operators.runs import find_runs
from hazecast.operators.series import Series, WholeSeries, per_series
from hazecast.operators.windows import rolling_mean
from hazecast.plans.features import FEATURE_CONTEXT_ROWS, build_features

# A station is considered active for this many hours after its latest row.
REPORTING_HOURS = 24


def add_risk_levels(rows: DataFrame, *, series: Series | None = None) -> DataFrame:
    """Add the rolling mean, its ``risk_band`` and the matching ``advice`` to each row."""
    risk_df = rolling_mean(rows, series=series).withColumn(
        "risk_band", band_of_mean(col(ROLLING_MEAN))
    )
    return risk_df.withColumn("advice", advice(col("risk_band")))


def compute_current_risk(readings: DataFrame) -> DataFrame:
    """Compute each station's latest rolling mean, risk band and PM2.5 change from long-format readings.

    Only the rows around a station's last PM2.5 value are needed, so the rest of its history is never shuffled.
    """
    recent = get_readings_around_last_value(readings, PM25, FEATURE_CONTEXT_ROWS)
    latest = latest_change(
        build_features(recent, series=WholeSeries()).select(*KEY, PM25, ROLLING_MEAN)
    )
    return latest.withColumn("risk_band", band_of_mean(col(ROLLING_MEAN)))


@per_series
def band_history(rows: DataFrame, *, series: Series) -> DataFrame:
    """Add each row's rolling mean, risk band and ``previous_band``, the last non-null band before it."""

    def lag_band(window: WindowSpec) -> dict[str, Column]:
        return {"previous_band": lag("risk_band").over(window)}

    def add_bands(block_df: DataFrame, block: WholeSeries) -> DataFrame:
        return block.with_windows(add_risk_levels(block_df, series=block), lag_band)

    risk_df = series.computed_once(
        series.in_blocks(rows, add_bands, before=WINDOW_ROWS)
    )
    return series.nearest(risk_df, earlier={"previous_band": "previous_band"}, later={})


def is_band_change() -> Column:
    """Return a predicate for ``band_history`` rows where the band changes, including a station's first band."""
    return col("risk_band").isNotNull() & ~col("risk_band").eqNullSafe(
        col("previous_band")
    )


@per_series
def high_risk_episodes(rows: DataFrame, *, series: Series) -> DataFrame:
    """Find runs of consecutive high-risk rows. An episode is ``ongoing`` if it includes the station's latest row."""
    risk_df = series.computed_once(
        add_risk_levels(rows.select(*KEY, PM25), series=series).drop(PM25, "advice")
    )
    peak = F.max(ROLLING_MEAN).alias("peak_level")
    return find_runs(
        risk_df, col("risk_band") == HIGH_RISK, [peak], series=series
    ).select(
        STATION,
        col("run_start").alias("episode_start"),
        col("run_end").alias("episode_end"),
        "n_rows",
        "peak_level",
        col("closes_series").alias("ongoing"),
    )


def get_station_status(
    history: DataFrame, stations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each station's latest row at ``as_of``, with the station name and the row's age in hours."""
    cutoff = lit(as_utc(as_of))
    latest = latest_row(history.filter(col(TIMESTAMP) <= cutoff))
    enriched_df = latest.join(stations.select(STATION, "station_name"), STATION, "left")
    return enriched_df.withColumn("age_hours", hours_between(TIMESTAMP, cutoff))


def get_most_polluted_stations(
    history: DataFrame, stations: DataFrame, as_of: datetime, count: int = 10
) -> DataFrame:
    """Return the top ``count`` active stations by rolling mean PM2.5 at ``as_of``, breaking ties by lowest ID."""
    cutoff = lit(as_utc(as_of))
    baselines = (
        last_rows(
            history.select(*KEY, PM25).filter(col(TIMESTAMP) <= cutoff), WINDOW_ROWS
        )
        .groupBy(STATION)
        .agg(F.max(TIMESTAMP).alias(TIMESTAMP), avg(PM25).alias("baseline"))
        .filter(
            col("baseline").isNotNull()
            & (hours_between(TIMESTAMP, cutoff) <= REPORTING_HOURS)
        )
    )
    sort_key = struct(
        (-F.round("baseline", 6)).alias("severity"), STATION, TIMESTAMP, "baseline"
    )
    top_stations = (
        baselines.select(sort_key.alias("entry")).orderBy("entry").limit(count)
    )
    ranked = top_stations.agg(
        sort_array(collect_list("entry")).alias("entries")
    ).select(posexplode("entries"))
    return (
        ranked.select((col("pos") + 1).alias("place"), "col.*")
        .join(stations.select(STATION, "station_name"), STATION, "left")
        .select("place", STATION, "station_name", TIMESTAMP, "baseline")
    )
