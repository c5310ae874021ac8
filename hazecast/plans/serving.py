"""The serving job: current conditions, the 24-hour forecast and chart data."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    avg,
    col,
    count,
    lit,
    when,
)

from hazecast.columns import (
    HUMIDITY,
    KEY,
    LAGS,
    MEASURES,
    MODEL_INPUTS,
    PM25,
    PREDICTION,
    PRESSURE,
    ROLLING_MEAN,
    STATION,
    TARGET,
    TEMPERATURE,
    TIMESTAMP,
    WIND_SPEED,
    WINDOW_ROWS,
)
from hazecast.errors import TableNotFound
from hazecast.functions.display import fixed_point
from hazecast.functions.risk import advice, risk_band
from hazecast.functions.times import hours_between, utc_date
from hazecast.functions.values import forecast_delta
from hazecast.models.forecaster import Forecaster, predict
from hazecast.operators.fills import fill_all_gaps
from hazecast.operators.frames import (
    absent,
    existing_columns,
    sort_by_time,
    normalize_frame,
    with_calendar,
    with_interactions,
)
from hazecast.operators.latest import last_rows, latest_change, latest_row
from hazecast.operators.periods import LIVE_DAYS
from hazecast.operators.series import Series, WholeSeries, number_rows, per_series
from hazecast.operators.stations import join_per_station
from hazecast.operators.weather import DEFAULT_WEATHER, add_default_weather
from hazecast.operators.windows import ROLLING_FEATURES, lag_features, rolling_stats
from hazecast.session import materialize, run_concurrently
from hazecast.storage.workspace import Workspace

log = logging.getLogger(__name__)

PM25_UNIT = "µg/m³"
DISPLAY_MEASURES = (PM25, TEMPERATURE, HUMIDITY, WIND_SPEED, PRESSURE)

# Display formats: output column -> (source column, decimal places, unit).
MEASUREMENT_FORMATS = {
    "pm25_text": (PM25, 2, PM25_UNIT),
    "change_text": ("pm25_change", 2, ""),
    "temperature_text": (TEMPERATURE, 1, "°C"),
    "humidity_text": (HUMIDITY, 1, "%"),
    "wind_text": (WIND_SPEED, 1, "km/h"),
    "pressure_text": (PRESSURE, 0, "hPa"),
}
FORECAST_FORMATS = {
    "baseline_text": ("baseline", 2, PM25_UNIT),
    "prediction_text": (PREDICTION, 2, PM25_UNIT),
}


@per_series
def repair_features(
    stored: DataFrame, assume_weather: bool = False, *, series: Series
) -> DataFrame:
    """Prepare stored features for scoring.

    Missing weather columns are added with defaults, and nulls in the measures are imputed with no gap limit.
    Rolling and lag columns are computed only if missing; interaction and calendar columns are always recomputed.
    With ``assume_weather``, defaults also fill existing weather columns that are all null for a station.
    """
    df = normalize_frame(stored)
    df = add_default_weather(
        fill_all_gaps(df, existing_columns(df, MEASURES), series=series)
    )
    if assume_weather:
        df = df.fillna(DEFAULT_WEATHER)
    missing_stats = {
        name: ROLLING_FEATURES[name] for name in absent(df, ROLLING_FEATURES)
    }
    missing_lags = {name: LAGS[name] for name in absent(df, LAGS)}

    def add_window_features(block_df: DataFrame, block: WholeSeries) -> DataFrame:
        return rolling_stats(
            lag_features(block_df, missing_lags, series=block),
            missing_stats,
            series=block,
        )

    if PM25 in df.columns and (missing_stats or missing_lags):
        df = series.in_blocks(
            df, add_window_features, before=WINDOW_ROWS, after=WINDOW_ROWS
        )
    df = with_calendar(with_interactions(df))
    return df.select(*existing_columns(df, (*KEY, PM25, *MODEL_INPUTS, TARGET)))


def get_scoring_context(stored: DataFrame) -> DataFrame:
    """Return the rows that ``repair_features`` needs to prepare each station's latest row."""
    df = normalize_frame(stored)
    return last_rows(df, WINDOW_ROWS + 1, values_of=existing_columns(df, MEASURES))


def get_latest_inputs(stored: DataFrame, assume_weather: bool = False) -> DataFrame:
    """Return each station's latest ``repair_features`` row without processing or shuffling its full history."""
    return latest_row(
        repair_features(
            get_scoring_context(stored), assume_weather, series=WholeSeries()
        )
    )


def find_missing_features(latest_inputs: DataFrame) -> DataFrame:
    """List each station's null or missing model inputs, in model input order."""
    missing_columns = absent(latest_inputs, MODEL_INPUTS)
    names = (
        lit(name) if name in missing_columns else when(col(name).isNull(), name)
        for name in MODEL_INPUTS
    )
    missing_inputs = array_compact(array(*names))
    return latest_inputs.select(
        STATION,
        array_join(missing_inputs, ",").alias("missing"),
        array_size(missing_inputs).alias("n_missing"),
        (array_size(missing_inputs) == 0).alias("can_score"),
    )


def build_forecast_report(
    stored: DataFrame, forecaster: Forecaster | None, assume_weather: bool = False
) -> DataFrame:
    """Report each station's trailing 24-hour mean, its 24-hour forecast and the forecast's risk band."""
    return build_report_from_inputs(
        get_latest_inputs(stored, assume_weather), forecaster
    )


def build_report_from_inputs(
    latest_inputs: DataFrame, forecaster: Forecaster | None
) -> DataFrame:
    """Build the same report as ``build_forecast_report`` from rows already prepared for scoring."""
    scored = predict(forecaster, latest_inputs)
    baseline = (
        col(ROLLING_MEAN)
        if ROLLING_MEAN in scored.columns
        else lit(None).cast("double")
    )
    return scored.select(
        *KEY,
        baseline.alias("baseline"),
        PREDICTION,
        forecast_delta(col(PREDICTION), baseline).alias("forecast_delta"),
        risk_band(col(PREDICTION)).alias("risk_band"),
    )


def _format_columns(formats: Mapping[str, tuple[str, int, str]]) -> dict[str, Column]:
    return {
        name: fixed_point(col(column), decimals, unit)
        for name, (column, decimals, unit) in formats.items()
    }


def format_forecasts(report: DataFrame) -> DataFrame:
    """Add formatted display columns and risk band advice to a forecast report."""
    delta_text = fixed_point(col("forecast_delta"), 2, signed=True)
    formatted_df = report.withColumns(_format_columns(FORECAST_FORMATS))
    return formatted_df.withColumns(
        {"delta_text": delta_text, "advice": advice(col("risk_band"))}
    )


def get_current_conditions(
    stored: DataFrame, measures: Sequence[str] = DISPLAY_MEASURES
) -> DataFrame:
    """Return each station's last update time, imputed ``measures`` at that time and latest PM2.5 change."""
    df = add_default_weather(normalize_frame(stored))
    df = df.withColumns(
        {name: lit(None).cast("double") for name in absent(df, measures)}
    )
    context = last_rows(df.select(*KEY, *measures), 2, values_of=measures)
    latest = latest_change(fill_all_gaps(context, measures, series=WholeSeries()))
    other_measures = (name for name in measures if name != PM25)
    return latest.select(
        STATION,
        col(TIMESTAMP).alias("last_update"),
        PM25,
        "pm25_change",
        *other_measures,
    )


def format_measurements(conditions: DataFrame) -> DataFrame:
    """Add formatted display columns for the current conditions."""
    return conditions.withColumns(_format_columns(MEASUREMENT_FORMATS))


def recent_trend(stored: DataFrame, days: int = LIVE_DAYS) -> DataFrame:
    """Return each station's imputed PM2.5 for the ``days`` up to its latest row, sorted by time.

    Only that range is shuffled. Imputation needs just the last non-null value from the older rows.
    """
    df = normalize_frame(stored).select(*KEY, PM25)
    end_times = materialize(df.groupBy(STATION).agg(F.max(TIMESTAMP).alias("_end")))
    in_range = hours_between(TIMESTAMP, "_end") <= 24 * days
    flagged_df = join_per_station(df, end_times).select(
        *KEY, PM25, in_range.alias("_shown")
    )
    prior_values = latest_row(flagged_df.filter(~col("_shown") & col(PM25).isNotNull()))
    recent = materialize(flagged_df.filter("_shown").unionByName(prior_values))
    return sort_by_time(fill_all_gaps(recent, [PM25]).filter("_shown").drop("_shown"))


def history_series(stored: DataFrame) -> DataFrame:
    """Return the full PM2.5 history without imputation, sorted by time and with row numbers per station."""
    return sort_by_time(
        number_rows(normalize_frame(stored).select(*KEY, PM25)).select(
            *KEY, "row_no", PM25
        )
    )


def daily_history(stored: DataFrame) -> DataFrame:
    """Aggregate PM2.5 history into counts, min, mean and max per station and UTC day."""
    return (
        normalize_frame(stored)
        .groupBy(STATION, utc_date(TIMESTAMP).alias("utc_date"))
        .agg(
            count("*").alias("n_rows"),
            count(PM25).alias("n_values"),
            F.min(PM25).alias("pm25_min"),
            avg(PM25).alias("pm25_mean"),
            F.max(PM25).alias("pm25_max"),
        )
    )


def serve(workspace: Workspace, assume_weather: bool = False) -> dict[str, DataFrame]:
    """Write the ``forecasts``, ``conditions``, ``trend`` and ``history`` reports and return them as stored.

    If the model or feature table is missing, log a warning and serve the rest from the snapshot.
    """
    live_df = workspace.live_features()
    reports = {
        "forecasts": format_forecasts(
            build_forecast_report(live_df, workspace.models.load(), assume_weather)
        ),
        "conditions": format_measurements(get_current_conditions(live_df)),
        "trend": recent_trend(live_df),
    }
    try:
        reports["history"] = history_series(workspace.feature_table().read())
    except TableNotFound as exc:
        log.warning("There will be no history. %s", exc)
    stored = run_concurrently(
        workspace.spark,
        lambda name: workspace.write_report(name, reports[name]),
        reports,
    )
    return dict(zip(reports, stored))
