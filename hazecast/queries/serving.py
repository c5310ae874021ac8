"""Dashboard queries for current conditions, forecasts, risk and chart data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazecast.columns import KEY, MEASURES, PM25, PREDICTION, STATION, TARGET
from hazecast.models import forecaster
from hazecast.plans import risk, serving
from hazecast.queries import DEFAULT_AS_OF
from hazecast.queries.common import publish_history_model
from hazecast.sources.tables import read_raw, read_table
from hazecast.storage.snapshots import read_live_features
from hazecast.storage.workspace import Workspace


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "station_history")


def _read_live_rows(
    spark: SparkSession, data_dir: str, workspace: Workspace | None
) -> DataFrame:
    snapshot_paths = [workspace.snapshot_path] if workspace else []
    return read_live_features(
        spark, snapshot_paths, lambda: _read_history(spark, data_dir)
    )


def _workspace_with_model(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.fresh(spark)
    publish_history_model(workspace, data_dir)
    return workspace


def repair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with imputed measures and all 14 model inputs."""
    return serving.repair_features(_read_history(spark, data_dir))


def repair_bare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM2.5-only series with default weather and all 14 model inputs."""
    return serving.repair_features(read_raw(spark, data_dir, "pm25_series"))


def missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing model inputs that prevent a forecast for each station."""
    return serving.find_missing_features(
        serving.get_latest_inputs(_read_history(spark, data_dir))
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every history row with the saved model."""
    model = _workspace_with_model(spark, data_dir).models.load()
    scored_df = forecaster.predict(model, repair_features(spark, data_dir))
    return scored_df.select(
        *KEY, TARGET, col(PREDICTION).isNotNull().alias("scored"), PREDICTION
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's forecast from both the fitted model and the same model reloaded from storage."""
    workspace = Workspace.fresh(spark)
    fitted_model = publish_history_model(workspace, data_dir)
    scored_df = forecaster.predict(
        fitted_model,
        serving.get_latest_inputs(_read_history(spark, data_dir)),
        "prediction_fitted",
    )
    scored_df = forecaster.predict(
        workspace.models.load(), scored_df, "prediction_loaded"
    )
    is_scored = col("prediction_fitted").isNotNull().alias("scored")
    return scored_df.select(*KEY, is_scored, "prediction_fitted", "prediction_loaded")


def forecast_report(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Report each station's baseline, 24-hour forecast, risk band and advice using the workspace's model."""
    workspace = workspace or _workspace_with_model(spark, data_dir)
    report_df = serving.build_forecast_report(
        _read_live_rows(spark, data_dir, workspace), workspace.models.load()
    )
    return serving.format_forecasts(report_df).select(
        *KEY,
        "baseline",
        PREDICTION,
        "forecast_delta",
        "delta_text",
        "risk_band",
        "advice"
    )


def forecast_bare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate forecasts for PM2.5-only stations using a model fitted on the other stations."""
    model = _workspace_with_model(spark, data_dir).models.load()
    return serving.build_forecast_report(
        read_raw(spark, data_dir, "pm25_series"), model
    )


def current_conditions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return each station's latest measurements and PM2.5 change from the workspace snapshot or the history."""
    return serving.get_current_conditions(_read_live_rows(spark, data_dir, workspace))


def format_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each station's current conditions as strings with units."""
    formatted_df = serving.format_measurements(current_conditions(spark, data_dir))
    return formatted_df.select(STATION, *serving.MEASUREMENT_FORMATS)


def latest_row(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each station's latest stored row at ``as_of``, with the station name and the row's age in hours."""
    history_df = read_table(spark, data_dir, "station_history")
    stations_df = read_raw(spark, data_dir, "stations")
    return risk.get_station_status(history_df, stations_df, as_of).select(
        *KEY, "station_name", "age_hours", *MEASURES
    )


def recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's last 14 days of imputed PM2.5 in chronological order."""
    return serving.recent_trend(_read_history(spark, data_dir))


def history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full PM2.5 history in chronological order, without imputation."""
    return serving.history_series(_read_history(spark, data_dir))


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the PM2.5 history by station and day, including the minimum and maximum."""
    return serving.daily_history(_read_history(spark, data_dir))


def current_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's current PM2.5 level, risk band and latest change from long-format readings."""
    return risk.compute_current_risk(read_raw(spark, data_dir, "readings"))


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling PM2.5 level, risk band and advice for every row."""
    return risk.add_risk_levels(read_table(spark, data_dir, "pm25_series")).drop(PM25)


def high_risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous periods in which a station's PM2.5 level stayed in the high-risk band."""
    return risk.high_risk_episodes(read_table(spark, data_dir, "station_history"))


def worst_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten reporting stations with the highest current PM2.5 level."""
    history_df = read_table(spark, data_dir, "station_history")
    stations_df = read_raw(spark, data_dir, "stations")
    return risk.get_most_polluted_stations(history_df, stations_df, as_of)
