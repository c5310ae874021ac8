"""Queries that prepare training data and fit and evaluate forecasting models."""

from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hazecast.columns import KEY, PREDICTION, ROLLING_MEAN, TARGET
from hazecast.models import forecaster, per_station, validation
from hazecast.models.forecaster import (
    COMPACT_MLLIB_PARAMS,
    COMPACT_BLOCK_PARAMS,
    PRODUCTION_PARAMS,
    Boosting,
    stage_for_fitting,
)
from hazecast.operators import folds
from hazecast.operators.periods import Chunks
from hazecast.plans import baseline, ingestion, serving, training
from hazecast.plans.features import feature_schema
from hazecast.queries import DEFAULT_AS_OF
from hazecast.queries.common import load_readings_and_weather, load_history_table
from hazecast.queries.features import build_features
from hazecast.sources.tables import read_raw, read_table
from hazecast.storage.workspace import Workspace

_CV_MEANS = ("cv_r2_mean", "cv_rmse_mean", "cv_mae_mean")


def _read_labelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "station_history")
        .filter(col(TARGET).isNotNull())
        .select(*KEY)
    )


def _load_baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.build_baseline_forecasts(
        read_table(spark, data_dir, "station_history")
    )


def _out_of_fold_forecasts_with_gap(
    spark: SparkSession, data_dir: str, boosting: Boosting
) -> DataFrame:
    train_df = stage_for_fitting(prepare_training_set(spark, data_dir))
    return validation.out_of_fold_forecasts(
        train_df, folds.find_folds(train_df, gap=validation.LABEL_GAP), boosting
    )


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from all readings, keeping rows that have all 14 features and the label."""
    return training.training_set_from_readings(
        *load_readings_and_weather(spark, data_dir)
    )


def input_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input example saved with a model: the first five training rows."""
    return training.input_example(prepare_training_set(spark, data_dir))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every labelled history row a train or test role in each of the five folds that includes it."""
    return folds.time_series_folds(_read_labelled_keys(spark, data_dir)).select(
        "fold", *KEY, "role"
    )


def approx_fold_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five fold boundaries with a quantile sketch and report each training set's exact size."""
    return folds.approx_fold_bounds(_read_labelled_keys(spark, data_dir))


def baseline_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the rolling-mean baseline on each of the five test folds."""
    return baseline.compute_fold_metrics(_load_baseline_forecasts(spark, data_dir))


def baseline_station_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station error metrics for the rolling-mean baseline."""
    return baseline.compute_station_metrics(_load_baseline_forecasts(spark, data_dir))


def baseline_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the baseline's mean cross-validation metrics to the run table and return the record."""
    record = baseline.record_baseline(
        read_table(spark, data_dir, "station_history"), Workspace.fresh(spark).runs
    )
    return record.select(
        "model", "window_rows", "n_features", "n_train_rows", *_CV_MEANS
    )


def risk_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of baseline versus actual risk bands for the next 24 hours."""
    return baseline.compute_band_confusion_matrix(
        _load_baseline_forecasts(spark, data_dir)
    )


def fit_forecaster(
    spark: SparkSession, data_dir: str, boosting: Boosting = PRODUCTION_PARAMS
) -> DataFrame:
    """Fit a model on the full training set, save and publish it, and return labels with in-sample predictions."""
    train_df = stage_for_fitting(prepare_training_set(spark, data_dir))
    model = forecaster.fit_forecaster(train_df, boosting)
    registry = Workspace.fresh(spark).models
    registry.publish(registry.save(model))
    return model.predict(train_df).select(*KEY, TARGET, PREDICTION)


def cross_validate(
    spark: SparkSession, data_dir: str, boosting: Boosting = PRODUCTION_PARAMS
) -> DataFrame:
    """Fit and evaluate a separate model on each of the five time-series folds."""
    return validation.cross_validate(
        stage_for_fitting(prepare_training_set(spark, data_dir)), boosting
    )


def cross_validate_with_gap(
    spark: SparkSession, data_dir: str, boosting: Boosting = COMPACT_BLOCK_PARAMS
) -> DataFrame:
    """Return out-of-fold and baseline forecasts. A one-day gap before each test fold prevents label leakage."""
    forecasts = _out_of_fold_forecasts_with_gap(spark, data_dir, boosting)
    return forecasts.select(
        *KEY, "fold", "n_train", TARGET, col(ROLLING_MEAN).alias("baseline"), PREDICTION
    )


def forecast_skill(
    spark: SparkSession, data_dir: str, boosting: Boosting = PRODUCTION_PARAMS
) -> DataFrame:
    """Compare out-of-fold forecasts with the baseline per actual risk band, as averages can hide missed smog events."""
    return validation.skill_by_band(
        _out_of_fold_forecasts_with_gap(spark, data_dir, boosting)
    )


def input_importance(
    spark: SparkSession,
    data_dir: str,
    boosting: Boosting = PRODUCTION_PARAMS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return feature importances, which indicate the most useful sensors.

    Uses the model published in ``workspace`` if there is one; otherwise fits a model on the full training set.
    """
    published_model = workspace.models.load() if workspace else None
    model = published_model or forecaster.fit_forecaster(
        stage_for_fitting(prepare_training_set(spark, data_dir)), boosting
    )
    return spark.createDataFrame(
        model.importances().items(), "input STRING, importance DOUBLE"
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, boosting: Boosting = PRODUCTION_PARAMS
) -> DataFrame:
    """Compute training and validation error per boosting iteration, for tuning the number of trees."""
    return validation.boosting_curve(
        stage_for_fitting(prepare_training_set(spark, data_dir)), boosting
    )


def train_model(
    spark: SparkSession, data_dir: str, boosting: Boosting = PRODUCTION_PARAMS
) -> DataFrame:
    """Run the full training job on a feature table built from all readings and return the run record."""
    workspace = Workspace.fresh(spark)
    workspace.feature_table(create_with=feature_schema()).upsert(
        build_features(spark, data_dir)
    )
    record = training.train_from_table(workspace, boosting)
    return record.select(
        *(field.name for field in fields(Boosting)),
        "n_features",
        "n_train_rows",
        *_CV_MEANS
    )


def train_available_features(
    spark: SparkSession, data_dir: str, boosting: Boosting = PRODUCTION_PARAMS
) -> DataFrame:
    """Train on only the history features that need no window functions and return the run record."""
    train_df = training.prepare_training_set(
        read_raw(spark, data_dir, "station_history")
    )
    record = training.train(train_df, Workspace.fresh(spark), boosting, n_folds=0)
    return record.select(
        "features", "n_features", "n_train_rows", "label_sd", "train_rmse"
    )


def retrain_model(
    spark: SparkSession, data_dir: str, boosting: Boosting = COMPACT_MLLIB_PARAMS
) -> DataFrame:
    """Train before and after upserting the incoming batches and return the records of both model versions."""
    workspace = Workspace.fresh(spark)
    table = load_history_table(workspace, data_dir)
    training.train(
        training.training_set_from_history(table.read()), workspace, boosting, n_folds=0
    )
    ingestion.upsert_batches(table, read_table(spark, data_dir, "history_batches"))
    training.train(
        training.training_set_from_history(table.read()), workspace, boosting, n_folds=0
    )
    return training.read_model_history(workspace).select(
        "version",
        "n_train_rows",
        "last_timestamp",
        "label_sd",
        "train_rmse",
        "is_current",
    )


def per_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one model per station, and return model and baseline errors on each station's latest rows."""
    train_df = training.training_set_from_history(
        read_raw(spark, data_dir, "station_history")
    )
    return per_station.evaluate_station_models(
        train_df, str(Workspace.fresh(spark).root / "station_models")
    )


def setup_to_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    boosting: Boosting = PRODUCTION_PARAMS,
) -> DataFrame:
    """Run backfill, refresh, training and serving in an empty workspace and return each live station's forecast."""
    workspace = Workspace.fresh(spark)
    inputs = load_readings_and_weather(spark, data_dir)
    ingestion.backfill(*inputs, workspace, Chunks(as_of))
    ingestion.refresh(*inputs, workspace, as_of)
    n_train_rows = lit(
        training.train_from_table(workspace, boosting).first().n_train_rows
    ).cast("long")
    return serving.serve(workspace)["forecasts"].select(
        *KEY,
        n_train_rows.alias("n_train_rows"),
        "baseline",
        PREDICTION,
        "forecast_delta",
        "risk_band"
    )
