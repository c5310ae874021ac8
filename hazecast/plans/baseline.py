"""Persistence baseline: use the mean of the last 24 hours as the forecast for the next 24."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from hazecast.columns import (
    KEY,
    PM25,
    PREDICTION,
    ROLLING_MEAN,
    STATION,
    TARGET,
    WINDOW_ROWS,
)
from hazecast.functions.metrics import error_metrics
from hazecast.functions.risk import band_of_mean
from hazecast.models.validation import cv_means
from hazecast.operators.folds import time_series_folds
from hazecast.operators.windows import rolling_mean
from hazecast.session import materialize
from hazecast.storage.run_log import RunLog


def build_baseline_forecasts(history: DataFrame) -> DataFrame:
    """Use the rolling mean as ``prediction``, dropping rows without a label or a rolling mean."""
    rolling_mean_df = rolling_mean(history.select(*KEY, PM25, TARGET))
    return rolling_mean_df.select(
        *KEY, TARGET, col(ROLLING_MEAN).alias(PREDICTION)
    ).dropna()


def compute_fold_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics for precomputed forecasts on the test set of each time series fold."""
    is_test = col("role") == "test"
    return (
        time_series_folds(materialize(forecasts.drop(STATION)))
        .groupBy("fold")
        .agg(
            count_if(~is_test).alias("n_train"),
            count_if(is_test).alias("n_test"),
            *error_metrics(when(is_test, col(TARGET)), col(PREDICTION)),
        )
    )


def compute_station_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute forecast error metrics per station."""
    return forecasts.groupBy(STATION).agg(
        count("*").alias("n_rows"), *error_metrics(col(TARGET), col(PREDICTION))
    )


def compute_band_confusion_matrix(forecasts: DataFrame) -> DataFrame:
    """Count each pair of actual and forecast risk bands, with its share of the actual band's rows."""
    counts_df = forecasts.groupBy(
        band_of_mean(col(TARGET)).alias("actual_band"),
        band_of_mean(col(PREDICTION)).alias("forecast_band"),
    ).agg(count("*").alias("n_rows"))
    return counts_df.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy("actual_band"))
    )


def record_baseline(history: DataFrame, run_log: RunLog) -> DataFrame:
    """Append the baseline's mean cross-validation metrics to the run log as a benchmark for trained models."""
    run_df = compute_fold_metrics(build_baseline_forecasts(history)).agg(
        lit("rolling_mean").alias("model"),
        lit(WINDOW_ROWS).alias("window_rows"),
        lit(ROLLING_MEAN).alias("features"),
        lit(1).alias("n_features"),
        F.max(col("n_train") + col("n_test")).alias("n_train_rows"),
        *cv_means(),
    )
    return run_log.append(run_df)
