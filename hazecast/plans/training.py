"""The training job: prepare data, cross-validate, fit the final model, record the run and publish."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stddev_pop

from hazecast.columns import (
    LAG_1,
    MEASURES,
    PREDICTION,
    ROLLING_MEAN,
    ROLLING_VAR,
    STATION,
    TARGET,
    TIMESTAMP,
    WIND_SPEED,
)
from hazecast.functions.metrics import rmse
from hazecast.models.forecaster import (
    PRODUCTION_PARAMS,
    Boosting,
    Forecaster,
    fit_forecaster,
    stage_for_fitting,
)
from hazecast.models.validation import cv_summary, fit_folds, fold_scores
from hazecast.operators.fills import fill_all_gaps
from hazecast.operators.folds import N_FOLDS, NO_GAP, Fold, find_folds
from hazecast.operators.frames import (
    complete_cases,
    existing_columns,
    normalize_frame,
    with_interactions,
)
from hazecast.operators.series import Series, per_series
from hazecast.plans.features import build_features
from hazecast.plans.serving import repair_features
from hazecast.session import materialize
from hazecast.storage.workspace import Workspace

log = logging.getLogger(__name__)

EXAMPLE_ROWS = 5


@per_series
def prepare_training_set(features: DataFrame, *, series: Series) -> DataFrame:
    """Build a training set of complete cases using the model inputs available in a feature table.

    Measures and rolling statistics are imputed with no gap limit, and interactions are recomputed from
    them. The label is never imputed. The only imputed lag is the one used by the wind interaction.
    """
    df = normalize_frame(features)
    impute_columns = [
        *MEASURES,
        ROLLING_MEAN,
        ROLLING_VAR,
        *([LAG_1] if WIND_SPEED in df.columns else []),
    ]
    return complete_cases(
        with_interactions(
            fill_all_gaps(df, existing_columns(df, impute_columns), series=series)
        )
    )


@per_series
def training_set_from_readings(
    readings: DataFrame, weather: DataFrame | None, *, series: Series
) -> DataFrame:
    """Build a training set directly from long-format readings, without a stored feature table."""
    features = series.computed_once(build_features(readings, weather, series=series))
    return prepare_training_set(features, series=series)


@per_series
def training_set_from_history(history: DataFrame, *, series: Series) -> DataFrame:
    """Build a training set from labelled measures, using the same feature logic as serving."""
    return complete_cases(repair_features(history, series=series))


def input_example(train_df: DataFrame, n_rows: int = EXAMPLE_ROWS) -> DataFrame:
    """Return the earliest training rows with the label dropped. They are stored with a model to document its inputs."""
    return train_df.drop(TARGET).orderBy(TIMESTAMP, STATION).limit(n_rows)


def build_run_record(
    train_df: DataFrame, forecaster: Forecaster, boosting: Boosting
) -> DataFrame:
    """Build a single-row record of a run's hyperparameters, training data statistics and training error."""
    params = asdict(boosting) | {
        "model": "boosted_trees",
        "features": ",".join(forecaster.inputs),
        "n_features": len(forecaster.inputs),
    }
    metrics = forecaster.predict(train_df).agg(
        count("*").alias("n_train_rows"),
        F.max(TIMESTAMP).alias("last_timestamp"),
        stddev_pop(TARGET).alias("label_sd"),
        rmse(col(TARGET), col(PREDICTION)).alias("train_rmse"),
    )
    return metrics.withColumns({name: lit(value) for name, value in params.items()})


def _validate_and_fit(
    train_df: DataFrame, boosting: Boosting, folds: Sequence[Fold]
) -> tuple[DataFrame, Forecaster]:
    """Return the fold scores and the final model. The fits are independent, so they share passes over the data."""
    forecasts, (forecaster,) = fit_folds(train_df, folds, boosting, also=[train_df])
    scores = materialize(fold_scores(forecasts))
    for fold in sorted(scores.collect()):
        log.info(
            "Fold %d: MAE %.3f, RMSE %.3f, R² %s.",
            fold.fold,
            fold.mae,
            fold.rmse,
            fold.r2,
        )
    return scores, forecaster


def train(
    train_df: DataFrame,
    workspace: Workspace,
    boosting: Boosting = PRODUCTION_PARAMS,
    n_folds: int = N_FOLDS,
    gap: timedelta = NO_GAP,
    **notes: str,
) -> DataFrame:
    """Fit a new model version on ``train_df`` (complete cases only), publish it and return the stored run record.

    ``n_folds=0`` skips cross-validation. The last step publishes the model with ``notes``, regardless of its score.
    """
    train_df = stage_for_fitting(train_df)
    artifacts, cv_metrics = {"input_example": input_example(train_df)}, {}
    if n_folds:
        artifacts["fold_scores"], forecaster = _validate_and_fit(
            train_df, boosting, find_folds(train_df, n_folds, gap)
        )
        cv_metrics = cv_summary(artifacts["fold_scores"]).first().asDict()
    else:
        forecaster = fit_forecaster(train_df, boosting)

    version = workspace.models.save(forecaster, **artifacts)
    result_columns = {
        name: lit(value) for name, value in (cv_metrics | {"version": version}).items()
    }
    record = workspace.runs.append(
        build_run_record(train_df, forecaster, boosting).withColumns(result_columns)
    )
    workspace.models.publish(version, **notes)
    return record


def train_from_table(
    workspace: Workspace,
    boosting: Boosting = PRODUCTION_PARAMS,
    n_folds: int = N_FOLDS,
    gap: timedelta = NO_GAP,
    **notes: str,
) -> DataFrame:
    """Run the full training job on the workspace's feature table."""
    return train(
        prepare_training_set(workspace.feature_table().read()),
        workspace,
        boosting,
        n_folds,
        gap,
        **notes,
    )


def read_model_history(workspace: Workspace) -> DataFrame:
    """Return the run records for all model versions. ``is_current`` marks the version in use."""
    runs = workspace.runs.read().filter(col("version").isNotNull())
    return runs.withColumn(
        "is_current", col("version").eqNullSafe(workspace.models.current_version())
    )
