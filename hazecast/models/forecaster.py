"""A single gradient-boosted tree regressor for all stations, stored as an MLlib model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from hazecast.columns import KEY, MODEL_INPUTS, PREDICTION, TARGET
from hazecast.errors import MissingInputs, NotEnoughData
from hazecast.functions.values import all_finite
from hazecast.models.block_boosting import BinnedTrees, fit_boosted_trees
from hazecast.models.trees import as_mllib_model
from hazecast.operators.frames import absent, existing_columns
from hazecast.session import (
    cached,
    materialize,
    compute_num_partitions,
    get_checkpoint_dir,
    run_concurrently,
)
from hazecast.storage.files import HadoopPath

# Number of models trained concurrently. Each caches its own training data, so lower values trade speed for memory.
PARALLEL_FITS = "spark.hazecast.parallelFits"
DEFAULT_PARALLEL_FITS = 6

_FEATURES_COL = "_inputs"
_BASE_SCORE_FILE = "base.json"

# Below this size, task scheduling overhead for a tree level exceeds the compute time.
_MIN_ROWS_PER_TASK = 60_000

# MLlib caches about 340 bytes per row, and each task scans all of its rows at every tree level.
_MAX_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for squared-error gradient boosting. The defaults match the production model.

    Features are resampled at every node, and the first tree is not scaled by the learning rate.
    """

    n_estimators: int = 400
    learning_rate: float = 0.01
    max_depth: int = 5
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    random_state: int = 42

    def regressor(self) -> GBTRegressor:
        return GBTRegressor(
            lossType="squared",
            maxIter=self.n_estimators,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.colsample_bytree)),
            seed=self.random_state,
        )


class MLlibBoostingParams(Boosting):
    """Hyperparameters for MLlib's native trainer, which needs no Python on executors but is too slow for many trees."""


PRODUCTION_PARAMS = Boosting()

# Each level of each tree takes one pass over the data: 40 passes here, versus 2,000 in production.
COMPACT_MLLIB_PARAMS = MLlibBoostingParams(
    n_estimators=10, learning_rate=0.15, max_depth=4
)

# The same hyperparameters on the block trainer, for cross-validation folds that together exceed MLlib's cache.
COMPACT_BLOCK_PARAMS = Boosting(**asdict(COMPACT_MLLIB_PARAMS))

Learner = Boosting | Predictor


@dataclass(frozen=True)
class Forecaster:
    """A fitted model and its ordered feature columns. The pipeline predicts the offset from the ``base`` score.

    A model freshly fitted by the block trainer also keeps its trees in ``binned`` for faster batch scoring.
    """

    pipeline: PipelineModel
    base: float = 0.0
    binned: BinnedTrees | None = field(default=None, compare=False, repr=False)

    @property
    def inputs(self) -> list[str]:
        return self.pipeline.stages[0].getInputCols()

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add the forecast, null where a feature value is missing. Raise ``MissingInputs`` for missing columns."""
        if missing_cols := absent(df, self.inputs):
            raise MissingInputs(missing_cols)
        if self.binned:
            return df.withColumn(
                output_col,
                when(
                    all_finite(self.inputs),
                    self.base + self.binned.forecast(self.inputs),
                ),
            )
        forecast = when(all_finite(self.inputs), self.base + col("_forecast"))
        return (
            self.pipeline.transform(df)
            .withColumn(output_col, forecast)
            .drop(_FEATURES_COL, "_forecast")
        )

    def mse_per_tree(self, rows: DataFrame) -> list[float]:
        """Return the mean squared error on ``rows`` after each boosting iteration, computed in a single pass."""
        assembler, gbt_model = self.pipeline.stages
        return list(
            gbt_model.evaluateEachIteration(
                assembler.transform(_subtract_base_score(rows, self.base)), "squared"
            )
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its share of the error reduction across all splits."""
        return dict(
            zip(
                self.inputs,
                self.pipeline.stages[-1].featureImportances.toArray().tolist(),
            )
        )

    def save(self, path: str) -> None:
        self.pipeline.save(path)
        (HadoopPath(SparkSession.active(), path) / _BASE_SCORE_FILE).create_json(
            self.base
        )

    @classmethod
    def load(cls, path: str) -> Forecaster:
        base_score_path = HadoopPath(SparkSession.active(), path) / _BASE_SCORE_FILE
        return cls(
            PipelineModel.load(path),
            base_score_path.read_json() if base_score_path.exists() else 0.0,
        )


def _subtract_base_score(rows: DataFrame, base: float) -> DataFrame:
    return rows.withColumn(TARGET, col(TARGET) - base)


def stage_for_fitting(rows: DataFrame) -> DataFrame:
    """Checkpoint training rows in a deterministic order, evenly partitioned regardless of station or time.

    Boosting scans the data thousands of times. This layout avoids partition skew in every fold and ensures that a
    task retried after executor loss draws the same row sample. It depends only on the keys, so values in held-out
    rows cannot leak into training, even through sampling.
    """
    with cached(rows):
        n_partitions = compute_num_partitions(
            rows.sparkSession, rows.count(), _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
        )
        return materialize(
            rows.repartition(n_partitions, *KEY).sortWithinPartitions(*KEY)
        )


def fit_forecaster(rows: DataFrame, learner: Learner = PRODUCTION_PARAMS) -> Forecaster:
    """Fit a forecaster on labelled ``rows`` with no missing values, using whichever ``MODEL_INPUTS`` are present.

    ``learner`` is a ``Boosting`` or any MLlib regressor. Boosting starts from the mean label, so a tree
    whose row sample happens to be empty is harmless.
    """
    return fit_forecasters([rows], learner)[0]


def fit_forecasters(
    train_dfs: Sequence[DataFrame], learner: Learner = PRODUCTION_PARAMS
) -> list[Forecaster]:
    """Fit one forecaster per DataFrame, ``PARALLEL_FITS`` at a time. All DataFrames must have the same columns."""
    if not train_dfs:
        return []
    parallelism = int(
        train_dfs[0].sparkSession.conf.get(PARALLEL_FITS, str(DEFAULT_PARALLEL_FITS))
    )
    batches = (
        train_dfs[start : start + parallelism]
        for start in range(0, len(train_dfs), parallelism)
    )
    return [
        forecaster for batch in batches for forecaster in _fit_batch(batch, learner)
    ]


def _fit_batch(train_dfs: Sequence[DataFrame], learner: Learner) -> list[Forecaster]:
    spark = train_dfs[0].sparkSession
    feature_cols = existing_columns(train_dfs[0], MODEL_INPUTS)
    if not feature_cols:
        raise MissingInputs(MODEL_INPUTS)
    label_means = run_concurrently(
        spark, lambda rows: rows.agg(F.round(avg(TARGET), 9)).first()[0], train_dfs
    )
    if None in label_means:
        raise NotEnoughData("There is no complete, labelled row to train on.")
    # With a checkpoint directory set, MLlib truncates the lineage of its residuals every ten trees.
    get_checkpoint_dir(spark)
    is_boosting = isinstance(learner, Boosting)
    regressor, base_scores = (
        (learner.regressor(), label_means)
        if is_boosting
        else (learner.copy(), [0.0] * len(label_means))
    )
    regressor.setFeaturesCol(_FEATURES_COL).setLabelCol(TARGET).setPredictionCol(
        "_forecast"
    )
    assembler = VectorAssembler(
        inputCols=feature_cols, outputCol=_FEATURES_COL, handleInvalid="keep"
    )
    residual_dfs = list(map(_subtract_base_score, train_dfs, base_scores))

    def fit_with_mllib(rows: DataFrame) -> PipelineModel:
        return Pipeline(stages=[assembler.copy(), regressor.copy()]).fit(rows)

    def to_pipeline(ensemble: BinnedTrees) -> PipelineModel:
        return PipelineModel(
            [assembler.copy(), as_mllib_model(spark, *ensemble, regressor)]
        )

    if is_boosting and not isinstance(learner, MLlibBoostingParams):
        ensembles = fit_boosted_trees(residual_dfs, feature_cols, regressor)
        return list(
            map(
                Forecaster,
                run_concurrently(spark, to_pipeline, ensembles),
                base_scores,
                ensembles,
            )
        )
    return list(
        map(
            Forecaster,
            run_concurrently(spark, fit_with_mllib, residual_dfs, len(residual_dfs)),
            base_scores,
        )
    )


def predict(
    forecaster: Forecaster | None, df: DataFrame, output_col: str = PREDICTION
) -> DataFrame:
    """Add forecasts to ``df``. If ``forecaster`` is None, every forecast is null."""
    if forecaster is None:
        return df.withColumn(output_col, lit(None).cast("double"))
    return forecaster.predict(df, output_col)
