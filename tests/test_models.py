"""Tests for fold splitting, model fitting, validation and the registry, using series with a learnable label."""

import logging
import math
import random
from dataclasses import replace
from datetime import timedelta
from statistics import fmean, pstdev
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_micros, when

from hazecast.columns import KEY, MODEL_INPUTS, TARGET
from hazecast.errors import MissingInputs, ModelNotFound, NotEnoughData
from hazecast.functions.times import from_epoch_micros
from hazecast.models import per_station, small_trees
from hazecast.models.forecaster import (
    PRODUCTION_PARAMS,
    Boosting,
    fit_forecaster,
    stage_for_fitting,
)
from hazecast.operators.folds import approx_fold_bounds, find_folds, time_series_folds
from hazecast.plans import training
from hazecast.storage.registry import ModelRegistry
from tests.support.failures import Stopped, stop_at
from tests.support.frames import (
    assert_same_rows,
    collect_column,
    create_df,
    hour,
    records,
    create_series_df,
    settings,
)

SMALL_MODEL_PARAMS = Boosting(n_estimators=3, learning_rate=0.2, max_depth=3)


def create_training_df(spark, rows_per_station: dict[int, int]):
    """Create training data whose label is a noisy linear function of the first and last features."""
    schema = ", ".join(
        [
            "station_id BIGINT, timestamp TIMESTAMP",
            *(f"{c} DOUBLE" for c in (*MODEL_INPUTS, TARGET)),
        ]
    )
    rows = []
    for station_id, n_rows in rows_per_station.items():
        rng = random.Random(station_id)
        for i in range(n_rows):
            features = [rng.uniform(0, 30) for _ in MODEL_INPUTS]
            rows.append(
                (
                    station_id,
                    hour(i),
                    *features,
                    features[0] + 0.3 * features[-1] + rng.gauss(0, 1),
                )
            )
    return create_df(spark, schema, rows)


def rmse(rows: list[dict]) -> float:
    return math.sqrt(fmean((row[TARGET] - row["prediction"]) ** 2 for row in rows))


def corrupt_labels(rows, since):
    return rows.withColumn(
        TARGET, when(col("timestamp") < since, col(TARGET)).otherwise(1e6)
    )


@pytest.fixture(scope="module")
def rows(spark):
    return stage_for_fitting(create_training_df(spark, {1: 180, 2: 180, 3: 100}))


@pytest.fixture(scope="module")
def model(rows):
    return fit_forecaster(rows, SMALL_MODEL_PARAMS)


def test_remainder_rows_are_assigned_to_first_training_set(spark):
    sizes_df = (
        time_series_folds(create_series_df(spark, {1: range(20)}))
        .groupBy("fold")
        .pivot("role")
        .count()
    )
    assert [(row["train"], row["test"]) for row in records(sizes_df, "fold")] == [
        (n, 3) for n in (5, 8, 11, 14, 17)
    ]


def test_fold_bounds_use_distinct_timestamps_across_days(spark):
    folds = find_folds(
        create_series_df(spark, {1: range(146), 2: range(30), 3: range(30)})
    )
    assert [(fold.test_start, fold.test_end) for fold in folds] == [
        (hour(h), hour(h + 23)) for h in range(26, 146, 24)
    ]


def test_fold_bounds_are_exact_when_most_timestamps_fall_in_one_second(spark):
    skewed_df = spark.range(-1_000, 239_000).select(
        timestamp_micros("id").alias("timestamp")
    )
    assert [(fold.test_start, fold.test_end) for fold in find_folds(skewed_df)] == [
        (from_epoch_micros(start), from_epoch_micros(start + 39_999))
        for start in range(39_000, 239_000, 40_000)
    ]


@pytest.mark.parametrize("split", [find_folds, approx_fold_bounds])
@pytest.mark.parametrize("length", [0, 5])
def test_split_raises_with_fewer_than_six_distinct_timestamps(spark, split, length):
    with pytest.raises(NotEnoughData, match="at least 6 distinct timestamps"):
        split(create_series_df(spark, {1: range(length), 2: range(length)}))


@pytest.mark.parametrize("n", [6, 11, 59, 30_005])
def test_approx_fold_bounds_are_close_to_exact_bounds(spark, n):
    for bound in records(
        approx_fold_bounds(create_series_df(spark, {1: range(n), 2: range(n // 2)}))
    ):
        start_index = round((bound["test_start"] - hour(0)) / timedelta(hours=1))
        assert abs(start_index - (n - (6 - bound["fold"]) * (n // 6))) <= 0.001 * n + 5
        assert bound["n_train"] == start_index + min(start_index, n // 2)


def test_production_params_are_passed_to_regressor(spark):
    regressor = PRODUCTION_PARAMS.regressor()
    assert (
        regressor.getMaxIter(),
        regressor.getStepSize(),
        regressor.getMaxDepth(),
    ) == (400, 0.01, 5)
    assert (
        regressor.getSubsamplingRate(),
        regressor.getFeatureSubsetStrategy(),
        regressor.getSeed(),
    ) == (0.8, "0.8", 42)


def test_boosting_reduces_mse_at_production_learning_rate_and_depth(rows):
    errors = fit_forecaster(
        rows, replace(PRODUCTION_PARAMS, n_estimators=40)
    ).mse_per_tree(rows)
    assert len(errors) == 40 and errors[-1] < 0.75 * errors[0]


def test_model_outperforms_mean_baseline_on_unseen_data(spark, model):
    scored_rows = records(model.predict(create_training_df(spark, {9: 200})))
    assert model.inputs == list(MODEL_INPUTS)
    assert rmse(scored_rows) < 0.5 * pstdev(row[TARGET] for row in scored_rows)


def test_prediction_is_null_when_feature_is_null_or_nan(spark, model):
    wind_speed = expr(
        "CASE station_id WHEN 1 THEN NULL WHEN 2 THEN double('NaN') ELSE 1.0 END"
    )
    scored_df = model.predict(
        create_training_df(spark, {1: 1, 2: 1, 3: 1}).withColumn(
            "wind_speed", wind_speed
        )
    )
    assert [value is None for value in collect_column(scored_df, "prediction")] == [
        True,
        True,
        False,
    ]


def test_predict_raises_and_lists_missing_columns_in_order(rows, model):
    with pytest.raises(MissingInputs, match="pm25_lag_6h, wind_speed$"):
        model.predict(rows.drop("wind_speed", "pm25_lag_6h"))


def test_custom_regressor_fits_on_available_features(rows, workspace):
    subset_df = rows.select(*KEY, "wind_speed", "pm25_rolling_24h_mean", TARGET)
    workspace.models.publish(
        workspace.models.save(fit_forecaster(subset_df, LinearRegression()))
    )
    loaded_model = workspace.models.load()
    assert loaded_model.inputs == ["pm25_rolling_24h_mean", "wind_speed"]
    assert rmse(records(loaded_model.predict(subset_df))) < 4


def test_fit_accepts_single_row_and_rejects_empty_input(spark):
    single_row_df = create_training_df(spark, {1: 1})
    for params in (SMALL_MODEL_PARAMS, replace(SMALL_MODEL_PARAMS, subsample=1e-6)):
        fitted_model = fit_forecaster(single_row_df, params)
        (scored_row,) = records(fitted_model.predict(single_row_df))
        assert scored_row["prediction"] == pytest.approx(scored_row[TARGET])
        assert fitted_model.pipeline.stages[-1].getSubsamplingRate() == params.subsample
    with pytest.raises(NotEnoughData):
        fit_forecaster(single_row_df.limit(0), SMALL_MODEL_PARAMS)


def test_loaded_model_predictions_match_fitted_model(rows, model, workspace):
    workspace.models.publish(workspace.models.save(model))
    assert_same_rows(workspace.models.load().predict(rows), model.predict(rows))


def test_load_warns_when_no_model_is_published(workspace, caplog):
    with caplog.at_level(logging.WARNING):
        assert workspace.models.load() is None
    assert "No model has been published" in caplog.text


def test_training_records_run_and_saves_artifacts(rows, workspace):
    (record,) = records(training.train(rows, workspace, SMALL_MODEL_PARAMS))
    scores = records(workspace.models.attachment(1, "fold_scores"))
    assert (
        record["version"],
        record["n_estimators"],
        record["n_features"],
        record["n_train_rows"],
    ) == (1, 3, 14, 460)
    assert len(scores) == 5 and record["cv_rmse_mean"] == pytest.approx(
        fmean(fold["rmse"] for fold in scores)
    )
    assert record["train_rmse"] == pytest.approx(
        rmse(records(workspace.models.load().predict(rows)))
    )
    example_df = workspace.models.attachment(1, "input_example")
    assert example_df.columns == [*KEY, *MODEL_INPUTS] and collect_column(
        example_df, "station_id"
    ) == [1, 1, 2, 2, 3]


def test_failed_training_run_keeps_previous_model_current(rows, workspace):
    underfit_params = Boosting(n_estimators=1, max_depth=1)
    training.train(rows, workspace, SMALL_MODEL_PARAMS, n_folds=0)
    with stop_at(ModelRegistry, "publish"), pytest.raises(Stopped):
        training.train(rows, workspace, underfit_params, n_folds=0)
    assert workspace.models.current_version() == 1
    with pytest.raises(ModelNotFound):
        workspace.models.load(2)

    training.train(rows, workspace, underfit_params, n_folds=0)
    history = records(training.read_model_history(workspace), "version")
    assert [run["is_current"] for run in history] == [False, False, True]
    assert history[2]["train_rmse"] > history[0]["train_rmse"]
    assert all(workspace.models.load(version) for version in (1, 3))


def test_small_trees_fit_step_function_and_handle_constant_features():
    def fit_stump(features: np.ndarray) -> tuple[list, list]:
        edges = np.tile([*range(small_trees.BINS - 1), np.inf], 2)
        model = {
            "depth": 1,
            "edges": edges,
            "splits": np.empty(0, int),
            "leaves": np.empty(0),
        }
        histogram = small_trees.histogram(
            small_trees.to_cells(features, edges), np.repeat([-5.0, 5.0], 10), model
        )
        stump = small_trees.grow(model, histogram, learning_rate=1.0)
        return stump["splits"].tolist(), stump["leaves"].tolist()

    assert fit_stump(np.column_stack([np.zeros(20), np.arange(20.0)])) == (
        [small_trees.BINS + 9],
        [-5, 5],
    )
    assert fit_stump(np.ones((20, 2)))[1] == [0, 0]


def test_single_task_and_distributed_fits_produce_same_station_models(spark, tmp_path):
    training_df = create_training_df(spark, {1: 30, 2: 150, 3: 1_500, 4: 200})
    params = per_station.StationBoostingParams(2, 0.3, 2)
    n_levels = []
    for row_limit in (1_500, 1_499, 100):
        with mock.patch.object(
            per_station, "write_and_reread", wraps=per_station.write_and_reread
        ) as write_spy:
            per_station.fit_station_models(
                training_df, str(tmp_path / str(row_limit)), params, row_limit
            )
        n_levels.append(write_spy.call_count)
    reference, *other_fits = (
        records(spark.read.parquet(str(path)), "station_id")
        for path in tmp_path.iterdir()
    )
    assert (
        other_fits == [reference, reference]
        and [len(model["leaves"]) for model in reference] == [8] * 4
    )
    assert n_levels == [0, 4, 4]


def test_bin_edges_are_exact_per_station_quantiles(spark, tmp_path):
    training_df = create_training_df(spark, {1: 1, 2: 1_200, 3: 1_700})
    path = str(tmp_path / "models")
    training_df = training_df.withColumn(MODEL_INPUTS[1], F.round(MODEL_INPUTS[1], -1))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        per_station.fit_station_models(
            training_df, path, per_station.StationBoostingParams(1, 0.3, 1), 1_500
        )
    training_rows = training_df.collect()
    n_bins = small_trees.BINS
    expected = {1: [], 2: [], 3: []}
    for station_id, edges in expected.items():
        for name in MODEL_INPUTS:
            values = sorted(
                row[name] for row in training_rows if row.station_id == station_id
            )
            edges += [
                *(values[k * (len(values) - 1) // n_bins] for k in range(1, n_bins)),
                math.inf,
            ]
    assert (
        dict(spark.read.parquet(path).select("station_id", "edges").collect())
        == expected
    )


def test_station_models_are_trained_independently(spark, tmp_path, either_layout):
    training_df = create_training_df(spark, {1: 5, 2: 6, 3: 200, 4: 300})
    params = per_station.StationBoostingParams(
        n_estimators=6, learning_rate=0.3, max_depth=2
    )
    report = records(
        per_station.evaluate_station_models(
            training_df, str(tmp_path / "all"), params, 200
        ),
        "station_id",
    )

    assert [
        (row["station_id"], row["n_train"], row["n_test"], row["test_start"])
        for row in report
    ] == [
        (2, 5, 1, hour(5)),
        (3, 167, 33, hour(167)),
        (4, 250, 50, hour(250)),
    ]
    assert all(row["train_rmse"] < 0.5 * row["label_sd"] for row in report)
    assert all(row["test_rmse"] < row["baseline_rmse"] for row in report[1:])
    assert sorted(
        row.station_id for row in spark.read.parquet(str(tmp_path / "all")).collect()
    ) == [2, 3, 4]
    scored_df = per_station.predict_per_station(
        training_df.filter(col("timestamp") == hour(0)), str(tmp_path / "all")
    )
    assert [value is None for value in collect_column(scored_df, "prediction")] == [
        True,
        False,
        False,
        False,
    ]

    single_station_df = corrupt_labels(
        training_df.filter("station_id = 3"), since=hour(167)
    )
    (refit_metrics,) = records(
        per_station.evaluate_station_models(
            single_station_df, str(tmp_path / "alone"), params
        )
    )
    assert refit_metrics["train_rmse"] == pytest.approx(report[1]["train_rmse"])


def test_station_scoring_uses_cogroup_and_matches_reference_tree_traversal(
    spark, tmp_path
):
    training_df = create_training_df(spark, {1: 90})
    path = str(tmp_path / "models")
    per_station.fit_station_models(
        training_df, path, per_station.StationBoostingParams(3, 0.3, 2)
    )
    (model,) = records(spark.read.parquet(path), "station_id")
    scored_df = per_station.predict_per_station(training_df, path, max_rows_per_task=2)
    assert (
        "FlatMapCoGroupsInArrow"
        in scored_df._jdf.queryExecution().optimizedPlan().toString()
    )

    def traverse_tree(row: dict, tree_index: int) -> float:
        node = 0
        while node < 3:
            edge_index = model["splits"][3 * tree_index + node]
            node = (
                2 * node
                + 1
                + (
                    row[MODEL_INPUTS[edge_index // small_trees.BINS]]
                    > model["edges"][edge_index]
                )
            )
        return model["leaves"][4 * tree_index + node - 3]

    scored_rows = records(scored_df)
    expected = [
        model["base"] + sum(traverse_tree(row, tree_index) for tree_index in range(3))
        for row in scored_rows
    ]
    assert len(scored_rows) == 90 and [
        row["prediction"] for row in scored_rows
    ] == pytest.approx(expected)
