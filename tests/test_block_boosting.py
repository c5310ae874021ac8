"""Tests comparing block-based gradient boosting with MLlib's trainer and brute-force calculations."""

import pickle
from dataclasses import asdict, replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, floor, rand, randn, timestamp_seconds

from hazecast.columns import MODEL_INPUTS, TARGET
from hazecast.models import block_boosting, row_blocks
from hazecast.models.forecaster import (
    Boosting,
    MLlibBoostingParams,
    fit_forecaster,
    stage_for_fitting,
)
from hazecast.operators.folds import find_folds
from hazecast.queries import training
from tests.support.frames import assert_same_rows, collect_column
from tests.support.jobs import stages_run


@pytest.fixture(scope="module")
def rows(spark):
    """Build training data with low-cardinality features so every trainer considers the same candidate splits."""
    features = {
        name: floor(rand(10 * seed) * 8).cast("double")
        for seed, name in enumerate(MODEL_INPUTS[:5])
    }
    first, second, *_, last = map(col, features)
    keys = spark.range(3_000, numPartitions=2).select(
        (col("id") % 7).alias("station_id"),
        timestamp_seconds(col("id") * 3_600).alias("timestamp"),
    )
    return stage_for_fitting(
        keys.withColumns(features).withColumn(
            TARGET, first * second + 3 * last + randn(99)
        )
    )


def test_runs_one_stage_per_tree_level(spark, rows):
    with stages_run(spark) as one_tree_stages:
        fit_forecaster(rows, Boosting(n_estimators=1, max_depth=3))
    with stages_run(spark) as four_tree_stages:
        fit_forecaster(rows, Boosting(n_estimators=4, max_depth=3))
    assert len(four_tree_stages) - len(one_tree_stages) == pytest.approx(3 * 3, abs=2)


def test_model_matches_mllib_without_sampling(rows):
    params = Boosting(
        n_estimators=5, learning_rate=0.1, max_depth=4, subsample=1, colsample_bytree=1
    )
    block_model = fit_forecaster(rows, params)
    mllib_model = fit_forecaster(rows, MLlibBoostingParams(**asdict(params)))
    actual, expected = (
        collect_column(model.predict(rows), "prediction")
        for model in (block_model, mllib_model)
    )
    assert actual == pytest.approx(expected, abs=1e-5)
    assert block_model.importances() == pytest.approx(
        mllib_model.importances(), abs=1e-6
    )
    assert block_model.mse_per_tree(rows) == pytest.approx(
        mllib_model.mse_per_tree(rows)
    )


def test_model_is_independent_of_task_count_and_checkpoint_interval(rows):
    params = Boosting(n_estimators=4, learning_rate=0.2, max_depth=2)
    with mock.patch.multiple(
        block_boosting, _MIN_ROWS_PER_TASK=700, _TREES_PER_CHECKPOINT=2
    ):
        multi_task_model = fit_forecaster(rows, params)
    assert_same_rows(
        multi_task_model.predict(rows), fit_forecaster(rows, params).predict(rows)
    )


def test_histograms_include_all_sampled_rows_across_blocks():
    rng = np.random.default_rng(1)
    n_bins = row_blocks.BINS
    features = rng.integers(n_bins, size=(3, 130_001))
    labels = rng.integers(-9, 9, 130_001)
    batches = pa.table(
        dict(zip("abcy", np.array([*features, labels], float)))
    ).to_batches(10_000)
    packed = [
        batch.to_pylist()[0]
        for batch in row_blocks.pack_blocks(
            batches, np.tile(np.arange(n_bins - 1), (3, 1))
        )
    ]
    blocks = [row_blocks.unpack(Row(fit=0, partition=0, **block)) for block in packed]
    blocks = [
        row_blocks.start_tree(block, [([], np.ones(1))], 0.8, (42, 0))
        for block in blocks
    ]
    sample_mask = (
        np.concatenate(
            [
                np.unpackbits(sample_bits, count=len(residuals))
                for *_, residuals, sample_bits in blocks
            ]
        )
        == 1
    )
    assert len(blocks) == 3 and sample_mask.mean() == pytest.approx(0.8, abs=0.01)

    for level, node_mask in (
        (([], [0]), sample_mask),
        (([(0, 1, 9)], [2]), sample_mask & (features[1] > 9)),
    ):
        (histograms,) = row_blocks.tally(blocks, [level])
        for values, histogram in zip(features[:, node_mask], histograms[0][0]):
            assert np.array_equal(
                histogram,
                np.bincount(values, labels[node_mask] - 1, n_bins)
                + 1j * np.bincount(values),
            )


def spy_on_grow_level():
    return mock.patch.object(
        block_boosting, "_grow_level", wraps=block_boosting._grow_level
    )


def test_cross_validation_with_gap_trains_all_trees_in_forty_passes(spark, rows):
    with mock.patch.object(
        training, "prepare_training_set", return_value=rows
    ), spy_on_grow_level() as grow_level_spy:
        forecasts = training.cross_validate_with_gap(spark, "unread")
    assert grow_level_spy.call_count == 10 * 4 and forecasts.dropna().count() == 2_500


def count_arrow_eval_nodes(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")


def test_block_predictions_match_mllib(spark, rows):
    model = fit_forecaster(
        rows, Boosting(n_estimators=3, learning_rate=0.2, max_depth=4)
    )
    features = {
        name: floor(rand(seed) * 20) / 2 - 1 for seed, name in enumerate(model.inputs)
    }
    test_df = (
        spark.range(70_000, numPartitions=1)
        .withColumns(features)
        .replace(8.5, None, model.inputs[0])
    )
    assert count_arrow_eval_nodes(model.predict(test_df)) == 1
    comparison_df = replace(model, binned=None).predict(
        model.predict(test_df), "expected"
    )
    assert comparison_df.filter(
        "abs(prediction - expected) > 1e-9 OR isnull(prediction) != isnull(expected)"
    ).isEmpty()


@pytest.mark.parametrize(
    ("n_cells", "outlier", "row_bytes"),
    [(7, -2047, 14), (7, 2048, 18), (3, 0, 8), (1, -1e9, 10)],
)
def test_cached_block_encoding_is_compact_and_lossless(n_cells, outlier, row_bytes):
    rng = np.random.default_rng(2)
    cells = rng.integers(row_blocks.BINS**2, size=(n_cells, 5_000), dtype=np.uint16)
    residuals = np.append(rng.integers(-(10**8), 10**8, 4_999) / 2**20, outlier)
    compressed = row_blocks.shrink(((0, 0, 0), cells, residuals, None))
    assert len(pickle.dumps(compressed)) // 5_000 == row_bytes
    np.testing.assert_equal(
        row_blocks.expand(compressed), ((0, 0, 0), cells, residuals, None)
    )


@pytest.mark.parametrize("n_splits", [0, 1, 31, 200])
def test_leaf_assignment_matches_tree_traversal(n_splits):
    rng = np.random.default_rng(n_splits)
    bins = rng.integers(row_blocks.BINS, size=(4, 2_000), dtype=np.uint16)
    splits = []
    leaves = [0]
    expected = np.zeros(2_000, int)
    for split_index in range(n_splits):
        node = leaves.pop(rng.integers(len(leaves)))
        split_feature = split_index % 4
        threshold_bin = int(rng.integers(31))
        splits.append((node, split_feature, threshold_bin))
        leaves += [2 * split_index + 1, 2 * split_index + 2]
        expected = np.where(
            expected == node,
            2 * split_index + 1 + (bins[split_feature] > threshold_bin),
            expected,
        )
    assert np.array_equal(
        row_blocks._route_rows(bins[::2] * row_blocks.BINS + bins[1::2], splits),
        expected,
    )
