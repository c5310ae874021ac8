"""Squared-error gradient boosting over cached blocks of binned rows, designed for large ensembles.

The trainer follows MLlib's ``GBTRegressor`` and produces a compatible model: the first tree has weight 1, later trees
fit twice the residual, rows are sampled per tree and features per node. Unlike MLlib, it caches each row as 14 bytes
instead of several objects, and grows each tree level in one shuffle-free stage that aggregates only the smaller child
of each split. The driver receives only histograms, whose size is independent of the row count.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    percentile,
    spark_partition_id,
    struct,
)

from hazecast.models import row_blocks
from hazecast.models.row_blocks import BINS
from hazecast.models.trees import Tree
from hazecast.operators.frames import union_all
from hazecast.session import get_checkpoint_dir, run_concurrently

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(row_blocks)

# Packed rows are small and cheap to aggregate, so each task needs many of them to amortize scheduling overhead.
_MIN_ROWS_PER_TASK = 300_000
_MAX_ROWS_PER_TASK = 8_000_000

_TREES_PER_CHECKPOINT = 50


class BinnedTrees(NamedTuple):
    """The ``trees`` of one fitted model and the bin ``edges`` that their splits refer to."""

    trees: Sequence[Tree]
    edges: np.ndarray

    def forecast(self, feature_cols: Sequence[str]) -> Column:
        """Predict in vectorized batches. Matches the equivalent MLlib model when all features are finite."""
        edges = self.edges
        tree_updates = [
            (tree.splits, tree.weight * tree.values()) for tree in self.trees
        ]

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return row_blocks.score(
                map(pa.RecordBatch.from_struct_array, batches), edges, tree_updates
            )

        return arrow_udf(predict_batches, "double")(
            struct(*(col(name).cast("double") for name in feature_cols))
        )


def _compute_bin_edges(features_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the row count and each column's quantile bin edges, computed deterministically over all rows."""
    summary_df = features_df.mapInArrow(
        row_blocks.summarize, "input BIGINT, value DOUBLE, n_rows BIGINT"
    )
    edges = percentile(
        "value", [k / BINS for k in range(1, BINS)], col("n_rows")
    ).alias("edges")
    feature_stats = sorted(
        summary_df.groupBy("input")
        .agg(F.sum("n_rows").alias("n_rows"), edges)
        .collect()
    )
    return feature_stats[0].n_rows, np.sort([row.edges for row in feature_stats])


def _pack_blocks(df: DataFrame, edges: np.ndarray, fit: int) -> DataFrame:
    schema = "place BIGINT, cells BINARY, labels BINARY"
    blocks = df.mapInArrow(
        lambda batches: row_blocks.pack_blocks(batches, edges), schema
    )
    return blocks.withColumns({"fit": lit(fit), "partition": spark_partition_id()})


def _distribute_blocks(packed_df: DataFrame, n_rows: int) -> RDD:
    """Repartition the blocks evenly, targeting a task count that is a multiple of the cluster's core count."""
    n_cores = packed_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        2,
        min(
            n_rows // _MIN_ROWS_PER_TASK,
            n_cores * math.ceil(n_rows / n_cores / _MAX_ROWS_PER_TASK),
        ),
    )
    partition_id = (col("fit") + col("partition") + col("place")).cast("int")
    return (
        packed_df.repartitionById(n_tasks, partition_id)
        .rdd.map(row_blocks.unpack)
        .map(row_blocks.shrink)
    )


def _grow_level(blocks: RDD, trees: Sequence[Tree]) -> None:
    def merge_histograms(left: dict, right: dict) -> dict:
        return {fit: left.get(fit, 0) + right.get(fit, 0) for fit in left | right}

    levels = [(tree.splits, tree.nodes_to_count()) for tree in trees]
    partition_histograms = blocks.map(row_blocks.expand).mapPartitions(
        partial(row_blocks.tally, levels=levels)
    )
    for fit, histograms in partition_histograms.reduce(merge_histograms).items():
        trees[fit].grow(histograms)


def _grow_trees(
    blocks: RDD, n_models: int, n_features: int, regressor: GBTRegressor
) -> list[Sequence[Tree]]:
    """Grow each model's trees. All models share the same Spark jobs, so extra models do not add jobs."""
    features_per_node = math.ceil(
        float(regressor.getFeatureSubsetStrategy()) * n_features
    )
    rounds = []
    tree_updates = [([], np.zeros(1))] * n_models
    previous_blocks = blocks
    try:
        for iteration in range(max(1, regressor.getMaxIter())):
            seed = (regressor.getSeed() % 2**64, iteration)
            init_block = partial(
                row_blocks.start_tree,
                steps=tree_updates,
                rate=regressor.getSubsamplingRate(),
                seed=seed,
            )
            updated_blocks = (
                blocks.map(row_blocks.expand).map(init_block).map(row_blocks.shrink)
            )
            previous_blocks, blocks = blocks, updated_blocks.persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
            if iteration and iteration % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            residual_scale, weight = (
                (2.0, regressor.getStepSize()) if iteration else (1.0, 1.0)
            )
            trees = [
                Tree(
                    regressor.getMaxDepth(),
                    n_features,
                    features_per_node,
                    seed,
                    residual_scale,
                    weight,
                )
                for _ in range(n_models)
            ]
            while any(tree.nodes_to_count() for tree in trees):
                _grow_level(blocks, trees)
            previous_blocks.unpersist()
            rounds.append(trees)
            tree_updates = [(tree.splits, weight * tree.values()) for tree in trees]
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
    return list(zip(*rounds))


def fit_boosted_trees(
    train_dfs: Sequence[DataFrame], feature_cols: Sequence[str], regressor: GBTRegressor
) -> list[BinnedTrees]:
    """Fit an independent model per DataFrame. Each must be non-empty, labelled and free of missing values."""
    spark = train_dfs[0].sparkSession
    get_checkpoint_dir(spark)
    columns = [
        col(name).cast("double") for name in (*feature_cols, regressor.getLabelCol())
    ]
    row_counts, edges = zip(
        *run_concurrently(
            spark, lambda df: _compute_bin_edges(df.select(columns[:-1])), train_dfs
        )
    )
    packed_df = union_all(
        _pack_blocks(df.select(columns), edges[fit], fit)
        for fit, df in enumerate(train_dfs)
    )
    ensembles = _grow_trees(
        _distribute_blocks(packed_df, sum(row_counts)),
        len(train_dfs),
        len(feature_cols),
        regressor,
    )
    return list(map(BinnedTrees, ensembles, edges))
