"""Regression trees built from aggregated histograms, with conversion to MLlib for scoring and persistence."""

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from hazecast.session import scratch_folder
from hazecast.storage.files import HadoopPath

_NODES_SCHEMA = (
    "treeID INT, nodeData STRUCT<id: INT, prediction: DOUBLE, impurity: DOUBLE, impurityStats: ARRAY<DOUBLE>, "
    "rawCount: BIGINT, gain: DOUBLE, leftChild: INT, rightChild: INT, "
    "split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>, numCategories: INT>>"
)
_LEAF = (-1.0, -1, -1, (-1, [], -1))


class Tree:
    """A regression tree fitted to residuals times ``slope``. Splits and histograms use the ``row_blocks`` format."""

    def __init__(
        self,
        depth: int,
        n_features: int,
        n_sampled: int,
        seed: Sequence[int],
        slope: float,
        weight: float,
    ):
        self.slope, self.weight = slope, weight
        self.splits: list[tuple[int, int, int]] = []
        self.gains: list[float] = []
        self.totals: list[complex] = []
        self._levels_left = depth
        self._n_inputs = n_features
        self._n_drawn = n_sampled
        self._random = np.random.default_rng(seed).spawn(1)[0]
        # (smaller child, larger child, parent histogram) for each split in the latest level.
        self._open: list[tuple[int, int, np.ndarray]] = []

    def nodes_to_count(self) -> list[int]:
        """Return the nodes that need histograms for the next level, or an empty list if the tree is finished."""
        return [smaller for smaller, *_ in self._open] if self.totals else [0]

    def grow(self, histograms: np.ndarray) -> None:
        """Add a level from the histograms of ``nodes_to_count``. Sibling histograms are derived by subtraction."""
        level = dict(zip(self.nodes_to_count(), histograms))
        level |= {
            larger: parent_histogram - level[smaller]
            for smaller, larger, parent_histogram in self._open
        }
        self.totals, self._open = self.totals or [histograms[0, 0].sum()], []
        if self._levels_left:
            self._levels_left -= 1
            for node in sorted(level):
                self._split(node, level[node])

    def values(self) -> np.ndarray:
        """Return the value each node would predict as a leaf."""
        return self.slope * np.real(self.totals) / np.maximum(np.imag(self.totals), 1)

    def _split(self, node: int, histogram: np.ndarray) -> None:
        sampled_features = np.sort(
            self._random.permutation(self._n_inputs)[: self._n_drawn]
        )
        left = histogram[sampled_features].cumsum(axis=1)
        right = left[:, -1:] - left
        mean_diff = left.real / np.maximum(left.imag, 1) - right.real / np.maximum(
            right.imag, 1
        )
        gains = (
            left.imag
            * right.imag
            * (self.slope * mean_diff / max(self.totals[node].imag, 1)) ** 2
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] > 0:
            children = len(self.totals), len(self.totals) + 1
            self.splits.append((node, int(sampled_features[best[0]]), int(best[1])))
            self.gains.append(float(gains[best]))
            self.totals += [left[best], right[best]]
            if self._levels_left:
                self._open.append(
                    (
                        *sorted(children, key=lambda child: self.totals[child].imag),
                        histogram,
                    )
                )


def _serialize_nodes(tree: Tree, edges: np.ndarray) -> Iterator[tuple]:
    """Yield the tree's nodes in MLlib's storage format.

    Impurities are NaN because sums of squares are not tracked; predictions and feature importances do not need them.
    """
    internal_nodes = {
        node: (
            gain,
            2 * k + 1,
            2 * k + 2,
            (feature, [float(edges[feature, split_bin])], -1),
        )
        for k, ((node, feature, split_bin), gain) in enumerate(
            zip(tree.splits, tree.gains)
        )
    }
    for node, (value, n_rows) in enumerate(
        zip(tree.values().tolist(), np.imag(tree.totals).tolist())
    ):
        yield node, value, math.nan, [n_rows, value * n_rows, math.nan], int(
            n_rows
        ), *internal_nodes.get(node, _LEAF)


def as_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    edges: np.ndarray,
    estimator: GBTRegressor,
) -> GBTRegressionModel:
    """Convert trees to an MLlib model via a scratch folder, as MLlib only loads prebuilt trees from saved models."""

    def build_metadata(cls_name: str, params: dict) -> dict:
        header = {
            "class": f"org.apache.spark.ml.regression.{cls_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return header | {
            "uid": estimator.uid,
            "paramMap": params | {"impurity": "variance"},
            "defaultParamMap": {},
        }

    folder = HadoopPath(spark, scratch_folder(spark, "trees"))
    param_map = {
        param.name: estimator.getOrDefault(param)
        for param in estimator.params
        if estimator.isSet(param)
    }
    sizes = {"numFeatures": len(edges), "numTrees": len(trees)}
    (folder / "metadata" / "part-00000").create_json(
        build_metadata("GBTRegressionModel", param_map) | sizes
    )

    tree_metadata = json.dumps(
        build_metadata(
            "DecisionTreeRegressionModel", {"maxDepth": estimator.getMaxDepth()}
        )
    )
    weights = [
        (tree_id, tree_metadata, tree.weight) for tree_id, tree in enumerate(trees)
    ]
    spark.createDataFrame(weights, "_1 INT, _2 STRING, _3 DOUBLE").write.parquet(
        str(folder / "treesMetadata")
    )
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialize_nodes(tree, edges)
    ]
    spark.createDataFrame(nodes, _NODES_SCHEMA).write.parquet(str(folder / "data"))
    return GBTRegressionModel.load(str(folder))
