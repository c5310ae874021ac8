"""Level-wise, histogram-based gradient boosting for a single station.

Each row is encoded as one cell (a bin index) per feature. Trees are complete, and ``splits`` stores their nodes tree
by tree in level order. A row goes right if its cell for the split feature exceeds the node's threshold. Residuals are
quantized to a binary grid, so their sums are exact and the trees do not depend on how rows are partitioned.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

BINS = 32
_GRID = 2.0**-20


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values / _GRID) * _GRID


def to_matrix(table: pa.Table) -> np.ndarray:
    return np.array([column.to_numpy() for column in table.columns], float).T


def get_first_model(models: pa.Table) -> dict:
    """Return the first row of a model table as a dict."""
    values = {name: models[name][0] for name in models.column_names}
    return {
        name: val.values.to_numpy() if pa.types.is_list(val.type) else val.as_py()
        for name, val in values.items()
    }


def to_cells(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin a feature matrix into cells of shape ``(n_features, n_rows)``, offsetting feature j by ``j * BINS``."""
    bin_edges = edges.reshape(-1, BINS)
    return np.array(
        [
            bounds.searchsorted(features[:, j]) + j * BINS
            for j, bounds in enumerate(bin_edges)
        ],
        np.int16,
    )


def _route_rows(cells: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return each row's node index within the level below the given ``splits`` of one tree."""
    if not len(splits):
        return np.zeros(cells.shape[1], np.intp)
    goes_right = (
        cells.take(splits // BINS, axis=0) > splits.astype(cells.dtype)[:, None]
    ).view(np.uint8)
    width = (len(splits) + 1) // 2
    leaf_ids = (
        np.arange(0, 2 * width, 2, dtype=np.min_scalar_type(len(splits)))[:, None]
        + goes_right[width - 1 :]
    )
    while width := width // 2:
        leaf_ids = leaf_ids[::2] + goes_right[width - 1 : 2 * width - 1] * (
            leaf_ids[1::2] - leaf_ids[::2]
        )
    return leaf_ids[0].astype(np.intp)


def _iter_tree_predictions(
    cells: np.ndarray, model: dict, first_tree: int = 0
) -> Iterator[np.ndarray]:
    n_nodes = 2 ** model["depth"] - 1
    for tree_idx, leaves in enumerate(
        model["leaves"].reshape(-1, n_nodes + 1)[first_tree:], first_tree
    ):
        yield leaves.take(
            _route_rows(
                cells, model["splits"][tree_idx * n_nodes : (tree_idx + 1) * n_nodes]
            )
        )


def forecast(features: np.ndarray, model: dict) -> np.ndarray:
    """Return the model's prediction for each row of ``features``."""
    return sum(
        _iter_tree_predictions(to_cells(features, model["edges"]), model),
        np.full(len(features), model["base"]),
    )


def residuals(
    cells: np.ndarray, errors: np.ndarray, model: dict, first_tree: int = 0
) -> np.ndarray:
    """Subtract the predictions of the completed trees, starting at ``first_tree``, from ``errors``."""
    return reduce(
        np.subtract, _iter_tree_predictions(cells, model, first_tree), _quantize(errors)
    )


def histogram(cells: np.ndarray, errors: np.ndarray, model: dict) -> np.ndarray:
    """Compute row counts and residual sums per cell for each node in the next level to split."""
    current_splits = model["splits"][
        len(model["leaves"]) - len(model["leaves"]) // 2 ** model["depth"] :
    ]
    indices = (cells + _route_rows(cells, current_splits) * len(model["edges"])).ravel()
    size = (len(current_splits) + 1) * len(model["edges"])
    return np.concatenate(
        [
            np.bincount(indices, None, size),
            np.bincount(indices, np.tile(errors, len(cells)), size),
        ]
    )


def grow(model: dict, counted: np.ndarray, learning_rate: float) -> dict:
    """Return the model with one more level of squared-error splits, plus leaf values if that completes a tree."""
    left = counted.reshape(2, -1, len(model["edges"]) // BINS, BINS).cumsum(axis=3)
    stats = left.reshape(2, -1, len(model["edges"])), (left[..., -1:] - left).reshape(
        2, -1, len(model["edges"])
    )
    means = [total / np.maximum(n_rows, 1) for n_rows, total in stats]
    best = (stats[0][1] * means[0] + stats[1][1] * means[1]).argmax(axis=1)
    is_last_level = 2 * len(best) == 2 ** model["depth"]
    leaves = (
        np.array([side[np.arange(len(best)), best] for side in means]).T
        if is_last_level
        else np.empty(0)
    )
    new_level = {"splits": best, "leaves": _quantize(learning_rate * leaves)}
    return model | {
        name: np.append(model[name], values) for name, values in new_level.items()
    }
