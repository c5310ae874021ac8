"""Executor-side operations on blocks of training rows for distributed gradient boosting.

A tree is a list of splits ``(node, feature, last left bin)``. The root is node 0, and split k creates nodes 2k + 1
and 2k + 2. Histogram entries are complex numbers (real: residual sum, imaginary: row count), so one addition updates
both. Residuals are quantized to a binary grid, so their sums do not depend on how blocks are assigned to tasks.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

BINS = 32

_BLOCK_ROWS = 60_000
_SUMMARY_POINTS = 8 * BINS
_GRID = 2.0**-20

Splits = Sequence[tuple[int, int, int]]

# Block ID (fit, partition, block index), cells (one per feature pair and row), residuals and sample bitmask.
Block = tuple[tuple[int, int, int], np.ndarray, np.ndarray, np.ndarray | None]


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values / _GRID) * _GRID


def _concat_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive batches into blocks and yield each block's columns."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield [
                column.to_numpy() for column in pa.Table.from_batches(buffer).columns
            ]
            buffer = []
    if sum(map(len, buffer)):
        yield [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]


def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each block's sorted columns into equal-frequency buckets and yield their middle values and row counts."""
    for columns in _concat_batches(batches):
        bounds = np.unique(
            np.linspace(0, len(columns[0]), _SUMMARY_POINTS + 1).astype(np.int64)
        )
        midpoints = (bounds[:-1] + bounds[1:]) // 2
        counts = np.diff(bounds)
        for feature, values in enumerate(columns):
            summary = {
                "input": np.full(len(midpoints), feature),
                "value": np.sort(values)[midpoints],
                "n_rows": counts,
            }
            yield pa.record_batch(summary)


def _to_cells(features: Sequence[np.ndarray], edges: np.ndarray) -> np.ndarray:
    """Bin the features and pack two bin indices into each cell, so one pass processes both features."""
    bins = np.zeros((len(features) + len(features) % 2, len(features[0])), np.uint16)
    bins[: len(features)] = list(map(np.searchsorted, edges, features))
    return bins[::2] * BINS + bins[1::2]


def pack_blocks(
    batches: Iterable[pa.RecordBatch], edges: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialize each block's binned features and labels into one row. The label must be the last column."""
    for block_idx, (*features, labels) in enumerate(_concat_batches(batches)):
        cells = _to_cells(features, edges)
        yield pa.record_batch(
            {
                "place": [block_idx],
                "cells": [cells.tobytes()],
                "labels": [_quantize(labels).tobytes()],
            }
        )


def unpack(row) -> Block:
    cells = np.frombuffer(row.cells, np.uint16)
    labels = np.frombuffer(row.labels)
    return (
        (row.fit, row.partition, row.place),
        cells.reshape(-1, len(labels)),
        labels,
        None,
    )


def shrink(block: Block) -> tuple:
    """Losslessly compress a block for caching, since sending it to a task is slower than computing its histogram.

    A third of the cells are packed into the unused bits of the rest. Residuals are stored as multiples of the grid
    step, using int32 if they all fit.
    """
    key, cells, residuals, sample = block
    n_packed = len(cells) // 3
    scaled = residuals * (1 / _GRID)
    words = cells[n_packed:].copy()
    words[:n_packed] += cells[:n_packed] // BINS * BINS**2
    words[n_packed : 2 * n_packed] += (cells[:n_packed] & (BINS - 1)) * BINS**2
    return (
        key,
        n_packed,
        words,
        scaled.astype(np.int32) if max(scaled.max(), -scaled.min()) < 2**31 else scaled,
        sample,
    )


def expand(cached: tuple) -> Block:
    """Decompress a block compressed by ``shrink``."""
    key, n_packed, words, scaled, sample = cached
    cells = np.empty((n_packed + len(words), len(scaled)), np.uint16)
    high_bits = words[: 2 * n_packed] // BINS**2
    np.add(high_bits[:n_packed] * BINS, high_bits[n_packed:], out=cells[:n_packed])
    np.bitwise_and(words, BINS**2 - 1, out=cells[n_packed:])
    return key, cells, scaled * _GRID, sample


def _route_rows(cells: np.ndarray, splits: Splits) -> np.ndarray:
    """Return each row's leaf node. Splits are evaluated bottom-up, each selecting between its children's results."""
    node_id = np.min_scalar_type(2 * len(splits)).type
    leaf_ids = {}
    for split_idx, (node, feature, split_bin) in reversed(list(enumerate(splits))):
        pair, children = cells[feature // 2], (2 * split_idx + 1, 2 * split_idx + 2)
        goes_right = (
            (pair & (BINS - 1)) > split_bin
            if feature % 2
            else pair >= (split_bin + 1) * BINS
        )
        if children[0] in leaf_ids or children[1] in leaf_ids:
            left, right = (leaf_ids.pop(child, node_id(child)) for child in children)
            leaf_ids[node] = (left ^ right) * goes_right.view(np.uint8) ^ left
        else:
            leaf_ids[node] = goes_right.view(np.uint8) + node_id(children[0])
    return leaf_ids[0] if splits else np.zeros(cells.shape[1], node_id)


def score(
    batches: Iterable[pa.RecordBatch],
    edges: np.ndarray,
    steps: Sequence[tuple[Splits, np.ndarray]],
) -> Iterator[pa.Array]:
    """Sum the tree predictions for each row. ``steps`` holds each tree's splits and node values."""
    for features in _concat_batches(batches):
        cells = _to_cells(features, edges)
        predictions = np.zeros(len(features[0]))
        for splits, values in steps:
            predictions += values.take(_route_rows(cells, splits))
        yield pa.array(predictions)


def start_tree(
    block: Block,
    steps: Sequence[tuple[Splits, np.ndarray]],
    rate: float,
    seed: Sequence[int],
) -> Block:
    """Subtract the previous tree's predictions from the block's residuals and resample its rows.

    ``steps`` holds the splits and node values of the previous tree for each fit.
    """
    key, cells, residuals, _ = block
    splits, values = steps[key[0]]
    is_sampled = (
        np.random.default_rng([*seed, *key[1:]]).random(len(residuals), np.float32)
        < rate
    )
    return (
        key,
        cells,
        residuals - _quantize(values).take(_route_rows(cells, splits)),
        np.packbits(is_sampled),
    )


def tally(
    blocks: Iterable[Block], levels: Sequence[tuple[Splits, list[int]]]
) -> Iterator[dict[int, np.ndarray]]:
    """Compute histograms of each fit's sampled rows, indexed by node, feature and bin.

    ``levels`` holds each fit's current splits and the nodes that need histograms.
    """
    histograms = {}
    for (fit_id, *_), cells, residuals, sample in blocks:
        (splits, active_nodes), is_sampled = levels[fit_id], np.unpackbits(
            sample, count=len(residuals)
        ).view(bool)
        if not active_nodes:
            continue
        if splits:
            nodes, offsets = _route_rows(cells, splits), np.zeros(
                2 * len(splits) + 1, np.intp
            )
            offsets[active_nodes] = np.arange(len(active_nodes)) * BINS**2
            row_indices = np.flatnonzero(
                np.logical_or.reduce([nodes == node for node in active_nodes])
                & is_sampled
            )
            row_offsets, weights = (
                offsets.take(nodes.take(row_indices)),
                residuals.take(row_indices) + 1j,
            )
            bin_indices = (pair.take(row_indices) + row_offsets for pair in cells)
        else:
            bin_indices = cells
            weights = np.empty(len(is_sampled), complex)
            weights.real, weights.imag = residuals * is_sampled, is_sampled
        if fit_id not in histograms:
            histograms[fit_id] = np.zeros(
                (len(cells), len(active_nodes), BINS, BINS), complex
            )
        for histogram, indices in zip(histograms[fit_id], bin_indices):
            np.add.at(histogram.ravel(), indices, weights)
    yield {
        fit_id: np.stack(
            [pair.sum(axis=axis) for pair in histogram for axis in (2, 1)], axis=1
        )
        for fit_id, histogram in histograms.items()
    }
