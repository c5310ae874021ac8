"""NumPy kernels for the Jaccard join on one batch or tile of texts: n-gram hashes, LSH band hashes and similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    parent_indices,
    mix_bits,
    split_words,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LshConfig:
    """LSH banding parameters. Two texts are candidates if all ``rows`` MinHash values match in at least one band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshConfig:
        """Choose the most rows per band (fewest false positives) that still achieve ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                min_bands = (
                    math.log1p(-recall) / math.log1p(-(threshold**rows))
                    if threshold < 1
                    else 1
                )
                return cls(math.ceil(min_bands), rows)
        raise ValueError(
            f"A recall of {recall} at {threshold} takes more than {max_hashes} hashes."
        )


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of lowercased word n-grams and per-text offsets. Short texts are padded to one n-gram."""
    words = split_words(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets)
    padding = np.maximum(n - lengths, 0)
    padded = np.insert(
        hash_strings(words.vocabulary)[words.ids],
        np.repeat(words.offsets[1:], padding),
        0,
    )

    n_windows = len(padded) - n + 1
    hashes = padded[:n_windows]
    for i in range(1, n):
        hashes = hashes * _HASH_MULTIPLIER + padded[i : i + n_windows]
    cross_text_windows = lengths_to_offsets(lengths + padding)[1:-1, None] - np.arange(
        1, n
    )
    return mix_bits(np.delete(hashes, cross_text_windows.ravel())), lengths_to_offsets(
        lengths + padding - n + 1
    )


def band_hashes(texts: pa.Array, n: int, banding: LshConfig) -> np.ndarray:
    """Return one row of band hashes per text. Bands use different hash functions, so they share no buckets."""
    hashes, offsets = ngram_hashes(texts, n)
    values = hashes.astype(np.uint32)
    seeds = mix_bits(
        np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
        * _HASH_MULTIPLIER
    ) | np.uint64(1)
    signatures = np.empty((len(seeds), len(texts)), np.uint32)
    permuted = np.empty_like(values)
    for row, factor, shift in zip(
        signatures, seeds.astype(np.uint32), (seeds >> np.uint64(32)).astype(np.uint32)
    ):
        np.add(np.multiply(values, factor, out=permuted), shift, out=permuted)
        np.minimum.reduceat(permuted, offsets[:-1], out=row)
    row_hashes = mix_bits(signatures + seeds[:, None]).reshape(
        banding.bands, banding.rows, -1
    )
    return row_hashes.sum(axis=1).T.astype(np.int64)


def jaccard_matrix(
    texts: pa.Array, n: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise Jaccard similarity between the full n-gram sets of the ``left`` and ``right`` texts.

    Intersection sizes come from an incidence matrix product, which only needs columns for n-grams that occur in
    at least two texts.
    """
    hashes, offsets = ngram_hashes(texts, n)
    flat_indices = np.sort(
        np.unique_inverse(hashes).inverse_indices * len(texts) + parent_indices(offsets)
    )
    ngram_ids, text_ids = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_ids)

    is_shared = np.bincount(ngram_ids) > 1
    n_columns = is_shared.sum()
    shared_mask = is_shared[ngram_ids]
    column_ids = np.cumsum(is_shared)[ngram_ids[shared_mask]] - 1
    text_ids = text_ids[shared_mask]
    intersection = np.zeros((len(left), len(right)))
    for first_column in range(0, n_columns, _COLUMN_BATCH_SIZE):
        start, stop = np.searchsorted(
            column_ids, [first_column, first_column + _COLUMN_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(texts), min(_COLUMN_BATCH_SIZE, n_columns - first_column)), np.float32
        )
        incidence[text_ids[start:stop], column_ids[start:stop] - first_column] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (set_sizes[left, None] + set_sizes[right] - intersection)
