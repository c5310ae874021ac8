"""Numerical routines for the hashed maximum-entropy language model, applied to one slice of texts at a time.

Every token maps to one of 4,096 slots: the end token, a frequent word, or a class of other words grouped by suffix.
A class contains its listed words and buckets of unlisted words, and a bucket contains its words plus the unknown
word. Every word therefore has its own leaf, and each branch on the path to it is conditioned on the preceding words.

Each of these distributions is a hierarchical softmax with a branching factor of 16. A node's logits are the unigram
prior plus one row of weights per feature, looked up by hashing the feature with the node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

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

_BRANCH_BITS = 4
BRANCHES, LEVELS = 2**_BRANCH_BITS, 3
N_SLOTS = BRANCHES**LEVELS
N_WORD_SLOTS = N_SLOTS // 2
END_TOKEN = END_SLOT = 0

# Context features, given as distances to the preceding tokens: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

# Features on the preceding tokens' slots, which stay informative after a rare or unseen word.
SLOT_FEATURES = ((1,),)

# Additive smoothing applied to every token count, including the unknown token's.
SMOOTHING = 0.5

_SUFFIX_CHARS = 2
_TOKEN_BATCH_SIZE = 4096
_CACHE_LINE = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ONES = np.ones(BRANCHES, np.float32)


def empty_aligned(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned float32 array, so a row of 16 takes one fetch instead of two."""
    n_bytes = 4 * math.prod(shape)
    buffer = np.empty(n_bytes + _CACHE_LINE, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][:n_bytes]
        .view(np.float32)
        .reshape(shape)
    )


class Tokens(NamedTuple):
    """Dictionary-encoded texts: ``ids`` index the distinct tokens' 64-bit ``hashes`` and ``endings`` (suffix slots)."""

    hashes: np.ndarray
    endings: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split each text into words, lowercasing ASCII letters only, and append an end token."""
    words = split_words(pc.ascii_lower(texts))
    suffixes = pc.utf8_slice_codeunits(
        words.vocabulary, -_SUFFIX_CHARS
    ).dictionary_encode()
    suffix_slots = N_WORD_SLOTS + (
        hash_strings(suffixes.dictionary) % (N_SLOTS - N_WORD_SLOTS)
    ).astype(np.int32)
    return Tokens(
        np.append(hash_strings(words.vocabulary).view(np.int64), END_TOKEN),
        np.append(suffix_slots[suffixes.indices.to_numpy()], np.int32(END_SLOT)),
        np.insert(words.ids, words.offsets[1:], len(words.vocabulary)),
        words.offsets + np.arange(len(texts) + 1),
    )


def find_indices(hashes: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``lookup``, or -1 if it is missing."""
    return pc.index_in(hashes, pa.array(lookup, pa.int64())).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class SoftmaxTrees:
    """A hierarchical softmax per token group. The leaves are the sorted ``tokens``, with their smoothed ``counts``.

    A cell encodes the position of a leaf or node as ``parent_index * 16 + branch``, or -1 for a root.
    """

    tokens: np.ndarray
    counts: np.ndarray
    leaf_cells: np.ndarray
    node_cells: np.ndarray
    node_keys: np.ndarray
    prior: np.ndarray

    def leaves(
        self, tokens: np.ndarray, fallbacks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's leaf index and a mask of missing tokens, which get the leaf of their fallback."""
        order = np.argsort(tokens)
        leaves = np.empty(len(tokens), np.intp)
        leaves[order] = np.searchsorted(self.tokens[:-1], tokens[order])
        missing = self.tokens[leaves] != tokens
        leaves[missing] = np.searchsorted(self.tokens, fallbacks[missing])
        return leaves, missing

    def _choices(
        self, weights: np.ndarray, leaves: np.ndarray, contexts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield token indices, weight rows, target branches and exponentiated logits for each level and batch."""
        shift = 33 - len(weights).bit_length()
        buffer = empty_aligned((_TOKEN_BATCH_SIZE, BRANCHES))
        indices, cells = np.arange(len(leaves)), self.leaf_cells.take(leaves)
        while len(non_root := np.flatnonzero(cells >= 0)):
            indices, cells = indices.take(non_root), cells.take(non_root)
            nodes, branches = (cells >> _BRANCH_BITS).astype(np.intp), cells & (
                BRANCHES - 1
            )
            for start in range(0, len(indices), _TOKEN_BATCH_SIZE):
                batch, node, branch = (
                    array[start : start + _TOKEN_BATCH_SIZE]
                    for array in (indices, nodes, branches)
                )
                rows = (
                    (contexts.take(batch, axis=1) ^ self.node_keys.take(node))
                    * _HASH_MULTIPLIER
                    >> shift
                ).astype(np.intp)
                logits = self.prior.take(
                    node, axis=0, out=empty_aligned((len(node), BRANCHES)), mode="clip"
                )
                for feature_rows in rows:
                    logits += weights.take(
                        feature_rows, axis=0, out=buffer[: len(node)], mode="clip"
                    )
                yield batch, rows, branch, np.exp(logits, out=logits)
            cells = self.node_cells.take(nodes)

    def log10_chances(
        self, weights: np.ndarray, leaves: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Return each leaf's log10 probability within its group, given its contexts."""
        probabilities = np.ones(len(leaves))
        for batch, _, branch, scores in self._choices(weights, leaves, contexts):
            probabilities[batch] *= scores.take(
                np.arange(0, scores.size, BRANCHES) + branch
            ) / (scores @ _ONES)
        return np.log10(probabilities)

    def add_counts(
        self,
        weights: np.ndarray,
        leaves: np.ndarray,
        contexts: np.ndarray,
        observed: np.ndarray,
        expected: np.ndarray,
    ) -> None:
        """Accumulate observed and expected feature counts in place. Their difference is the log-likelihood gradient."""
        # Adding the floats in pairs, as complex numbers, halves the scattered writes.
        expected_pairs = list(expected.view(np.complex64).T)
        for _, rows, branch, scores in self._choices(weights, leaves, contexts):
            scores /= (scores @ _ONES)[:, None]
            pairs = list(scores.view(np.complex64).T.copy())
            for feature_rows in rows:
                for totals, probabilities in zip(expected_pairs, pairs):
                    np.add.at(totals, feature_rows, probabilities)
            np.add.at(
                observed.ravel(),
                ((rows << _BRANCH_BITS) + branch.astype(np.intp)).ravel(),
                np.float32(1),
            )


def build_trees(
    groups: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> SoftmaxTrees:
    """Build an independent tree per group, laid out as a heap with the most frequent tokens nearest the root."""
    order = np.argsort(tokens)
    groups = groups[order]
    tokens = tokens[order]
    counts = counts[order]
    group_ids, sizes = np.unique(groups, return_counts=True)
    n_nodes = -(-(sizes - 1) // (BRANCHES - 1))
    leaf_offsets = lengths_to_offsets(sizes)
    node_offsets = lengths_to_offsets(n_nodes)

    def compute_cells(tree: np.ndarray, position: np.ndarray) -> np.ndarray:
        return np.where(
            position > 0, node_offsets[tree] * BRANCHES + position - 1, -1
        ).astype(np.int32)

    tree, leaf_cells = parent_indices(leaf_offsets), np.empty(len(tokens), np.int32)
    leaf_cells[np.lexsort((-counts, groups))] = compute_cells(
        tree, n_nodes[tree] + np.arange(len(tree)) - leaf_offsets[tree]
    )
    tree = parent_indices(node_offsets)
    position = np.arange(len(tree)) - node_offsets[tree]
    node_cells = compute_cells(tree, position)
    node_keys = mix_bits(
        (group_ids[tree].astype(np.int64) << 32 | position).view(np.uint64)
    ).astype(np.uint32)

    totals = np.full((len(tree), BRANCHES), 1e-9)
    cells = leaf_cells
    active_counts = counts
    while (non_root := cells >= 0).any():
        cells = cells[non_root]
        active_counts = active_counts[non_root]
        totals += np.bincount(cells, active_counts, totals.size).reshape(totals.shape)
        cells = node_cells[cells >> _BRANCH_BITS]
    prior = np.log(totals / totals.sum(axis=1, keepdims=True)).astype(np.float32)
    return SoftmaxTrees(tokens, counts, leaf_cells, node_cells, node_keys, prior)


def build_bucket_trees(
    buckets: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> SoftmaxTrees:
    """Build trees for complete buckets of unlisted words. Each bucket's ID serves as its unknown-word token."""
    unknown_tokens = np.unique(buckets)
    smoothed = np.append(counts, np.zeros(len(unknown_tokens))) + SMOOTHING
    return build_trees(
        np.append(buckets, unknown_tokens), np.append(tokens, unknown_tokens), smoothed
    )


class TokenPaths(NamedTuple):
    """Each token's slot, its leaf in that slot's class tree, whether that leaf is a bucket, and its context hashes."""

    slots: np.ndarray
    leaves: np.ndarray
    unlisted: np.ndarray
    contexts: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """The broadcast part of the model: all ``weights``, and the trees down to listed words and buckets.

    ``words`` holds the tokens with dedicated slots, starting at slot 1. ``bucket_offsets`` gives each slot's range
    of bucket IDs.
    """

    words: np.ndarray
    bucket_offsets: np.ndarray
    slot_tree: SoftmaxTrees
    class_trees: SoftmaxTrees
    weights: np.ndarray

    def paths(self, tokens: Tokens) -> TokenPaths:
        slots = assign_slots(tokens.hashes, tokens.endings, self.words)[tokens.ids]
        buckets = assign_buckets(tokens.hashes, tokens.endings, self.bucket_offsets)
        leaves, unlisted = self.class_trees.leaves(tokens.hashes, buckets)
        contexts = hash_contexts(tokens.hashes[tokens.ids], slots, tokens.offsets)
        return TokenPaths(slots, leaves[tokens.ids], unlisted[tokens.ids], contexts)

    def log10_chances(self, paths: TokenPaths) -> np.ndarray:
        """Return the log10 probability of each token (or its bucket, if unlisted), given the preceding tokens."""
        slot_log_probs = self.slot_tree.log10_chances(
            self.weights, paths.slots, paths.contexts
        )
        return slot_log_probs + self.class_trees.log10_chances(
            self.weights, paths.leaves, paths.contexts
        )

    def add_counts(
        self, tokens: Tokens, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        paths = self.paths(tokens)
        self.slot_tree.add_counts(
            self.weights, paths.slots, paths.contexts, observed, expected
        )
        self.class_trees.add_counts(
            self.weights, paths.leaves, paths.contexts, observed, expected
        )


def assign_slots(
    hashes: np.ndarray, suffix_slots: np.ndarray, words: np.ndarray
) -> np.ndarray:
    rank = find_indices(hashes, words)
    return np.where(rank >= 0, rank + 1, suffix_slots)


def assign_buckets(
    hashes: np.ndarray, suffix_slots: np.ndarray, bucket_offsets: np.ndarray
) -> np.ndarray:
    return bucket_offsets[suffix_slots] + hashes % np.diff(bucket_offsets)[suffix_slots]


def hash_contexts(
    hashes: np.ndarray, slots: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute a 32-bit context hash per feature and token. Each text is left-padded with end tokens."""
    slots = slots.astype(np.int64, copy=False)
    features = [
        *((hashes, distances) for distances in FEATURES),
        *((slots, distances) for distances in SLOT_FEATURES),
    ]
    contexts = np.empty((len(features), len(hashes)), np.uint32)
    mixed, term = np.empty((2, len(hashes)), np.uint64)
    for feature, (values, distances) in enumerate(features):
        key, *factors = (
            mix_bits(
                np.arange(1, len(distances) + 2, dtype=np.uint64) + (feature << 32)
            )
            | 1
        )
        mixed.fill(key)
        for distance, factor in zip(distances, factors):
            np.multiply(values[:-distance].view(np.uint64), factor, out=term[distance:])
            term.put(offsets[:-1, None] + np.arange(distance), END_TOKEN, mode="clip")
            mixed += term
        contexts[feature] = np.right_shift(mixed, 32, out=mixed)
    return contexts
