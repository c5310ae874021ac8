"""Vectorized text processing within a Spark task, using Arrow and NumPy.

Ragged data is a flat array with ``offsets``: the values of item ``i`` are ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from hazecast.llm.columns import text_or_empty

SLICE_BYTES = 2 * 1024**2


def iter_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in slices of about ``n_bytes`` to bound task memory regardless of Spark's batch size."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // n_bytes)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:stop]


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to slices of the text column in an Arrow UDF. Its input is non-null, valid UTF-8."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(text_slice) for text_slice in iter_slices(texts, slice_bytes)]
        )

    return arrow_udf(process_batch, result_type)(make_valid_utf8(text_or_empty()))


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, with words dictionary-encoded as vocabulary indices."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_per_item(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each item's values, returning 0 for empty items."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
