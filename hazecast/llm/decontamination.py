"""Detect benchmark contamination using fuzzy substring matching with a pigeonhole filter.

If an item occurs with at most ``k`` edits, one of its ``k + 1`` pieces matches exactly. An Aho-Corasick automaton
finds the pieces of all items in a single pass. Most hits are false positives, so each is prefiltered on its segment,
a group of adjacent pieces that fits in a machine word. By the same principle, some segment has fewer edits than
pieces and therefore contains an exactly matching piece. The remaining candidates are verified against the full
item. Both checks use Myers' edit distance algorithm, and neither produces false negatives.

Texts are lowercased and consecutive whitespace is collapsed to a single space before matching.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    collect_set,
    concat,
    explode,
    make_valid_utf8,
    size,
    struct,
    transform,
)

from hazecast.llm.batches import map_texts, lengths_to_offsets
from hazecast.llm.columns import text_digest, text_or_empty
from hazecast.llm.edit_distance import closest_substring, myers_distances
from hazecast.llm.frames import materialize_lookup

_WORD_BITS = 64
_HIT_BATCH_SIZE = 8192

# The segment prefilter compares code points modulo this value. Collisions can only add false positives.
_CHARACTER_CLASSES = 64

_LEAKS_SCHEMA = "array<struct<item_id: long, distance: int, start: int, end: int>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


@dataclass(frozen=True)
class FuzzyMatchConfig:
    """Fuzzy matching settings. An item matches with at most ``error_rate`` times its length in character edits.

    Items shorter than ``min_chars``, such as nulls or a bare "yes", are not evidence of leakage and are ignored.
    Items are sent to executors in blocks of ``block_chars`` characters, and the corpus is scanned once per block.
    The last scan also produces the result, so a single-block benchmark needs no join or shuffle.
    """

    error_rate: float = 0.1
    min_chars: int = 16
    block_chars: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_chars < 1:
            raise ValueError(
                "error_rate must be from 0 up to 1, and min_chars at least 1."
            )


def normalize(texts: pa.Array) -> list[str]:
    return [" ".join(text.split()) for text in pc.utf8_lower(texts).to_pylist()]


def _encode_char_classes(text: str) -> np.ndarray:
    return (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) % _CHARACTER_CLASSES
    ).astype(np.uint8)


def _map_spans_to_original(text: str, leaks: list[tuple]) -> list[tuple]:
    """Map the spans in ``leaks`` from the normalized text back to the original text."""
    word_spans = [match.span() for match in re.finditer(r"\S+", text)]
    normalized_starts = [
        0,
        *accumulate(end - start + 1 for start, end in word_spans[:-1]),
    ]

    def map_offset(offset: int) -> int:
        word_idx = bisect_right(normalized_starts, offset) - 1
        return word_spans[word_idx][0] + offset - normalized_starts[word_idx]

    return [
        (item_id, distance, map_offset(start), map_offset(end - 1) + 1)
        for item_id, distance, start, end in leaks
    ]


class PieceIndex:
    """Aho-Corasick index over the pieces of a block of normalized ``(item_id, text)`` items."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float):
        self.items = [
            (item_id, text, int(len(text) * error_rate + 1e-9))
            for item_id, text in items
        ]
        postings = defaultdict(list)
        segments = []
        masks = []
        for item_idx, (_, text, max_edits) in enumerate(self.items):
            pieces = list(
                pairwise(len(text) * i // (max_edits + 1) for i in range(max_edits + 2))
            )
            pieces_per_segment = max(
                1, _WORD_BITS // max(end - start for start, end in pieces)
            )
            for segment in np.array_split(
                pieces, -(-len(pieces) // pieces_per_segment)
            ):
                seg_start = int(segment[0, 0])
                seg_end = int(segment[-1, 1])
                for start, end in segment.tolist():
                    postings[text[start:end]].append((len(segments), end - seg_start))
                char_classes = _encode_char_classes(
                    text[seg_start:seg_end][:_WORD_BITS]
                )
                segments.append(
                    (item_idx, seg_start, len(char_classes), len(segment) - 1)
                )
                masks.append(np.zeros(_CHARACTER_CLASSES, np.uint64))
                np.bitwise_or.at(
                    masks[-1],
                    char_classes,
                    1 << np.arange(len(char_classes), dtype=np.uint64),
                )
        self.runs = np.array(segments)
        self.masks = np.concatenate(masks)
        self.automaton = ahocorasick.Automaton()
        for piece, piece_postings in postings.items():
            self.automaton.add_word(piece, piece_postings)
        self.automaton.make_automaton()

    def _promising_hits(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the position, item index and estimated item start of each hit that passes the segment prefilter."""
        char_classes = _encode_char_classes(text)
        hits = (
            (end, seg_idx, end + 1 - rel_end)
            for end, postings in self.automaton.iter(text)
            for seg_idx, rel_end in postings
        )
        while batch := list(islice(hits, _HIT_BATCH_SIZE)):
            end, seg_idx, seg_start = np.array(batch).T
            item_idx, offset, length, max_edits = self.runs[seg_idx].T
            window_start, mask_offset = (
                seg_start - max_edits,
                seg_idx * _CHARACTER_CLASSES,
            )
            window = (
                char_classes.take(window_start + i, mode="clip")
                for i in range((length + 2 * max_edits).max())
            )
            distances = myers_distances(
                (self.masks[mask_offset + codes] for codes in window),
                length.astype(np.uint64),
            )
            passed = reduce(np.minimum, distances) <= max_edits
            yield from zip(
                end[passed].tolist(),
                item_idx[passed].tolist(),
                (seg_start - offset)[passed].tolist(),
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaks in each text, keeping the first match with the lowest edit distance per item."""
        normalized = normalize(texts)
        offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in normalized])
        ).tolist()
        # Bucket hits by estimated item start, using the item length as the width, and verify each bucket once.
        candidates = set()
        for position, item_idx, item_start in self._promising_hits(
            "\n".join(normalized)
        ):
            row_idx = bisect_right(offsets, position) - 1
            candidates.add(
                (
                    row_idx,
                    item_idx,
                    max(0, item_start - offsets[row_idx])
                    // len(self.items[item_idx][1]),
                )
            )

        best_matches = defaultdict(dict)
        for row_idx, item_idx, bucket in candidates:
            item_id, pattern, max_edits = self.items[item_idx]
            window_start = max(0, bucket * len(pattern) - max_edits)
            window = normalized[row_idx][
                window_start : (bucket + 2) * len(pattern) + max_edits
            ]
            if match := closest_substring(pattern, window, max_edits):
                leak = (
                    item_id,
                    match[0],
                    window_start + match[1],
                    window_start + match[2],
                )
                best_matches[row_idx][item_idx] = min(
                    leak, best_matches[row_idx].get(item_idx, leak)
                )
        leaks = [[] for _ in normalized]
        for row_idx, matches_by_item in best_matches.items():
            leaks[row_idx] = _map_spans_to_original(
                texts[row_idx].as_py(), list(matches_by_item.values())
            )
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))


def _iter_item_blocks(
    benchmark: DataFrame, matching: FuzzyMatchConfig
) -> Iterator[list[tuple[int | None, str]]]:
    items_df = benchmark.select(
        F.col("item_id").cast("long"), make_valid_utf8(text_or_empty())
    ).distinct()
    block, n_chars = [], 0
    for item_id, raw_text in items_df.toLocalIterator(prefetchPartitions=True):
        (text,) = normalize(pa.array([raw_text]))
        if len(text) >= matching.min_chars:
            block.append((item_id, text))
            n_chars += len(text)
        if n_chars >= matching.block_chars:
            yield block
            block, n_chars = [], 0
    if block:
        yield block


def _build_search_columns(
    benchmark: DataFrame, matching: FuzzyMatchConfig
) -> list[Column]:
    """Build one leak search column per item block, or a single empty-array column if there are no items."""
    blocks = _iter_item_blocks(benchmark, matching)
    search_cols = [
        map_texts(PieceIndex(block, matching.error_rate).search, _LEAKS_SCHEMA)
        for block in blocks
    ]
    return search_cols or [array().cast(_LEAKS_SCHEMA)]


def _explode_leaks(
    docs: DataFrame, search_cols: list[Column], key: Column
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (docs.select(key, explode(col).alias("leak")) for col in search_cols),
    )


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: FuzzyMatchConfig,
    passthrough: Column,
) -> DataFrame:
    """Return each row's ``passthrough`` column and ``leaks``. Leaks from earlier blocks are joined by text digest."""
    *earlier_cols, last_col = _build_search_columns(benchmark, matching)
    if not earlier_cols:
        return docs.select(passthrough, last_col.alias("leaks"))
    digest = text_digest().alias("digest")
    lookup_df = materialize_lookup(
        _explode_leaks(docs, earlier_cols, digest)
        .groupBy("digest")
        .agg(collect_set("leak").alias("earlier"))
    )
    joined_df = docs.select(passthrough, last_col.alias("leaks"), digest).join(
        lookup_df, "digest", "left"
    )
    return joined_df.withColumn(
        "leaks", concat("leaks", coalesce("earlier", array()))
    ).drop("digest", "earlier")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: FuzzyMatchConfig = FuzzyMatchConfig(),
) -> DataFrame:
    """Return ``(doc_id, item_id, distance, start, end)`` for every benchmark item found in each row.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column; duplicate rows count once. The span is the
    item's first match with the lowest edit distance, in code points of the original text. The corpus is not shuffled.
    """
    return _explode_leaks(
        docs, _build_search_columns(benchmark, matching), F.col("doc_id")
    ).select("doc_id", "leak.*")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: FuzzyMatchConfig = FuzzyMatchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``n_items``, ``closest_item`` and its ``distance``.

    The last two are null for uncontaminated rows, which include null and empty texts. Ties are broken by the lowest
    ``item_id``, and items that share an id count once.
    """
    best_match = array_min(
        transform("leaks", lambda leak: struct(leak["distance"], leak["item_id"]))
    )
    return _with_leaks(docs, benchmark, matching, F.col("doc_id")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        best_match["item_id"].alias("closest_item"),
        best_match["distance"].alias("distance"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: FuzzyMatchConfig = FuzzyMatchConfig(),
) -> DataFrame:
    """Drop rows of ``docs`` that contain a benchmark item. All rows are kept if ``benchmark`` is empty."""
    annotated_df = _with_leaks(docs, benchmark, matching, struct("*").alias("row"))
    return annotated_df.filter(size("leaks") == 0).select("row.*")
