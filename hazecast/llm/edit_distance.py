"""Approximate substring search with Myers' bit-parallel edit distance (1999)."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def myers_distances(match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """Yield the minimum edit distance between the pattern and any substring ending at each text position.

    Bit ``i`` of a character's mask is set if it equals the pattern's character ``i``. Python integers support
    patterns of any length. ``uint64`` arrays vectorize multiple searches for patterns of up to 64 characters.
    """
    high_bit = length - 1
    all_ones = (((1 << high_bit) - 1) << 1) | 1
    vert_pos = all_ones
    vert_neg = all_ones ^ all_ones
    distance = length
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | (all_ones & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance = (
            distance + ((horiz_pos >> high_bit) & 1) - ((horiz_neg >> high_bit) & 1)
        )
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = all_ones & (horiz_neg | ~(diag_zero | horiz_pos))
        vert_neg = all_ones & horiz_pos & diag_zero
        yield distance


def _find_best_end(pattern: str, text: str) -> tuple[int, int]:
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    distances = [
        len(pattern),
        *myers_distances((masks.get(char, 0) for char in text), len(pattern)),
    ]
    return min(distances), distances.index(min(distances))


def closest_substring(
    pattern: str, text: str, max_edits: int
) -> tuple[int, int, int] | None:
    """Return ``(distance, start, end)`` of the first best match for ``pattern``, or None if over ``max_edits``."""
    distance, end = _find_best_end(pattern, text)
    if distance > max_edits:
        return None
    _, length = _find_best_end(
        pattern[::-1], text[max(0, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end - length, end
