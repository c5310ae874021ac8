"""Brute-force reference implementations of the operators' exact computations."""

import math
import re
from collections import Counter

from tests.llm.corpus import split_words


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def is_luhn_valid(match: str) -> bool:
        doubled = (
            2 * digit - 9 * (digit > 4) for digit in extract_digits(match)[-2::-2]
        )
        return (sum(extract_digits(match)[::-2]) + sum(doubled)) % 10 == 0

    rules = {
        "email": (
            (
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
                if "@" in (text or "")
                else "@"
            ),
            bool,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    keyword_pattern = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (
            rf"""(?ai)({keyword_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    five_grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(five_grams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(five_grams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def ngrams(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def substring_edit_distances(pattern: str, text: str) -> list[int]:
    """Return the minimum edit distance from ``pattern`` to a substring at each end position (dynamic programming)."""
    column = list(range(len(pattern) + 1))
    distances = []
    for character in text:
        prev_column, column = column, [0]
        for i, pattern_char in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_char != character),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        distances.append(column[-1])
    return distances


def tokens(text: str | None) -> list[bytes | None]:
    return [*(word.encode().lower() for word in split_words(text)), None]


def unigram_scores(
    train_texts: list[str | None], eval_texts: list[str | None]
) -> list[tuple[int, int, float]]:
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in doc_tokens),
        )
        for doc_tokens in map(tokens, eval_texts)
    ]
