"""Detect personally identifiable information (PII) by bootstrapping from high-confidence regex matches.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. The words around each
identifier-like string form its context patterns, such as ``call me on _``. In the bipartite graph of patterns and
strings, a pattern is trusted if most of its strings are known PII. Its remaining strings are then labelled as PII
and used to score patterns in the next pass. This finds PII the regexes miss, such as phone numbers in local formats.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from hazecast.llm.batches import map_texts
from hazecast.llm.frames import broadcast_if_small, materialize_lookup
from hazecast.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Seed regexes. The lookbehinds only skip start positions that cannot match, keeping matching linear on long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_OCTET = re.compile(r"0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})")

# Candidate identifiers: groups of digits, or a token containing a digit or an at sign.
_CANDIDATE = re.compile(
    r"(?<![\w@.+/-])(?:"
    r"\+?\(?[0-9]++(?:[\x20()./-]{1,2}[0-9]++(?![\w@]))*+(?![./-]?[\w@])"
    r"|(?=[\w.+/-]*?[0-9@])[\w@]++(?:[.+/-][\w@]++)*+)"
)
_MIN_CANDIDATE_CHARS = 6
_CUE = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[0-9]+")
_CONTEXT_TOKEN = re.compile(r"\w+|\S")
_CONTEXT_CHARS = 64

_MENTIONS_SCHEMA = "array<struct<start int, end int, seed_kind string, form string, value string, patterns array<string>>>"
_MENTION_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "seed_kind": pa.string(),
        "form": pa.string(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield match
        position = match.end()


def _extract_digits(match: re.Match) -> str:
    return "".join(_DIGITS.findall(match[0]))


def _is_card(digits: str) -> bool:
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def find_seed_spans(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, kind)`` for each kind's leftmost, non-overlapping matches that pass validation."""
    matches = (
        _find_emails(text) if "@" in text else (),
        (
            match
            for match in _IP.finditer(text)
            if all(map(_OCTET.fullmatch, match[0].split(".")))
        ),
        (match for match in _CARD.finditer(text) if _is_card(_extract_digits(match))),
        (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match)) <= 15
        ),
    )
    return [
        (*match.span(), kind)
        for kind, kind_matches in zip(KINDS, matches)
        for match in kind_matches
    ]


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    def tokenize(context: str) -> list[str]:
        return _CONTEXT_TOKEN.findall(_DIGITS.sub("0", context.lower()))

    before = tokenize(text[max(0, start - _CONTEXT_CHARS) : start])
    after = tokenize(text[end : end + _CONTEXT_CHARS])
    return [
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]


def _classify_form(value: str) -> str:
    """Return a coarse format category, used to disambiguate when a pattern matches several kinds of PII."""
    if "@" in value:
        return "address"
    if any(map(str.isalpha, value)):
        return "code"
    return (
        "number"
        if value.isdigit()
        else "dotted" if value.replace(".", "").isdigit() else "grouped"
    )


def _extract_mentions(text: str) -> list[tuple]:
    """Return the seed matches in a text, plus candidate identifiers that do not overlap a seed."""
    if not _CUE.search(text):
        return []
    spans = find_seed_spans(text)
    seed_mask = bytearray(len(text))
    for start, end, _ in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    for start, end in map(re.Match.span, _CANDIDATE.finditer(text)):
        if end - start >= _MIN_CANDIDATE_CHARS and 1 not in seed_mask[start:end]:
            spans.append((start, end, None))
    return [
        (
            start,
            end,
            kind,
            _classify_form(text[start:end]),
            text[start:end],
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind in spans
    ]


def _scan(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_extract_mentions, texts.to_pylist()), pa.list_(_MENTION_ARROW_TYPE)
    )


def _instance_key(value: Column) -> Column:
    return xxhash64(lower(value)).alias("instance")


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 1.645) -> Column:
    """Return the one-sided 95% Wilson lower bound on a proportion, which penalizes patterns with few examples."""
    margin = z * sqrt(
        greatest(successes * (trials - successes) / trials, lit(0)) + z**2 / 4
    )
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def _discover_instances(
    edges: DataFrame, known_pii: DataFrame, min_confidence: float
) -> DataFrame:
    """Run one bootstrapping pass: score patterns by their instances, then unlabelled instances by their patterns."""
    scored_edges = edges.join(broadcast_if_small(known_pii), "instance", "left")
    votes = scored_edges.groupBy("pattern", "kind", "form").agg(
        count("*").alias("n"), F.sum("confidence").alias("weight")
    )
    vote = struct(col("form").alias("usual_form"), "weight", "kind")
    patterns = votes.groupBy("pattern").agg(
        _wilson_lower_bound(F.sum("weight"), F.sum("n")).alias("precision"),
        collect_list(when(col("kind").isNotNull(), vote)).alias("votes"),
    )
    trusted = patterns.filter(col("precision") >= min_confidence).select(
        "pattern", "precision", inline("votes")
    )
    candidates = (
        scored_edges.filter(col("kind").isNull())
        .select("instance", "form", "pattern")
        .join(materialize_lookup(trusted), "pattern")
    )
    best_vote = F.max(struct(col("usual_form") == col("form"), "weight", "kind"))
    return candidates.groupBy("instance").agg(
        best_vote["kind"].alias("kind"), F.max("precision").alias("confidence")
    )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.6,
    max_passes: int = 4,
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each input row.

    Spans are structs of ``kind, start, end, confidence, discovered``, sorted by start. Offsets are zero-based code
    points with an exclusive end. Seed regex matches have confidence 1 and are not ``discovered``. A discovered
    string is reported at every occurrence, case-insensitively, with the confidence of the best pattern that found
    it. ``seeds`` adds known identifiers as ``(kind, value)`` and may introduce new kinds. ``max_passes`` limits how
    far labels propagate from the seeds.

    Each string counts once per pattern, so duplicate documents do not bias the scores. Null, empty and PII-free
    texts get an empty list. Strings and their contexts are hashed before they are stored or shuffled.
    """

    def hash_mention(mention: Column) -> Column:
        patterns = transform(mention["patterns"], lambda pattern: xxhash64(pattern))
        keyed_mention = mention.withField("instance", _instance_key(mention["value"]))
        return keyed_mention.withField("patterns", patterns).dropFields("value")

    all_mentions = transform(map_texts(_scan, _MENTIONS_SCHEMA), hash_mention).alias(
        "mentions"
    )
    scanned_docs = materialize(
        docs.select("doc_id", all_mentions).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    mentions = scanned_docs.select("row", inline("mentions"))
    edges = materialize(
        mentions.select(
            "instance", "form", explode("patterns").alias("pattern")
        ).distinct()
    )

    seed_labels = mentions.select("instance", col("seed_kind").alias("kind"))
    if seeds is not None:
        seed_labels = seed_labels.union(
            seeds.dropna(subset="value").select(_instance_key(col("value")), "kind")
        )
    known_pii = (
        seed_labels.dropna()
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"), lit(1.0).alias("confidence"))
    )
    known_pii = materialize(known_pii)
    for _ in range(max_passes):
        new_pii = materialize(_discover_instances(edges, known_pii, min_confidence))
        if new_pii.count() == 0:
            break
        known_pii = known_pii.union(new_pii)

    span = struct(
        coalesce("seed_kind", "kind").alias("kind"),
        "start",
        "end",
        "confidence",
        col("seed_kind").isNull().alias("discovered"),
    )
    sorted_spans = sort_array(collect_list(struct("start", span.alias("span"))))["span"]
    row_spans = (
        mentions.join(broadcast_if_small(known_pii), "instance")
        .groupBy("row")
        .agg(sorted_spans.alias("spans"))
    )
    return scanned_docs.join(row_spans, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )
