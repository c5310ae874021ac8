"""Tests for PII detection. All addresses and numbers are synthetic."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.pii import _extract_mentions, find_personal_data, find_seed_spans
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    numbered,
    with_conflicting_columns,
)
from tests.support.frames import create_df

TEXT_FRAGMENTS = (
    "a",
    "_",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "1.",
    "25",
    "255.",
    "256",
    "4111 1111 1111 1111",
    "😀",
)


def found(spark, texts, **options) -> list[list[tuple]]:
    spans_by_doc = dict(
        find_personal_data(documents(spark, numbered(texts)), **options).collect()
    )
    return [
        [(s.kind, text[s.start : s.end], s.discovered) for s in spans_by_doc[i]]
        for i, text in enumerate(texts)
    ]


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_seed_spans_are_leftmost_valid_matches(text):
    assert [
        (kind, start, end) for start, end, kind in find_seed_spans(text)
    ] == plain.find_pii_spans(text)


def test_long_runs_are_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "7", "1 ", "a.", "1-a"):
        _extract_mentions(fragment * 100_000 + "x @")
    assert time.process_time() - start_time < 10


def test_patterns_bootstrapped_from_seeds_detect_unseen_identifiers(spark):
    seed_texts = [f"Ring me on +41 44 555 {1000 + i} tonight" for i in range(300)]
    local_numbers = [f"044 555 {2000 + i}" for i in range(30)]
    first_pass = [f"Ring me on {number} tonight" for number in local_numbers]
    second_pass = [
        f"Switchboard {number}!" for number in [*local_numbers, "031 555 3000"]
    ]
    invoice_texts = [f"Invoice {700_000 + i} is paid" for i in range(30)] + [
        "Invoice +41 44 555 1000 is paid"
    ]

    spans = found(spark, [*seed_texts, *first_pass, *second_pass, *invoice_texts])
    assert spans[0] == [("phone", "+41 44 555 1000", False)]
    assert spans[300:360] == [[("phone", number, True)] for number in local_numbers] * 2
    assert spans[360] == [("phone", "031 555 3000", True)]
    assert spans[361:391] == [[]] * 30
    assert (
        found(spark, [*seed_texts, *first_pass, *second_pass], max_passes=1)[360] == []
    )


def test_custom_seeds_add_new_pii_type_and_duplicates_add_no_support(
    spark, no_broadcasts
):
    passports = [f"X{1_000_000 + i}" for i in range(21)]
    seeds = create_df(
        spark,
        "kind STRING, value STRING",
        [*(("passport", p) for p in passports[1:]), (None, None)],
    )
    texts = [
        "Write to AB-123456",
        *(f"Passport no. {p} expires" for p in passports),
        *["Write to a@example.org"] * 50,
    ]
    assert found(spark, texts, seeds=seeds)[:2] == [
        [],
        [("passport", "X1000000", True)],
    ]


def test_returns_one_result_per_edge_case_row(spark):
    rows = [*EDGE_CASE_ROWS, *[(None, f"😀 {LONG_TEXT} 10.0.0.1", None, None)] * 2]
    result = find_personal_data(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    spans = [(doc_id, [span[:3] for span in doc_spans]) for doc_id, doc_spans in result]
    assert sort_rows(spans) == sort_rows(
        (doc_id, plain.find_pii_spans(text)) for doc_id, text, *_ in rows
    )
