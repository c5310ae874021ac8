import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.decontamination import (
    FuzzyMatchConfig,
    PieceIndex,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from hazecast.llm.edit_distance import myers_distances
from tests.llm import plain
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    numbered,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.frames import create_df

# Synthetic benchmark question. At 50 characters, its maximum edit distance is 5.
QUESTION = "Which river runs through the old town of Zarnovia?"


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=80))
def test_myers_distances_match_dynamic_programming(pattern, text):
    masks = [
        sum(
            1 << i
            for i, pattern_char in enumerate(pattern)
            if pattern_char == character
        )
        for character in text
    ]
    assert list(myers_distances(masks, len(pattern))) == plain.substring_edit_distances(
        pattern, text
    )

    pattern_64 = (pattern * 64)[:64]
    masks = [
        [
            sum(
                1 << i
                for i, pattern_char in enumerate(pattern_64)
                if pattern_char == character
            )
        ]
        for character in text
    ]
    vectorized_distances = myers_distances(
        np.array(masks, np.uint64), np.array([64], np.uint64)
    )
    assert [
        distance[0] for distance in vectorized_distances
    ] == plain.substring_edit_distances(pattern_64, text)


def test_candidate_filters_keep_all_matches_within_max_edit_distance():
    rng, n_matches = random.Random(0), 0
    for edit_rate in (0.0, 0.02, 0.1, 0.25) * 10:
        items = [
            (i, "".join(rng.choices("abcé", k=rng.randint(8, 150)))) for i in range(2)
        ]
        texts = []
        for _, item in items * 3:
            chars = list(item)
            for _ in range(int(edit_rate * len(item)) + rng.randint(0, 3)):
                position = rng.randrange(len(chars))
                chars[position : position + rng.randint(0, 1)] = rng.choice(
                    ("", "x", "a")
                )
            texts.append(
                rng.choice(("", "b" * 170)) + "".join(chars) + rng.choice(("", "cab"))
            )

        for text, leaks in zip(
            texts, PieceIndex(items, edit_rate).search(pa.array(texts)).to_pylist()
        ):
            distances = {
                i: min(plain.substring_edit_distances(item, text)) for i, item in items
            }
            expected = {
                i: distance
                for i, distance in distances.items()
                if distance <= edit_rate * len(items[i][1]) + 1e-9
            }
            assert {leak["item_id"]: leak["distance"] for leak in leaks} == expected
            n_matches += len(leaks)
    assert 100 < n_matches < 240


def test_spans_use_original_text_offsets_across_benchmark_blocks(spark):
    unnormalized_question = QUESTION.upper().replace(" ", " \n ")
    five_edits, six_edits = (QUESTION[:8] + "#" * n + QUESTION[8 + n :] for n in (5, 6))
    texts = [
        f"İ😀  {unnormalized_question} Yes.",
        five_edits,
        six_edits,
        QUESTION[:30],
        f"{LONG_TEXT} {QUESTION}",
        generate_text(7, 30, "bb"),
    ]
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, QUESTION), (1, QUESTION), (2, generate_text(7, 12, "bb"))],
    )
    assert collect_sorted_tuples(
        find_leaks(
            documents(spark, numbered(texts)),
            benchmark_df,
            FuzzyMatchConfig(block_chars=20),
        )
    ) == [
        (0, 1, 0, 4, 4 + len(unnormalized_question)),
        (1, 1, 5, 0, 50),
        (4, 1, 0, len(LONG_TEXT) + 1, len(LONG_TEXT) + 51),
        (5, 2, 0, 0, len(generate_text(7, 12, "bb"))),
    ]


@pytest.mark.parametrize("block_chars", [20, 1_000_000])
def test_handles_edge_case_documents_and_benchmark_items(
    spark, no_broadcasts, block_chars
):
    config = FuzzyMatchConfig(block_chars=block_chars)
    contaminated_rows = [
        (None, QUESTION, None, None),
        *[(9005, f"Quiz: {QUESTION[:-2]}", "aa", "web")] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    )
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(4, QUESTION), (3, QUESTION), (5, None), (6, ""), (7, "ta"), (None, "z" * 40)],
    )

    expected_flags = [
        (None, True, 2, 3, 0),
        *[(9005, True, 2, 3, 2)] * 2,
        *((row[0], False, 0, None, None) for row in EDGE_CASE_ROWS),
    ]
    assert collect_sorted_tuples(
        flag_contaminated(docs_df, benchmark_df, config)
    ) == sort_rows(expected_flags)
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df, config)
    ) == collect_sorted_tuples(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df.limit(0), config)
    ) == collect_sorted_tuples(docs_df)


@pytest.mark.parametrize("operator", [flag_contaminated, drop_contaminated])
def test_single_block_plan_has_one_scan_one_udf_and_no_shuffle(
    spark, small_data, no_broadcasts, capsys, operator
):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    operator(docs_df, create_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]
