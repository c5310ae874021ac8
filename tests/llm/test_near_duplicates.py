import random
from itertools import combinations

import pytest

from hazecast.llm.minhash import LshConfig
from hazecast.llm.near_duplicates import (
    JaccardJoinConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    numbered,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SMALL_BLOCK_JOIN = JaccardJoinConfig(block_texts=7)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


TEXTS = [
    *(apply_random_edits(generate_text(1, 200), seed % 5, seed) for seed in range(80)),
    *(
        apply_random_edits(generate_text(seed // 2, 100), seed % 4, seed)
        for seed in range(100, 160)
    ),
    *(f"{generate_text(2, 60)} {generate_text(seed, 25)}" for seed in range(200, 230)),
    *(
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 160, 8)
    ),
]
NGRAM_SETS = [plain.ngrams(text) for text in TEXTS]
SIMILAR_PAIRS = {
    (a, b): similarity
    for a, b in combinations(range(len(TEXTS)), 2)
    if (
        similarity := len(NGRAM_SETS[a] & NGRAM_SETS[b])
        / len(NGRAM_SETS[a] | NGRAM_SETS[b])
    )
    >= 0.8
}


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.99)]
)
def test_chooses_most_selective_lsh_config_that_meets_recall(threshold, recall):
    config = LshConfig.for_recall(threshold, recall, 256)
    assert config.bands * config.rows <= 256 and config.recall(threshold) >= recall
    assert LshConfig(config.bands - 1, config.rows).recall(threshold) < recall
    assert (
        LshConfig(256 // (config.rows + 1), config.rows + 1).recall(threshold) < recall
    )


def test_infeasible_recall_raises():
    with pytest.raises(ValueError, match="more than 8 hashes"):
        LshConfig.for_recall(0.1, 0.999, 8)


def test_pairs_match_brute_force_when_buckets_are_split_into_blocks(spark):
    is_first_occurrence = [TEXTS.index(text) == i for i, text in enumerate(TEXTS)]
    expected = [
        (a, b, similarity)
        for (a, b), similarity in SIMILAR_PAIRS.items()
        if is_first_occurrence[a] and is_first_occurrence[b]
    ]
    assert len(expected) > 500
    assert collect_sorted_tuples(
        similar_pairs(documents(spark, numbered(TEXTS)), SMALL_BLOCK_JOIN)
    ) == sort_rows(expected)


def test_classes_and_link_counts_match_brute_force(spark, no_broadcasts):
    class_ids = list(range(len(TEXTS)))
    for a, b in SIMILAR_PAIRS:
        merged_ids = {class_ids[a], class_ids[b]}
        class_ids = [
            min(merged_ids) if class_id in merged_ids else class_id
            for class_id in class_ids
        ]
    expected = [
        (
            i,
            class_ids[i],
            class_ids.count(class_ids[i]),
            sum(i in pair for pair in SIMILAR_PAIRS),
            TEXTS.index(text),
        )
        for i, text in enumerate(TEXTS)
    ]
    assert collect_sorted_tuples(
        near_duplicate_classes(documents(spark, numbered(TEXTS)), SMALL_BLOCK_JOIN)
    ) == sort_rows(expected)


def test_handles_edge_case_rows_short_texts_and_similarity_at_threshold(spark):
    at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    rows = [
        *EDGE_CASE_ROWS,
        *numbered(
            [*at_threshold, "Two  words", "two words", "two others", f"{LONG_TEXT} end"]
        ),
    ]
    result = near_duplicate_classes(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_tuples(
        result.select("doc_id", "class_id", "n_links")
    ) == sort_rows(
        [
            *[
                (0, 0, 1),
                (1, 0, 1),
                (2, 2, 1),
                (3, 2, 1),
                (4, 4, 0),
                (5, 5, 1),
                (9004, 5, 1),
                (9006, 9006, 0),
            ],
            *((doc_id, 9001, 3) for doc_id in (9001, 9002, 9003, None)),
            *[(9005, 9005, 2)] * 3,
            (9005, 9005, 0),
            (None, None, 0),
        ]
    )


def test_deduplication_keeps_exactly_one_row_per_class(spark):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected = with_conflicting_columns(
        documents(spark, [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 9, 10)])
    )
    assert deduplicated.columns == expected.columns and collect_sorted_tuples(
        deduplicated
    ) == collect_sorted_tuples(expected)
