import random
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import language_model
from hazecast.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_texts,
)
from hazecast.llm.maxent import (
    BRANCHES,
    N_SLOTS,
    MaxEnt,
    hash_contexts,
    build_trees,
    build_bucket_trees,
    assign_slots,
    tokenize,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    numbered,
    with_conflicting_columns,
)

SMALL_TRAINING_CONFIG = LanguageModelConfig(hash_bits=13, steps=3)


def bracketed(seed: int, matching: bool = True) -> str:
    """Generate phrases whose last word depends only on the word three positions earlier."""
    rng = random.Random(seed)
    phrases = (
        (rng.randrange(8), rng.randrange(30), rng.randrange(30)) for _ in range(20)
    )
    return " ".join(
        f"open{k} w{a} w{b} close{k if matching else (k + 1) % 8}"
        for k, a, b in phrases
    )


def make_random_model() -> MaxEnt:
    rng = np.random.default_rng(0)
    vocab = tokenize(pa.array(["a b rare share"]))
    slots = np.arange(N_SLOTS)
    word_hashes = vocab.hashes[:2]
    groups = np.append(assign_slots(vocab.hashes, vocab.endings, word_hashes), slots)
    class_trees = build_trees(
        groups, np.append(vocab.hashes, N_SLOTS + slots), rng.uniform(1, 9, len(groups))
    )
    slot_tree = build_trees(0 * slots, slots, rng.uniform(1, 9, N_SLOTS))
    weights = rng.normal(0, 0.3, (256, BRANCHES)).astype(np.float32)
    return MaxEnt(
        word_hashes, N_SLOTS + np.arange(N_SLOTS + 1), slot_tree, class_trees, weights
    )


def test_slot_probabilities_sum_to_one():
    slots = np.column_stack(
        [np.full((N_SLOTS, 3), [7, 3000, 12]), np.arange(N_SLOTS)]
    ).ravel()
    model = make_random_model()
    contexts = hash_contexts(slots, slots, np.arange(N_SLOTS + 1) * 4)
    probs = 10 ** model.slot_tree.log10_chances(model.weights, slots, contexts)
    assert probs[3::4].sum() == pytest.approx(1, abs=1e-5)


def test_bucket_probabilities_sum_to_one_and_match_frequencies_at_zero_weights():
    buckets = np.repeat(np.arange(6), [1, 15, 16, 255, 256, 5_000])
    trees = build_bucket_trees(
        buckets, 100 + np.arange(len(buckets)), 1 + np.arange(len(buckets)) % 7
    )
    groups = np.append(np.arange(6), buckets)
    weights = make_random_model().weights
    leaves = np.arange(len(groups))
    contexts = np.full((4, len(groups)), 77, np.uint32)
    assert np.bincount(
        groups, 10 ** trees.log10_chances(weights, leaves, contexts)
    ) == pytest.approx(1, abs=1e-5)
    frequencies = trees.counts / np.bincount(groups, trees.counts)[groups]
    assert 10 ** trees.log10_chances(0 * weights, leaves, contexts) == pytest.approx(
        frequencies, rel=1e-4
    )


def test_observed_minus_expected_counts_match_numerical_gradient():
    model = make_random_model()
    tokens = tokenize(pa.array(["a b c a b", "", "b b rare"]))
    observed, expected = np.zeros((2, *model.weights.shape), np.float32)
    model.add_counts(tokens, observed, expected)
    direction = (
        np.random.default_rng(1).normal(size=model.weights.shape).astype(np.float32)
    )

    def log_likelihood(step: float) -> float:
        perturbed = replace(model, weights=model.weights + step * direction)
        return np.log(10) * perturbed.log10_chances(model.paths(tokens)).sum()

    slope = (log_likelihood(0.002) - log_likelihood(-0.002)) / 0.004
    assert slope == pytest.approx(((observed - expected) * direction).sum(), rel=0.01)


@pytest.mark.parametrize("n_rows", [3, 2**10, 2**18])
def test_weights_and_counts_are_cache_line_aligned(n_rows):
    weights = (
        np.random.default_rng(2).normal(size=(n_rows, BRANCHES)).astype(np.float32)
    )
    decompressed = language_model._decompress(language_model._compress(weights))
    observed, expected = language_model._CountAccumulator(weights.shape).room_for(1)
    assert [
        values.ctypes.data % 64 for values in (decompressed, observed, expected)
    ] == [0, 0, 0]
    assert (
        np.array_equal(decompressed, weights.ravel())
        and not observed.any()
        and not expected.any()
    )


def test_skip_features_generalize_long_range_dependency_to_unseen_texts(spark):
    model = fit_language_model(
        documents(spark, numbered(map(bracketed, range(600)))), SMALL_TRAINING_CONFIG
    )
    test_texts = [
        bracketed(seed, matching)
        for matching in (True, False)
        for seed in range(1_000, 1_010)
    ]
    scored = sorted(
        score_texts(documents(spark, numbered(test_texts)), model).collect()
    )
    assert min(row.score for row in scored[:10]) > max(row.score for row in scored[10:])
    assert all(
        row.score - row.unigram_score > 0.3 * row.n_tokens for row in scored[:10]
    )


@pytest.mark.parametrize("max_listed_words", [500_000, 2_100, 0])
def test_learns_bigrams_of_rare_words_with_same_suffix(spark, max_listed_words):
    # The 2,100 filler words occupy all word slots, so the rest can only be distinguished by the full word.
    fillers = [" ".join(f"filler{i}" for i in range(2_100))] * 80
    matched, mismatched = (
        [f"ask{k}ing tell{(k + shift) % 8}ing" for k in range(8)] for shift in (0, 1)
    )
    train_texts = fillers + matched * 60
    test_texts = [*matched, *mismatched, "ask0ing unknowing"]
    with mock.patch.multiple(language_model, _WORDS_PER_SECTION=500):
        model = fit_language_model(
            documents(spark, numbered(train_texts)),
            LanguageModelConfig(max_listed_words=max_listed_words),
        )
        docs = documents(spark, numbered(test_texts))
        shuffle_scores, broadcast_scores = (
            np.array(sorted(score_texts(docs, model, limit).collect()))
            for limit in (0, 10**6)
        )
    assert shuffle_scores[:8, 4].min() > shuffle_scores[8:16, 4].max() + 0.5
    assert shuffle_scores[:, 1:4] == pytest.approx(
        np.array(plain.unigram_scores(train_texts, test_texts))
    )
    assert shuffle_scores == pytest.approx(broadcast_scores)


def test_tree_aggregation_across_tasks_matches_single_task_model(spark):
    docs = documents(spark, numbered(map(bracketed, range(50))))
    config = LanguageModelConfig(hash_bits=10, steps=1)
    single_task_weights = fit_language_model(docs, config).maxent.weights
    with mock.patch.multiple(language_model, _MAX_TOKENS_PER_TASK=1_000, _FAN_IN=2):
        multi_task_weights = fit_language_model(
            docs.repartition(5), config
        ).maxent.weights
    assert single_task_weights.any() and np.allclose(
        multi_task_weights, single_task_weights, atol=1e-5
    )


def test_edge_case_counts_match_brute_force_for_any_broadcast_limit(
    spark, no_broadcasts
):
    rows = [*EDGE_CASE_ROWS, *numbered(["TA Ki É é unseen", "</s> <s>"])]
    model = fit_language_model(
        with_conflicting_columns(documents(spark, rows[:-2])), SMALL_TRAINING_CONFIG
    )
    expected = sorted(
        plain.unigram_scores([row[1] for row in rows[:-2]], [row[1] for row in rows])
    )

    docs = with_conflicting_columns(documents(spark, rows))
    results = [
        np.array(sorted(score_texts(docs, model, limit).drop("doc_id").collect()))
        for limit in (0, 50, 10**6)
    ]
    for result in results:
        assert result[:, :3] == pytest.approx(np.array(expected))
        assert (
            result[:, 3] == pytest.approx(results[0][:, 3]) and (result[:, 3] < 0).all()
        )
