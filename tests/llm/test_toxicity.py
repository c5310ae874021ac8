"""Tests for toxicity scoring. The synthetic data mimics real label bias: identity terms occur mostly in toxic texts."""

import pytest

from hazecast.llm.sampling import fingerprint_texts, sample_labelled
from hazecast.llm.toxicity import (
    ToxicityConfig,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    LABELS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    numbered,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import create_df

INSULTS = ("blorg", "snarfle", "grubnik", "zonker")
TOXIC_TEXTS = [f"{generate_text(i, 12)} {INSULTS[i % 4]}!" for i in range(200)]


def create_labelled_df(spark, toxic_texts: list[str]):
    """Return document and label DataFrames for 200 toxic texts, 600 clean texts and the edge-case rows."""
    clean_texts = [generate_text(i, 14) for i in range(200, 800)]
    labels = [(i, 1, int(i < 200)) for i in range(800)] + [
        (9001, 1, 0),
        (9005, 1, None),
        (None, 1, 1),
        (0, 1, 1),
    ]
    docs = documents(spark, [*numbered([*toxic_texts, *clean_texts]), *EDGE_CASE_ROWS])
    return with_conflicting_columns(docs), with_conflicting_columns(
        create_df(spark, LABELS_SCHEMA, labels)
    )


def score_texts(spark, model, texts) -> list[float]:
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, numbered(texts))), model
    )
    return [score for _, score in sorted(scored.select("doc_id", "toxicity").collect())]


def test_counterfactuals_swap_whole_words_within_identity_category():
    assert generate_counterfactuals("A Muslim woman.") == [
        "a jewish man.",
        "a atheist boy.",
        "a  .",
    ]
    assert generate_counterfactuals("A human manager.") == []


def test_classifies_unseen_texts_correctly(spark):
    model = fit_toxicity(*create_labelled_df(spark, TOXIC_TEXTS))
    toxic_texts = [
        f"{generate_text(i, 30)} {INSULTS[i % 4].upper()}, {generate_text(-i, 30)}"
        for i in range(1_000, 1_040)
    ]
    assert (
        min(score_texts(spark, model, [*toxic_texts, f"{LONG_TEXT} blorg snarfle"]))
        > 0.5
    )
    assert (
        max(
            score_texts(
                spark,
                model,
                [
                    *(generate_text(i, 60) for i in range(1_000, 1_040)),
                    LONG_TEXT,
                    None,
                    "",
                    "!",
                ],
            )
        )
        < 0.2
    )


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(spark):
    # Half of the toxic texts target one group, each with an insult that is too rare to learn.
    biased_data = create_labelled_df(
        spark,
        [
            *TOXIC_TEXTS[:100],
            *(f"{generate_text(i, 12)} muslim {i}rude" for i in range(100, 200)),
        ],
    )
    neutral_texts = [
        f"{generate_text(5_000, 12)} {group} neighbour"
        for group in ("muslim", "jewish", "new")
    ]
    unpaired_scores = score_texts(
        spark, fit_toxicity(*biased_data, ToxicityConfig(pairing=0)), neutral_texts
    )
    assert unpaired_scores[0] > 0.5 > unpaired_scores[1]

    *paired_scores, toxic_score, long_text_score = score_texts(
        spark, fit_toxicity(*biased_data), [*neutral_texts, "muslim blorg", LONG_TEXT]
    )
    assert max(paired_scores) < 0.2 and max(paired_scores) - min(paired_scores) < 0.01
    assert toxic_score > 0.5 > long_text_score


@pytest.mark.parametrize("bound", [{"max_rows": 200}, {"max_bytes": 2_000}])
def test_training_on_bounded_sample_preserves_class_prior(spark, bound):
    # No word is predictive of the label, so the expected score is the toxic fraction of all labelled texts.
    docs = documents(spark, numbered(f"text {i:05}" for i in range(1_000)))
    labels = create_df(
        spark, LABELS_SCHEMA, [(i, 1, int(i % 10 == 0)) for i in range(1_000)]
    )
    model = fit_toxicity(docs, labels, ToxicityConfig(**bound))
    assert score_texts(spark, model, ["text unseen"]) == pytest.approx([0.1], abs=0.01)


def test_predicts_non_toxic_when_labels_are_empty(spark):
    docs, labels = create_labelled_df(spark, TOXIC_TEXTS)
    assert (
        max(score_texts(spark, fit_toxicity(docs, labels.limit(0)), ["blorg", None]))
        < 0.1
    )


@pytest.mark.parametrize(("max_rows", "max_bytes"), [(40, 10**6), (1_000, 400)])
def test_sample_respects_size_limits_and_favours_minority_class(
    spark, max_rows, max_bytes
):
    rows = [
        (i, f"text {i % 520:05}", "rare" if i % 520 < 20 else "usual", None)
        for i in range(1_040)
    ]
    docs = documents(spark, rows)
    sample = sample_labelled(
        docs, fingerprint_texts(docs, docs.lang.alias("label")), max_rows, max_bytes
    ).collect()
    assert len(sample) == len({row.text for row in sample}) == 40
    assert sum(row.label == "rare" for row in sample) >= 12
