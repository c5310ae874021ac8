"""A toxicity classifier trained to be invariant to identity terms.

In labelled data, terms for frequently targeted groups occur mostly in toxic texts, so a naive classifier also flags
neutral mentions. Here each labelled text with an identity term is paired with counterfactuals that replace the term,
and the loss penalises any logit difference within a pair (counterfactual logit pairing, Garg et al. 2019).

The model is a logistic regression on binary word and stem features. Its weights are sparse and non-negative, so
benign text around an insult cannot outweigh it.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, explode, log, when

from hazecast.llm.batches import (
    as_lists,
    as_struct,
    map_texts,
    lengths_to_offsets,
    parent_indices,
    split_words,
    sum_per_item,
)
from hazecast.llm.sampling import fingerprint_texts, sample_labelled
from hazecast.session import materialize

# Identity terms by category. Terms within a category can be swapped without changing a sentence's toxicity.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "arab", "hispanic", "latino", "indigenous"),
    ("american", "chinese", "european", "indian", "mexican", "russian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

# A term is a candidate feature only if its rate in toxic texts exceeds its rate in clean texts by this factor.
_MIN_LIFT = 2

_STEM_LENGTHS = (4, 6)
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings for the toxicity classifier.

    Training uses at most ``max_rows`` distinct labelled texts totalling ``max_bytes``, and ``max_terms`` terms.
    Examples are weighted by the inverse of their label's sampling rate, so these limits preserve the class prior.

    ``pairing`` scales the counterfactual penalty and ``sparsity`` the L1 penalty, both relative to the log loss of
    one text. In a large vocabulary some terms correlate with toxicity by chance, and long texts contain many of them.
    Each weight is therefore capped at roughly its term's log-likelihood ratio in excess of ``doubt``.
    """

    max_rows: int = 20_000
    max_bytes: int = 48 * 1024**2
    max_terms: int = 5_000
    pairing: float = 10.0
    sparsity: float = 0.1
    doubt: float = 8.0
    steps: int = 400
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model whose logit is ``bias + per_length * log1p(n_words)`` plus the weights of the terms present."""

    terms: pa.Array
    weights: np.ndarray
    bias: float
    per_length: float


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Strip surrounding punctuation and return each word, terminated by a space, along with its prefix stems."""
    terminated_words = pc.utf8_replace_slice(
        pc.utf8_trim(vocabulary, _PUNCTUATION), 2**30, 2**30, " "
    )
    return [
        terminated_words,
        *(
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            for length in _STEM_LENGTHS
        ),
    ]


def _extract_features(
    texts: pa.Array, lexicon: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lexicon (all terms by default), each text's distinct term IDs with offsets, and its log length."""
    words = split_words(pc.utf8_lower(texts))
    terms = pa.concat_arrays(_extract_terms(words.vocabulary))
    lexicon = terms.unique() if lexicon is None else lexicon
    vocab_term_ids = (
        pc.index_in(terms, lexicon)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), -1)
    )
    positions = np.flatnonzero((vocab_term_ids >= 0).any(axis=0)[words.ids])
    matched_ids = vocab_term_ids[:, words.ids[positions]]
    n_terms = max(len(lexicon), 1)
    flat_indices = np.sort(
        (parent_indices(words.offsets)[positions] * n_terms + matched_ids)[
            matched_ids >= 0
        ]
    )
    text_ids, term_ids = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_terms
    )
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    return lexicon, term_ids.astype(np.int32), offsets, np.log1p(np.diff(words.offsets))


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> list[str]:
    """Return three lowercase counterfactuals of ``text``, or an empty list if it has no identity terms.

    Each identity term is replaced by the next term in its category, replaced by the previous one, or removed.
    """
    replacements = {
        term: (group[(i + 1) % len(group)], group[i - 1], "")
        for group in identity_terms
        for i, term in enumerate(group)
    }
    tokens = re.split(r"(\w+)", text.lower())
    if replacements.keys().isdisjoint(tokens):
        return []
    return [
        "".join(
            replacements[token][variant] if token in replacements else token
            for token in tokens
        )
        for variant in range(3)
    ]


def _select_candidate_terms(sample_df: DataFrame, max_terms: int) -> pa.Table:
    """Return the terms most overrepresented in toxic texts, ranked by log-likelihood ratio (``evidence``)."""

    def list_terms(texts: pa.Array) -> pa.Array:
        lexicon, term_ids, offsets, _ = _extract_features(texts)
        return as_lists(lexicon.take(term_ids), offsets)

    n_toxic = count_if(col("label") == 1)
    n_clean = count_if(col("label") == 0)
    n_expected = (n_clean + 1) * sample_df.agg((n_toxic + 1) / (n_clean + 1)).first()[0]
    llr = when(
        n_toxic > _MIN_LIFT * n_expected,
        n_toxic * log(n_toxic / n_expected) - n_toxic + n_expected,
    )
    occurrences = sample_df.select(
        "label", explode(map_texts(list_terms, "array<string>")).alias("term")
    )
    term_scores = occurrences.groupBy("term").agg(llr.alias("evidence")).dropna()
    return term_scores.orderBy(desc("evidence"), "term").limit(max_terms).toArrow()


def _build_examples(
    sample_df: DataFrame, lexicon: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> pa.Table:
    """Collect each text's label, terms and log length, plus the terms each counterfactual adds (+) or removes (-)."""

    def featurize(texts: pa.Array) -> pa.Array:
        _, term_ids, offsets, log_length = _extract_features(texts, lexicon)
        changes = [[] for _ in range(len(texts))]
        for i, text in enumerate(texts.to_pylist()):
            if variants := generate_counterfactuals(text, identity_terms):
                original = set(term_ids[offsets[i] : offsets[i + 1]] + 1)
                _, variant_term_ids, variant_offsets, _ = _extract_features(
                    pa.array(variants), lexicon
                )
                variant_sets = (
                    set(variant_term_ids[start:stop] + 1)
                    for start, stop in pairwise(variant_offsets)
                )
                changes[i] = [
                    [*(variant - original), *(-term for term in original - variant)]
                    for variant in variant_sets
                ]
        changes = pa.array(changes, pa.list_(pa.list_(pa.int32())))
        return as_struct(
            terms=as_lists(term_ids, offsets), log_length=log_length, changes=changes
        )

    features = map_texts(
        featurize,
        "struct<terms: array<int>, log_length: double, changes: array<array<int>>>",
    )
    examples = sample_df.select("fingerprint", "label", features.alias("text")).select(
        "fingerprint", "label", "text.*"
    )
    return examples.toArrow().sort_by(
        [("fingerprint", "ascending"), ("label", "ascending")]
    )


def _fit(
    examples: pa.Table,
    class_counts: np.ndarray,
    lexicon: pa.Array,
    max_weights: np.ndarray,
    config: ToxicityConfig,
) -> ToxicityModel:
    """Minimize log loss plus the logit pairing and sparsity penalties using projected Adam.

    ``class_counts`` holds the number of clean and toxic texts before sampling. Each example is weighted by the
    inverse of its label's sampling rate.
    """
    labels = examples["label"].to_numpy()
    log_length = examples["log_length"].to_numpy()
    terms = examples["terms"].combine_chunks()
    pairs = examples["changes"].combine_chunks().flatten()
    term_ids = terms.flatten().to_numpy()
    text_ids = terms.value_parent_indices().to_numpy()
    changes = pairs.flatten().to_numpy()
    pair_ids = pairs.value_parent_indices().to_numpy()
    changed_ids = np.abs(changes) - 1
    signs = np.sign(changes)
    sample_weights = class_counts[labels] / np.bincount(labels)[labels]
    pair_weights = sample_weights[
        examples["changes"].combine_chunks().value_parent_indices().to_numpy()
    ]
    mean_log_length = (
        np.average(log_length, weights=sample_weights) if len(labels) else 0.0
    )
    centered_length = log_length - mean_log_length

    def compute_gradient(
        bias: float, length_coef: float, weights: np.ndarray
    ) -> np.ndarray:
        error = (
            _sigmoid(
                bias
                + length_coef * centered_length
                + np.bincount(text_ids, weights[term_ids], len(labels))
            )
            - labels
        )
        error *= sample_weights
        logit_diffs = pair_weights * np.bincount(
            pair_ids, signs * weights[changed_ids], len(pairs)
        )
        pairing_grad = config.pairing * np.bincount(
            changed_ids, signs * logit_diffs[pair_ids], len(lexicon)
        )
        term_grad = (
            np.bincount(term_ids, error[text_ids], len(lexicon))
            + pairing_grad
            + config.sparsity * (1 + weights / 4)
        )
        # One clean pseudo-example keeps the bias finite, and negative when there are no labels.
        return np.concatenate(
            [
                [
                    error.sum() + _sigmoid(bias) - 0.01,
                    error @ centered_length + length_coef,
                ],
                term_grad,
            ]
        )

    params, first_moment, second_moment = np.zeros((3, 2 + len(lexicon)))
    for step in range(1, config.steps + 1):
        grad = compute_gradient(params[0], params[1], params[2:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        params = params - 0.3 * (1 - step / config.steps) * first_moment / (
            np.sqrt(second_moment) + 1e-8
        )
        params[1], params[2:] = min(params[1], 0), np.clip(params[2:], 0, max_weights)
    is_nonzero = params[2:] > 0
    return ToxicityModel(
        lexicon.filter(is_nonzero),
        params[2:][is_nonzero],
        params[0] - params[1] * mean_log_length,
        params[1],
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train the classifier on ``docs`` joined to ``labels`` on ``doc_id``, with ``toxic`` (1 or 0) as the target.

    Null labels are ignored, and texts are deduplicated per label. Without toxic examples, every score is low.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
    ).distinct()
    fingerprints = materialize(
        fingerprint_texts(docs, "doc_id")
        .join(binary_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    class_counts = np.array(
        fingerprints.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )
    sample_df = materialize(
        sample_labelled(docs, fingerprints, config.max_rows, config.max_bytes)
    )
    candidates = _select_candidate_terms(sample_df, config.max_terms)
    lexicon = candidates["term"].combine_chunks()
    max_weights = np.logaddexp(0, candidates["evidence"].to_numpy() - config.doubt)
    return _fit(
        _build_examples(sample_df, lexicon, config.identity_terms),
        class_counts,
        lexicon,
        max_weights,
        config,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] based only on the text. Null or empty text is scored from the bias alone."""

    def score_batch(texts: pa.Array) -> pa.Array:
        _, term_ids, offsets, log_length = _extract_features(texts, model.terms)
        weight_sums = sum_per_item(model.weights[term_ids], offsets)
        return pa.array(
            _sigmoid(model.bias + model.per_length * log_length + weight_sums)
        )

    return docs.withColumn("toxicity", map_texts(score_batch, "double"))
