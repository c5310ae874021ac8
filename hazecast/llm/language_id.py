"""Language identification using averaged, hashed subword embeddings and a linear softmax (Joulin et al. 2017).

The model is trained with stochastic gradient descent on snippets from a bounded sample. A fifth of the sample is held
out for calibration: length-dependent temperature scaling produces calibrated probabilities, and two thresholds
reject low-confidence and out-of-distribution texts.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazecast.llm.batches import (
    as_struct,
    map_texts,
    lengths_to_offsets,
    parent_indices,
    iter_slices,
    split_words,
    sum_per_item,
)
from hazecast.llm.sampling import fingerprint_texts, sample_labelled

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SNIPPETS_PER_STEP = 64
_MIN_STEPS = 400
_SLICE_BYTES = 1024**2


@dataclass(frozen=True)
class LanguageIdConfig:
    """Training settings. The sample is capped at ``max_rows`` distinct labelled texts and ``max_bytes`` in total.

    Rejection thresholds are tuned so that accepted calibration snippets reach the target ``precision``, and so that
    a ``false_alarms`` fraction of calibration snippets is flagged as out of distribution.
    """

    max_rows: int = 20_000
    max_bytes: int = 6 * 1024**2
    hash_bits: int = 18
    dimensions: int = 16
    epochs: int = 1
    learning_rate: float = 1.0
    precision: float = 0.995
    false_alarms: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained classifier. ``table`` is embedding dimensions by hash buckets, plus a last row flagging seen buckets."""

    languages: list[str]
    table: np.ndarray
    softmax_weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def read(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: the subword count, the fraction of subwords seen in training, and the logits."""
        words = split_words(pc.utf8_lower(texts))
        buckets, offsets = _hash_subwords(
            words.vocabulary.to_pylist(), self.table.shape[1]
        )
        n_subwords = np.maximum(
            sum_per_item(np.diff(offsets)[words.ids], words.offsets), 1
        )
        word_sums = (
            sum_per_item(row[buckets], offsets).astype(float) for row in self.table
        )
        means = np.column_stack(
            [
                sum_per_item(sums[words.ids], words.offsets) / n_subwords
                for sums in word_sums
            ]
        )
        return np.column_stack(
            [n_subwords, means[:, -1], means[:, :-1] @ self.softmax_weights]
        )

    def probabilities(self, outputs: np.ndarray) -> np.ndarray:
        return _softmax(
            self.sharpness * outputs[:, :1] ** self.length_power * outputs[:, 2:]
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _hash_subwords(phrases: list[str], n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word's character n-grams, and per-phrase offsets. Spaces mark word boundaries."""
    joined = " ".join(["", *phrases]) + " " * _MAX_SUBWORD_LENGTH
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    n_positions = len(code_points) - _MAX_SUBWORD_LENGTH
    buckets = np.empty((n_positions, _MAX_SUBWORD_LENGTH), np.uint32)
    within_word = np.ones((n_positions, _MAX_SUBWORD_LENGTH), bool)
    hashes = np.zeros(n_positions, np.uint32)
    ngram_counts = np.zeros(n_positions, np.int64)
    for i in range(_MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[i : i + n_positions]
        ) * _HASH_MULTIPLIER
        buckets[:, i] = hashes >> (33 - n_buckets.bit_length())
        if i >= 2:
            within_word[:, i] = within_word[:, i - 1] & (
                code_points[i - 1 : i - 1 + n_positions] != ord(" ")
            )
        ngram_counts += within_word[:, i]
    starts = lengths_to_offsets(
        np.fromiter(map(len, phrases), np.int64, len(phrases)) + 1
    )
    return (
        buckets[within_word].astype(np.intp),
        lengths_to_offsets(ngram_counts)[starts],
    )


def _split_into_snippets(
    texts: list[str], labels: np.ndarray, rng: np.random.Generator
) -> tuple[list[str], np.ndarray]:
    """Split texts into snippets of 1 to 63 words, so the model also learns the uncertainty of short inputs."""
    snippets, counts = [], []
    for text in texts:
        words = text.split()
        start = 0
        n_before = len(snippets)
        while start < len(words):
            stop = start + int(2 ** rng.uniform(0, 6))
            snippets.append(" ".join(words[start:stop]))
            start = stop
        counts.append(len(snippets) - n_before)
    return snippets, np.repeat(labels, np.array(counts, int))


def _train_sgd(
    snippets: list[str],
    labels: np.ndarray,
    n_languages: int,
    config: LanguageIdConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embedding table and softmax weights using minibatch SGD with linear learning rate decay."""
    embeddings = np.zeros((2**config.hash_bits, config.dimensions), np.float32)
    weights = rng.normal(size=(config.dimensions, n_languages))
    seen = np.zeros(len(embeddings), np.float32)

    n_epochs = max(
        config.epochs,
        -(-_MIN_STEPS * min(_SNIPPETS_PER_STEP, len(snippets)) // len(snippets)),
    )
    steps_per_epoch = -(-len(snippets) // _SNIPPETS_PER_STEP)
    batches = [
        part
        for _ in range(n_epochs)
        for part in np.array_split(rng.permutation(len(snippets)), steps_per_epoch)
    ]
    for step, batch in enumerate(batches):
        buckets, offsets = _hash_subwords([snippets[i] for i in batch], len(embeddings))
        active, column = np.unique(buckets, return_inverse=True)
        counts = np.bincount(
            parent_indices(offsets) * len(active) + column,
            minlength=len(batch) * len(active),
        )
        frequencies = counts.reshape(len(batch), -1) / np.diff(offsets)[:, None]

        hidden = frequencies @ embeddings[active]
        error = _softmax(hidden @ weights)
        error[np.arange(len(batch)), labels[batch]] -= 1
        error *= config.learning_rate * (1 - step / len(batches))
        embeddings[active] -= frequencies.T @ (error @ weights.T)
        weights -= hidden.T @ error / len(batch)
        seen[active] = 1

    # Project the embeddings onto the subspace the softmax uses, whose rank is at most the number of languages.
    basis, reduced_weights = np.linalg.qr(weights)
    return np.vstack([basis.T.astype(np.float32) @ embeddings.T, seen]), reduced_weights


def _calibrate(
    model: LanguageIdentifier,
    snippets: list[str],
    labels: np.ndarray,
    config: LanguageIdConfig,
) -> LanguageIdentifier:
    """Fit the temperature by maximum likelihood, then both rejection thresholds, on held-out snippets."""
    outputs = np.vstack(
        [model.read(chunk) for chunk in iter_slices(pa.array(snippets), _SLICE_BYTES)]
    )
    # Label smoothing, as in Platt scaling, keeps the temperature finite when every prediction is correct.
    smoothing = 1 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(len(model.languages))[labels] + smoothing / len(
        model.languages
    )

    def log_loss(candidate: LanguageIdentifier) -> float:
        return -(targets * np.log(candidate.probabilities(outputs) + 1e-300)).sum()

    grid = product(np.geomspace(0.01, 4, 21), (0, 0.25, 0.5, 0.75))
    model = min(
        (replace(model, sharpness=scale, length_power=power) for scale, power in grid),
        key=log_loss,
    )

    probabilities = model.probabilities(outputs)
    confidence_order = np.argsort(-probabilities.max(axis=1))
    is_correct = (probabilities.argmax(axis=1) == labels)[confidence_order]
    meets_precision = np.cumsum(is_correct) >= config.precision * np.arange(
        1, len(is_correct) + 1
    )
    min_score = probabilities.max(axis=1)[confidence_order][meets_precision].min(
        initial=1.0
    )
    return replace(
        model,
        min_score=min_score,
        min_familiarity=np.quantile(outputs[:, 1], config.false_alarms),
    )


def fit_language_identifier(
    docs: DataFrame, config: LanguageIdConfig = LanguageIdConfig()
) -> LanguageIdentifier:
    """Train on documents that have a ``lang`` label and contain a letter, deduplicating texts per language.

    If there are no such documents, the model labels every text as undetermined. If every language has fewer than
    five texts, calibration is skipped and the rejection thresholds are disabled.
    """
    fingerprints = fingerprint_texts(docs, col("lang").cast("string").alias("label"))
    sample = sample_labelled(
        docs, fingerprints, config.max_rows, config.max_bytes
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("fingerprint", "ascending")])
    sample = sample.filter(
        pa.array(map(_has_letter, sample["text"].to_pylist()), pa.bool_())
    )
    if not len(sample):
        return LanguageIdentifier(
            [UNDETERMINED], np.zeros((2, 2), np.float32), np.zeros((1, 1))
        )

    languages, first_indices, labels = np.unique(
        sample["label"].to_numpy(), return_index=True, return_inverse=True
    )
    is_holdout = (np.arange(len(labels)) - first_indices[labels]) % 5 == 4
    texts = pc.utf8_lower(sample["text"])
    rng = np.random.default_rng(config.seed)
    masks = (~is_holdout, is_holdout)
    train, holdout = (
        _split_into_snippets(texts.filter(mask).to_pylist(), labels[mask], rng)
        for mask in masks
    )
    model = LanguageIdentifier(
        languages.tolist(), *_train_sgd(*train, len(languages), config, rng)
    )
    return _calibrate(model, *holdout, config) if is_holdout.any() else model


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add a ``language`` struct with the predicted ``code``, its probability as ``score``, and a ``rejected`` flag.

    The prediction depends only on the text, and ties resolve to the first code. Texts that are null or contain no
    letters get ``und`` with score 0 and are rejected.
    """

    def predict(texts: pa.Array) -> pa.Array:
        outputs = model.read(texts)
        probabilities = model.probabilities(outputs)
        predicted = np.array(model.languages, object)[probabilities.argmax(axis=1)]
        code = np.where(
            list(map(_has_letter, texts.to_pylist())), predicted, UNDETERMINED
        )
        score = np.where(code == UNDETERMINED, 0.0, probabilities.max(axis=1))
        rejected = (
            (code == UNDETERMINED)
            | (score < model.min_score)
            | (outputs[:, 1] < model.min_familiarity)
        )
        return as_struct(
            code=pa.array(code, pa.string()), score=score, rejected=rejected
        )

    result_type = "struct<code: string, score: double, rejected: boolean>"
    return docs.withColumn("language", map_texts(predict, result_type, _SLICE_BYTES))
