"""Distributed training and scoring of a hashed maximum-entropy language model on a full corpus.

The model in ``maxent`` gives each token's probability conditioned on the preceding tokens. Tokens are identified by
64-bit hashes. The vocabulary is open and stays in a DataFrame: only the most frequent ("listed") words are broadcast.
In training and scoring, occurrences of unlisted words are shuffled with their contexts to their bucket's partition.

Training runs one epoch of synchronous gradient steps on increasingly large splits of the corpus. In each step, tasks
compute observed and expected feature counts, a shuffle aggregates them by weight shard, and only the weight update
is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from hazecast.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    iter_slices,
    sum_per_item,
)
from hazecast.llm.columns import let, uniform, text_or_empty
from hazecast.llm.maxent import (
    BRANCHES,
    END_SLOT,
    END_TOKEN,
    FEATURES,
    N_SLOTS,
    N_WORD_SLOTS,
    SLOT_FEATURES,
    SMOOTHING,
    MaxEnt,
    TokenPaths,
    Tokens,
    SoftmaxTrees,
    empty_aligned,
    assign_buckets,
    build_trees,
    build_bucket_trees,
    assign_slots,
    tokenize,
)
from hazecast.session import materialize, compute_num_partitions

# Number of weight shards, and the maximum number of partial counts merged at each node of the tree aggregation.
_SHARDS, _FAN_IN = 64, 500

_COUNTING_BYTES = 8 * 1024**2
_TOKENS_PER_RUN = 400_000

# A gradient task emits counts for all weights, so it needs enough tokens to amortize that while keeping retries cheap.
_MIN_TOKENS_PER_TASK = 2_000_000
_MAX_TOKENS_PER_TASK = 50_000_000

# Buckets and sections (groups of buckets a task loads at once) grow in number with the vocabulary, not in size.
_WORDS_PER_BUCKET = 200
_WORDS_PER_SECTION = 10_000

# Unlisted words and their occurrences are shuffled as arrays of these records, one array per section and slice.
_WORD = np.dtype([("bucket", "i4"), ("token", "i8"), ("count", "i8")])
_OCCURRENCE = np.dtype(
    [
        ("bucket", "i4"),
        ("row", "i8"),
        ("token", "i8"),
        ("contexts", "u4", len(FEATURES + SLOT_FEATURES)),
    ]
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Training settings for a model with ``16 * 2 ** hash_bits`` weights. Each of the ``steps`` doubles the data seen.

    A weight's update is ``learning_rate`` times the log ratio of its observed and expected counts, which acts as a
    curvature-scaled gradient. ``damping`` is added to both counts to keep rare features from overfitting.

    At most ``max_listed_words`` words are broadcast. The rest are trained the same way, after a shuffle.
    """

    hash_bits: int = 18
    steps: int = 5
    learning_rate: float = 0.4
    damping: float = 8.0
    max_listed_words: int = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on ``n_tokens`` tokens, with a vocabulary size of ``n_distinct``.

    ``unlisted`` holds the ``n_unlisted`` bucketed words as packed records. ``trees`` is a broadcast copy of
    ``maxent`` without its weights.
    """

    unlisted: DataFrame
    n_tokens: int
    n_distinct: int
    n_unlisted: int
    maxent: MaxEnt
    trees: Broadcast


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in map(tokenize, iter_slices(batch["text"], _COUNTING_BYTES)):
            yield pa.record_batch(
                {
                    "token": tokens.hashes,
                    "ending": tokens.endings,
                    "count": np.bincount(tokens.ids),
                }
            )
    # The worker is reused for gradient steps, which need this memory outside Arrow's pool.
    pa.default_memory_pool().release_unused()


def _split_vocabulary(vocabulary: DataFrame, limit: int) -> tuple[pa.Table, DataFrame]:
    """Split the end token and up to ``limit`` most frequent words from the rest, using a histogram for the cutoff."""
    count_bin = floor(8 * log2("count"))
    is_word = col("token") != END_TOKEN
    histogram = sorted(
        vocabulary.filter(is_word).groupBy(count_bin).agg(count("*")).collect(),
        reverse=True,
    )
    totals = np.cumsum([n for _, n in histogram])
    cutoff_bin = max(
        (row[0] for row, total in zip(histogram, totals) if total > limit), default=-1
    )
    is_unlisted = is_word & (count_bin <= cutoff_bin)
    return vocabulary.filter(~is_unlisted).toArrow(), vocabulary.filter(is_unlisted)


def _assign_buckets(unlisted: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return the words with their ``bucket``, and per-slot bucket offsets. Each slot has a bucket for unknown words."""
    sizes = np.zeros(N_SLOTS, np.int64)
    for suffix_slot, size in unlisted.groupBy("ending").count().collect():
        sizes[suffix_slot] = size
    offsets = N_SLOTS + lengths_to_offsets(sizes // _WORDS_PER_BUCKET + 1)

    def compute_buckets(tokens: pa.Array, suffix_slots: pa.Array) -> pa.Array:
        return pa.array(
            assign_buckets(tokens.to_numpy(), suffix_slots.to_numpy(), offsets)
        )

    return (
        unlisted.select(
            arrow_udf(compute_buckets, "long")("token", "ending").alias("bucket"),
            "token",
            "count",
        ),
        offsets,
    )


def _init_unigram_model(
    listed: pa.Table, bucket_stats: pa.Table, bucket_offsets: np.ndarray, hash_bits: int
) -> MaxEnt:
    """Initialize a unigram model with zero weights and a dedicated slot for each of the most frequent words.

    ``bucket_stats`` contains ``n_words`` and ``n_tokens`` for each non-empty ``bucket``.
    """
    listed = listed.sort_by([("count", "descending"), ("token", "ascending")])
    tokens, suffix_slots, counts = (
        listed[name].to_numpy() for name in ("token", "ending", "count")
    )
    words = tokens[tokens != END_TOKEN][: N_WORD_SLOTS - 1].copy()
    # The end token is required even if the training corpus is empty.
    if END_TOKEN not in tokens:
        tokens = np.append(tokens, END_TOKEN)
        suffix_slots = np.append(suffix_slots, END_SLOT)
        counts = np.append(counts, 0)

    buckets = np.arange(bucket_offsets[N_WORD_SLOTS], bucket_offsets[-1])
    bucket, n_words, n_tokens = (
        bucket_stats[name].to_numpy() for name in ("bucket", "n_words", "n_tokens")
    )
    bucket_counts = np.bincount(
        bucket - buckets[0], n_tokens + SMOOTHING * n_words, len(buckets)
    )

    slots = np.append(
        assign_slots(tokens, suffix_slots, words),
        N_WORD_SLOTS + parent_indices(bucket_offsets[N_WORD_SLOTS:]),
    )
    smoothed = np.append(counts, bucket_counts) + SMOOTHING
    slot_tree = build_trees(
        np.zeros(N_SLOTS, int),
        np.arange(N_SLOTS),
        np.bincount(slots, smoothed, N_SLOTS),
    )
    class_trees = build_trees(slots, np.append(tokens, buckets), smoothed)
    return MaxEnt(
        words,
        bucket_offsets,
        slot_tree,
        class_trees,
        np.zeros((2**hash_bits, BRANCHES), np.float32),
    )


def _pack(kind: np.dtype, n_unlisted: int, **fields: np.ndarray) -> dict[str, pa.Array]:
    """Serialize records of dtype ``kind`` into ``section`` and ``records`` columns, one row per non-empty section."""
    sections = fields["bucket"] % (n_unlisted // _WORDS_PER_SECTION + 1)
    order = np.argsort(sections, kind="stable")
    records = np.empty(len(sections), kind)
    for name, values in fields.items():
        records[name] = values[order]
    sections, sizes = np.unique(sections, return_counts=True)
    packed = [
        records[start:stop].tobytes()
        for start, stop in pairwise(lengths_to_offsets(sizes))
    ]
    return {
        "section": pa.array(sections, pa.int64()),
        "records": pa.array(packed, pa.binary()),
    }


def _pack_unlisted(
    model: MaxEnt,
    tokens: Tokens,
    paths: TokenPaths,
    row_ids: np.ndarray,
    n_unlisted: int,
) -> dict:
    """Serialize occurrences of unlisted tokens, skipping empty buckets, where the unknown word has probability 1."""
    indices = np.flatnonzero(paths.unlisted)
    indices = indices[model.class_trees.counts[paths.leaves[indices]] > SMOOTHING]
    return _pack(
        _OCCURRENCE,
        n_unlisted,
        bucket=model.class_trees.tokens[paths.leaves[indices]],
        row=row_ids[parent_indices(tokens.offsets)[indices]],
        token=tokens.hashes[tokens.ids[indices]],
        contexts=paths.contexts[:, indices].T,
    )


def _partition_by_section(
    words: DataFrame, occurrences: DataFrame, n_unlisted: int
) -> DataFrame:
    """Co-partition packed words and occurrences by section, sorting each section's words first."""
    combined_df = words.withColumnRenamed("records", "words").unionByName(
        occurrences, allowMissingColumns=True
    )
    n_partitions = compute_num_partitions(
        words.sparkSession, n_unlisted, _WORDS_PER_SECTION
    )
    return combined_df.repartition(n_partitions, "section").sortWithinPartitions(
        "section", isnull("words")
    )


def _build_trees_from_packed(packed: list[bytes]) -> SoftmaxTrees:
    words = np.frombuffer(b"".join(packed), _WORD)
    return build_bucket_trees(words["bucket"], words["token"], words["count"])


def _unpack(packed: pa.Array) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(b"".join(chunk.to_pylist()), _OCCURRENCE)
        for chunk in iter_slices(packed.drop_null())
        if len(chunk)
    )


def _read_sections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[SoftmaxTrees, np.ndarray]]:
    """Yield slices of the occurrences from ``_partition_by_section``, each paired with its section's trees."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch["section"].to_numpy(), prepend=-1))
            yield from (
                batch[start:stop]
                for start, stop in pairwise([*starts.tolist(), len(batch)])
            )

    for _, section_runs in groupby(iter_runs(), lambda run: run["section"][0].as_py()):
        words, trees = [], None
        for run in section_runs:
            words += run["words"].drop_null().to_pylist()
            for occurrences in _unpack(run["records"]):
                trees = trees or _build_trees_from_packed(words)
                yield trees, occurrences


def _compress(values: np.ndarray) -> bytes:
    """Losslessly compress float32 values, grouping their bytes by significance to improve the compression ratio."""
    planes = (
        np.ascontiguousarray(values, np.float32)
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes()
    )
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def _decompress(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True),
        np.uint8,
    )
    values = empty_aligned((len(planes) // 4,))
    np.stack(planes.reshape(4, -1), axis=1, out=values.view(np.uint8).reshape(-1, 4))
    return values


class _BroadcastModel(NamedTuple):
    """Broadcast variables for a model. The ``trees`` never change, so they are broadcast only once."""

    trees: Broadcast
    packed_weights: Broadcast

    def weights(self) -> np.ndarray:
        return _decompress(self.packed_weights.value).reshape(-1, BRANCHES)

    def model(self) -> MaxEnt:
        return replace(self.trees.value, weights=self.weights())


class _CountAccumulator:
    """Sums a task's observed and expected counts in blocks, as a large float32 total loses small probabilities."""

    def __init__(self, shape: tuple[int, ...]):
        self._total = np.zeros((2, *shape), np.float32)
        self._run = empty_aligned((2, *shape))
        self._run.fill(0)
        self._n_tokens = 0

    def room_for(self, n_tokens: int) -> np.ndarray:
        if self._n_tokens >= _TOKENS_PER_RUN:
            self._total += self._run
            self._run.fill(0)
            self._n_tokens = 0
        self._n_tokens += n_tokens
        return self._run

    def shards(self) -> Iterator[pa.RecordBatch]:
        self._total += self._run
        for shard, shard_counts in enumerate(np.split(self._total, _SHARDS, axis=1)):
            yield pa.record_batch(
                {"shard": [shard], "counts": [_compress(shard_counts)]}
            )
        pa.default_memory_pool().release_unused()


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    partial_counts = (
        _decompress(packed.as_py()) for batch in batches for packed in batch["counts"]
    )
    return sum(counts.astype(float) for counts in partial_counts)


def _gradient_step(
    texts: DataFrame,
    n_text_tasks: int,
    sections: DataFrame,
    n_section_tasks: int,
    broadcast_model: _BroadcastModel,
    config: LanguageModelConfig,
) -> np.ndarray:
    """Compute the weight update from ``texts`` and the ``sections`` that hold their unlisted words."""

    def count_text_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.model()
        accumulator = _CountAccumulator(model.weights.shape)
        for tokens in (
            tokenize(chunk) for batch in batches for chunk in iter_slices(batch["text"])
        ):
            model.add_counts(tokens, *accumulator.room_for(len(tokens.ids)))
        yield from accumulator.shards()

    def count_section_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights = broadcast_model.weights()
        accumulator = _CountAccumulator(weights.shape)
        for trees, occurrences in _read_sections(batches):
            leaves, _ = trees.leaves(occurrences["token"], occurrences["bucket"])
            trees.add_counts(
                weights,
                leaves,
                occurrences["contexts"].T.copy(),
                *accumulator.room_for(len(leaves)),
            )
        yield from accumulator.shards()

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard, group = ([part.as_py()] for part in key)
        yield pa.record_batch(
            {
                "shard": shard,
                "group": group,
                "counts": [_compress(_sum_batches(batches))],
            }
        )

    def compute_update(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        observed, expected = _sum_batches(batches).reshape(2, -1) + config.damping
        delta = config.learning_rate * np.log(observed / expected)
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "change": [delta.astype(np.float32).tobytes()]}
        )

    counts_df = texts.coalesce(n_text_tasks).mapInArrow(
        count_text_features, "shard long, counts binary"
    )
    if n_section_tasks:
        counts_df = counts_df.union(
            sections.coalesce(n_section_tasks).mapInArrow(
                count_section_features, counts_df.schema
            )
        )
    counts_df = counts_df.withColumn("group", spark_partition_id())
    n_groups = n_text_tasks + n_section_tasks
    while n_groups > _FAN_IN:
        groups = counts_df.withColumn("group", floor(col("group") / _FAN_IN)).groupBy(
            "shard", "group"
        )
        counts_df = groups.applyInArrow(
            merge_counts, "shard long, group long, counts binary"
        )
        n_groups = n_groups / _FAN_IN

    deltas = sorted(
        counts_df.groupBy("shard")
        .applyInArrow(compute_update, "shard long, change binary")
        .collect()
    )
    return np.frombuffer(b"".join(delta for _, delta in deltas), np.float32).reshape(
        -1, BRANCHES
    )


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train on all tokens in ``docs``. A null or empty text is a single end token; empty input gives a uniform model."""
    bounds = [0.5**i for i in reversed(range(config.steps))]
    step_col = let(
        uniform("doc_id", text_or_empty()),
        lambda draw: sum((draw >= bound).cast("int") for bound in bounds),
    )
    texts = docs.select(
        make_valid_utf8(text_or_empty()).alias("text"), step_col.alias("step")
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token long, ending int, count long"
    )
    token_counts = partial_counts.groupBy("token").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")
    )
    vocabulary = materialize(token_counts)
    n_tokens, n_distinct = vocabulary.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()

    listed, rare_words = _split_vocabulary(vocabulary, config.max_listed_words)
    bucketed, bucket_offsets = _assign_buckets(rare_words)
    bucket_stats = (
        bucketed.groupBy("bucket")
        .agg(count("*").alias("n_words"), F.sum("count").alias("n_tokens"))
        .toArrow()
    )
    n_unlisted, n_unlisted_tokens = (
        int(bucket_stats[name].to_numpy().sum()) for name in ("n_words", "n_tokens")
    )
    model = _init_unigram_model(listed, bucket_stats, bucket_offsets, config.hash_bits)
    sc = docs.sparkSession.sparkContext
    trees = sc.broadcast(replace(model, weights=model.weights[:0]))

    def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _pack(
                    _WORD,
                    n_unlisted,
                    **{name: batch[name].to_numpy() for name in _WORD.names},
                )
            )

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in batch["step"].unique():
                for chunk in iter_slices(
                    batch["text"].filter(pc.equal(batch["step"], step))
                ):
                    tokens = tokenize(chunk)
                    row_ids = np.zeros(len(chunk), np.int64)
                    packed = _pack_unlisted(
                        trees.value,
                        tokens,
                        trees.value.paths(tokens),
                        row_ids,
                        n_unlisted,
                    )
                    yield pa.record_batch(
                        packed | {"step": pa.repeat(step, len(packed["section"]))}
                    )

    unlisted = materialize(
        bucketed.mapInArrow(pack_words, "section long, records binary")
    )
    occurrences = texts.mapInArrow(
        pack_occurrences, "section long, records binary, step int"
    )
    sections = _partition_by_section(unlisted, occurrences, n_unlisted)
    if n_unlisted:
        sections = materialize(sections)

    def compute_num_tasks(n_step_tokens: float) -> int:
        n_cores = sc.defaultParallelism
        return int(
            max(
                min(n_cores, n_step_tokens // _MIN_TOKENS_PER_TASK),
                n_step_tokens // _MAX_TOKENS_PER_TASK + 1,
            )
        )

    for step, (start, stop) in enumerate(pairwise([0.0, *bounds])):
        in_step = col("step") == step
        broadcast_model = _BroadcastModel(trees, sc.broadcast(_compress(model.weights)))
        delta = _gradient_step(
            texts.filter(in_step).select("text"),
            compute_num_tasks(n_tokens * (stop - start)),
            sections.filter(in_step | isnotnull("words")),
            compute_num_tasks(n_unlisted_tokens * (stop - start)) if n_unlisted else 0,
            broadcast_model,
            config,
        )
        broadcast_model.packed_weights.destroy()
        if len(delta):
            model = replace(model, weights=model.weights + delta)
    return LanguageModel(unlisted, n_tokens, n_distinct, n_unlisted, model, trees)


def _compute_unlisted_corrections(
    occurrences: DataFrame,
    model: LanguageModel,
    broadcast_model: _BroadcastModel,
    max_broadcast_tokens: int,
) -> DataFrame:
    """Compute unlisted tokens' contributions to ``n_known``, ``log_counts`` and ``score`` as partial sums per ``row``."""
    schema = "row long, n_known long, log_counts double, score double"

    def compute_corrections(
        chunks: Iterator[tuple[SoftmaxTrees, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        weights = broadcast_model.weights()
        for trees, records in chunks:
            leaves, is_unknown = trees.leaves(records["token"], records["bucket"])
            row_ids, row_index = np.unique(records["row"], return_inverse=True)
            sums = {
                "n_known": np.bincount(row_index[~is_unknown], minlength=len(row_ids)),
                "log_counts": np.bincount(
                    row_index, np.log10(trees.counts[leaves] / SMOOTHING)
                ),
                "score": np.bincount(
                    row_index,
                    trees.log10_chances(weights, leaves, records["contexts"].T.copy()),
                ),
            }
            yield pa.record_batch({"row": row_ids, **sums})

    if model.n_unlisted > max_broadcast_tokens:
        sections = _partition_by_section(model.unlisted, occurrences, model.n_unlisted)
        return sections.mapInArrow(
            lambda batches: compute_corrections(_read_sections(batches)), schema
        )

    all_trees = _build_trees_from_packed(
        [row.records for row in model.unlisted.collect()]
    )
    return occurrences.mapInArrow(
        lambda batches: compute_corrections(
            (all_trees, records)
            for batch in batches
            for records in _unpack(batch["records"])
        ),
        schema,
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, max_broadcast_tokens: int = 500_000
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, in-vocabulary count ``n_known``, and two log10 probabilities.

    ``score`` comes from the full model and ``unigram_score`` from the smoothed counts alone. A null or empty text is
    a single end token. If there are at most ``max_broadcast_tokens`` unlisted words, they are also sent to every
    task, which avoids their shuffle without changing the result.
    """
    broadcast_model = _BroadcastModel(
        model.trees,
        docs.sparkSession.sparkContext.broadcast(_compress(model.maxent.weights)),
    )
    n_unlisted = model.n_unlisted

    def score_slice(maxent: MaxEnt, texts: pa.Array, keys: pa.RecordBatch) -> pa.Table:
        """Return one row per text, treating unlisted tokens as unknown, followed by those tokens' packed rows."""
        tokens = tokenize(texts)
        paths = maxent.paths(tokens)
        counts = np.where(
            paths.unlisted, SMOOTHING, maxent.class_trees.counts[paths.leaves]
        )
        totals = {
            "doc_id": keys["doc_id"],
            "row": keys["row"],
            "n_tokens": np.diff(tokens.offsets),
            "n_known": np.diff(lengths_to_offsets(~paths.unlisted)[tokens.offsets]),
            "log_counts": sum_per_item(np.log10(counts), tokens.offsets),
            "score": sum_per_item(maxent.log10_chances(paths), tokens.offsets),
        }
        packed = _pack_unlisted(
            maxent, tokens, paths, keys["row"].to_numpy(), n_unlisted
        )
        return pa.concat_tables(
            [pa.table(totals), pa.table(packed)], promote_options="default"
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maxent = broadcast_model.model()
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                yield from score_slice(maxent, texts, batch[: len(texts)]).to_batches()
                batch = batch[len(texts) :]
        pa.default_memory_pool().release_unused()

    row_id = monotonically_increasing_id().alias("row")
    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select("doc_id", row_id, text)
    result_ddl = "row long, n_tokens long, n_known long, log_counts double, score double, section long, records binary"
    schema = StructType(
        [
            StructField("doc_id", texts.schema[0].dataType),
            *StructType.fromDDL(result_ddl),
        ]
    )
    scored_df = materialize(texts.mapInArrow(score_partition, schema))

    occurrences = scored_df.filter(isnull("row")).select("section", "records")
    sums = [
        F.sum(name).alias(f"more_{name}") for name in ("n_known", "log_counts", "score")
    ]
    corrections = (
        _compute_unlisted_corrections(
            occurrences, model, broadcast_model, max_broadcast_tokens
        )
        .groupBy("row")
        .agg(*sums)
    )

    def apply_correction(name: str) -> Column:
        return col(name) + zeroifnull(f"more_{name}")

    log_total = float(np.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1)))
    text_scores = scored_df.filter(isnotnull("row"))
    return text_scores.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        apply_correction("n_known").alias("n_known"),
        (apply_correction("log_counts") - col("n_tokens") * log_total).alias(
            "unigram_score"
        ),
        apply_correction("score").alias("score"),
    )
