"""Predefined queries that apply each corpus operator to the full ``documents`` table of a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text), each stored as ``<table>.parquet``. Queries that train a model exclude one fold of the
documents from training and flag it as ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from hazecast.llm import (
    decontamination,
    language_id,
    language_model,
    mixing,
    pii,
    quality,
    secret_scan,
    toxicity,
)
from hazecast.llm.columns import group_key, in_fold, text_or_empty, word_count
from hazecast.llm.frames import materialize_lookup, number_rows
from hazecast.llm.near_duplicates import near_duplicate_classes
from hazecast.llm.sharding import assign_shards
from hazecast.session import materialize

# Production mix: weights are assigned round-robin to sources in alphabetical order. The budget is 1.5x the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

N_SHARDS = 40


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _span_report(
    spans: Column, base_spans: Column, kinds: tuple[str, ...]
) -> list[Column]:
    """Return per-kind counts and a checksum of ``base_spans``, plus all ``spans`` serialized as ``kind:start:end``."""

    def serialize(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_kind, kinds),
        sha2(serialize(base_spans), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, sorted by kind and start. Counts and checksum exclude discovered spans."""

    def with_sort_key(span: Column) -> Column:
        return struct(
            array_position(lit(list(pii.KINDS)), span.kind),
            span.start,
            span.alias("span"),
        )

    pii_df = pii.find_personal_data(read_corpus_table(spark, data_dir))
    pii_df = pii_df.select(
        "doc_id", sort_array(transform("spans", with_sort_key))["span"].alias("found")
    )
    seed_spans = F.filter("found", lambda span: ~span.discovered)
    n_discovered = (size("found") - size(seed_spans)).cast("long").alias("n_discovered")
    return pii_df.select(
        "doc_id", *_span_report(col("found"), seed_spans, pii.KINDS), n_discovered
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing an edit distance of up to 10% of the item's length."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add the production mix ``target`` to each ``(source, tokens)`` row. The null source is ranked last."""
    ranked_df, _ = number_rows(
        materialize(sizes), col("source").isNull(), col("source")
    )
    weight = lit(list(SOURCE_WEIGHTS))[
        (col("number") % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return mixing.compute_capped_targets(
        materialize(ranked_df.select("row.*", weight.alias("weight"))),
        MIX_BUDGET,
        MAX_REPEATS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words it contributes to the mix."""
    doc_sizes = materialize(
        read_corpus_table(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    targets = source_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("tokens"))
    )
    mixed_df = mixing.mix_sources(
        doc_sizes, targets, col("size"), MAX_REPEATS, identity=("doc_id", "size")
    )
    source_size = col("tokens").alias("source_size")
    source_lookup = materialize_lookup(
        targets.select(group_key("source").alias("key"), source_size, "target")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    keyed_df = mixed_df.select(
        "document.*", "rate", "copies", group_key("document.source").alias("key")
    )
    joined_df = keyed_df.join(source_lookup, "key")
    return joined_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by row count, and report each record's size and text checksum."""
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    # Balancing by row count reassigns rows when a shard is added, so grown_shard is unknown and left null.
    return assign_shards(materialize(records), N_SHARDS).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, sorted by start. Counts and checksum exclude linked weak matches."""
    secrets_df = secret_scan.find_secrets(read_corpus_table(spark, data_dir))
    strong_findings = F.filter("secrets", lambda finding: ~finding.weak)
    kinds = tuple(pattern.kind for pattern in secret_scan.SECRET_PATTERNS[:3])
    n_linked = (size("secrets") - size(strong_findings)).cast("long").alias("n_linked")
    return secrets_df.select(
        "doc_id", *_span_report(col("secrets"), strong_findings, kinds), n_linked
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on the labels of 80% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    score = col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log10 probabilities under a unigram baseline and the full model, both trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(1, 5)
    model = language_model.fit_language_model(docs.filter(~is_held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the fixed and certified per-language rules."""
    metrics_df = quality.measure_texts(read_corpus_table(spark, data_dir)).select(
        "doc_id", "lang", "measures"
    )
    metrics_df = materialize(metrics_df)
    thresholds = quality.fit_thresholds(
        metrics_df, read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = (
        f"measures.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return quality.apply_thresholds(metrics_df, thresholds).select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag unreliable predictions, training on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(2, 4)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_identifier(docs.filter(~is_held_out))
    )
    lang_pred = col("language.code").alias("lang_pred")
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        lang_pred,
        "language.score",
        "language.rejected",
    )
