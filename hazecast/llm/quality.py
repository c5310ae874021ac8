"""Quality filters with thresholds calibrated to bound the false rejection rate on good documents.

Two fixed rules drop texts that are too short or too repetitive. Thresholds for the other rules are learned per
stratum. A third of the labelled texts is used to fit a few candidate threshold sets, from strict to lenient. On the
held-out two thirds, an exact binomial test certifies the sets whose false rejection rate is within a given limit.
The tests are Bonferroni-corrected, so the guarantee holds across all strata, whichever certified set each one uses.

Everything here uses built-in SQL functions, and text metrics are computed per row without a shuffle.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hazecast.llm.columns import WORD_PATTERN, group_key, let, text_or_empty
from hazecast.llm.frames import broadcast_if_small, materialize_lookup
from hazecast.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

_STEPS = 40
_DISABLED_STEP = _STEPS + 1

# Cost of rejecting a good text relative to keeping a junk text. Each cost yields one candidate threshold set.
_FALSE_REJECTION_COSTS = (1, 8, 64)


@dataclass(frozen=True)
class Rule:
    """Rejects a text when the ratio ``measure / per`` crosses a threshold between ``strictest`` and ``mildest``."""

    name: str
    measure: str
    per: str
    strictest: float
    mildest: float

    def severity(self, measures: Column) -> Column:
        """Count the candidate thresholds the text fails. The threshold at ``step`` rejects ``severity > step``."""
        ratio = measures[self.measure] / greatest(measures[self.per], lit(1))
        n_failed = ceil(
            (ratio - self.strictest) / (self.mildest - self.strictest) * _STEPS
        )
        return greatest(lit(0), least(n_failed, lit(_DISABLED_STEP))).cast("int")

    def cutoff(self, step: Column) -> Column:
        return when(
            step < _DISABLED_STEP,
            self.strictest + step * (self.mildest - self.strictest) / _STEPS,
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.01, 1.0),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.1, 0.9),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.02, 0.2),
    Rule("capitals", "n_capitals", "word_chars", 0.1, 0.9),
    Rule("long_words", "word_chars", "n_words", 7.0, 27.0),
    Rule("short_words", "word_chars", "n_words", 4.0, 1.0),
)


def _repeated_starts(starts: Column, windows: Column) -> Column:
    """Return the sorted ``starts`` of ``windows`` that occur more than once. Sorting makes duplicates adjacent."""

    def get_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)["window"]
            next_window = get(sorted_windows, i + 1)["window"]
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    return let(
        sort_array(arrays_zip(windows.alias("window"), starts.alias("start"))),
        get_duplicate_starts,
    )


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(new_word_counts, lit(0), lambda total, n: total + n)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. For speed, only windows that share a hash are compared as strings."""
    all_starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_window(start: Column) -> list[Column]:
        return [words[start + i] for i in range(WINDOW_WORDS)]

    def verify_repeats(starts: Column) -> Column:
        return _repeated_starts(
            starts, transform(starts, lambda start: concat_ws(" ", *get_window(start)))
        )

    def count_from_hashes(hashes: Column) -> Column:
        n_words = let(
            let(_repeated_starts(all_starts, hashes), verify_repeats),
            _count_covered_words,
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_words).otherwise(0)

    all_hashes = transform(all_starts, lambda start: xxhash64(*get_window(start)))
    return when(
        size(words) > WINDOW_WORDS, let(all_hashes, count_from_hashes)
    ).otherwise(0)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add a ``measures`` struct of text metrics. All counts are 0 for a null or empty text.

    - ``n_words``: words
    - ``word_chars``: code points in words
    - ``n_symbols``: occurrences of any of ``#*$%&|<>``
    - ``n_capitals``: uppercase letters
    - ``n_lines``: lines containing a word
    - ``n_dup_lines``: lines containing a word that duplicate an earlier line
    - ``n_repeat_words``: words in a 5-gram that occurs more than once
    - ``fingerprint``: hash of the text
    """
    text = text_or_empty()

    def build_measures(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(regexp_replace(text, r"[^#*$%\&|<>]+", "")),
            "n_capitals": length(regexp_replace(text, r"\P{Lu}+", "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "fingerprint": xxhash64(text),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measures = let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_measures(words, lines)),
    )
    return docs.withColumn("measures", measures)


def fails_fixed_rules() -> Column:
    n_words = col("measures.n_words")
    n_repeated = col("measures.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def binomial_tail(max_successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF at ``max_successes``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        log_total = greatest(acc["total"], log_term) + log1p(
            exp(-F.abs(acc["total"] - log_term))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    log_p0 = trials * math.log1p(-probability)
    log_sum = aggregate(
        sequence(lit(1), max_successes),
        struct(log_p0.alias("term"), log_p0.alias("total")),
        add_term,
    )
    return exp(when(max_successes > 0, log_sum["total"]).otherwise(log_p0))


def _propose_thresholds(examples: DataFrame) -> DataFrame:
    """Return candidate threshold ``steps`` for each stratum and false rejection cost.

    Each rule uses the midpoint of its highest-gain steps, or is disabled if no step has a positive gain.
    """
    severities = examples.select(
        "key", "good", posexplode("severities").alias("rule", "severity")
    )
    histogram = severities.groupBy("key", "rule", "severity", "good").count()
    search_grid = histogram.withColumn(
        "step", explode(sequence(lit(0), lit(_STEPS)))
    ).withColumn("price", explode(lit(list(_FALSE_REJECTION_COSTS))))
    rejection_gain = col("count") * when(col("good"), -col("price")).otherwise(1)
    gain = F.sum(when(col("severity") > col("step"), rejection_gain).otherwise(0))
    gains = search_grid.groupBy("key", "price", "rule", "step").agg(gain.alias("gain"))

    strictest, mildest = (
        max_by("step", struct("gain", sign * col("step"))) for sign in (-1, 1)
    )
    step = (
        when(F.max("gain") > 0, ceil((strictest + mildest) / 2))
        .otherwise(_DISABLED_STEP)
        .cast("int")
    )
    best_steps = gains.groupBy("key", "price", "rule").agg(step.alias("step"))
    ordered_steps = sort_array(collect_list(struct("rule", "step")))["step"]
    return best_steps.groupBy("key", "price").agg(ordered_steps.alias("steps"))


def fit_thresholds(
    measured_docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row per ``stratum`` with certified ``cutoffs`` (null for disabled rules) and holdout statistics.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for junk). With probability ``confidence``, the learned
    rules in every stratum reject at most ``max_false_rejection`` of the good texts that pass the fixed rules.
    Strata with too few labels to certify this are omitted. Null labels are ignored, a document with both labels
    counts as good, duplicate texts count once, and a null stratum is its own group.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(col("quality").cast("int")) > 0).alias("good"))
        .dropna()
    )
    texts = measured_docs.filter(~fails_fixed_rules()).select(
        "doc_id",
        col(stratum).alias("stratum"),
        group_key(stratum).alias("key"),
        "measures.fingerprint",
        array(*(rule.severity(col("measures")) for rule in RULES)).alias("severities"),
    )
    examples = materialize(texts.join(doc_labels, "doc_id").drop("doc_id").distinct())
    is_train = pmod("fingerprint", 3) == 0
    candidates = materialize(_propose_thresholds(examples.filter(is_train)))
    corrected_alpha = (1 - confidence) / max(candidates.count(), 1)

    is_good = col("good")
    is_rejected = array_contains(
        zip_with("severities", "steps", lambda severity, step: severity > step), True
    )
    holdout = examples.filter(~is_train).join(broadcast_if_small(candidates), "key")
    holdout_counts = holdout.groupBy("stratum", "price", "steps").agg(
        count_if(is_good).alias("n_good"),
        count_if(is_good & is_rejected).alias("good_rejected"),
        count_if(~is_good & ~is_rejected).alias("junk_kept"),
    )
    tested = holdout_counts.withColumn(
        "p_value",
        binomial_tail(col("good_rejected"), col("n_good"), max_false_rejection),
    )
    candidate_stats = struct("steps", "n_good", "good_rejected", "junk_kept", "p_value")
    error_sort_key = struct(col("good_rejected") + col("junk_kept"), -col("price"))
    certified = tested.filter(col("p_value") <= corrected_alpha)
    best = certified.groupBy("stratum").agg(
        min_by(candidate_stats, error_sort_key).alias("set")
    )
    cutoffs = struct(
        *(
            rule.cutoff(col("set.steps")[i]).alias(rule.name)
            for i, rule in enumerate(RULES)
        )
    )
    return best.select("stratum", cutoffs.alias("cutoffs"), "set.*")


def apply_thresholds(
    measured_docs: DataFrame, thresholds: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``base_failed`` (fails a fixed rule), ``failed_rules`` (names of the learned rules it fails) and ``kept``.

    Only the fixed rules apply in a stratum without thresholds.
    """
    steps = materialize_lookup(
        thresholds.select(group_key("stratum").alias("key"), "steps")
    )
    row = struct("*").dropFields("base_failed", "failed_rules", "kept")
    keyed_docs = measured_docs.select(
        row.alias("row"), "measures", group_key(stratum).alias("key")
    )
    failures = (
        when(rule.severity(col("measures")) > col("steps")[i], rule.name)
        for i, rule in enumerate(RULES)
    )
    flagged_docs = keyed_docs.join(steps, "key", "left").withColumns(
        {
            "base_failed": fails_fixed_rules(),
            "failed_rules": array_compact(array(*failures)),
        }
    )
    passes_all_rules = ~col("base_failed") & (size("failed_rules") == 0)
    return flagged_docs.select(
        "row.*", "base_failed", "failed_rules", passes_all_rules.alias("kept")
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", **fit_kwargs: float
) -> DataFrame:
    """Return the rows that pass the fixed rules and the rules fitted on ``labels``. Each text is measured once."""
    packed_docs = docs.select(
        struct("*").alias("document"), "doc_id", "text", col(stratum).alias("stratum")
    )
    measured_docs = materialize(measure_texts(packed_docs).drop("text"))
    thresholds = fit_thresholds(measured_docs, labels, "stratum", **fit_kwargs)
    return (
        apply_thresholds(measured_docs, thresholds, "stratum")
        .filter("kept")
        .select("document.*")
    )
