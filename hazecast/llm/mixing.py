"""Resample sources to meet token targets using entropy balancing.

Of all sampling rates that meet the targets, those closest to uniform sampling in relative entropy have the form

    rate = min(max_rate, exp(multiplier[source] + slopes . features))

where the multipliers and slopes minimize the convex dual, solved with Newton's method. The source block of the
Hessian is diagonal, so Spark eliminates it per source and only the small system for the slopes is collected to the
driver. This scales to as many sources as documents. The rates are then rounded to integer copy counts.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hazecast.llm.columns import group_key, uniform
from hazecast.llm.frames import broadcast_if_small, materialize_lookup
from hazecast.session import materialize

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 50

# A capped rate has zero curvature. Retain this fraction to keep the Newton system nonsingular.
_CAPPED_CURVATURE = 0.01

# Rates are rounded per lot: a source's documents with the same hash bucket and quantized fractional rate (level).
_BUCKETS = 1024
_LEVELS = 16


def compute_capped_targets(
    sources: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Add a ``target`` column to a checkpointed DataFrame of per-source ``tokens`` and ``weight``.

    Allocates ``budget`` times the total token count in proportion to weight. Each source is capped at ``max_rate``
    times its own tokens, and the excess is redistributed by weight until no source exceeds its cap.
    """
    token_cap = max_rate * col("tokens").cast("double")
    weight = col("weight")
    tokens_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = tokens_per_weight * weight > token_cap
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                budget * F.sum("tokens")
                - F.sum(when(is_capped, token_cap).otherwise(0))
            ).alias("tokens_left"),
            F.sum(when(~is_capped, weight)).alias("weight_left"),
        ).first()
        if totals.n_full <= n_capped or not totals.weight_left:
            return sources.withColumn(
                "target", least(tokens_per_weight * weight, token_cap)
            )
        tokens_per_weight = totals.tokens_left / totals.weight_left
        n_capped = totals.n_full


def _dot(values: Column, weights: Sequence[float]) -> Column:
    return sum(
        (values[i] * float(weight) for i, weight in enumerate(weights)), lit(0.0)
    )


def _sums(terms: Sequence[Column]) -> Column:
    return array(*map(F.sum, terms)).cast("array<double>")


def _sampling_rate(slopes: np.ndarray, max_rate: float) -> Column:
    """Return the exponentially tilted sampling rate, or 0 for a source without a multiplier."""
    return least(
        lit(float(max_rate)),
        zeroifnull(exp(col("multiplier") + _dot(col("features"), slopes))),
    )


def _derivatives(
    token_counts: DataFrame, multipliers: DataFrame, slopes: np.ndarray, max_rate: float
) -> DataFrame:
    """Compute each source's contribution to the gradient and Hessian of the dual."""
    rate = _sampling_rate(slopes, max_rate)
    features = [col("features")[i] for i in range(len(slopes))]
    sampled_tokens = col("tokens") * rate
    curvature = sampled_tokens * when(rate < max_rate, 1.0).otherwise(_CAPPED_CURVATURE)
    return (
        token_counts.join(broadcast_if_small(multipliers), "source")
        .groupBy("source", "target", "multiplier")
        .agg(
            (col("target") - F.sum(sampled_tokens)).alias("shortfall"),
            F.sum(curvature).alias("curvature"),
            _sums([sampled_tokens * x for x in features]).alias("imbalance"),
            _sums([curvature * x for x in features]).alias("coupling"),
            _sums([curvature * x * y for x in features for y in features]).alias(
                "spread"
            ),
        )
    )


def _solve_dual(
    token_counts: DataFrame, targets: DataFrame, n_features: int, max_rate: float
) -> tuple[DataFrame, np.ndarray]:
    """Solve for the source multipliers and feature slopes with damped Newton steps, starting from uniform rates."""
    indices = range(n_features)
    coupling = col("coupling")
    source_step = col("shortfall") / col("curvature")
    reduced_hessian = [
        col("spread")[i * n_features + j] - coupling[i] * coupling[j] / col("curvature")
        for i in indices
        for j in indices
    ]
    feature_scales = token_counts.agg(
        count("*"), *(F.max(F.abs(col("features")[i])) for i in indices)
    ).first()[1:]

    multipliers = targets.withColumn("multiplier", lit(min(0.0, np.log(max_rate / 2))))
    slopes = np.zeros(n_features)
    for _ in range(_MAX_ITERATIONS):
        derivatives = materialize(
            _derivatives(token_counts, multipliers, slopes, max_rate)
        )
        system = derivatives.agg(
            F.max(F.abs("shortfall") / col("target")).alias("worst"),
            F.sum("target").alias("tokens"),
            _sums(
                [col("imbalance")[i] + coupling[i] * source_step for i in indices]
            ).alias("gradient"),
            _sums(reduced_hessian).alias("hessian"),
        ).first()
        if system.worst is None:
            return multipliers, slopes
        is_balanced = np.abs(system.gradient) <= _TOLERANCE * system.tokens * np.array(
            feature_scales
        )
        if system.worst <= _TOLERANCE and is_balanced.all():
            return multipliers, slopes

        # The dual is exponential, so damp a Newton step of length d to log(1 + d).
        step = (
            -np.linalg.pinv(np.reshape(system.hessian, (n_features, n_features)))
            @ system.gradient
        )
        if step_norm := np.abs(step) @ feature_scales:
            step *= np.log1p(step_norm) / step_norm
        delta = log1p(greatest(source_step, lit(-0.99))) - _dot(coupling, step) / col(
            "curvature"
        )
        multipliers = derivatives.select(
            "source", "target", (col("multiplier") + delta).alias("multiplier")
        )
        slopes = slopes + step
        if np.abs(slopes) @ feature_scales > -2 * np.log(_TOLERANCE):
            break
    raise ValueError("No rates meet both the targets and the feature means.")


def _select_lots_to_round_up(lots: Column) -> Column:
    """Return the IDs of the lots whose rate is rounded up.

    Applies randomized rounding from the largest lot to the smallest, adjusting each probability for the accumulated
    error. The random draw is overridden when the remaining lots could not compensate for it, so the final error is
    on the order of the smallest lots.
    """

    def make_state(
        selected: Column, deficit: Column, expected: Column, remaining: Column
    ) -> Column:
        return struct(
            selected.alias("chosen"),
            deficit.alias("due"),
            expected.alias("expected"),
            remaining.alias("left"),
        )

    def round_lot(acc: Column, lot: Column) -> Column:
        remaining = acc["left"] - lot["tokens"]
        excess = lot["tokens"] - acc["due"]
        shortfall = acc["due"] - remaining
        probability = (
            lot["expected"] / lot["tokens"]
            + (acc["due"] - acc["expected"]) / acc["left"]
        )
        round_up = when(greatest(excess, shortfall) > 0, excess < shortfall).otherwise(
            lot["draw"] < probability
        )
        selected = when(round_up, array_append(acc["chosen"], lot["lot"])).otherwise(
            acc["chosen"]
        )
        return make_state(
            selected,
            acc["due"] - round_up.cast("int") * lot["tokens"],
            acc["expected"] - lot["expected"],
            remaining,
        )

    initial_state = make_state(
        array().cast("array<int>"), col("expected"), col("expected"), col("tokens")
    )
    return aggregate(
        sort_array(lots, asc=False), initial_state, round_lot, lambda acc: acc["chosen"]
    )


def mix_sources(
    docs: DataFrame,
    targets: DataFrame | Callable[[DataFrame], DataFrame],
    size: Column,
    max_rate: int = 2,
    feature_means: Mapping[str, float] | None = None,
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Return each row as a ``document`` struct with its sampling ``rate`` and ``copies`` (the rate rounded up or down).

    ``targets`` is a DataFrame of ``(source, target)`` in the token unit of ``size``, or a function that builds one
    from ``(source, tokens)``. A null source is its own group, and a null size counts as 0. Sources with no positive
    target or no tokens get zero copies. Targets are capped at ``max_rate`` times the source's token count.

    ``feature_means`` also constrains the token-weighted mean of numeric columns in the mix, such as a quality score
    or a language indicator. Nulls are imputed with the target mean. Infeasible means raise ``ValueError``.

    Sampling is deterministic given ``seed`` and the ``identity`` columns, so reruns are reproducible and duplicate
    rows get the same number of copies.
    """
    centred = [
        zeroifnull(col(name).cast("double") - mean)
        for name, mean in (feature_means or {}).items()
    ]
    keyed_docs = docs.select(
        struct("*").alias("document"),
        col("source").alias("name"),
        group_key("source").alias("source"),
        array(*centred).cast("array<double>").alias("features"),
        pmod(xxhash64(lit(seed), *identity), _BUCKETS).alias("bucket"),
        zeroifnull(size).alias("tokens"),
    )
    token_counts = materialize(
        keyed_docs.groupBy("name", "source", "features", "bucket").agg(
            F.sum("tokens").alias("tokens")
        )
    )
    if not isinstance(targets, DataFrame):
        targets = targets(
            token_counts.groupBy(col("name").alias("source")).agg(
                F.sum("tokens").alias("tokens")
            )
        )
    token_counts = token_counts.filter(col("tokens") > 0).withColumn(
        "tokens", col("tokens").cast("double")
    )
    requested = targets.groupBy(group_key("source").alias("source")).agg(
        F.sum("target").alias("wanted")
    )
    caps = (
        token_counts.groupBy("source")
        .agg((max_rate * F.sum("tokens")).alias("ceiling"))
        .join(requested, "source")
    )
    capped_targets = caps.filter(col("wanted") > 0).select(
        "source", least("wanted", "ceiling").alias("target")
    )
    multipliers, slopes = _solve_dual(
        token_counts, materialize(capped_targets), len(centred), max_rate
    )

    rate = F.round(_sampling_rate(slopes, max_rate), 8)
    lot_id = (ceil(col("rate") % 1 * _LEVELS) * _BUCKETS + col("bucket")).cast("int")
    counts_with_rates = token_counts.join(
        broadcast_if_small(multipliers), "source"
    ).withColumn("rate", rate)
    lots = counts_with_rates.groupBy("source", "multiplier", lot_id.alias("lot")).agg(
        F.sum("tokens").alias("tokens"),
        F.sum(col("rate") % 1 * col("tokens")).alias("expected"),
    )
    needs_rounding = col("expected") > 0
    lot_struct = struct(
        "tokens", "lot", "expected", uniform(lit(seed), "source", "lot").alias("draw")
    )
    plans = lots.groupBy("source", "multiplier").agg(
        collect_list(when(needs_rounding, lot_struct)).alias("lots"),
        F.sum(when(needs_rounding, col("tokens"))).alias("tokens"),
        F.sum("expected").alias("expected"),
    )
    plans = materialize_lookup(
        plans.select(
            "source",
            "multiplier",
            _select_lots_to_round_up(col("lots")).alias("chosen"),
        )
    )

    copies = floor("rate") + when(array_contains("chosen", lot_id), 1).otherwise(0)
    docs_with_rates = keyed_docs.join(plans, "source", "left").withColumn("rate", rate)
    return docs_with_rates.select(
        "document", "rate", copies.cast("int").alias("copies")
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into ``copies`` rows per document, restoring the original columns."""
    return mixed.select(
        "document", explode(array_repeat(lit(0), col("copies")))
    ).select("document.*")
