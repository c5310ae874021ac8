"""Expanding-window cross-validation folds with cut-offs shared by all stations.

The distinct timestamps are divided into ``n_folds + 1`` equal blocks, with the remainder added to the first.
Each fold tests on one of the later blocks and trains on everything before it.
"""

import operator
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    percentile_approx,
    pmod,
    row_number,
    struct,
    unix_micros,
    when,
)

from hazecast.columns import TIMESTAMP
from hazecast.errors import NotEnoughData
from hazecast.functions.times import from_epoch_micros

N_FOLDS = 5
NO_GAP = timedelta(0)

# One day, one minute and 50 ms, in microseconds. The smallest bucket cannot exceed the per-task ranking limit.
_BUCKET_WIDTHS = (86_400_000_000, 60_000_000, 50_000)
_MAX_RANKED_PER_TASK = 100_000


@dataclass(frozen=True)
class Fold:
    """A train/test split. Training rows precede ``test_start`` by more than ``gap``."""

    number: int
    test_start: datetime
    test_end: datetime
    gap: timedelta = NO_GAP

    @property
    def trains(self) -> Column:
        return col(TIMESTAMP) < self.test_start - self.gap

    @property
    def tests(self) -> Column:
        return col(TIMESTAMP).between(self.test_start, self.test_end)


def _require_timestamps(count: int, n_folds: int) -> None:
    if count <= n_folds:
        raise NotEnoughData(
            f"{n_folds} folds need at least {n_folds + 1} distinct timestamps; found {count}."
        )


def _distinct_micros(df: DataFrame) -> DataFrame:
    return df.select(unix_micros(TIMESTAMP).alias("micros")).distinct()


def _bucket(width: int) -> Column:
    return (col("micros") - pmod("micros", width)).alias("bucket")


def _histogram(timestamps: DataFrame, width: int) -> dict[int, int]:
    return dict(sorted(timestamps.groupBy(_bucket(width)).count().collect()))


def _values_at(
    timestamps: DataFrame,
    positions: Sequence[int],
    histogram: dict[int, int],
    widths: Sequence[int],
) -> list[int]:
    """Return the timestamps at ``positions`` in sorted order. ``histogram`` must use bucket width ``widths[0]``."""
    width, *finer_widths = widths
    buckets = list(histogram)
    offsets = list(accumulate(histogram.values(), initial=0))
    indexes = [bisect_right(offsets, position) - 1 for position in positions]
    bucket_ranks = [
        (buckets[index], position - offsets[index])
        for index, position in zip(indexes, positions)
    ]
    sizes = {bucket: histogram[bucket] for bucket, _ in sorted(bucket_ranks)}
    candidates = timestamps.filter(_bucket(width).isin(list(sizes)))

    if finer_widths and max(sizes.values()) > _MAX_RANKED_PER_TASK:
        starts = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
        candidate_positions = [starts[bucket] + rank for bucket, rank in bucket_ranks]
        return _values_at(
            candidates,
            candidate_positions,
            _histogram(candidates, finer_widths[0]),
            finer_widths,
        )

    window = Window.partitionBy("bucket").orderBy("micros")
    ranked = candidates.select(_bucket(width), "micros").withColumn(
        "rank", row_number().over(window) - 1
    )
    predicates = (
        (col("bucket") == bucket) & (col("rank") == rank)
        for bucket, rank in bucket_ranks
    )
    lookup = {
        (row.bucket, row.rank): row.micros
        for row in ranked.filter(reduce(operator.or_, predicates)).collect()
    }
    return [lookup[key] for key in bucket_ranks]


def find_folds(
    df: DataFrame, n_folds: int = N_FOLDS, gap: timedelta = NO_GAP
) -> list[Fold]:
    """Compute exact fold boundaries, scanning ``df`` two to four times.

    To avoid a global sort, daily counts identify the days that contain cut-offs, and only those days'
    timestamps are ranked. Days with too many timestamps are first split into finer buckets.
    """
    timestamps = _distinct_micros(df)
    daily_counts = _histogram(timestamps, _BUCKET_WIDTHS[0])
    total = sum(daily_counts.values())
    _require_timestamps(total, n_folds)

    test_size = total // (n_folds + 1)
    starts = range(total - n_folds * test_size, total, test_size)
    positions = [*starts, *(start + test_size - 1 for start in starts)]
    bounds = [
        from_epoch_micros(value)
        for value in _values_at(timestamps, positions, daily_counts, _BUCKET_WIDTHS)
    ]
    return [
        Fold(index + 1, bounds[index], bounds[n_folds + index], gap)
        for index in range(n_folds)
    ]


def time_series_folds(
    df: DataFrame, n_folds: int = N_FOLDS, gap: timedelta = NO_GAP
) -> DataFrame:
    """Explode each row into one row per ``fold`` that uses it, with ``role`` set to ``train`` or ``test``."""
    roles = [
        struct(
            lit(fold.number).alias("fold"),
            when(fold.trains, "train").when(fold.tests, "test").alias("role"),
        )
        for fold in find_folds(df, n_folds, gap)
    ]
    return df.select("*", inline(array(*roles))).filter(col("role").isNotNull())


def approx_fold_bounds(
    df: DataFrame, n_folds: int = N_FOLDS, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each fold's ``test_start`` with a quantile sketch and return it with the exact count of earlier rows.

    The rank error of a cut-off is at most about ``1 / accuracy`` times the number of distinct timestamps.
    """
    fractions = [fold_number / (n_folds + 1) for fold_number in range(1, n_folds + 1)]
    total, cutoffs = (
        _distinct_micros(df)
        .agg(F.count("*"), percentile_approx("micros", fractions, accuracy))
        .first()
    )
    _require_timestamps(total, n_folds)
    bounds = [
        struct(
            lit(fold_number).alias("fold"),
            lit(start).alias("test_start"),
            count_if(col(TIMESTAMP) < start).alias("n_train"),
        )
        for fold_number, start in enumerate(map(from_epoch_micros, cutoffs), 1)
    ]
    return df.agg(array(*bounds).alias("bounds")).select(inline("bounds"))
