"""Skew-aware, row-based window operations over station time series.

A window partitioned by station processes a station's entire history in one task. That is the cheapest plan
for typical stations, but it does not scale to a station that reports every few seconds. Rows are therefore
counted per station first to choose between two partitioning strategies:

* ``WholeSeries`` keeps a series in one partition. All steps share one shuffle and one sort.
* ``SplitSeries`` splits a series across partitions and gives each the context it needs from the others.

Both produce the same rows. Operators are written once against the ``Series`` interface and decorated with
``per_series``, which counts the rows and unions the two results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import wraps

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    when,
)

from hazecast.columns import STATION, TIMESTAMP
from hazecast.functions.times import epoch_hour
from hazecast.operators.frames import union_all
from hazecast.operators.stations import (
    MAX_IN_FILTER_STATIONS,
    split_by_station_ids,
    split_by_stations,
)
from hazecast.session import materialize, compute_num_partitions

# Stations whose row count exceeds this setting are split across partitions.
MAX_SERIES_ROWS = "spark.hazecast.maxSeriesRows"
DEFAULT_MAX_SERIES_ROWS = 250_000

# Stations that dominate a smaller input are also split, unless they are too small to cause a straggler task.
_SKEW_SHARE_THRESHOLD = 0.25
_MIN_SKEW_ROWS = 5_000

# Blocks are small enough to balance across tasks, and large enough to keep padding overhead at about 1%.
_BLOCK_ROWS = 4_000

_SLOT = "_slot"
_BLOCK = "_block"
_POSITION = "_position"

BlockTransform = Callable[[DataFrame, "WholeSeries"], DataFrame]


@dataclass(frozen=True)
class Series(ABC):
    """Partitioning strategy for order-dependent columns. Rows must be unique by ``keys`` and timestamp."""

    keys: tuple[str, ...] = (STATION,)

    def within(self, column: str) -> Series:
        """Return a copy of this strategy with ``column`` added to the partition keys."""
        return replace(self, keys=(*self.keys, column))

    def computed_once(self, df: DataFrame) -> DataFrame:
        """Checkpoint an expensive ``df`` if this strategy reads its input twice."""
        return df

    @abstractmethod
    def in_blocks(
        self, df: DataFrame, transform: BlockTransform, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Apply a ``transform`` that depends on at most ``before`` preceding and ``after`` following rows.

        ``transform`` receives a DataFrame and a series to pass to other operators. It may add or replace
        columns, and must preserve all others.
        """

    @abstractmethod
    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each series."""

    @abstractmethod
    def nearest(
        self, df: DataFrame, earlier: Mapping[str, str], later: Mapping[str, str]
    ) -> DataFrame:
        """Add forward-filled (``earlier``) and backward-filled (``later``) columns, with no fill limit.

        Both arguments map output column names to source column names.
        """

    def with_windows(
        self,
        df: DataFrame,
        exprs_fn: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window expressions that read at most ``before`` preceding and ``after`` following rows."""
        return self.in_blocks(
            df,
            lambda block_df, block: block_df.withColumns(exprs_fn(block.window)),
            before,
            after,
        )


@dataclass(frozen=True)
class WholeSeries(Series):
    """Strategy that uses plain Spark windows, for series known to be short."""

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(TIMESTAMP)

    def in_blocks(
        self, df: DataFrame, transform: BlockTransform, before: int = 0, after: int = 0
    ) -> DataFrame:
        return transform(df, self)

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(name, row_number().over(self.window).cast("long"))

    def nearest(
        self, df: DataFrame, earlier: Mapping[str, str], later: Mapping[str, str]
    ) -> DataFrame:
        window = self.window
        cumulative_frame = window.rowsBetween(Window.unboundedPreceding, 0)
        fill_exprs = {
            name: last(column, True).over(cumulative_frame)
            for name, column in earlier.items()
        }
        fill_exprs |= {
            name: coalesce(column, _next_non_null(column).over(window))
            for name, column in later.items()
        }
        return df.withColumns(fill_exprs)


@dataclass(frozen=True)
class SplitSeries(Series):
    """Strategy for skewed series that limits each window partition to one clock hour or one block.

    Row numbers and unbounded fills are computed within hourly slots, then combined with a summary that has
    one row per slot (at most 8,784 rows per station per year). Bounded windows run on blocks of
    ``block_rows`` consecutive rows, each padded with the rows it needs from neighbouring blocks.
    """

    block_rows: int = _BLOCK_ROWS
    n_partitions: int = 2

    def computed_once(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    def in_blocks(
        self, df: DataFrame, transform: BlockTransform, before: int = 0, after: int = 0
    ) -> DataFrame:
        def get_block_id(offset: int) -> Column:
            return floor(
                greatest(col(_POSITION) + (offset - 1), lit(0)) / self.block_rows
            )

        block_ids = sequence(get_block_id(-after), get_block_id(before))
        padded_df = self.numbered(df, _POSITION).withColumn(_BLOCK, explode(block_ids))
        block = WholeSeries((*self.keys, _BLOCK))
        result_df = transform(
            padded_df.repartition(self.n_partitions, *block.keys), block
        )
        return result_df.filter(col(_BLOCK) == get_block_id(0)).drop(_BLOCK, _POSITION)

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        row_offset = coalesce(F.sum("_n_rows").over(self._earlier_slots), lit(0))
        slotted_df = self._with_summary(
            df, [F.count("*").alias("_n_rows")], {"_rows_before": row_offset}
        )
        slotted_df = self._inside_slot.numbered(slotted_df, name)
        return slotted_df.withColumn(name, col(name) + col("_rows_before")).drop(
            _SLOT, "_rows_before"
        )

    def nearest(
        self, df: DataFrame, earlier: Mapping[str, str], later: Mapping[str, str]
    ) -> DataFrame:
        def ts_if_not_null(column: str) -> Column:
            return when(col(column).isNotNull(), col(TIMESTAMP))

        fill_cols = {name: f"_carried_{name}" for name in (*earlier, *later)}
        aggs = [
            max_by(column, ts_if_not_null(column)).alias(fill_cols[name])
            for name, column in earlier.items()
        ]
        aggs += [
            min_by(column, ts_if_not_null(column)).alias(fill_cols[name])
            for name, column in later.items()
        ]
        fills = {
            fill_cols[name]: last(fill_cols[name], True).over(self._earlier_slots)
            for name in earlier
        }
        fills |= {
            fill_cols[name]: _next_non_null(fill_cols[name]).over(self._slots)
            for name in later
        }

        filled_df = self._inside_slot.nearest(
            self._with_summary(df, aggs, fills), earlier, later
        )
        return filled_df.withColumns(
            {name: coalesce(name, fill_cols[name]) for name in fill_cols}
        ).drop(_SLOT, *fills)

    @property
    def _inside_slot(self) -> WholeSeries:
        return WholeSeries((*self.keys, _SLOT))

    @property
    def _slots(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLOT)

    @property
    def _earlier_slots(self) -> WindowSpec:
        return self._slots.rowsBetween(Window.unboundedPreceding, -1)

    def _with_summary(
        self, df: DataFrame, slot_aggs: list[Column], window_exprs: dict[str, Column]
    ) -> DataFrame:
        """Compute ``slot_aggs`` per slot, evaluate ``window_exprs`` over them and join the results back to ``df``."""
        slot_keys = [*self.keys, _SLOT]
        slotted_df = df.withColumn(_SLOT, epoch_hour(TIMESTAMP))
        summary_df = (
            slotted_df.groupBy(*slot_keys).agg(*slot_aggs).withColumns(window_exprs)
        )
        repartitioned_df = slotted_df.repartition(self.n_partitions, *slot_keys)
        return repartitioned_df.join(
            summary_df.select(*slot_keys, *window_exprs), slot_keys, "left"
        )


def _next_non_null(column: str) -> Column:
    """Return the next non-null value in a single pass. An unbounded following frame would take quadratic time."""
    return expr(f"lead(`{column}`) IGNORE NULLS")


def split_by_series_length(df: DataFrame) -> list[tuple[DataFrame, Series]]:
    """Split ``df`` into regular and skewed stations, pairing each subset with its partitioning strategy.

    This triggers a count job, so ``df`` should be cheap to scan. Counting raw readings instead of
    derived rows is safe: an overestimate affects performance but not results.
    """
    counts_df = df.groupBy(STATION).count()
    top_counts = dict(
        counts_df.orderBy(desc("count")).limit(MAX_IN_FILTER_STATIONS + 1).collect()
    )
    max_rows = int(
        df.sparkSession.conf.get(MAX_SERIES_ROWS, str(DEFAULT_MAX_SERIES_ROWS))
    )
    skew_threshold = min(
        max_rows,
        max(_MIN_SKEW_ROWS, int(_SKEW_SHARE_THRESHOLD * sum(top_counts.values()))),
    )
    skewed_counts = {
        station: count
        for station, count in top_counts.items()
        if count > skew_threshold
    }
    if not skewed_counts:
        return [(df, WholeSeries())]

    if len(skewed_counts) <= MAX_IN_FILTER_STATIONS:
        skewed_df, regular_df = split_by_station_ids(df, sorted(skewed_counts))
        n_skewed_rows = sum(skewed_counts.values())
    else:
        skewed_stations_df = materialize(
            counts_df.filter(col("count") > skew_threshold)
        )
        skewed_df, regular_df = split_by_stations(df, skewed_stations_df)
        n_skewed_rows = skewed_stations_df.agg(F.sum("count")).first()[0]
    n_partitions = compute_num_partitions(df.sparkSession, n_skewed_rows, _BLOCK_ROWS)
    split_series = SplitSeries(
        block_rows=min(skew_threshold, _BLOCK_ROWS), n_partitions=n_partitions
    )
    return [(regular_df, WholeSeries()), (skewed_df, split_series)]


def per_series(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make the ``series`` argument optional for an operator that processes each station independently.

    If it is omitted, the operator runs on each subset from ``split_by_series_length`` and the results are
    unioned. Operators forward ``series`` to nested operators, so a plan counts its input only once.
    """

    @wraps(operator)
    def wrapper(
        df: DataFrame, *args, series: Series | None = None, **kwargs
    ) -> DataFrame:
        subsets = split_by_series_length(df) if series is None else [(df, series)]
        return union_all(
            operator(subset_df, *args, series=strategy, **kwargs)
            for subset_df, strategy in subsets
        )

    return wrapper


@per_series
def number_rows(df: DataFrame, name: str = "row_no", *, series: Series) -> DataFrame:
    """Add a 1-based row number per station, ordered by ascending timestamp."""
    return series.numbered(df, name)
