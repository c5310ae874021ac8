"""Time ranges processed by a run: a single live period or a set of backfill chunks."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from hazecast.columns import TIMESTAMP
from hazecast.functions.times import (
    MAX_TIMESTAMP,
    EPOCH,
    SECONDS_PER_DAY,
    MIN_TIMESTAMP,
    as_utc,
    epoch_day,
    from_epoch_micros,
    iso_text,
    micros,
    add_clamped,
)

CHUNK = "chunk_no"

# A live run looks back 14 days; a backfill covers 36 chunks of 20 days.
LIVE_DAYS = 14
BACKFILL_CHUNKS = 36
CHUNK_DAYS = 20

# Initial search margin for context rows, sufficient for any station without an outage.
USUAL_CONTEXT = timedelta(days=7)


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` to ``end``, inclusive."""

    start: datetime
    end: datetime

    @classmethod
    def ending(cls, as_of: datetime, days: float = LIVE_DAYS) -> Period:
        """Return the period of ``days`` days ending at ``as_of``."""
        end = as_utc(as_of)
        return cls(end - timedelta(days=days), end)

    @classmethod
    def until(cls, end: datetime) -> Period:
        """Return the period from the minimum timestamp to ``end``."""
        return cls(MIN_TIMESTAMP, as_utc(end))

    @classmethod
    def covering(cls, df: DataFrame, column: str = TIMESTAMP) -> Period | None:
        """Return the period from the minimum to the maximum of ``column``, or ``None`` if it has no values."""
        min_ts, max_ts = df.agg(
            unix_micros(F.min(column)), unix_micros(F.max(column))
        ).first()
        return (
            None
            if min_ts is None
            else cls(from_epoch_micros(min_ts), from_epoch_micros(max_ts))
        )

    @property
    def bounds(self) -> list[Column]:
        """The start and end as timestamp literals."""
        return [
            timestamp_micros(lit(micros(bound - EPOCH)))
            for bound in (self.start, self.end)
        ]

    def contains(self, ts: Column) -> Column:
        """Return a predicate that is true where ``ts`` is within this period."""
        return ts.between(*self.bounds)

    def among(self, iso_dates: Iterable[str]) -> list[str]:
        """Filter ISO-formatted UTC months or days to those that overlap this period."""
        start_iso, end_iso = (
            as_utc(bound).isoformat() for bound in (self.start, self.end)
        )
        return [
            iso_date
            for iso_date in iso_dates
            if start_iso[: len(iso_date)] <= iso_date <= end_iso
        ]

    def widened(self, margin: timedelta) -> Period:
        """Return this period extended by ``margin`` at both ends."""
        return Period(add_clamped(self.start, -margin), add_clamped(self.end, margin))


ALL_TIME = Period(MIN_TIMESTAMP, MAX_TIMESTAMP)


def filter_time_range(df: DataFrame, period: Period) -> DataFrame:
    """Return the rows whose timestamp is within ``period``."""
    return df.filter(period.contains(col(TIMESTAMP)))


def collect_epoch_days(df: DataFrame) -> list[int]:
    """Collect the distinct UTC days in ``df`` as a sorted list of days since the epoch."""
    return sorted(
        day for (day,) in df.select(epoch_day(TIMESTAMP)).distinct().collect()
    )


def on_days(days: Collection[int]) -> Column:
    """Return a predicate matching ``days``. Consecutive days become one timestamp range for predicate pushdown."""
    day_set = set(days)
    starts = sorted(day * SECONDS_PER_DAY for day in day_set if day - 1 not in day_set)
    stops = sorted(
        (day + 1) * SECONDS_PER_DAY for day in day_set if day + 1 not in day_set
    )
    range_predicates = (
        f"{TIMESTAMP} >= timestamp_seconds({start}) AND {TIMESTAMP} < timestamp_seconds({stop})"
        for start, stop in zip(starts, stops)
    )
    return expr(" OR ".join(range_predicates) or "false")


def filter_days(df: DataFrame, days: Collection[int]) -> DataFrame:
    """Return the rows whose timestamp falls on one of the given epoch days."""
    return df.filter(on_days(days))


@dataclass(frozen=True)
class Chunks:
    """Equal time ranges counted back from ``as_of``. Chunk 0 is the latest, and adjacent chunks share a boundary."""

    as_of: datetime
    count: int = BACKFILL_CHUNKS
    days: int = CHUNK_DAYS

    def __post_init__(self) -> None:
        if self.count < 1 or self.days < 1:
            raise ValueError("A backfill needs at least one chunk of at least one day.")

    @property
    def period(self) -> Period:
        """The period spanning all chunks."""
        return Period.ending(self.as_of, self.count * self.days)

    def bounds(self, spark: SparkSession) -> DataFrame:
        """Return one row per chunk, with ``date_from`` and ``date_to`` in the ISO format used in requests."""
        end_micros = lit(self._end_micros) - col("id") * self._length_micros
        return spark.range(self.count, numPartitions=1).select(
            col("id").cast("int").alias(CHUNK),
            iso_text(timestamp_micros(end_micros - self._length_micros)).alias(
                "date_from"
            ),
            iso_text(timestamp_micros(end_micros)).alias("date_to"),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``chunk_no``. Rows on a shared boundary appear in both chunks; out-of-range rows are dropped."""
        oldest = least(self._chunk_at(self._age), lit(self.count - 1))
        return filter_time_range(df, self.period).withColumn(
            CHUNK, explode(sequence(self.newest, oldest))
        )

    @property
    def newest(self) -> Column:
        """The number of the latest (lowest-numbered) chunk containing the row's timestamp."""
        return self._chunk_at(greatest(self._age - 1, lit(0)))

    @property
    def _end_micros(self) -> int:
        return micros(as_utc(self.as_of) - EPOCH)

    @property
    def _length_micros(self) -> int:
        return micros(timedelta(days=self.days))

    @property
    def _age(self) -> Column:
        return lit(self._end_micros) - unix_micros(TIMESTAMP)

    def _chunk_at(self, age_micros: Column) -> Column:
        return call_function("div", age_micros, lit(self._length_micros)).cast("int")
