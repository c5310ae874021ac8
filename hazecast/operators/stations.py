"""Skew-aware joins and filters between time series and lookup tables with one row per station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from hazecast.columns import STATION, TIMESTAMP
from hazecast.functions.times import epoch_day

# Maximum row count for broadcasting a station lookup table. Each row holds only a few numeric values.
MAX_BROADCAST_STATIONS = "spark.hazecast.maxBroadcastStations"
DEFAULT_MAX_BROADCAST_STATIONS = 1_000_000

# Maximum number of station IDs to collect to the driver for an IN filter.
MAX_IN_FILTER_STATIONS = 1_000

_SALT_BUCKETS = 64


def _can_broadcast(lookup_df: DataFrame) -> bool:
    conf = lookup_df.sparkSession.conf
    return lookup_df.count() <= int(
        conf.get(MAX_BROADCAST_STATIONS, str(DEFAULT_MAX_BROADCAST_STATIONS))
    )


def join_per_station(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per station; ``how`` is ``inner`` or ``left``.

    ``lookup_df`` is counted, so it should be cached or checkpointed. If it is too large to broadcast,
    it is replicated for each day on which the station has rows and joined on station and day to avoid skew.
    """
    if _can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), STATION, how)
    keyed_df = df.withColumn("_day", epoch_day(TIMESTAMP))
    daily_lookup_df = (
        keyed_df.select(STATION, "_day").distinct().join(lookup_df, STATION)
    )
    return keyed_df.join(daily_lookup_df, [STATION, "_day"], how).drop("_day")


def split_by_stations(
    df: DataFrame, stations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match the given distinct stations and rows that do not.

    A small set of stations becomes an IN filter that is pushed down to the file scan. Larger sets use a
    broadcast join if they fit, and a salted join otherwise.
    """
    station_ids_df = stations.select(STATION)
    station_ids = [
        row[STATION]
        for row in station_ids_df.limit(MAX_IN_FILTER_STATIONS + 1).collect()
    ]
    if len(station_ids) <= MAX_IN_FILTER_STATIONS:
        return split_by_station_ids(df, station_ids)
    if _can_broadcast(station_ids_df):
        keyed_df, lookup_df = df, broadcast(station_ids_df)
    else:
        keyed_df = df.withColumn("_salt", pmod(F.hash(TIMESTAMP), _SALT_BUCKETS))
        lookup_df = station_ids_df.withColumn(
            "_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
        )
    matched_df, unmatched_df = (
        keyed_df.join(lookup_df, lookup_df.columns, how)
        for how in ("left_semi", "left_anti")
    )
    return matched_df.select(*df.columns), unmatched_df.select(*df.columns)


def split_by_station_ids(
    df: DataFrame, station_ids: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match a short list of station IDs and rows that do not."""
    is_match = col(STATION).isin(*station_ids)
    return df.filter(is_match), df.filter(~is_match)


def filter_by_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Filter ``df`` to the given distinct stations. If ``stations`` is empty, ``df`` is not scanned."""
    return split_by_stations(df, stations)[0]
