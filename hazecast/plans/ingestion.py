"""Jobs that populate the feature table: a one-time backfill and an hourly refresh.

Both are idempotent: they upsert rows that depend only on the input data and ``as_of``.
"""

import logging
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import TimestampType

from hazecast.columns import TIMESTAMP
from hazecast.functions.times import as_utc
from hazecast.operators.batches import NEWEST_CHUNK_FIRST, dedup_keep_first
from hazecast.operators.periods import ALL_TIME, CHUNK, LIVE_DAYS, Chunks, Period
from hazecast.operators.readings import (
    RECEIVED_AT,
    drop_null_timestamps,
    normalize_readings,
    prefilter_readings,
    get_invalid_timestamp_readings,
    get_usable_readings,
)
from hazecast.plans.features import (
    build_chunked_features,
    feature_schema,
    live_features,
    is_latest_chunk_for_key,
)
from hazecast.plans.polling import request_overlaps, count_calls_and_readings
from hazecast.session import cached, materialize, run_concurrently
from hazecast.sources.responses import (
    CALL_COLUMNS,
    is_unusable,
    join_sensor_metadata,
    is_first_call_row,
    parse_calls,
    parse_weather,
    validate_responses,
)
from hazecast.storage.keyed_table import KeyedTable
from hazecast.storage.snapshots import overwrite_output, write_snapshot
from hazecast.storage.workspace import Workspace

log = logging.getLogger(__name__)

# Optional audit column. A feature table created with it records which run last wrote each row.
RUN_AS_OF = "run_as_of"


@dataclass(frozen=True)
class RunSummary:
    """Row counts written by a run: the total and, for a backfill, the count per non-empty chunk."""

    n_rows: int
    rows_per_chunk: dict[int, int] = field(default_factory=dict)


def _with_run_as_of(
    features: DataFrame, table: KeyedTable, as_of: datetime
) -> DataFrame:
    return (
        features.withColumn(RUN_AS_OF, lit(as_utc(as_of)))
        if RUN_AS_OF in table.schema.names
        else features
    )


def backfill(
    readings: DataFrame, weather: DataFrame | None, workspace: Workspace, chunks: Chunks
) -> RunSummary:
    """Build labelled features for all ``chunks`` and write them in a single upsert. No snapshot is written."""
    table = workspace.feature_table(create_with=feature_schema(weather is not None))
    features = (
        build_chunked_features(readings, weather, chunks)
        .filter(is_latest_chunk_for_key(chunks))
        .drop(CHUNK)
    )
    updates = _with_run_as_of(features, table, chunks.as_of)
    is_initial_load = not table.partitions()
    # After an initial load the table contains only these rows, so count from the table instead of caching.
    with nullcontext() if is_initial_load else cached(updates):
        table.upsert(updates)
        written_df = table.read() if is_initial_load else updates
        rows_per_chunk = dict(
            sorted(written_df.groupBy(chunks.newest).count().collect())
        )
    summary = RunSummary(sum(rows_per_chunk.values()), rows_per_chunk)
    log.info(
        "Rows per chunk: %s; after deduplication: %d.",
        summary.rows_per_chunk,
        summary.n_rows,
    )
    return summary


def refresh(
    readings: DataFrame,
    weather: DataFrame | None,
    workspace: Workspace,
    as_of: datetime,
    days: int = LIVE_DAYS,
    context_rows: int = 0,
    after: Future | None = None,
) -> RunSummary:
    """Recompute features for the ``days`` up to ``as_of``, replace the snapshot and upsert the feature table.

    A row gets its final update when it is the earliest in the period. Without ``context_rows``, its window
    then contains a single value; see ``live_features``. A run that produces no rows writes nothing.

    ``after`` is the future of an earlier run. Features are computed while it runs and written only if it succeeds.
    """
    table = workspace.feature_table(create_with=feature_schema(weather is not None))
    features = live_features(
        readings, weather, Period.ending(as_of, days), context_rows
    )
    with cached(_with_run_as_of(features, table, as_of)) as updates:
        n_rows = updates.count()
        if after:
            after.result()
        writers = (partial(write_snapshot, path=workspace.snapshot_path), table.upsert)
        run_concurrently(workspace.spark, lambda write: write(updates), writers)
    log.info("The refresh as of %s wrote %d rows.", as_of, n_rows)
    return RunSummary(n_rows)


def replay_runs(
    readings: DataFrame,
    weather: DataFrame | None,
    workspace: Workspace,
    run_times: Sequence[datetime],
) -> list[RunSummary]:
    """Replay a backfill at the first of ``run_times`` and a refresh at each subsequent one.

    Each run uses only the readings received by its run time. Use this to rebuild a table or catch up on missed runs.
    Runs write in order, each while the next is being computed, and the refreshes share cached parsed readings.
    """

    def filter_received_by(df: DataFrame, cutoff: datetime) -> DataFrame:
        return df.filter(col(RECEIVED_AT) <= as_utc(cutoff))

    workspace.feature_table(
        create_with=feature_schema(weather is not None).add(RUN_AS_OF, TimestampType())
    )
    backfill_time, *refresh_times = run_times
    end_times = sorted(map(as_utc, refresh_times or run_times))
    live_df = get_usable_readings(
        prefilter_readings(
            readings, Period(Period.ending(end_times[0]).start, end_times[-1])
        )
    )
    thread_target = inheritable_thread_target(workspace.spark)
    with cached(live_df), ThreadPoolExecutor(max_workers=2) as pool:
        futures = [
            pool.submit(
                thread_target(backfill),
                filter_received_by(readings, backfill_time),
                weather,
                workspace,
                Chunks(backfill_time),
            )
        ]
        for as_of in refresh_times:
            task = partial(
                refresh,
                filter_received_by(live_df, as_of),
                weather,
                workspace,
                as_of,
                after=futures[-1],
            )
            futures.append(pool.submit(thread_target(task)))
            futures[-2].result()
        return [future.result() for future in futures]


def upsert_batches(table: KeyedTable, batches: DataFrame) -> None:
    """Deduplicate overlapping batches of precomputed rows, keeping the latest chunk per key, and upsert them."""
    table.upsert(dedup_keep_first(batches).drop(*NEWEST_CHUNK_FIRST))


def write_sensor_report(counts: DataFrame, workspace: Workspace) -> None:
    """Write ``count_sensor_rows`` output to the ``sensor_rows`` report and warn if any sensor returned no values."""
    if (
        n_silent := workspace.write_report("sensor_rows", counts)
        .filter(col("n_values") == 0)
        .count()
    ):
        log.warning(
            "%d polled sensors delivered no value; the report sensor_rows names them.",
            n_silent,
        )


def _load_parsed_readings(
    responses: DataFrame, sensors: DataFrame, workspace: Workspace, period: Period
) -> DataFrame:
    def split_calls_and_entries(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
        entries = drop_null_timestamps(parsed).select(
            "response_id", "entry_no", "sensor_id", TIMESTAMP, "value"
        )
        return parsed.filter(is_first_call_row()).select(*CALL_COLUMNS), entries

    schemas = (df.schema for df in split_calls_and_entries(parse_calls(responses)))
    store = workspace.parsed_responses("measurements", *schemas)
    if (new_responses := store.unparsed(responses)) is not None:
        with cached(parse_calls(new_responses)) as parsed:
            store.add(*split_calls_and_entries(parsed))
    calls = store.ledger().withColumn("is_call", request_overlaps(period))
    entries = store.rows(period)
    write_sensor_report(
        count_calls_and_readings(
            calls.unionByName(entries, allowMissingColumns=True), sensors
        ),
        workspace,
    )
    return join_sensor_metadata(entries, sensors).drop("response_id", "entry_no")


def _load_parsed_weather(
    responses: DataFrame, workspace: Workspace, period: Period
) -> DataFrame:
    ledger_schema = responses.select("response_id").schema
    store = workspace.parsed_responses(
        "weather", ledger_schema, parse_weather(responses).schema
    )
    if (new_responses := store.unparsed(responses)) is not None:
        store.add(new_responses, parse_weather(new_responses))
    return store.rows(period.widened(timedelta(hours=1)))


def parse_stored_responses(
    measurements: DataFrame,
    weather: DataFrame,
    sensors: DataFrame,
    workspace: Workspace,
    period: Period = ALL_TIME,
) -> tuple[DataFrame, DataFrame]:
    """Parse stored responses and return the readings and weather in ``period``, for ``backfill`` and ``refresh``.

    Parsing is incremental: results are persisted in the workspace, so each run parses only new responses. Also
    writes the ``sensor_rows`` report, with each polled sensor's call and reading counts for ``period``.
    """
    loaders = (
        partial(_load_parsed_readings, measurements, sensors, workspace, period),
        partial(_load_parsed_weather, weather, workspace, period),
    )
    readings, hourly_weather = run_concurrently(
        workspace.spark, lambda load: load(), loaders
    )
    return readings, hourly_weather


def normalize_and_quarantine_readings(
    readings: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return normalized readings. Rows with invalid timestamps are written to quarantine unchanged."""
    overwrite_output(
        get_invalid_timestamp_readings(readings).hint("rebalance"),
        workspace.quarantine_path("readings"),
    )
    return normalize_readings(readings)


def validate_and_quarantine_responses(
    measurements: DataFrame, weather: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the validation result for each response. Unusable responses are quarantined with their payload."""
    validated_df = materialize(validate_responses(measurements, weather))
    overwrite_output(
        validated_df.filter(is_unusable()).hint("rebalance"),
        workspace.quarantine_path("responses"),
    )
    return validated_df.drop("status_code", "payload")
