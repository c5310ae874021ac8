"""Parse and validate stored responses from the measurement and weather APIs.

A failed or malformed response yields no data rows and never fails a job. Each function parses a payload only once,
and the parsers also support streaming DataFrames. Payloads with duplicate JSON keys require a session set up by
``hazecast.session.configure``.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    forall,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from hazecast.columns import PRESSURE, STATION, TIMESTAMP, WIND_DIRECTION, WIND_SPEED
from hazecast.functions.documents import (
    as_array,
    as_number,
    as_text,
    is_present,
    get_json_value,
    parse_envelope,
    unwrap_envelope,
)
from hazecast.functions.times import parse_instant, parse_utc_minute
from hazecast.operators.readings import normalize_readings

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

# The measurement API returns at most this many entries per call.
PAGE_LIMIT = 1_000

# JSON paths into the measurement and weather payloads.
RESULTS_PATH = "$.results"
ENTRY_TIME_PATH = "$.period.datetimeTo.utc"
ENTRY_VALUE_PATH = "$.value"
WEATHER_TIME_PATH = "$.hourly.time"
WEATHER_PATHS = {
    WIND_SPEED: "$.hourly.wind_speed_10m",
    WIND_DIRECTION: "$.hourly.wind_direction_10m",
    PRESSURE: "$.hourly.surface_pressure",
}

# Call-level metadata columns for the measurement API.
CALL_COLUMNS = (
    "response_id",
    "sensor_id",
    "datetime_from",
    "datetime_to",
    "status_code",
    "n_entries",
)

# The ``verdict`` values of valid responses, with or without data.
VALID_VERDICTS = ("ok", "empty")


def _repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition inputs with few splits across all cores. JSON compresses well, so even one split is costly to parse."""
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if responses.isStreaming or 2 * responses.rdd.getNumPartitions() > parallelism:
        return responses
    return responses.repartition(parallelism, "response_id")


def _with_document(responses: DataFrame) -> DataFrame:
    """Add ``document``: the parsed JSON object for a successful call, otherwise null."""
    envelope = when(col("status_code") == HTTP_OK, parse_envelope(col("payload")))
    return (
        _repartition_for_parsing(responses)
        .withColumn("document", envelope)
        .withColumn("document", unwrap_envelope(col("document")))
    )


def _filter_successful(responses: DataFrame) -> DataFrame:
    return responses.filter(col("status_code") == HTTP_OK)


def _document_field(path: str) -> Column:
    return get_json_value(col("document"), path)


def _entry_fields() -> list[Column]:
    return [
        as_text(get_json_value(col("entry"), ENTRY_TIME_PATH)).alias(TIMESTAMP),
        as_number(get_json_value(col("entry"), ENTRY_VALUE_PATH)).alias("value"),
    ]


def _with_results(responses: DataFrame) -> DataFrame:
    results = col("results")
    n_entries = when(results.isNull(), 0).otherwise(array_size(as_array(results)))
    return (
        _with_document(responses)
        .withColumn("results", _document_field(RESULTS_PATH))
        .withColumn("n_entries", when(col("document").isNotNull(), n_entries))
    )


def validate_calls(responses: DataFrame) -> DataFrame:
    """Return each call with ``n_entries`` (null if invalid). A call without ``results`` is valid and empty."""
    return _with_results(responses).select(*CALL_COLUMNS)


def parse_calls(responses: DataFrame) -> DataFrame:
    """Like ``validate_calls``, but with one row per entry (a single row if there are none). Invalid timestamps are null."""
    exploded_results = posexplode_outer(as_array(col("results"))).alias(
        "entry_no", "entry"
    )
    exploded_df = _with_results(responses).select(*CALL_COLUMNS, exploded_results)
    entries = exploded_df.select(*CALL_COLUMNS, "entry_no", *_entry_fields())
    return entries.withColumn(TIMESTAMP, parse_instant(col(TIMESTAMP)))


def is_first_call_row() -> Column:
    """Return a predicate that matches exactly one row per call in the output of ``parse_calls``."""
    return zeroifnull("entry_no") == 0


def is_valid_call() -> Column:
    """Return a predicate that matches successful calls with a well-formed entry list or no entries."""
    return col("n_entries").isNotNull()


def parse_measurements(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per entry. ``timestamp`` is the raw, unvalidated string."""
    entries = _with_document(_filter_successful(responses)).select(
        "response_id",
        "sensor_id",
        posexplode(as_array(_document_field(RESULTS_PATH))).alias("entry_no", "entry"),
    )
    return entries.select("response_id", "entry_no", "sensor_id", *_entry_fields())


def join_sensor_metadata(entries: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return long-format readings with station and parameter, dropping unknown sensors and invalid timestamps.

    There is no broadcast hint because the sensor table grows with the network. Spark broadcasts it while it is
    small enough, and otherwise splits skewed partitions at run time.
    """
    enriched_df = entries.join(
        sensors.select("sensor_id", STATION, "parameter"), "sensor_id"
    )
    return normalize_readings(enriched_df).select(
        "response_id", "entry_no", "sensor_id", STATION, TIMESTAMP, "parameter", "value"
    )


def _with_hours(responses: DataFrame) -> DataFrame:
    """Add ``hours``: the zipped hourly arrays, or null if a timestamp is invalid or the array lengths differ."""
    timestamps = transform(
        try_variant_get("document", WEATHER_TIME_PATH, "array<string>"),
        parse_utc_minute,
    )
    arrays_df = _with_document(responses).withColumns(
        {TIMESTAMP: timestamps}
        | {name: _document_field(path) for name, path in WEATHER_PATHS.items()}
    )

    def has_valid_length(values: Column) -> Column:
        return ~is_present(values) | array_size(as_array(values)).eqNullSafe(
            array_size(TIMESTAMP)
        )

    all_timestamps_valid = forall(TIMESTAMP, lambda ts: ts.isNotNull())
    is_consistent = reduce(
        operator.and_,
        (has_valid_length(col(name)) for name in WEATHER_PATHS),
        all_timestamps_valid,
    )
    measures = (
        coalesce(as_array(col(name)), array()).alias(name) for name in WEATHER_PATHS
    )
    return arrays_df.withColumn(
        "hours", when(is_consistent, arrays_zip(TIMESTAMP, *measures))
    )


def parse_weather(responses: DataFrame) -> DataFrame:
    """Explode valid weather responses into one row per hourly entry. A missing array yields a null column."""
    hourly_df = _with_hours(_filter_successful(responses)).select(
        "response_id", STATION, posexplode_outer("hours").alias("entry_no", "hour")
    )
    # With an inner explode, the optimizer would infer a filter on the array and parse the payload again.
    return hourly_df.filter(col("entry_no").isNotNull()).select(
        "response_id",
        "entry_no",
        STATION,
        col("hour")[TIMESTAMP].alias(TIMESTAMP),
        *(as_number(col("hour")[name]).alias(name) for name in WEATHER_PATHS),
    )


def summarize_request_outcomes(responses: DataFrame) -> DataFrame:
    """Aggregate call outcomes by sensor and requested period, with the first valid response's entry count.

    A response flagged ``at_limit`` was probably truncated.
    """
    is_valid = is_valid_call()
    return (
        validate_calls(responses)
        .groupBy("sensor_id", "datetime_from", "datetime_to")
        .agg(
            count("*").alias("n_calls"),
            count_if(col("status_code") == HTTP_RATE_LIMITED).alias("n_rate_limited"),
            bool_or(is_valid).alias("succeeded"),
            min_by("n_entries", when(is_valid, col("response_id"))).alias("n_entries"),
        )
        .withColumn("at_limit", coalesce(col("n_entries") >= PAGE_LIMIT, lit(False)))
    )


def _classify_responses(
    parsed_df: DataFrame, source: str, raw_entries: Column, parsed_entries: Column
) -> DataFrame:
    status = col("status_code")
    verdict = (
        when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(col("document").isNull(), "bad_json")
        .when(col("n_rows") > 0, "ok")
        .when(
            ~is_present(raw_entries) | (array_size(as_array(raw_entries)) == 0), "empty"
        )
        .otherwise("bad_shape")
    )
    return parsed_df.withColumn(
        "n_rows", coalesce(array_size(parsed_entries), lit(0))
    ).select(
        lit(source).alias("source"),
        "response_id",
        verdict.alias("verdict"),
        "n_rows",
        "status_code",
        "payload",
    )


def validate_responses(measurements: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each response with its validation ``verdict`` and parsed row count.

    ``verdict`` is one of ``no_answer``, ``http_error``, ``bad_json``, ``empty``, ``bad_shape`` or ``ok``.
    Only invalid responses retain their payload, for debugging.
    """
    results = _document_field(RESULTS_PATH)
    classified_df = _classify_responses(
        _with_document(measurements), "measurement", results, as_array(results)
    ).unionByName(
        _classify_responses(
            _with_hours(weather),
            "weather",
            _document_field(WEATHER_TIME_PATH),
            col("hours"),
        )
    )
    return classified_df.withColumn("payload", when(is_unusable(), col("payload")))


def is_unusable() -> Column:
    """Return a predicate that matches responses whose ``verdict`` is neither ``ok`` nor ``empty``."""
    return ~col("verdict").isin(*VALID_VERDICTS)
