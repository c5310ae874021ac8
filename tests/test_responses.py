"""Tests for parsing stored API responses. All payloads, including the malformed ones, are synthetic."""

import json

from hazecast.plans.ingestion import validate_and_quarantine_responses
from hazecast.sources import responses
from tests.support.frames import START_TIME, create_df, hour, records

TIMESTAMP = "2026-01-01T00:00:00Z"
HOURLY_TIMESTAMPS = ["2026-01-01T00:00", "2026-01-01T01:00"]


def entry(value, time=TIMESTAMP) -> dict:
    return {"value": value, "period": {"datetimeTo": {"utc": time}}}


def make_response_body(*entries) -> str:
    return json.dumps({"results": entries})


def hourly(**arrays) -> str:
    return json.dumps({"hourly": arrays})


def measurements(spark, *payloads, statuses=None):
    calls = enumerate(zip(statuses or [200] * len(payloads), payloads))
    return create_df(
        spark,
        "measurement_payloads",
        [(i, 1, START_TIME, START_TIME, START_TIME, 1, *call) for i, call in calls],
    )


def weather(spark, *payloads):
    day = START_TIME.date()
    return create_df(
        spark,
        "weather_payloads",
        [
            (i, 1, START_TIME, day, day, 200, payload)
            for i, payload in enumerate(payloads)
        ],
    )


def test_malformed_entry_does_not_affect_other_entries(spark):
    entries = [
        entry(7.5),
        entry("7.5"),
        entry(True),
        entry([1]),
        entry(3, 5),
        entry(10**30, ""),
        None,
        4,
        [entry(1)],
    ]
    entries += [
        {"value": 2, "period": {"datetimeTo": TIMESTAMP}},
        {"Value": 2, "Period": entry(1)["period"]},
        entry(-0.5),
    ]
    parsed = records(
        responses.parse_measurements(measurements(spark, make_response_body(*entries))),
        "entry_no",
    )
    assert [row["entry_no"] for row in parsed] == list(range(12))
    assert [row["value"] for row in parsed] == [
        7.5,
        None,
        None,
        None,
        3,
        1e30,
        None,
        None,
        None,
        2,
        None,
        -0.5,
    ]
    assert [row["timestamp"] for row in parsed] == [
        *[TIMESTAMP] * 4,
        None,
        "",
        *[None] * 5,
        TIMESTAMP,
    ]


def test_double_overflow_is_parsed_as_null(spark):
    parsed_df = responses.parse_measurements(
        measurements(spark, '{"results": [{"value": 1e999}, {"value": 1.5E2}]}')
    )
    assert [row["value"] for row in records(parsed_df, "entry_no")] == [None, 150]


def test_duplicate_json_key_uses_last_value(spark):
    parsed_df = responses.parse_measurements(
        measurements(spark, '{"results": [{"value": 1, "value": 2}, {"value": 3}]}')
    )
    assert [row["value"] for row in records(parsed_df, "entry_no")] == [2, 3]


def test_payload_must_be_single_valid_json_object(spark):
    valid = make_response_body(entry(1))
    invalid = [
        None,
        "",
        valid[:-1],
        f"{valid} x",
        f"{valid}{valid}",
        f"{valid},{valid}",
        f"{valid}]",
        f"[{valid}]",
    ]
    invalid += [f'{valid},"end of payload"] junk']
    invalid += [
        valid.replace('"', "'"),
        valid.replace("1,", "NaN,"),
        valid.replace("}]", "},]"),
        json.dumps(valid),
    ]
    parsed_df = responses.parse_measurements(
        measurements(spark, f"\n {valid}\t\n", *invalid)
    )
    assert [row["response_id"] for row in records(parsed_df)] == [0]


def test_sensor_join_drops_invalid_timestamps_and_unknown_sensors(spark):
    entries_df = responses.parse_measurements(
        measurements(
            spark, make_response_body(entry(1, ""), entry(None), entry(3, "soon"))
        )
    )
    joined_df = responses.join_sensor_metadata(
        entries_df, create_df(spark, "sensors", [(1, 50, "PM10 ")])
    )
    assert [tuple(row.values()) for row in records(joined_df)] == [
        (0, 1, 1, 50, START_TIME, "pm10 ", None)
    ]
    assert responses.join_sensor_metadata(
        entries_df, create_df(spark, "sensors", [(2, 50, "pm25")])
    ).isEmpty()


def test_weather_arrays_are_zipped_and_missing_arrays_are_null(spark):
    payload = hourly(
        time=HOURLY_TIMESTAMPS, wind_speed_10m=[3.5, "calm"], wind_direction_10m=None
    )
    assert [
        tuple(row.values())
        for row in records(responses.parse_weather(weather(spark, payload)), "entry_no")
    ] == [
        (0, 0, 1, hour(0), 3.5, None, None),
        (0, 1, 1, hour(1), None, None, None),
    ]


def test_inconsistent_weather_response_is_dropped_entirely(spark):
    payloads = [
        hourly(time=HOURLY_TIMESTAMPS, surface_pressure=values)
        for values in ([1], [1, 2, 3], [], "ab", {"a": 1, "b": 2})
    ]
    payloads += [
        hourly(time=[HOURLY_TIMESTAMPS[0], time])
        for time in (None, 5, "2026-02-30T00:00", "2026-01-01T00:00:00")
    ]
    assert responses.parse_weather(weather(spark, *payloads)).isEmpty()


def test_request_outcome_uses_first_successful_call(spark):
    payloads = [
        make_response_body(entry(1)),
        '{"results": null}',
        make_response_body(*[None] * 1_000),
        "{}",
    ]
    (outcome,) = records(
        responses.summarize_request_outcomes(
            measurements(spark, *payloads, statuses=[429, 200, 200, 200])
        )
    )
    assert list(outcome.values())[3:] == [4, 1, True, 1_000, True]


def test_request_without_successful_call_has_null_entry_count(spark):
    (outcome,) = records(
        responses.summarize_request_outcomes(
            measurements(spark, None, "{", statuses=[None, 200])
        )
    )
    assert list(outcome.values())[3:] == [2, 0, False, None, False]


def test_invalid_responses_are_quarantined_with_payload(spark, workspace):
    payloads = [
        make_response_body(entry(1)),
        make_response_body(entry(1)),
        "[]",
        "{}",
        '{"results": 3}',
        make_response_body(None, None),
    ]
    calls_df = measurements(spark, *payloads, statuses=[None, 503, 200, 200, 200, 200])
    mismatched_payload = hourly(time=HOURLY_TIMESTAMPS, wind_speed_10m=[1])
    validation_df = validate_and_quarantine_responses(
        calls_df,
        weather(spark, hourly(time=[], wind_speed_10m=[1]), mismatched_payload),
        workspace,
    )

    assert [
        (row["verdict"], row["n_rows"])
        for row in records(validation_df, "source", "response_id")
    ] == [
        *[
            ("no_answer", 0),
            ("http_error", 0),
            ("bad_json", 0),
            ("empty", 0),
            ("bad_shape", 0),
            ("ok", 2),
        ],
        *[("empty", 0), ("bad_shape", 0)],
    ]
    quarantined = records(
        spark.read.parquet(workspace.quarantine_path("responses")),
        "source",
        "response_id",
    )
    assert [row["payload"] for row in quarantined] == [
        *payloads[:3],
        payloads[4],
        mismatched_payload,
    ]
