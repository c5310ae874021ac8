import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from hazecast.functions import times, values
from tests.support.frames import create_df, records, settings


def evaluate_expression(spark, data_type: str, inputs: list, expression) -> list:
    input_df = create_df(spark, f"i INT, x {data_type}", enumerate(inputs))
    return [
        row["y"]
        for row in records(input_df.select("i", expression(col("x")).alias("y")), "i")
    ]


def test_equivalent_timestamp_strings_parse_to_same_instant(spark):
    timestamps = [
        "2024-02-29T23:30:05",
        "2024-02-29T23:30:05Z",
        "2024-02-29T23:30:05-00:00",
    ]
    timestamps += [
        "2024-03-01T00:30:05+01:00",
        "2024-02-29T20:00:05-03:30",
        "2024-03-01T23:29:05+23:59",
    ]
    assert set(
        evaluate_expression(spark, "STRING", timestamps, times.parse_instant)
    ) == {datetime(2024, 2, 29, 23, 30, 5, tzinfo=UTC)}


@pytest.mark.parametrize("ansi", [True, False])
def test_invalid_timestamps_become_null(spark, ansi):
    # These malformed timestamps are synthetic test data.
    invalid = [
        None,
        "",
        "n/a",
        "now",
        "2026-01-01",
        "2026-01-01 00:00:00",
        "2026-1-1T00:00:00",
        "2026-01-01T00:00",
    ]
    invalid += [
        "2025-02-29T00:00:00",
        "2026-13-01T00:00:00",
        "0000-01-01T00:00:00",
        "2026-01-01T24:00:00",
    ]
    invalid += [
        "2026-01-01T00:00:60",
        "2026-01-01T00:00:00.5Z",
        " 2026-01-01T00:00:00",
        "2026-01-01T00:00:00\n",
    ]
    invalid += [
        "2026-01-01T00:00:00z",
        "2026-01-01T00:00:00+0100",
        "2026-01-01T00:00:00+01:60",
        "٢٠٢٦-01-01T00:00:00",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert set(
            evaluate_expression(spark, "STRING", invalid, times.parse_instant)
        ) == {None}


def test_timestamp_in_dst_gap_is_parsed_as_utc(spark):
    assert evaluate_expression(
        spark, "STRING", ["2026-03-08T02:30:00"], times.parse_instant
    ) == [datetime(2026, 3, 8, 2, 30, tzinfo=UTC)]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.hour_of_day, [0, 23]),
        (times.day_of_week, [3, 2]),
        (times.utc_date, [date(2026, 1, 1), date(1969, 12, 31)]),
        (times.year_month, ["2026-01", "1969-12"]),
        (times.iso_text, ["2026-01-01T00:10:00Z", "1969-12-31T23:59:59Z"]),
        (
            times.floor_hour,
            [datetime(2026, 1, 1, tzinfo=UTC), datetime(1969, 12, 31, 23, tzinfo=UTC)],
        ),
    ],
)
def test_calendar_fields_are_utc(spark, function, expected):
    timestamps = [
        datetime(2026, 1, 1, 0, 10, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert evaluate_expression(spark, "TIMESTAMP", timestamps, function) == expected


def test_non_finite_values_become_null(spark):
    inputs = [1.5, -999.0, 1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, "DOUBLE", inputs, values.finite) == [
        1.5,
        -999.0,
        1e308,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("null_as_zero", "expected"),
    [(True, [3.0, None, 12.0]), (False, [3.0, None, None])],
)
def test_wind_interaction(spark, null_as_zero, expected):
    def build_interaction(wind_speed):
        return values.wind_interaction(lit(12.0), wind_speed, null_as_zero)

    assert (
        evaluate_expression(spark, "DOUBLE", [3.0, -1.0, None], build_interaction)
        == expected
    )
