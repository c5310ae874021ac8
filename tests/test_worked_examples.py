"""Tests for report queries on small synthetic tables, with hand-calculated expected values.

Times are given as hour offsets from ``DEFAULT_AS_OF``, the reference time of the built-in queries.
"""

import json
import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from hazecast.queries import DEFAULT_AS_OF, audits, inputs, serving, tables, training
from tests.support.frames import records
from tests.support.odd_tables import create_arrow_table


def at(hours: float):
    return DEFAULT_AS_OF + timedelta(hours=hours)


def readings(
    station_id: int,
    start_hour: float,
    values,
    parameter: str = "pm25",
    delay: float = 0,
) -> list[tuple]:
    timestamps = [at(start_hour + i) for i in range(len(values))]
    arrival_delay = timedelta(hours=delay)
    return [
        (station_id, ts.isoformat(), parameter, value, ts + arrival_delay)
        for ts, value in zip(timestamps, values)
    ]


def history(station_id: int, start_hour: float, values, labels=None) -> list[tuple]:
    labelled = enumerate(zip(values, labels or [None] * len(values)))
    return [
        (station_id, at(start_hour + i), value, *[None] * 5, label)
        for i, (value, label) in labelled
    ]


def make_payload_rows(*responses: tuple) -> list[tuple]:
    """Build measurement payload rows from ``(sensor_id, start_hour, end_hour, entries)`` tuples.

    The hours are the requested range. ``entries`` is a list of ``(hour, value)`` pairs, or ``None`` for a failed call.
    """

    def make_body(entries) -> str:
        results = [
            {"value": value, "period": {"datetimeTo": {"utc": at(hours).isoformat()}}}
            for hours, value in entries
        ]
        return json.dumps({"results": results})

    return [
        (
            i,
            sensor_id,
            at(0),
            at(start_hour),
            at(end_hour),
            1,
            *((503, None) if entries is None else (200, make_body(entries))),
        )
        for i, (sensor_id, start_hour, end_hour, entries) in enumerate(responses)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns tuples sorted by the first two columns."""

    def run_query(query, **rows_by_table: list[tuple]) -> list[tuple]:
        for name, rows in rows_by_table.items():
            pq.write_table(create_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        result_df = query(spark, str(tmp_path))
        return [
            tuple(row.values()) for row in records(result_df, *result_df.columns[:2])
        ]

    return run_query


def test_cold_start_drift(run):
    # Only the last 20 of the values 1 to 60 are in the period: too few on their own for any label or 24-row lag.
    assert run(audits.cold_start_drift, readings=readings(1, -376, range(1, 61))) == [
        (1, 20, 0, 20, 19, 0.0, 19, 20, 1, 6, 20, 0, 0, 0)
    ]


def test_chunk_edge_drift(run):
    # Values 0 to 39 cross a chunk boundary at 30. The newer chunk is too short for labels, so rows 30 to 38 are lost.
    # Rows 7 to 29 have truncated label windows: in the worst case, the mean of 30 to 39 becomes that of 30 alone.
    assert run(audits.chunk_edge_drift, readings=readings(1, -510, range(40))) == [
        (1, 39, 9, 0, 23, 4.5)
    ]


def test_stuck_sensors(run):
    values = [1] * 6 + [2] * 5 + [3, 3, 3, None, 3, 3, 3] + [0] * 7
    assert run(audits.stuck_sensors, station_history=history(1, 0, values)) == [
        (1, at(0), at(5), 6, 1, False),
        (1, at(18), at(24), 7, 0, True),
    ]


def test_reporting_outages(run):
    rows = [
        *readings(1, 0, [1]),
        *readings(1, 6, [1], "temperature"),
        *readings(1, 9, [None]),
        *readings(1, 12.5, [1]),
    ]
    assert run(audits.reporting_outages, readings=rows) == [(1, at(6), at(12.5), 6.5)]


def test_input_drift(run):
    # Twenty rows before the live period alternate between 8 and 12. The last of the ten live rows has no label.
    measurements = {
        "pm25": [5] * 30,
        "temperature": [8, 12] * 10 + [16] * 10,
        "relativehumidity": [50] * 30,
    }
    rows = [
        row
        for name, values in measurements.items()
        for row in readings(1, -356, values, name)
    ]
    report = run(
        audits.input_drift,
        readings=rows,
        weather_hours=[(1, 1, at(-356), 3.0, 90, 1000.0)],
    )
    stats_by_input = {name: tuple(stats) for name, *stats in report}
    assert stats_by_input["temperature"] == pytest.approx((20, 9, 10, 2, 16, 3))
    assert stats_by_input["wind_speed"] == (20, 9, 3, 0, 3, None)


def test_worst_stations(run):
    rows = [
        *history(1, -24, [999, *[10] * 24]),
        *history(2, -1, [20, 40, 999]),
        *history(3, -24, [30]),
    ]
    rows += [*history(4, -25, [99]), *history(5, 0, [None])]
    assert run(
        serving.worst_stations, station_history=rows, stations=[(3, "Quay", None, None)]
    ) == [
        (1, 2, None, at(0), 30),
        (2, 3, "Quay", at(-24), 30),
        (3, 1, None, at(0), 10),
    ]


def test_upsert_preview(run):
    existing = history(1, -3, [1, 1, 1, 1], labels=[5, None, 5, 5])
    incoming = [
        (0, history(1, -3, [2])),
        (1, history(1, -3, [2], [7])),
        (0, history(1, -2, [2], [7])),
    ]
    incoming += [(0, history(2, 0, [2]))]
    batches = [(row_id, chunk, *row) for row_id, (chunk, (row,)) in enumerate(incoming)]
    assert run(
        tables.upsert_preview, station_history=existing, history_batches=batches
    ) == [
        ("2026-02", 0, 2, 1, 1, 1),
        ("2026-03", 1, 0, 1, 0, 0),
    ]


def test_weather_coverage(run):
    rows = [(1, at(hours), 1.0) for hours in (0, 0.5, 1, 2)]
    wind_speeds = [(0, 1), (0, None), (0.9, 2), (1, math.nan)]
    weather = [
        (i, 1, at(hours), speed, 0, 1.0) for i, (hours, speed) in enumerate(wind_speeds)
    ]
    assert run(audits.weather_coverage, pm25_series=rows, weather_hours=weather) == [
        (1, 4, 1, 2, 1, 8)
    ]


def test_window_span_audit(run):
    rows = [
        *history(1, 0, [1] * 24),
        *history(1, 23.5, [1]),
        *history(1, 40, [1]),
        *history(2, 0, [1] * 23),
    ]
    assert run(audits.window_span_audit, station_history=rows) == [
        (1, 3, 1, 1, 1, 38),
        (2, 0, 0, 0, 0, None),
    ]


def test_late_readings(run):
    rows = [
        row
        for delay in (-2, 1, 1.5, 336, 337)
        for row in readings(1, 0, [None], delay=delay)
    ]
    assert run(
        audits.late_readings, readings=[*rows, (1, "n/a", "pm25", 1.0, at(999))]
    ) == [(1, 5, 3, 1, 337)]


def test_high_risk_episodes(run):
    # The rolling means are 20, 25, 30, 22.5 and 38.
    assert run(
        serving.high_risk_episodes, station_history=history(1, 0, [20, 30, 40, 0, 100])
    ) == [
        (1, at(1), at(2), 2, 30, False),
        (1, at(4), at(4), 1, 38, True),
    ]


def test_time_bounds(run):
    rows = [
        *readings(1, -2, [None, 1, 1, math.inf]),
        *readings(1, 50, [1], "pm10"),
        *readings(2, 0, [1]),
    ]
    assert run(
        inputs.time_bounds, readings=rows, stations=[(1, "Quay", 47.5, 8.5)]
    ) == [
        (1, at(-1), at(0), date(2026, 2, 28), date(2026, 3, 1), 47.5, 8.5),
        (2, at(0), at(0), date(2026, 3, 1), date(2026, 3, 1), None, None),
    ]


def test_risk_band_confusion(run):
    # The rolling means are 5, 5, 10, 25 and 20.
    rows = history(1, 0, [5, 5, 20, 70, 0], labels=[9.9, 9.9, 25, 10, None])
    assert [
        row[:3] for row in run(training.risk_band_confusion, station_history=rows)
    ] == [
        ("High Risk", "Moderate", 1),
        ("Moderate", "High Risk", 1),
        ("Safe", "Safe", 2),
    ]


def test_gap_report(run):
    values = [*[None] * 4, 1, *[None] * 7, 1, math.nan]
    assert run(
        audits.gap_report, pm25_series=[row[:3] for row in history(1, 0, values)]
    ) == [
        (1, at(0), at(3), 4, 1, 3, 1),
        (1, at(5), at(11), 7, 2, 6, 1),
        (1, at(13), at(13), 1, 1, 1, 0),
    ]


def test_row_counts(run):
    # The last of 30 values is forward-filled into three of the five later timestamps. The last non-null row has no label.
    rows = [
        *readings(1, 0, [1] * 30),
        *readings(1, 29, [9] * 6, "temperature"),
        *readings(1, 0, [None]),
    ]
    assert run(audits.row_counts, readings=[*rows, (1, "", "pm25", 1.0, at(0))]) == [
        (1, 38, 37, 36, 35, 33, 32)
    ]


def test_current_risk(run):
    rows = [
        *readings(1, 0, [999, *[24] * 23, 48]),
        *readings(2, 0, [1, 6]),
        *readings(2, 2, [9] * 5, "temperature"),
    ]
    assert run(serving.current_risk, readings=rows) == [
        (1, at(24), 48, 25, 24, "High Risk"),
        (2, at(4), 6, 5, 0, "Safe"),
    ]


SENSORS = [(sensor_id, 50, "PM25") for sensor_id in range(1, 7)]
MEASUREMENT_PAYLOADS = make_payload_rows(
    (1, -336, 0, [(-336, 4.0), (-1, None)]),
    (2, -336, 0, None),
    (2, -336, 0, None),
    (3, -800, -336, [(-400, 4.0), (-350, None)]),
    (4, -336, 0, None),
    (4, -336, 0, [(1, 4.0)]),
    (99, -336, 0, None),
)


def test_sensor_row_counts(run):
    assert run(
        inputs.sensor_row_counts,
        measurement_payloads=MEASUREMENT_PAYLOADS,
        sensors=SENSORS,
    ) == [
        (1, 50, "pm25", 1, 0, 2, 1, at(-1)),
        (2, 50, "pm25", 2, 2, 0, 0, None),
        (3, 50, "pm25", 1, 0, 2, 1, at(-350)),
        (4, 50, "pm25", 2, 1, 1, 1, at(1)),
    ]


def test_silent_sensors(run):
    assert run(
        inputs.silent_sensors,
        measurement_payloads=MEASUREMENT_PAYLOADS,
        sensors=SENSORS,
    ) == [
        (2, 50, "pm25", 2, "failed", None),
        (3, 50, "pm25", 0, "not_asked", at(-400)),
        (4, 50, "pm25", 2, "no_data", None),
    ]


def test_refetch_plan(run):
    full_page = [(0, 1.0)] * 1_000
    failed_calls = [(1, 0, 10, None), (1, 30, 40, None), (1, 40, 35, None)]
    payload_rows = make_payload_rows(
        *failed_calls, (1, 10, 20, full_page), (1, 14, 16, []), (2, 0, 5, [])
    )
    assert run(inputs.refetch_plan, measurement_payloads=payload_rows) == [
        (1, at(0), at(14), 2, True),
        (1, at(16), at(20), 1, True),
        (1, at(30), at(40), 1, False),
    ]


def test_forecast_accuracy(run):
    forecasts = [
        (-26, 1, math.nan),
        (-26, 1, 11),
        (-26, 1, 10),
        (-25, 1, 5),
        (-24, 1, 13),
        (-23, 1, 9),
        (-26, 2, 10),
    ]
    log_rows = [
        (i, 1, at(hours), version, value)
        for i, (hours, version, value) in enumerate([*forecasts, (-26, 3, None)])
    ]
    rows = history(1, -26, [1] * 4, labels=[10, None, 20, 9])
    assert run(
        audits.forecast_accuracy, forecast_log=log_rows, station_history=rows
    ) == [
        (1, 4, 1, 2, 1, 4, 5, 0),
        (2, 1, 0, 1, 0, 0, 0, None),
    ]
