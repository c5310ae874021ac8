"""Generate small input tables with a high density of edge cases.

All data is synthetic, including the malformed payloads and timestamps.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hazecast.queries import DEFAULT_AS_OF
from hazecast.sources.tables import SCHEMAS

HOUR = timedelta(hours=1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

# Station ID -> (report count, interval in minutes, days from the last report to DEFAULT_AS_OF).
# Series lengths fall on both sides of every window size, and several series cross a chunk or period boundary.
_STATIONS = {
    1: (1, 60, 0),
    2: (2, 60, 1),
    3: (6, 60, 3),
    4: (7, 60, 14),
    5: (24, 60, 0),
    6: (25, 60, 20),
    7: (26, 30, -0.25),
    8: (400, 120, 0),
    9: (300, 5, 13.5),
    10: (120, 60, 718),
    11: (150, 3 * 24 * 60, 0),
    12: (140, 60, 0),
    13: (90, 60, 38),
    14: (60, 60, 0.5),
}
_LONG_OUTAGE_STATION = 12
_NO_PM25_STATION = 13
_NO_CLIMATE_STATION = 14

_INVALID_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "2026-02-30T10:00:00Z",
    "2026-02-20T24:00:00Z",
    " 2026-02-20T10:00:00Z",
    "2026-02-20",
)


def create_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table from tuples using the schema of the named input table."""
    columns = [definition.split() for definition in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _generate_timestamps(station_id: int) -> list[datetime]:
    count, interval_minutes, days_ago = _STATIONS[station_id]
    timestamps = [
        DEFAULT_AS_OF - timedelta(days=days_ago, minutes=interval_minutes * i)
        for i in range(count)
    ]
    if station_id == _LONG_OUTAGE_STATION:
        timestamps[60:] = [ts - timedelta(days=200) for ts in timestamps[60:]]
    return timestamps[::-1]


def _generate_values(
    rng: random.Random, count: int, baseline: float
) -> list[float | None]:
    """Generate a noisy low-frequency sine wave with error codes, stuck values and gaps sized to test window boundaries."""
    phase, values = rng.uniform(0, 6), []
    while len(values) < count:
        if rng.random() < 0.1:
            gap_length = rng.choice((1, 1, 2, 3, 4, 6, 7, 8, 23, 24, 30))
            values += rng.choices(
                (None, None, math.nan, math.inf, -math.inf), k=gap_length
            )
        signal = baseline * (
            1 + 0.8 * math.sin(phase + len(values) / 20)
        ) + rng.uniform(-2, 2)
        values.append(
            rng.choice((0.0, -1.0, -999.0))
            if rng.random() < 0.015
            else round(signal, 2)
        )
        if rng.random() < 0.03:
            values += values[-1:] * rng.choice((4, 5, 9))
    return values[:count]


def _generate_measures(rng: random.Random, station_id: int) -> list[list[float | None]]:
    """Generate the six measure columns and the label column for a station."""
    count = _STATIONS[station_id][0]
    columns = [
        _generate_values(rng, count, baseline)
        for baseline in (20, 12, 50, 6, 170, 1000, 18)
    ]
    if station_id == _NO_PM25_STATION:
        columns[0] = [None] * count
    if station_id == _NO_CLIMATE_STATION:
        columns[1] = columns[3] = [math.nan] * count
    return columns


def _format_timestamp(rng: random.Random, ts: datetime) -> str:
    tz = rng.choice((UTC, timezone(HOUR * 14), timezone(-HOUR * 9.5)))
    naive_iso = ts.replace(tzinfo=None).isoformat()
    return rng.choice((naive_iso, f"{naive_iso}Z", ts.astimezone(tz).isoformat()))


def _generate_readings(rng: random.Random) -> list[tuple]:
    delays = [HOUR / 4] * 20 + [
        -HOUR,
        HOUR,
        2 * HOUR,
        50 * HOUR,
        336 * HOUR,
        336 * HOUR + timedelta(seconds=1),
    ]
    rows = [
        (station_id, raw_ts, "pm25", 5.0, DEFAULT_AS_OF)
        for station_id in (8, 99)
        for raw_ts in _INVALID_TIMESTAMPS
    ]
    for station_id in _STATIONS:
        for name, values in zip(
            ("pm25", "temperature", "relativehumidity"),
            _generate_measures(rng, station_id),
        ):
            for ts, value in zip(_generate_timestamps(station_id), values):
                parameter = rng.choice(
                    [name] * 20 + [name.upper(), name.title(), f"{name} ", "PM₁₀", ""]
                )
                rows.append(
                    (
                        station_id,
                        _format_timestamp(rng, ts),
                        parameter,
                        value,
                        ts + rng.choice(delays),
                    )
                )
                if value is not None and rng.random() < 0.1:
                    rows += [
                        rows[-1],
                        (
                            station_id,
                            _format_timestamp(rng, ts),
                            name,
                            value + 1,
                            ts + 2 * HOUR,
                        ),
                    ]
    return rows


def _generate_weather_hours(rng: random.Random) -> list[tuple]:
    rows = [
        (
            station_id,
            hour + rng.choice((0, 0, 0.5)) * HOUR,
            speed,
            rng.choice((None, 0, 90, 359)),
            pressure,
        )
        for station_id in _STATIONS.keys() - {7}
        for hour in sorted(
            {ts.replace(minute=0) for ts in _generate_timestamps(station_id)}
        )
        for speed in rng.choices(
            (None, math.nan, -1.0, 0.0, 3.5, 7.25, 12.0),
            k=rng.choice((0, 1, 1, 1, 2, 3)),
        )
        for pressure in [rng.choice((None, math.inf, 990.5, 1012.5, 1013.5))]
    ]
    rng.shuffle(rows)
    return [(weather_id, *row) for weather_id, row in enumerate(rows)]


def _generate_history(rng: random.Random) -> list[tuple]:
    return [
        (station_id, *row)
        for station_id in _STATIONS
        for row in zip(
            _generate_timestamps(station_id), *_generate_measures(rng, station_id)
        )
    ]


def _generate_history_batches(rng: random.Random) -> list[tuple]:
    rows = rng.choices(_generate_history(rng)[::4], k=500)
    return [
        (
            row_id,
            rng.randrange(3),
            station_id,
            ts + rng.choice((0, 0, 0.01)) * HOUR,
            *values,
        )
        for row_id, (station_id, ts, *values) in enumerate(rows)
    ]


def _generate_forecast_log(rng: random.Random) -> list[tuple]:
    keys = [
        (station_id + rng.choice((0, 0, 0, 50)), ts)
        for station_id, ts, *_ in rng.choices(_generate_history(rng)[::3], k=900)
    ]
    predictions = _generate_values(rng, len(keys), 18)
    return [
        (i, *key, rng.randint(1, 3), value)
        for i, (key, value) in enumerate(zip(keys, predictions))
    ]


def _to_json_number(value: float | None) -> float | None:
    return value if value is not None and math.isfinite(value) else None


def _generate_measurement_payloads(
    rng: random.Random, sensors: list[tuple]
) -> list[tuple]:
    malformed_entries = [
        None,
        7,
        "x",
        [],
        {},
        {"value": "7", "period": {"datetimeTo": "2026-02-28T00:00:00Z"}},
    ]
    malformed_entries += [
        {"value": True, "period": {"datetimeTo": {"utc": raw_ts}}}
        for raw_ts in (*_INVALID_TIMESTAMPS, 5)
    ]
    edge_case_bodies = (
        None,
        "",
        "{}",
        "[]",
        "null",
        '{"results":null}',
        '{"results":[]}',
        '{"results":{}}',
        "<html>",
    )
    responses = [(sensors[i][0], 200, body) for i, body in enumerate(edge_case_bodies)]
    for sensor_id, station_id, _ in [*sensors, (999, 5, None)]:
        for status in (rng.choice((None, 429, 503)), 200, 200):
            timestamps = _generate_timestamps(station_id)[-rng.randrange(40, 120) :]
            entries = [
                {
                    "value": _to_json_number(value),
                    "period": {"datetimeTo": {"utc": _format_timestamp(rng, ts)}},
                }
                for ts, value in zip(
                    [timestamps[-1], *timestamps],
                    _generate_values(rng, len(timestamps) + 1, 20),
                )
            ]
            body = json.dumps({"results": rng.sample(malformed_entries, 2) + entries})
            responses.append(
                (sensor_id, status, rng.choice([body] * 8 + [body[:-9], f"{body} x"]))
            )
    return [
        (
            response_id,
            sensor_id,
            DEFAULT_AS_OF,
            DEFAULT_AS_OF - rng.choice((336, 480)) * HOUR,
            DEFAULT_AS_OF,
            1,
            *status_and_body,
        )
        for response_id, (sensor_id, *status_and_body) in enumerate(responses)
    ]


def _generate_weather_payloads(rng: random.Random) -> list[tuple]:
    invalid_overrides = [
        {"wind_speed_10m": None},
        {"surface_pressure": [1]},
        {"wind_direction_10m": 5},
        {"time": []},
    ]
    invalid_overrides += [
        {"time": ["2026-02-30T00:00"], "wind_speed_10m": None},
        {"time": "now"},
        {"time": None},
    ]
    responses = [
        (5, 200, body)
        for body in (
            None,
            "{}",
            '{"hourly":7}',
            '{"hourly":{"time":["2026-02-28T00:00"]',
        )
    ]
    for station_id in _STATIONS:
        for status, override in (
            (200, {}),
            (200, {}),
            (200, rng.choice(invalid_overrides)),
            (rng.choice((None, 503)), {}),
        ):
            timestamps = [
                ts.strftime("%Y-%m-%dT%H:%M")
                for ts in _generate_timestamps(station_id)[-rng.randrange(30, 90) :]
            ]
            arrays = {
                name: [
                    _to_json_number(value)
                    for value in _generate_values(rng, len(timestamps), baseline)
                ]
                for name, baseline in (
                    ("wind_speed_10m", 6),
                    ("wind_direction_10m", 170),
                    ("surface_pressure", 1000),
                )
            }
            responses.append(
                (
                    station_id,
                    status,
                    json.dumps({"hourly": {"time": timestamps, **arrays, **override}}),
                )
            )
    as_of_date = DEFAULT_AS_OF.date()
    return [
        (i, station_id, DEFAULT_AS_OF, as_of_date, as_of_date, *status_and_body)
        for i, (station_id, *status_and_body) in enumerate(responses)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Write all input tables as Parquet files, each with its rows in random order."""
    rng = random.Random(seed)
    sensor_specs = [
        (station_id, name)
        for station_id in (5, 8, 9, 12)
        for name in ("PM25", "temperature", "relativehumidity")
    ]
    sensors = [
        (100 + i, *spec)
        for i, spec in enumerate(
            [*sensor_specs, (8, "pm25"), (8, "pm10"), (10, "pm25")]
        )
    ]
    station_names = (None, "Quay ", 'The "Old" Mill', "Café Süd")
    tables = {
        "stations": [
            (s, rng.choice(station_names), rng.choice((None, math.nan, 47.5)), 8.5)
            for s in range(3, 20)
        ],
        "sensors": sensors,
        "measurement_payloads": _generate_measurement_payloads(rng, sensors),
        "weather_payloads": _generate_weather_payloads(rng),
        "readings": _generate_readings(rng),
        "weather_hours": _generate_weather_hours(rng),
        "station_history": _generate_history(rng),
        "history_batches": _generate_history_batches(rng),
        "pm25_series": [row[:3] for row in _generate_history(rng)],
        "forecast_log": _generate_forecast_log(rng),
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(name, rng.sample(rows, len(rows))),
            data_dir / f"{name}.parquet",
        )
