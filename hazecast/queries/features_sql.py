"""DuckDB SQL equivalents of ``hazecast.queries.features``."""

from hazecast.queries.common_sql import (
    AS_OF,
    BY_TIME,
    HOURLY_WEATHER,
    USABLE_READINGS,
    pivot_readings_sql,
)
from hazecast.queries.inputs_sql import LABEL_SENSORS, PARSE_WEATHER


def sensor_features(pivoted_sql: str, partition_keys: str = "station_id") -> str:
    """Build a query for the sensor-only features of pivoted rows, with windows partitioned by ``partition_keys``."""

    def build_lag_expr(offset: int) -> str:
        frame = f"w ROWS BETWEEN {offset} PRECEDING AND UNBOUNDED FOLLOWING"
        return f"first_value(if(i <= n - 1 - {offset}, x, NULL) IGNORE NULLS) OVER ({frame}) AS pm25_lag_{offset}h"

    window = f"WINDOW w AS (PARTITION BY {partition_keys} ORDER BY timestamp)"
    forward_fill_sql = f"""
    SELECT {partition_keys}, timestamp, row_number() OVER w - 1 AS i, count(*) OVER (PARTITION BY {partition_keys}) AS n,
           last_value(pm25 IGNORE NULLS) OVER (w ROWS 3 PRECEDING) AS carried,
           last_value(temperature IGNORE NULLS) OVER (w ROWS 3 PRECEDING) AS temperature,
           last_value(relativehumidity IGNORE NULLS) OVER (w ROWS 3 PRECEDING) AS relativehumidity
    FROM ({pivoted_sql}) {window}"""
    backward_fill_sql = f"""
    SELECT *, first_value(carried IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS x
    FROM ({forward_fill_sql}) {window}"""
    return f"""
    SELECT station_id, timestamp, x AS pm25, relativehumidity, temperature,
           avg(x) OVER (w ROWS 23 PRECEDING) AS pm25_rolling_24h_mean,
           coalesce(var_samp(x) OVER (w ROWS 23 PRECEDING), 0) AS pm25_rolling_24h_var,
           {build_lag_expr(1)}, {build_lag_expr(6)}, {build_lag_expr(24)},
           avg(x) FILTER (i >= 24) OVER (w ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS target_24h_mean,
           hour(timestamp)::INT AS hour, (isodow(timestamp) - 1)::INT AS day_of_week
    FROM ({backward_fill_sql}) {window} QUALIFY x IS NOT NULL"""


def with_weather(features_sql: str, weather: str = HOURLY_WEATHER) -> str:
    """Build a query that left-joins sensor features to hourly weather and adds both interaction features."""
    return f"""
    SELECT f.*, wind_speed, wind_direction, surface_pressure,
           pm25_lag_1h / nullif(coalesce(wind_speed, 0) + 1, 0) AS pm25_wind_interaction,
           coalesce(temperature, 0) * coalesce(relativehumidity, 0) AS temp_humidity_interaction
    FROM ({features_sql}) f LEFT JOIN ({weather}) w
    ON f.station_id = w.station_id AND date_trunc('hour', f.timestamp) = w.timestamp"""


def _backfill(readings: str, weather: str = HOURLY_WEATHER, as_of: str = AS_OF) -> str:
    chunked_sql = f"""
    SELECT * FROM ({pivot_readings_sql(readings)}) JOIN (SELECT range::INT AS chunk_no FROM range(36))
    ON timestamp BETWEEN {as_of} - to_days(20 * (chunk_no + 1)) AND {as_of} - to_days(20 * chunk_no)"""
    features_sql = with_weather(
        sensor_features(chunked_sql, "station_id, chunk_no"), weather
    )
    return f"SELECT * FROM ({features_sql}) WHERE target_24h_mean IS NOT NULL"


def _refresh(
    readings: str,
    weather: str = HOURLY_WEATHER,
    as_of: str = AS_OF,
    context_rows: int = 0,
) -> str:
    start = f"{as_of} - INTERVAL 14 DAYS"
    pivoted_sql = f"""
    SELECT * FROM ({pivot_readings_sql(readings)}) WHERE timestamp <= {as_of}
    QUALIFY count(*) FILTER (timestamp < {start}) OVER ({BY_TIME} DESC) <= {context_rows}"""
    return f"SELECT * FROM ({with_weather(sensor_features(pivoted_sql), weather)}) WHERE timestamp >= {start}"


def _run(build_job_sql, hours_ago: int) -> str:
    as_of = f"({AS_OF} - INTERVAL {hours_ago} HOURS)"
    received_sql = f"SELECT * FROM ({USABLE_READINGS}) WHERE received_at <= {as_of}"
    return f"SELECT *, {as_of} AS run_as_of FROM ({build_job_sql(received_sql, as_of=as_of)})"


_RESPONSE_READINGS = f"""
SELECT * FROM ({LABEL_SENSORS})
WHERE value IS NOT NULL AND parameter IN ('pm25', 'temperature', 'relativehumidity')
"""

RESPONSE_WEATHER = f"""
SELECT * REPLACE (date_trunc('hour', timestamp) AS timestamp) FROM ({PARSE_WEATHER})
QUALIFY row_number() OVER (PARTITION BY station_id, date_trunc('hour', timestamp)
                           ORDER BY response_id DESC, entry_no) = 1
"""

BUILD_FEATURES_WITHOUT_WEATHER = sensor_features(pivot_readings_sql(USABLE_READINGS))
BUILD_FEATURES = with_weather(BUILD_FEATURES_WITHOUT_WEATHER)
BUILD_LABELLED_FEATURES = (
    f"SELECT * FROM ({BUILD_FEATURES}) WHERE target_24h_mean IS NOT NULL"
)
BACKFILL = _backfill(USABLE_READINGS)
BACKFILL_FROM_RESPONSES = _backfill(_RESPONSE_READINGS, RESPONSE_WEATHER)
REFRESH = _refresh(USABLE_READINGS)
REFRESH_WITH_CONTEXT = _refresh(USABLE_READINGS, context_rows=27)
REFRESH_FROM_RESPONSES = _refresh(_RESPONSE_READINGS, RESPONSE_WEATHER)

MAINTAIN_FEATURE_TABLE = f"""
SELECT * FROM ({_run(_backfill, 3)} UNION ALL {_run(_refresh, 2)}
               UNION ALL {_run(_refresh, 1)} UNION ALL {_run(_refresh, 0)})
QUALIFY run_as_of = max(run_as_of) OVER (PARTITION BY station_id, timestamp)
"""
