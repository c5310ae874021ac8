"""DuckDB SQL fragments shared by the other ``*_sql`` modules. The session time zone must be UTC."""

from collections.abc import Iterable

from hazecast.columns import MEASURES, TARGET

AS_OF = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
BY_TIME = "PARTITION BY station_id ORDER BY timestamp"


def nullify_non_finite(columns: Iterable[str]) -> str:
    """Build a select list that replaces NaN and infinite values with null."""
    return ", ".join(
        f"if(isfinite({name}), {name}::DOUBLE, NULL) AS {name}" for name in columns
    )


def impute_columns(columns: Iterable[str]) -> str:
    """Build a select list that forward-fills and then backward-fills each column, with no limit."""
    return ", ".join(
        f"""coalesce(
            last_value({name} IGNORE NULLS) OVER ({BY_TIME} ROWS UNBOUNDED PRECEDING),
            last_value({name} IGNORE NULLS) OVER ({BY_TIME} DESC ROWS UNBOUNDED PRECEDING)) AS {name}"""
        for name in columns
    )


def band(level_expr: str) -> str:
    """Build a CASE expression that maps a mean PM2.5 level to its risk band."""
    return f"""CASE WHEN round({level_expr}, 6) >= 25 THEN 'High Risk' WHEN round({level_expr}, 6) >= 10 THEN 'Moderate'
                    WHEN {level_expr} IS NOT NULL THEN 'Safe' END"""


def parse_valid_timestamps(source_sql: str) -> str:
    """Build a query that parses the ``timestamp`` string and drops rows where it is invalid."""
    return rf"""
    SELECT * FROM (
        SELECT * REPLACE (try_cast(if(length(timestamp) = 19, timestamp || 'Z', timestamp) AS TIMESTAMPTZ)
                          AS timestamp)
        FROM ({source_sql})
        WHERE regexp_full_match(timestamp, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){{2}}(Z|[+-]\d\d:\d\d)?')
    ) WHERE timestamp IS NOT NULL"""


def pivot_readings_sql(readings_sql: str) -> str:
    """Build a query that pivots usable readings to one row per station and timestamp."""
    return f"""
    SELECT station_id, timestamp,
           avg(value) FILTER (parameter = 'pm25') AS pm25,
           avg(value) FILTER (parameter = 'temperature') AS temperature,
           avg(value) FILTER (parameter = 'relativehumidity') AS relativehumidity,
           count(*) AS n_readings
    FROM ({readings_sql}) GROUP BY ALL"""


def with_rolling_level(source_sql: str) -> str:
    """Build a query that adds ``level``, the 24-row rolling mean of PM2.5."""
    return f"SELECT *, avg(pm25) OVER ({BY_TIME} ROWS 23 PRECEDING) AS level FROM ({source_sql})"


def newest(source_sql: str) -> str:
    """Build a query that selects the latest row for each station."""
    return (
        f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER ({BY_TIME} DESC) = 1"
    )


HISTORY = (
    f"SELECT * REPLACE ({nullify_non_finite([*MEASURES, TARGET])}) FROM station_history"
)
BATCHES = (
    f"SELECT * REPLACE ({nullify_non_finite([*MEASURES, TARGET])}) FROM history_batches"
)
SERIES = f"SELECT * REPLACE ({nullify_non_finite(['pm25'])}) FROM pm25_series"
WEATHER = f"SELECT * REPLACE ({nullify_non_finite(['wind_speed', 'wind_direction', 'surface_pressure'])}) FROM weather_hours"

HOURLY_WEATHER = f"""
SELECT * REPLACE (date_trunc('hour', timestamp) AS timestamp) FROM ({WEATHER})
QUALIFY weather_id = min(weather_id) OVER (PARTITION BY station_id, date_trunc('hour', timestamp))
"""

TIMED_READINGS = parse_valid_timestamps(
    f"SELECT * REPLACE (lower(parameter) AS parameter, {nullify_non_finite(['value'])}) FROM readings"
)

USABLE_READINGS = f"""
SELECT * FROM ({TIMED_READINGS})
WHERE value IS NOT NULL AND parameter IN ('pm25', 'temperature', 'relativehumidity')
"""
