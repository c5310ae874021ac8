"""DuckDB SQL equivalents of ``hazecast.queries.series``."""

from hazecast.columns import MEASURES
from hazecast.queries.common_sql import (
    BY_TIME,
    HISTORY,
    SERIES,
    WEATHER,
    impute_columns,
)


def _with_row_index(source_sql: str) -> str:
    return f"""SELECT *, row_number() OVER ({BY_TIME}) - 1 AS i, count(*) OVER (PARTITION BY station_id) AS n
               FROM ({source_sql})"""


def _lag(offset: int) -> str:
    frame = f"{BY_TIME} ROWS BETWEEN {offset} PRECEDING AND UNBOUNDED FOLLOWING"
    return f"first_value(if(i <= n - 1 - {offset}, pm25, NULL) IGNORE NULLS) OVER ({frame})"


def _three_row_offsets(window_function: str, column: str) -> str:
    return ", ".join(
        f"{window_function}({column}, {offset}) OVER ({BY_TIME})"
        for offset in (1, 2, 3)
    )


FORWARD_FILL = f"""
SELECT station_id, timestamp,
       coalesce(temperature, {_three_row_offsets("lag", "temperature")}) AS temperature,
       coalesce(relativehumidity, {_three_row_offsets("lag", "relativehumidity")}) AS relativehumidity
FROM ({HISTORY})
"""

FILL_SHORT_GAPS = f"""
SELECT station_id, timestamp, filled AS pm25, filled IS DISTINCT FROM measured AS was_filled
FROM (SELECT station_id, timestamp, pm25 AS measured,
             coalesce(pm25, {_three_row_offsets("lag", "pm25")}, {_three_row_offsets("lead", "pm25")}) AS filled
      FROM ({SERIES}))
"""

FILL_ALL_GAPS = (
    f"SELECT station_id, timestamp, {impute_columns(MEASURES)} FROM ({HISTORY})"
)

ROLLING_STATS = f"""
SELECT station_id, timestamp, (count(pm25) OVER recent)::INT AS n_values,
       avg(pm25) OVER recent AS pm25_rolling_24h_mean,
       coalesce(var_samp(pm25) OVER recent, 0) AS pm25_rolling_24h_var
FROM ({HISTORY}) WINDOW recent AS ({BY_TIME} ROWS 23 PRECEDING)
"""

LAG_FEATURES = f"""
SELECT station_id, timestamp, {_lag(1)} AS pm25_lag_1h, {_lag(6)} AS pm25_lag_6h, {_lag(24)} AS pm25_lag_24h
FROM ({_with_row_index(HISTORY)})
"""

FORWARD_TARGET = f"""
SELECT station_id, timestamp, avg(pm25) FILTER (i >= 24) OVER ahead AS target_24h_mean,
       (count(pm25) FILTER (i >= 24) OVER ahead)::INT AS n_values
FROM ({_with_row_index(SERIES)}) WINDOW ahead AS ({BY_TIME} ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING)
"""

JOIN_WEATHER = f"""
SELECT s.*, weather_id, wind_speed, wind_direction, surface_pressure
FROM ({SERIES}) s LEFT JOIN ({WEATHER}) w
ON s.station_id = w.station_id AND date_trunc('hour', s.timestamp) = date_trunc('hour', w.timestamp)
"""

CALENDAR_FEATURES = """
SELECT station_id, timestamp, hour(timestamp)::INT AS hour, (isodow(timestamp) - 1)::INT AS day_of_week,
       date_trunc('hour', timestamp) AS hour_start
FROM pm25_series
"""

INTERACTION_FEATURES = f"""
SELECT station_id, timestamp,
       lagged / nullif(coalesce(wind_speed, 0) + 1, 0) AS pm25_wind_interaction,
       coalesce(temperature, 0) * coalesce(relativehumidity, 0) AS temp_humidity_interaction,
       lagged / nullif(wind_speed + 1, 0) AS pm25_wind_strict,
       temperature * relativehumidity AS temp_humidity_strict
FROM (SELECT *, {_lag(1)} AS lagged FROM ({_with_row_index(HISTORY)}))
"""

ADD_DEFAULT_WEATHER = f"""
SELECT station_id, timestamp, pm25,
       if(lacks[1], 15, temperature) AS temperature, if(lacks[2], 70, relativehumidity) AS relativehumidity,
       if(lacks[3], 5, wind_speed) AS wind_speed, if(lacks[4], 180, wind_direction) AS wind_direction,
       if(lacks[5], 1013.25, surface_pressure) AS surface_pressure, list_sum(lacks::INT[])::INT AS n_defaults
FROM ({HISTORY})
JOIN (SELECT station_id, [count(temperature) = 0, count(relativehumidity) = 0, count(wind_speed) = 0,
                          count(wind_direction) = 0, count(surface_pressure) = 0] AS lacks
      FROM ({HISTORY}) GROUP BY station_id) USING (station_id)
"""

COMPLETE_CASES = f"""
SELECT * FROM (SELECT station_id, timestamp, temperature, relativehumidity, surface_pressure, wind_speed,
                      wind_direction, target_24h_mean FROM ({HISTORY}))
WHERE COLUMNS(*) IS NOT NULL
"""
