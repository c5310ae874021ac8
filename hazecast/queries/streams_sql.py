"""DuckDB SQL equivalents of the output tables of the ``hazecast.queries.streams`` queries that use no model."""

from hazecast.queries.common_sql import (
    BY_TIME,
    HOURLY_WEATHER,
    SERIES,
    USABLE_READINGS,
    band,
    pivot_readings_sql,
    with_rolling_level,
)
from hazecast.queries.features_sql import (
    RESPONSE_WEATHER,
    sensor_features,
    with_weather,
)
from hazecast.queries.inputs_sql import LABEL_SENSORS
from hazecast.queries.tables_sql import MERGED_HISTORY

STREAM_INGEST_RESPONSES = f"""
SELECT sensor_id, timestamp, station_id, parameter, value, response_id FROM ({LABEL_SENSORS})
QUALIFY row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY response_id DESC, entry_no DESC) = 1
"""

STREAM_UPSERT = MERGED_HISTORY

STREAM_JOIN_WEATHER = f"""
SELECT s.*, weather_id, wind_speed, wind_direction, surface_pressure
FROM ({SERIES}) s LEFT JOIN ({HOURLY_WEATHER}) w
ON s.station_id = w.station_id AND date_trunc('hour', s.timestamp) = w.timestamp
"""

STREAM_PIVOT = pivot_readings_sql(
    f"SELECT * FROM ({USABLE_READINGS}) WHERE received_at <= timestamp + INTERVAL 336 HOURS"
)

STREAM_REFRESH = with_weather(sensor_features(STREAM_PIVOT))

_REVISED_READINGS = f"""
SELECT * FROM ({STREAM_INGEST_RESPONSES})
WHERE value IS NOT NULL AND parameter IN ('pm25', 'temperature', 'relativehumidity')
"""

STREAM_FEATURES_FROM_RESPONSES = with_weather(
    sensor_features(pivot_readings_sql(_REVISED_READINGS)), RESPONSE_WEATHER
)

STREAM_CURRENT_CONDITIONS = f"""
SELECT station_id, last_update, levels[1] AS pm25,
       levels[1] - if(pm25_time = last_update, coalesce(levels[2], levels[1]), levels[1]) AS pm25_change,
       temperature, relativehumidity
FROM (SELECT station_id, max(timestamp) AS last_update, max(timestamp) FILTER (pm25 IS NOT NULL) AS pm25_time,
             list(pm25 ORDER BY timestamp DESC) FILTER (pm25 IS NOT NULL) AS levels,
             arg_max(temperature, timestamp) AS temperature,
             arg_max(relativehumidity, timestamp) AS relativehumidity
      FROM ({pivot_readings_sql(USABLE_READINGS)}) GROUP BY station_id)
"""

STREAM_RISK_CHANGES = f"""
SELECT station_id, timestamp, level AS pm25_rolling_24h_mean,
       lag(risk_band) OVER ({BY_TIME}) AS previous_band, risk_band
FROM (SELECT *, {band("level")} AS risk_band FROM ({with_rolling_level(SERIES)}) WHERE level IS NOT NULL)
QUALIFY risk_band IS DISTINCT FROM previous_band
"""
