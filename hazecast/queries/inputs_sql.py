"""DuckDB SQL equivalents of ``hazecast.queries.inputs``."""

from hazecast.queries.common_sql import (
    AS_OF,
    TIMED_READINGS,
    USABLE_READINGS,
    nullify_non_finite,
    pivot_readings_sql,
    parse_valid_timestamps,
)


def _with_document(table: str) -> str:
    return f"""
    SELECT *, if(status_code = 200 AND json_type(parsed) = 'OBJECT', parsed, NULL) AS document
    FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS parsed FROM {table})"""


def _parse_finite_number(value: str) -> str:
    is_number = f"json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"if({is_number} AND isfinite(try_cast({value} AS DOUBLE)), try_cast({value} AS DOUBLE), NULL)"


def _matches_time_array_length(field_name: str) -> str:
    path = f"'$.hourly.{field_name}'"
    return f"""(coalesce(json_type(document, {path}), 'NULL') = 'NULL'
                OR json_array_length(document, {path}) = len(times))"""


PARSE_MEASUREMENTS = f"""
WITH entries AS (
    SELECT response_id, sensor_id, unnest(results) AS entry, generate_subscripts(results, 1) - 1 AS entry_no
    FROM (SELECT *, json_extract(document, '$.results[*]') AS results
          FROM ({_with_document("measurement_payloads")}))
)
SELECT response_id, entry_no::INT AS entry_no, sensor_id,
       if(json_type(entry, '$.period.datetimeTo.utc') = 'VARCHAR',
          json_extract_string(entry, '$.period.datetimeTo.utc'), NULL) AS timestamp,
       {_parse_finite_number("json_extract(entry, '$.value')")} AS value
FROM entries
"""

PARSE_WEATHER = rf"""
WITH responses AS (
    SELECT *, list_transform(json_extract_string(document, '$.hourly.time[*]'), lambda t:
              if(regexp_full_match(t, '\d{{4}}-\d\d-\d\dT\d\d:\d\d'), try_strptime(t, '%Y-%m-%dT%H:%M'), NULL))
              AS times
    FROM ({_with_document("weather_payloads")})
), hours AS (
    SELECT response_id, station_id, generate_subscripts(times, 1) - 1 AS entry_no, unnest(times) AS time,
           unnest(json_extract(document, '$.hourly.wind_speed_10m[*]')) AS speed,
           unnest(json_extract(document, '$.hourly.wind_direction_10m[*]')) AS direction,
           unnest(json_extract(document, '$.hourly.surface_pressure[*]')) AS pressure
    FROM responses
    WHERE len(times) > 0 AND list_count(times) = len(times) AND {_matches_time_array_length("wind_speed_10m")}
      AND {_matches_time_array_length("wind_direction_10m")} AND {_matches_time_array_length("surface_pressure")}
)
SELECT response_id, entry_no::INT AS entry_no, station_id, time::TIMESTAMPTZ AS timestamp,
       {_parse_finite_number("speed")} AS wind_speed, {_parse_finite_number("direction")} AS wind_direction,
       {_parse_finite_number("pressure")} AS surface_pressure
FROM hours
"""

LABEL_SENSORS = f"""
SELECT response_id, entry_no, sensor_id, station_id, timestamp, lower(parameter) AS parameter, value
FROM ({parse_valid_timestamps(PARSE_MEASUREMENTS)}) JOIN sensors USING (sensor_id)
"""

_CALLS = f"""
SELECT *, document IS NOT NULL AND coalesce(json_type(document, '$.results'), 'ARRAY') = 'ARRAY' AS good,
       coalesce(json_array_length(document, '$.results'), 0)::INT AS length
FROM ({_with_document("measurement_payloads")})
"""

SENSOR_ROW_COUNTS = f"""
SELECT sensor_id, station_id, lower(parameter) AS parameter, n_calls, n_failed,
       coalesce(n_readings, 0) AS n_readings, coalesce(n_values, 0) AS n_values, last_timestamp
FROM sensors
JOIN (SELECT sensor_id, count(*) AS n_calls, count(*) FILTER (NOT good) AS n_failed
      FROM ({_CALLS}) GROUP BY ALL) USING (sensor_id)
LEFT JOIN (SELECT sensor_id, count(*) AS n_readings, count(value) AS n_values, max(timestamp) AS last_timestamp
           FROM ({LABEL_SENSORS}) GROUP BY ALL) USING (sensor_id)
"""

SILENT_SENSORS = f"""
WITH delivered AS (SELECT sensor_id, timestamp FROM ({LABEL_SENSORS}) WHERE value IS NOT NULL),
asking AS (SELECT sensor_id, good FROM ({_CALLS})
           WHERE datetime_from < {AS_OF} AND datetime_to > {AS_OF} - INTERVAL 14 DAYS)
SELECT sensor_id, station_id, lower(parameter) AS parameter,
       (SELECT count(*) FROM asking WHERE sensor_id = s.sensor_id) AS n_calls,
       CASE WHEN sensor_id NOT IN (SELECT sensor_id FROM asking) THEN 'not_asked'
            WHEN sensor_id NOT IN (SELECT sensor_id FROM asking WHERE good) THEN 'failed' ELSE 'no_data' END AS reason,
       (SELECT max(timestamp) FROM delivered WHERE sensor_id = s.sensor_id AND timestamp < {AS_OF}) AS last_reading
FROM sensors s
WHERE sensor_id IN (SELECT sensor_id FROM measurement_payloads)
  AND sensor_id NOT IN (SELECT sensor_id FROM delivered WHERE timestamp BETWEEN {AS_OF} - INTERVAL 14 DAYS AND {AS_OF})
"""

REFETCH_PLAN = f"""
WITH calls AS (SELECT sensor_id, datetime_from, datetime_to, good AND length < 1000 AS complete, good
               FROM ({_CALLS}) WHERE datetime_from < datetime_to),
steps AS (SELECT sensor_id, bound AS since, lead(bound) OVER (PARTITION BY sensor_id ORDER BY bound) AS until
          FROM (SELECT DISTINCT sensor_id, unnest([datetime_from, datetime_to]) AS bound FROM calls)),
open AS (SELECT sensor_id, since, until FROM steps JOIN calls USING (sensor_id)
         WHERE datetime_from <= since AND until <= datetime_to GROUP BY ALL HAVING NOT bool_or(complete)),
stretches AS (
    SELECT sensor_id, min(since) AS refetch_from, max(until) AS refetch_to
    FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY sensor_id ORDER BY since) AS stretch
          FROM (SELECT *, since > lag(until) OVER (PARTITION BY sensor_id ORDER BY since) AS is_new FROM open))
    GROUP BY sensor_id, stretch)
SELECT sensor_id, refetch_from, refetch_to, count(*) AS n_calls, bool_or(good) AS at_limit
FROM stretches JOIN calls USING (sensor_id) WHERE datetime_from < refetch_to AND datetime_to > refetch_from GROUP BY ALL
"""

REQUEST_OUTCOMES = f"""
WITH calls AS ({_CALLS})
SELECT sensor_id, datetime_from, datetime_to, count(*) AS n_calls,
       count(*) FILTER (status_code = 429) AS n_rate_limited, bool_or(good) AS succeeded,
       arg_min(length, response_id) FILTER (good) AS n_entries, coalesce(n_entries >= 1000, false) AS at_limit
FROM calls GROUP BY sensor_id, datetime_from, datetime_to
"""


def _classify_responses(
    source: str, table: str, array_path: str, parsed_sql: str
) -> str:
    return f"""
    SELECT '{source}' AS source, response_id,
           CASE WHEN status_code IS NULL THEN 'no_answer'
                WHEN status_code <> 200 THEN 'http_error'
                WHEN document IS NULL THEN 'bad_json'
                WHEN coalesce(json_extract(document, '{array_path}')::VARCHAR, 'null') IN ('null', '[]')
                THEN 'empty'
                WHEN n IS NULL THEN 'bad_shape'
                ELSE 'ok' END AS verdict,
           coalesce(n, 0)::INT AS n_rows
    FROM ({_with_document(table)})
    LEFT JOIN (SELECT response_id, count(*) AS n FROM ({parsed_sql}) GROUP BY ALL) USING (response_id)"""


VALIDATE_RESPONSES = f"""
{_classify_responses("measurement", "measurement_payloads", "$.results", PARSE_MEASUREMENTS)}
UNION ALL
{_classify_responses("weather", "weather_payloads", "$.hourly.time", PARSE_WEATHER)}
"""

NORMALIZE_READINGS = TIMED_READINGS

PIVOT_READINGS = (
    f"SELECT * EXCLUDE (n_readings) FROM ({pivot_readings_sql(USABLE_READINGS)})"
)

TIME_BOUNDS = f"""
SELECT station_id, first_timestamp, last_timestamp, first_timestamp::DATE AS start_date,
       last_timestamp::DATE AS end_date, {nullify_non_finite(["latitude", "longitude"])}
FROM (SELECT station_id, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
      FROM ({USABLE_READINGS}) GROUP BY ALL)
LEFT JOIN stations USING (station_id)
"""

CHUNKS = f"""
SELECT range::INT AS chunk_no, {AS_OF} - to_days(20 * (chunk_no + 1)) AS chunk_start,
       {AS_OF} - to_days(20 * chunk_no) AS chunk_end
FROM range(36)
"""

CHUNK_BOUNDS = f"""
SELECT chunk_no, strftime(chunk_start, '%Y-%m-%dT%H:%M:%SZ') AS date_from,
       strftime(chunk_end, '%Y-%m-%dT%H:%M:%SZ') AS date_to,
       count(station_id) AS n_readings, count(DISTINCT station_id) AS n_stations
FROM ({CHUNKS}) LEFT JOIN ({TIMED_READINGS}) ON timestamp BETWEEN chunk_start AND chunk_end
GROUP BY ALL
"""
