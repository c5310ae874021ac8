"""DuckDB SQL equivalents of the ``hazecast.queries.serving`` queries that do not require a fitted model."""

from hazecast.columns import MEASURES, MODEL_INPUTS
from hazecast.functions.risk import ADVICE
from hazecast.queries.common_sql import (
    AS_OF,
    BY_TIME,
    HISTORY,
    SERIES,
    band,
    impute_columns,
    newest,
    with_rolling_level,
)
from hazecast.queries.features_sql import BUILD_FEATURES_WITHOUT_WEATHER


def repair_features_sql(source_sql: str) -> str:
    """Build SQL that imputes nulls and derives all model features from rows with the six measures and a label."""

    def lag_sql(offset: int) -> str:
        lagged_value = f"first_value(pm25) OVER (w ROWS {offset} PRECEDING)"
        return f"if(count(*) OVER (PARTITION BY station_id) > {offset}, {lagged_value}, NULL) AS pm25_lag_{offset}h"

    return f"""
    SELECT station_id, timestamp, pm25, avg(pm25) OVER (w ROWS 23 PRECEDING) AS pm25_rolling_24h_mean,
           coalesce(var_samp(pm25) OVER (w ROWS 23 PRECEDING), 0) AS pm25_rolling_24h_var,
           {lag_sql(1)}, {lag_sql(6)}, {lag_sql(24)},
           hour(timestamp)::INT AS hour, (isodow(timestamp) - 1)::INT AS day_of_week,
           temperature, relativehumidity, surface_pressure, wind_speed, wind_direction,
           pm25_lag_1h / nullif(wind_speed + 1, 0) AS pm25_wind_interaction,
           temperature * relativehumidity AS temp_humidity_interaction, target_24h_mean
    FROM (SELECT * REPLACE ({impute_columns(MEASURES)}) FROM ({source_sql})) WINDOW w AS ({BY_TIME})"""


def _latest_with_change(source_sql: str) -> str:
    return newest(
        f"SELECT *, pm25 - lag(pm25, 1, pm25) OVER ({BY_TIME}) AS pm25_change FROM ({source_sql})"
    )


_WITH_DEFAULT_WEATHER = f"""
SELECT *, 15::DOUBLE AS temperature, 70::DOUBLE AS relativehumidity, 5::DOUBLE AS wind_speed,
       180::DOUBLE AS wind_direction, 1013.25::DOUBLE AS surface_pressure, NULL AS target_24h_mean
FROM ({SERIES})
"""

_NULL_INPUTS = ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in MODEL_INPUTS)

REPAIR_FEATURES = repair_features_sql(HISTORY)

REPAIR_BARE_SERIES = f"SELECT * EXCLUDE (target_24h_mean) FROM ({repair_features_sql(_WITH_DEFAULT_WEATHER)})"

MISSING_FEATURES = f"""
SELECT station_id, concat_ws(',', {_NULL_INPUTS}) AS missing, list_count([{_NULL_INPUTS}])::INT AS n_missing,
       n_missing = 0 AS can_score
FROM ({newest(REPAIR_FEATURES)})
"""

CURRENT_CONDITIONS = f"""
SELECT station_id, timestamp AS last_update, pm25, pm25_change, temperature, relativehumidity, wind_speed,
       surface_pressure
FROM ({_latest_with_change(REPAIR_FEATURES)})
"""

FORMAT_MEASUREMENTS = f"""
SELECT station_id, printf('%.2f', pm25) || ' µg/m³' AS pm25_text, printf('%.2f', pm25_change) AS change_text,
       printf('%.1f', temperature) || ' °C' AS temperature_text,
       printf('%.1f', relativehumidity) || ' %' AS humidity_text,
       printf('%.1f', wind_speed) || ' km/h' AS wind_text,
       printf('%.0f', surface_pressure) || ' hPa' AS pressure_text
FROM ({CURRENT_CONDITIONS})
"""

LATEST_ROW = f"""
SELECT station_id, timestamp, station_name, (epoch({AS_OF}) - epoch(timestamp)) / 3600 AS age_hours,
       {", ".join(MEASURES)}
FROM ({newest(f"SELECT * FROM ({HISTORY}) WHERE timestamp <= {AS_OF}")}) LEFT JOIN stations USING (station_id)
"""

RECENT_TREND = f"""
SELECT station_id, timestamp, {impute_columns(["pm25"])} FROM ({HISTORY})
QUALIFY timestamp >= max(timestamp) OVER (PARTITION BY station_id) - INTERVAL 336 HOURS
"""

HISTORY_SERIES = f"SELECT station_id, timestamp, row_number() OVER ({BY_TIME}) AS row_no, pm25 FROM ({HISTORY})"

DAILY_HISTORY = f"""
SELECT station_id, timestamp::DATE AS utc_date, count(*) AS n_rows, count(pm25) AS n_values,
       min(pm25) AS pm25_min, avg(pm25) AS pm25_mean, max(pm25) AS pm25_max
FROM ({HISTORY}) GROUP BY ALL
"""

CURRENT_RISK = f"""
SELECT station_id, timestamp, pm25, pm25_rolling_24h_mean, pm25_change,
       {band("pm25_rolling_24h_mean")} AS risk_band
FROM ({_latest_with_change(BUILD_FEATURES_WITHOUT_WEATHER)})
"""

HIGH_RISK_EPISODES = f"""
SELECT station_id, min(timestamp) AS episode_start, max(timestamp) AS episode_end, count(*) AS n_rows,
       max(level) AS peak_level, bool_or(is_last) AS ongoing
FROM (SELECT *, count(*) FILTER (NOT high) OVER ({BY_TIME}) AS episode,
             timestamp = max(timestamp) OVER (PARTITION BY station_id) AS is_last
      FROM (SELECT *, coalesce(round(level, 6) >= 25, false) AS high FROM ({with_rolling_level(HISTORY)})))
WHERE high GROUP BY station_id, episode
"""

WORST_STATIONS = f"""
WITH levels AS (
    SELECT station_id, max(timestamp) AS latest, avg(pm25) AS baseline
    FROM (SELECT * FROM ({HISTORY}) WHERE timestamp <= {AS_OF}
          QUALIFY row_number() OVER ({BY_TIME} DESC) <= 24)
    GROUP BY station_id HAVING baseline IS NOT NULL AND latest >= {AS_OF} - INTERVAL 24 HOURS
)
SELECT (row_number() OVER (ORDER BY round(baseline, 6) DESC, station_id))::INT AS place,
       station_id, station_name, latest AS timestamp, baseline
FROM levels LEFT JOIN stations USING (station_id) QUALIFY place <= 10
"""

_ADVICE = " ".join(f"WHEN '{name}' THEN '{text}'" for name, text in ADVICE.items())

RISK_BAND = f"""
SELECT station_id, timestamp, level AS pm25_rolling_24h_mean, {band("level")} AS risk_band,
       CASE risk_band {_ADVICE} END AS advice
FROM ({with_rolling_level(SERIES)})
"""
