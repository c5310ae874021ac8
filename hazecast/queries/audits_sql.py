"""DuckDB SQL equivalents of ``hazecast.queries.audits``, excluding the approximate queries."""

from hazecast.columns import MODEL_INPUTS
from hazecast.queries.common_sql import (
    AS_OF,
    BY_TIME,
    HISTORY,
    SERIES,
    TIMED_READINGS,
    USABLE_READINGS,
)
from hazecast.queries.features_sql import (
    BACKFILL,
    BUILD_FEATURES_WITHOUT_WEATHER,
    BUILD_LABELLED_FEATURES,
    REFRESH,
    REFRESH_WITH_CONTEXT,
)
from hazecast.queries.series_sql import JOIN_WEATHER
from hazecast.queries.training_sql import PREPARE_TRAINING_SET

ROW_COUNTS = f"""
SELECT station_id, n_raw, coalesce(n_timed, 0) AS n_timed, coalesce(n_used, 0) AS n_used,
       coalesce(n_instants, 0) AS n_instants, coalesce(n_live, 0) AS n_live,
       coalesce(n_labelled, 0) AS n_labelled
FROM (SELECT station_id, count(*) AS n_raw FROM readings GROUP BY ALL)
LEFT JOIN (SELECT station_id, count(*) AS n_timed FROM ({TIMED_READINGS}) GROUP BY ALL) USING (station_id)
LEFT JOIN (SELECT station_id, count(*) AS n_used, count(DISTINCT timestamp) AS n_instants
           FROM ({USABLE_READINGS}) GROUP BY ALL) USING (station_id)
LEFT JOIN (SELECT station_id, count(*) AS n_live, count(target_24h_mean) AS n_labelled
           FROM ({BUILD_FEATURES_WITHOUT_WEATHER}) GROUP BY ALL) USING (station_id)
"""

LATE_READINGS = f"""
SELECT station_id, count(*) AS n_readings, count(*) FILTER (delay > 1) AS n_late,
       count(*) FILTER (delay > 336) AS n_missed, max(delay) AS max_delay_hours
FROM (SELECT station_id, (epoch(received_at) - epoch(timestamp)) / 3600 AS delay FROM ({TIMED_READINGS}))
GROUP BY ALL
"""

GAP_REPORT = f"""
SELECT station_id, min(timestamp) AS gap_start, max(timestamp) AS gap_end, count(*) AS n_rows,
       (values_before > 0)::INT + (values_before < n_values)::INT AS n_sides,
       least(n_rows, 3 * n_sides) AS n_filled, n_rows - n_filled AS n_open
FROM (SELECT *, count(pm25) OVER ({BY_TIME}) AS values_before,
             count(pm25) OVER (PARTITION BY station_id) AS n_values FROM ({SERIES}))
WHERE pm25 IS NULL GROUP BY station_id, values_before, n_values
"""

WINDOW_SPAN_AUDIT = f"""
SELECT station_id, count(span) AS n_windows, count(*) FILTER (span = 23) AS n_exact,
       count(*) FILTER (span > 23) AS n_longer, count(*) FILTER (span < 23) AS n_shorter,
       max(span) AS max_span_hours
FROM (SELECT station_id, (epoch(timestamp) - epoch(lag(timestamp, 23) OVER ({BY_TIME}))) / 3600 AS span
      FROM station_history)
GROUP BY ALL
"""

CHUNK_EDGE_DRIFT = f"""
SELECT station_id, count(*) AS n_rows, count(*) FILTER (mean_diff IS NULL) AS n_lost,
       count(*) FILTER (mean_diff > 1e-6) AS n_mean_differs,
       count(*) FILTER (target_diff > 1e-6) AS n_target_differs,
       coalesce(max(target_diff) FILTER (target_diff > 1e-6), 0) AS max_target_diff
FROM (SELECT station_id, abs(ideal.pm25_rolling_24h_mean - actual.pm25_rolling_24h_mean) AS mean_diff,
             abs(ideal.target_24h_mean - actual.target_24h_mean) AS target_diff
      FROM ({BUILD_LABELLED_FEATURES}) ideal LEFT JOIN ({BACKFILL}) actual USING (station_id, timestamp)
      WHERE timestamp BETWEEN {AS_OF} - INTERVAL 720 DAYS AND {AS_OF})
GROUP BY ALL
"""


def _count_mismatches(**columns: str) -> str:
    return ", ".join(
        f"""count(cold.timestamp) FILTER (coalesce(abs(warm.{column} - cold.{column}) > 1e-6,
                                                   warm.{column} IS DISTINCT FROM cold.{column})) AS n_{alias}_differs"""
        for alias, column in columns.items()
    )


COLD_START_DRIFT = f"""
SELECT warm.station_id, count(*) AS n_rows, count(*) - count(cold.timestamp) AS n_lost,
       {_count_mismatches(mean="pm25_rolling_24h_mean", target="target_24h_mean")},
       coalesce(max(round(abs(warm.target_24h_mean - cold.target_24h_mean), 9)), 0) AS max_target_diff,
       count(warm.target_24h_mean) FILTER (cold.target_24h_mean IS NULL) AS n_labels_lost,
       {_count_mismatches(var="pm25_rolling_24h_var", lag_1h="pm25_lag_1h", lag_6h="pm25_lag_6h", lag_24h="pm25_lag_24h")},
       {_count_mismatches(pm25="pm25", temperature="temperature", humidity="relativehumidity")}
FROM ({REFRESH_WITH_CONTEXT}) warm
LEFT JOIN ({REFRESH}) cold ON warm.station_id = cold.station_id AND warm.timestamp = cold.timestamp
GROUP BY ALL
"""

WEATHER_COVERAGE = f"""
SELECT station_id, count(*) AS n_rows, count(*) FILTER (n_matches = 0) AS n_unmatched,
       count(*) FILTER (n_matches > 1) AS n_multiplied,
       count(*) FILTER (n_matches > 0 AND n_winds = 0) AS n_no_wind, sum(n)::BIGINT AS n_joined
FROM (SELECT station_id, timestamp, count(*) AS n, count(weather_id) AS n_matches,
             count(wind_speed) AS n_winds
      FROM ({JOIN_WEATHER}) GROUP BY ALL)
GROUP BY ALL
"""

STUCK_SENSORS = f"""
SELECT station_id, min(timestamp) AS stuck_start, max(timestamp) AS stuck_end, count(*) AS n_rows, pm25,
       bool_or(is_last) AS ongoing
FROM (SELECT *, timestamp = max(timestamp) OVER (PARTITION BY station_id) AS is_last,
             row_number() OVER ({BY_TIME})
             - row_number() OVER (PARTITION BY station_id, pm25 ORDER BY timestamp) AS stretch
      FROM ({HISTORY}))
WHERE pm25 IS NOT NULL GROUP BY station_id, pm25, stretch HAVING n_rows >= 6
"""

REPORTING_OUTAGES = f"""
SELECT station_id, timestamp AS last_seen, lead(timestamp) OVER ({BY_TIME}) AS resumed_at,
       (epoch(resumed_at) - epoch(last_seen)) / 3600 AS silent_hours
FROM (SELECT DISTINCT station_id, timestamp FROM ({USABLE_READINGS})) QUALIFY silent_hours > 6
"""

INPUT_DRIFT = f"""
SELECT input, count(*) FILTER (NOT live) AS n_past, count(*) FILTER (live) AS n_live,
       avg(value) FILTER (NOT live) AS past_mean, stddev_pop(value) FILTER (NOT live) AS past_sd,
       avg(value) FILTER (live) AS live_mean, (live_mean - past_mean) / nullif(past_sd, 0) AS shift
FROM (SELECT timestamp >= {AS_OF} - INTERVAL 14 DAYS AS live, unnest({list(MODEL_INPUTS)}) AS input,
             unnest([{", ".join(MODEL_INPUTS)}]) AS value
      FROM ({PREPARE_TRAINING_SET}) WHERE timestamp <= {AS_OF})
GROUP BY input
"""

FORECAST_ACCURACY = f"""
SELECT model_version, count(*) AS n_forecasts, count(*) FILTER (pending) AS n_pending, count(actual) AS n_scored,
       n_forecasts - n_pending - n_scored AS n_unlabelled, avg(abs(actual - prediction)) AS mae,
       sqrt(avg((actual - prediction) ^ 2)) AS rmse,
       CASE WHEN n_scored < 2 THEN NULL WHEN min(actual) = max(actual) THEN (rmse < 1e-9)::DOUBLE
            ELSE 1 - rmse ^ 2 / var_pop(actual) END AS r2
FROM (SELECT model_version, prediction, timestamp + INTERVAL 24 HOURS > {AS_OF} AS pending,
             if(pending, NULL, target_24h_mean) AS actual
      FROM (SELECT station_id, timestamp, model_version, arg_min(prediction, forecast_id) AS prediction
            FROM forecast_log WHERE isfinite(prediction) GROUP BY ALL)
      LEFT JOIN ({HISTORY}) USING (station_id, timestamp))
GROUP BY model_version
"""
