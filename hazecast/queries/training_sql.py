"""DuckDB SQL equivalents of the ``hazecast.queries.training`` queries that do not require a fitted model."""

from hazecast.columns import LAG_1, MEASURES, MODEL_INPUTS, ROLLING_MEAN, ROLLING_VAR
from hazecast.queries.common_sql import (
    HISTORY,
    band,
    impute_columns,
    with_rolling_level,
)
from hazecast.queries.features_sql import BUILD_FEATURES


def training_set(features_sql: str) -> str:
    """Build SQL that selects training rows from a feature query, dropping rows with nulls after imputation."""
    return f"""
    SELECT * FROM (
        SELECT station_id, timestamp, {", ".join(MODEL_INPUTS)}, target_24h_mean FROM (
            SELECT * REPLACE (pm25_lag_1h / nullif(wind_speed + 1, 0) AS pm25_wind_interaction,
                              temperature * relativehumidity AS temp_humidity_interaction)
            FROM (SELECT * REPLACE ({impute_columns([*MEASURES, ROLLING_MEAN, ROLLING_VAR, LAG_1])})
                  FROM ({features_sql})))
    ) WHERE COLUMNS(*) IS NOT NULL"""


def assign_folds_sql(source_sql: str) -> str:
    """Build SQL that emits each row once per fold that includes it, with its train or test role."""
    return f"""
    WITH ranked AS (SELECT *, dense_rank() OVER (ORDER BY timestamp) - 1 AS place FROM ({source_sql})),
    folds AS (
        SELECT range::INT AS fold, n // 6 AS size, n - (6 - fold) * size AS first_place
        FROM range(1, 6), (SELECT max(place) + 1 AS n FROM ranked)
    )
    SELECT fold, ranked.* EXCLUDE (place), if(place < first_place, 'train', 'test') AS role
    FROM ranked JOIN folds ON place < first_place + size"""


_ERROR_METRICS = """
avg(abs(actual - level)) AS mae, sqrt(avg((actual - level) ^ 2)) AS rmse,
CASE WHEN count(actual) < 2 THEN NULL WHEN min(actual) = max(actual) THEN (rmse < 1e-9)::DOUBLE
     ELSE 1 - avg((actual - level) ^ 2) / var_pop(actual) END AS r2
"""

_BASELINE = f"""
SELECT station_id, timestamp, level, target_24h_mean AS actual FROM ({with_rolling_level(HISTORY)})
WHERE level IS NOT NULL AND target_24h_mean IS NOT NULL
"""

PREPARE_TRAINING_SET = training_set(BUILD_FEATURES)

INPUT_EXAMPLE = f"""
SELECT * EXCLUDE (target_24h_mean) FROM ({PREPARE_TRAINING_SET}) ORDER BY timestamp, station_id LIMIT 5
"""

TIME_SERIES_FOLDS = assign_folds_sql(
    "SELECT station_id, timestamp FROM station_history WHERE isfinite(target_24h_mean)"
)

BASELINE_FOLD_METRICS = f"""
SELECT fold, count(*) - count(actual) AS n_train, count(actual) AS n_test, {_ERROR_METRICS}
FROM (SELECT fold, level, if(role = 'test', actual, NULL) AS actual FROM ({assign_folds_sql(_BASELINE)}))
GROUP BY fold
"""

BASELINE_STATION_METRICS = f"SELECT station_id, count(*) AS n_rows, {_ERROR_METRICS} FROM ({_BASELINE}) GROUP BY 1"

BASELINE_RUN_RECORD = f"""
SELECT 'rolling_mean' AS model, 24 AS window_rows, 1 AS n_features,
       arg_max(n_train + n_test, fold) AS n_train_rows, if(count(r2) = 5, avg(r2), NULL) AS cv_r2_mean,
       avg(rmse) AS cv_rmse_mean, avg(mae) AS cv_mae_mean
FROM ({BASELINE_FOLD_METRICS})
"""

RISK_BAND_CONFUSION = f"""
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY actual_band) AS share
FROM (SELECT {band("actual")} AS actual_band, {band("level")} AS forecast_band, count(*) AS n_rows
      FROM ({_BASELINE}) GROUP BY ALL)
"""
