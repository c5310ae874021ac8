"""Column names and window sizes shared by ingestion, training and serving."""

STATION = "station_id"
TIMESTAMP = "timestamp"
KEY = (STATION, TIMESTAMP)

PM25 = "pm25"
TEMPERATURE = "temperature"
HUMIDITY = "relativehumidity"
WIND_SPEED = "wind_speed"
WIND_DIRECTION = "wind_direction"
PRESSURE = "surface_pressure"

SENSOR_MEASURES = (PM25, TEMPERATURE, HUMIDITY)
WEATHER_MEASURES = (WIND_SPEED, WIND_DIRECTION, PRESSURE)
MEASURES = SENSOR_MEASURES + WEATHER_MEASURES

# Windows are row-based, not time-based: series are never resampled, so "24h" means 24 observations.
WINDOW_ROWS = 24
FILL_LIMIT = 3

ROLLING_MEAN = "pm25_rolling_24h_mean"
ROLLING_VAR = "pm25_rolling_24h_var"
LAG_1 = "pm25_lag_1h"
LAGS = {LAG_1: 1, "pm25_lag_6h": 6, "pm25_lag_24h": 24}
TARGET = "target_24h_mean"
HOUR = "hour"
DAY_OF_WEEK = "day_of_week"
WIND_INTERACTION = "pm25_wind_interaction"
CLIMATE_INTERACTION = "temp_humidity_interaction"
PREDICTION = "prediction"

# Feature table columns, in schema order. Runs without weather data produce only SENSOR_FEATURES.
SENSOR_FEATURES = (
    *KEY,
    PM25,
    HUMIDITY,
    TEMPERATURE,
    ROLLING_MEAN,
    ROLLING_VAR,
    *LAGS,
    TARGET,
    HOUR,
    DAY_OF_WEEK,
)
FEATURE_COLUMNS = (
    *SENSOR_FEATURES,
    *WEATHER_MEASURES,
    WIND_INTERACTION,
    CLIMATE_INTERACTION,
)

# Model input columns, in feature vector order.
MODEL_INPUTS = (
    ROLLING_MEAN,
    ROLLING_VAR,
    *LAGS,
    HOUR,
    DAY_OF_WEEK,
    TEMPERATURE,
    HUMIDITY,
    PRESSURE,
    WIND_SPEED,
    WIND_DIRECTION,
    WIND_INTERACTION,
    CLIMATE_INTERACTION,
)
