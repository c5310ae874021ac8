"""Numeric expressions for measurement columns."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null so they do not propagate into averages."""
    return when(F.abs(value) < math.inf, value)


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if all ``columns`` contain finite numbers, and false otherwise."""
    checks = (F.abs(name) < math.inf for name in columns)
    return coalesce(reduce(operator.and_, checks, lit(True)), lit(False))


def _null_to_zero(value: Column) -> Column:
    return coalesce(value, lit(0.0))


def wind_interaction(
    lagged_pm25: Column, wind_speed: Column, null_as_zero: bool = False
) -> Column:
    """Model wind dispersion as ``lagged_pm25 / (wind_speed + 1)``. A wind speed of -1 yields null, not an error."""
    return try_divide(
        lagged_pm25, (_null_to_zero(wind_speed) if null_as_zero else wind_speed) + 1.0
    )


def temp_humidity_interaction(
    temperature: Column, humidity: Column, null_as_zero: bool = False
) -> Column:
    """Multiply temperature by relative humidity."""
    return (
        _null_to_zero(temperature) * _null_to_zero(humidity)
        if null_as_zero
        else temperature * humidity
    )


def forecast_delta(prediction: Column, baseline: Column) -> Column:
    """Return the predicted change from the last 24 hours to the next. Positive values mean worse air quality."""
    return prediction - baseline
