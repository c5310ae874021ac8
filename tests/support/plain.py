"""Unoptimized pure-Python reference implementations of the time series operations."""

from statistics import fmean, variance

from tests.support.frames import Values


def drop_nulls(values: Values) -> list[float]:
    return [value for value in values if value is not None]


def first_non_null(values: Values) -> float | None:
    return next(iter(drop_nulls(values)), None)


def mean(values: Values) -> float | None:
    return fmean(drop_nulls(values)) if drop_nulls(values) else None


def trailing_window(values: Values, i: int, length: int) -> Values:
    return values[max(0, i + 1 - length) : i + 1]


def forward_fill(values: Values, limit: int = 3) -> Values:
    return [
        first_non_null(trailing_window(values, i, limit + 1)[::-1])
        for i in range(len(values))
    ]


def fill_both_ways(values: Values, limit: int = 3) -> Values:
    return forward_fill(forward_fill(values, limit)[::-1], limit)[::-1]


def fill_all(values: Values) -> Values:
    return fill_both_ways(values, len(values))


def rolling_mean(values: Values) -> Values:
    return [mean(trailing_window(values, i, 24)) for i in range(len(values))]


def rolling_variance(values: Values) -> Values:
    windows = (drop_nulls(trailing_window(values, i, 24)) for i in range(len(values)))
    return [variance(window) if len(window) > 1 else 0.0 for window in windows]


def lag(values: Values, offset: int) -> Values:
    shifted = ([None] * offset + list(values))[: len(values)]
    return [first_non_null(shifted[i:]) for i in range(len(values))]


def target(values: Values) -> Values:
    return [mean(values[max(24, i + 1) : i + 25]) for i in range(len(values))]


def find_null_runs(values: Values) -> list[tuple[int, int]]:
    """Return the inclusive start and end indices of each run of consecutive nulls."""
    null_indices = {i for i, value in enumerate(values) if value is None}
    return list(
        zip(
            sorted(i for i in null_indices if i - 1 not in null_indices),
            sorted(i for i in null_indices if i + 1 not in null_indices),
        )
    )
