import random

from hazecast.columns import KEY, PM25, ROLLING_MEAN
from hazecast.operators.latest import latest_change
from hazecast.plans.features import build_features
from hazecast.plans.risk import compute_current_risk
from tests.support.frames import assert_same_rows, create_df, make_reading_rows


def test_current_risk_matches_full_history_computation(spark, either_layout):
    rng = random.Random(0)
    # 500 is the oldest value that can affect the result: it is forward-filled three rows, to the last window's start.
    series = [[500, *[None] * 25, 1], [None] * 5, [7]]
    for _ in range(60):
        non_null_rate = rng.choice((0.05, 0.3, 0.9))
        values = [
            rng.randint(0, 99) if rng.random() < non_null_rate else None
            for _ in range(rng.randint(1, 80))
        ]
        series.append([*values, *[None] * rng.choice((0, 1, 3, 4, 40))])
    rows = [
        row
        for station_id, values in enumerate(series)
        for row in make_reading_rows(
            station_id, pm25=values, temperature=[9] * len(values)
        )
    ]
    readings_df = create_df(spark, "readings", rows + rows[::3])

    expected_df = latest_change(
        build_features(readings_df).select(*KEY, PM25, ROLLING_MEAN)
    )
    assert_same_rows(compute_current_risk(readings_df).drop("risk_band"), expected_df)
