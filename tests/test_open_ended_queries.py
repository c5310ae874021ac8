"""Tests for approximate and ML queries: check exact outputs against SQL and estimates against error bounds."""

import math
from bisect import bisect_right
from statistics import fmean, pstdev

import pytest

from hazecast.columns import KEY, MEASURES, MODEL_INPUTS, TARGET
from hazecast.models.forecaster import COMPACT_MLLIB_PARAMS, Boosting
from hazecast.queries import audits, serving, training
from hazecast.queries.common import publish_history_model
from hazecast.queries.common_sql import (
    HISTORY,
    USABLE_READINGS,
    band,
    impute_columns,
    newest,
)
from hazecast.queries.features_sql import BACKFILL, REFRESH
from hazecast.queries.serving_sql import (
    REPAIR_BARE_SERIES,
    REPAIR_FEATURES,
    repair_features_sql,
)
from hazecast.queries.tables_sql import UPSERT_FEATURES
from hazecast.queries.training_sql import (
    PREPARE_TRAINING_SET,
    assign_folds_sql,
    training_set,
)
from tests.support.frames import assert_same_rows, records, run_sql

# Use few trees for speed: the tree count affects runtime, not which code paths are exercised.
SMALL_MODEL_PARAMS = Boosting(n_estimators=3)

INPUTS_NOT_NULL_SQL = " AND ".join(f"{name} IS NOT NULL" for name in MODEL_INPUTS)


def build_training_sql(source_sql: str) -> str:
    return f"SELECT * FROM ({source_sql}) WHERE {INPUTS_NOT_NULL_SQL} AND {TARGET} IS NOT NULL"


def relative_error(rows: list[dict]) -> float:
    """Return the forecast RMSE divided by the RMSE of always predicting the mean label."""
    mse = fmean((row[TARGET] - row["prediction"]) ** 2 for row in rows)
    return math.sqrt(mse) / pstdev(row[TARGET] for row in rows)


def assert_valid_forecasts(report_df, data_dir: str, features_sql: str) -> None:
    latest_sql = f"""SELECT station_id, timestamp, pm25_rolling_24h_mean AS baseline, {INPUTS_NOT_NULL_SQL} AS scored
                 FROM ({newest(features_sql)})"""
    assert_same_rows(
        report_df.selectExpr(*KEY, "baseline", "prediction IS NOT NULL AS scored"),
        run_sql(data_dir, latest_sql),
    )
    for row in records(report_df):
        if row["prediction"] is None:
            assert row["forecast_delta"] is None and row["risk_band"] is None
        else:
            assert row["forecast_delta"] == row["prediction"] - row["baseline"]
            assert (
                row["risk_band"]
                == ["Safe", "Moderate", "High Risk"][
                    bisect_right([10, 25], row["prediction"])
                ]
            )


def test_daily_coverage_estimates(spark, odd_data):
    exact_sql = f"""SELECT timestamp::DATE AS utc_date, count(*) AS n_readings, count(DISTINCT station_id) AS n_stations,
                       count(DISTINCT (station_id, hour(timestamp))) AS n_station_hours
                FROM ({USABLE_READINGS}) WHERE parameter = 'pm25' GROUP BY ALL"""
    estimates = records(audits.approx_daily_coverage(spark, odd_data), "utc_date")
    for estimate, exact in zip(
        estimates, records(run_sql(odd_data, exact_sql), "utc_date"), strict=True
    ):
        assert (estimate["utc_date"], estimate["n_readings"]) == (
            exact["utc_date"],
            exact["n_readings"],
        )
        for name in ("n_stations", "n_station_hours"):
            assert estimate[name] == pytest.approx(exact[name], rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, odd_data):
    exact_sql = """SELECT station_id, list(value) AS values FROM readings
               WHERE lower(parameter) = 'pm25' AND isfinite(value) GROUP BY ALL"""
    estimates = records(audits.approx_pm25_quantiles(spark, odd_data), "station_id")
    for estimate, exact in zip(
        estimates, records(run_sql(odd_data, exact_sql), "station_id"), strict=True
    ):
        values = exact["values"]
        assert estimate["n_values"] == len(values)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert estimate[name] in values
            assert (
                sum(value < estimate[name] for value in values)
                <= (quantile + 0.002) * len(values) + 1
            )
            assert (
                sum(value <= estimate[name] for value in values)
                >= (quantile - 0.002) * len(values) - 1
            )


def test_approx_fold_bounds_report_exact_training_row_counts(spark, odd_data):
    labelled = run_sql(
        odd_data, f"SELECT timestamp FROM station_history WHERE isfinite({TARGET})"
    )
    bounds = records(training.approx_fold_bounds(spark, odd_data), "fold")
    assert [bound["fold"] for bound in bounds] == [1, 2, 3, 4, 5]
    for bound in bounds:
        assert bound["n_train"] == sum(
            ts < bound["test_start"] for ts in labelled["timestamp"].to_pylist()
        )


def test_fitted_values(spark, small_data, fits_per_pass):
    fitted_df = training.fit_forecaster(spark, small_data, SMALL_MODEL_PARAMS)
    assert fits_per_pass() == [1] * 15
    labels = run_sql(
        small_data,
        f"SELECT station_id, timestamp, {TARGET} FROM ({PREPARE_TRAINING_SET})",
    )
    assert_same_rows(fitted_df.drop("prediction"), labels)
    assert relative_error(records(fitted_df)) < 0.8


def test_cross_validation(spark, small_data):
    expected_sql = f"""
    SELECT fold, count(*) FILTER (role = 'train') AS n_train, count(*) FILTER (role = 'test') AS n_test,
           min(timestamp) FILTER (role = 'test') AS test_start, max(timestamp) AS test_end,
           sqrt(var_pop({TARGET}) FILTER (role = 'test')
                + (avg({TARGET}) FILTER (role = 'test') - avg({TARGET}) FILTER (role = 'train')) ^ 2) AS constant_rmse
    FROM ({assign_folds_sql(PREPARE_TRAINING_SET)}) GROUP BY fold"""
    scores_df = training.cross_validate(spark, small_data, SMALL_MODEL_PARAMS)
    assert_same_rows(
        scores_df.drop("mae", "rmse", "r2"), run_sql(small_data, expected_sql)
    )
    assert sum(fold["rmse"] - fold["constant_rmse"] for fold in records(scores_df)) < 0


def test_cross_validation_with_gap(spark, odd_data):
    expected_sql = f"""
    WITH folded AS (
        SELECT *, min(timestamp) FILTER (role = 'test') OVER (PARTITION BY fold) AS test_start
        FROM ({assign_folds_sql(PREPARE_TRAINING_SET)}))
    SELECT station_id, timestamp, fold,
           count(*) FILTER (timestamp < test_start - INTERVAL 24 HOURS) OVER (PARTITION BY fold) AS n_train,
           {TARGET}, pm25_rolling_24h_mean AS baseline
    FROM folded QUALIFY role = 'test'"""
    forecasts_df = training.cross_validate_with_gap(spark, odd_data, SMALL_MODEL_PARAMS)
    assert_same_rows(forecasts_df.drop("prediction"), run_sql(odd_data, expected_sql))
    assert all(
        (row["prediction"] is None) == (row["n_train"] == 0)
        for row in records(forecasts_df)
    )


def test_forecast_skill_per_risk_band(spark, small_data, fits_per_pass):
    expected_sql = f"""
    SELECT {band(TARGET)} AS actual_band, count(*) AS n_rows,
           sqrt(avg(({TARGET} - pm25_rolling_24h_mean) ^ 2)) AS baseline_rmse,
           avg(({band("pm25_rolling_24h_mean")} = {band(TARGET)})::INT) AS baseline_hit_rate
    FROM ({assign_folds_sql(PREPARE_TRAINING_SET)}) WHERE role = 'test' GROUP BY ALL"""
    skill_df = training.forecast_skill(spark, small_data, SMALL_MODEL_PARAMS)
    assert fits_per_pass() == [5] * 15
    assert_same_rows(
        skill_df.drop("model_rmse", "model_hit_rate", "skill"),
        run_sql(small_data, expected_sql),
    )
    for row in records(skill_df):
        assert row["skill"] == pytest.approx(
            1 - (row["model_rmse"] / row["baseline_rmse"]) ** 2
        )


def test_pm25_feature_has_highest_importance(spark, small_data):
    ranking = records(
        training.input_importance(spark, small_data, COMPACT_MLLIB_PARAMS), "importance"
    )
    assert sorted(row["input"] for row in ranking) == sorted(MODEL_INPUTS)
    assert sum(row["importance"] for row in ranking) == pytest.approx(1)
    assert ranking[-1]["input"].startswith("pm25")


def test_feature_importances_take_one_pass_per_tree_level(
    spark, odd_data, fits_per_pass
):
    importances = dict(
        training.input_importance(
            spark, odd_data, Boosting(n_estimators=2, max_depth=1)
        ).collect()
    )
    assert fits_per_pass() == [1, 1] and sum(importances.values()) == pytest.approx(1)


def test_feature_importances_can_use_published_model(spark, odd_data, workspace):
    published_model = publish_history_model(workspace, odd_data, SMALL_MODEL_PARAMS)
    importances_df = training.input_importance(spark, odd_data, workspace=workspace)
    assert dict(importances_df.collect()) == pytest.approx(
        published_model.importances()
    )


def test_boosting_curve(spark, small_data):
    curve_df = training.boosting_curve(spark, small_data, SMALL_MODEL_PARAMS)
    errors = [point["train_rmse"] for point in records(curve_df, "n_trees")]
    assert (
        len(errors) == 4
        and errors == sorted(errors, reverse=True)
        and errors[-1] < 0.8 * errors[0]
    )


def test_training_job_returns_run_record(spark, small_data, fits_per_pass):
    (record,) = records(training.train_model(spark, small_data, SMALL_MODEL_PARAMS))
    assert fits_per_pass() == [6] * 15
    n_rows = run_sql(small_data, PREPARE_TRAINING_SET).num_rows
    assert list(record.values())[:8] == [3, 0.01, 5, 0.8, 0.8, 42, 14, n_rows]
    assert (
        0 <= record["cv_mae_mean"] <= record["cv_rmse_mean"]
        and record["cv_r2_mean"] <= 1
    )


def test_training_uses_available_features(spark, odd_data, fits_per_pass):
    (record,) = records(
        training.train_available_features(spark, odd_data, SMALL_MODEL_PARAMS)
    )
    assert fits_per_pass() == [1] * 15
    imputed_sql = f"SELECT {impute_columns(MEASURES[1:])}, {TARGET} FROM ({HISTORY})"
    labels = run_sql(
        odd_data, f"SELECT * FROM ({imputed_sql}) WHERE COLUMNS(*) IS NOT NULL"
    )[TARGET].to_pylist()
    assert record["features"].split(",") == [
        *MODEL_INPUTS[7:12],
        "temp_humidity_interaction",
    ]
    assert (record["n_features"], record["n_train_rows"]) == (6, len(labels))
    assert record["train_rmse"] < record["label_sd"] == pytest.approx(pstdev(labels))


def test_retraining_after_upsert(spark, small_data):
    expected_sql = " UNION ALL ".join(
        f"""SELECT {version} AS version, count(*) AS n_train_rows, max(timestamp) AS last_timestamp,
                   stddev_pop({TARGET}) AS label_sd, {version == 2} AS is_current FROM ({build_training_sql(source_sql)})"""
        for version, source_sql in (
            (1, REPAIR_FEATURES),
            (2, repair_features_sql(UPSERT_FEATURES)),
        )
    )
    runs_df = training.retrain_model(spark, small_data, SMALL_MODEL_PARAMS)
    assert_same_rows(runs_df.drop("train_rmse"), run_sql(small_data, expected_sql))
    assert all(run["train_rmse"] < 0.8 * run["label_sd"] for run in records(runs_df))


def test_per_station_models(spark, odd_data):
    expected_sql = f"""
    WITH marked AS (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY timestamp DESC)
                  <= count(*) OVER (PARTITION BY station_id) // 6 AS tested
        FROM ({build_training_sql(REPAIR_FEATURES)}))
    SELECT station_id, count(*) FILTER (NOT tested) AS n_train, count(*) FILTER (tested) AS n_test,
           min(timestamp) FILTER (tested) AS test_start, stddev_pop({TARGET}) FILTER (NOT tested) AS label_sd,
           sqrt(avg(({TARGET} - pm25_rolling_24h_mean) ^ 2) FILTER (tested)) AS baseline_rmse
    FROM marked GROUP BY station_id HAVING count(*) >= 6"""
    report_df = training.per_station_models(spark, odd_data)
    assert_same_rows(
        report_df.drop("train_rmse", "test_rmse"), run_sql(odd_data, expected_sql)
    )
    assert all(
        row["train_rmse"] < row["label_sd"] and math.isfinite(row["test_rmse"])
        for row in records(report_df)
    )


def test_every_complete_row_is_scored(spark, small_data):
    scored_df = serving.predict(spark, small_data)
    expected_sql = f"SELECT station_id, timestamp, {TARGET}, {INPUTS_NOT_NULL_SQL} AS scored FROM ({REPAIR_FEATURES})"
    assert_same_rows(scored_df.drop("prediction"), run_sql(small_data, expected_sql))
    assert relative_error(records(scored_df.dropna())) < 0.8


def test_predictions_are_unchanged_after_save_and_load(spark, odd_data):
    rows = records(serving.model_roundtrip(spark, odd_data))
    assert {row["scored"] for row in rows} == {True, False}
    assert all(row["prediction_fitted"] == row["prediction_loaded"] for row in rows)


def test_forecast_report(spark, odd_data):
    report_df = serving.forecast_report(spark, odd_data)
    assert_valid_forecasts(report_df, odd_data, REPAIR_FEATURES)
    for row in records(report_df):
        assert row["delta_text"] == (
            None if row["prediction"] is None else f"{row['forecast_delta']:+.2f}"
        )
        assert bool(row["advice"]) == bool(row["risk_band"])


def test_forecasts_for_series_without_precomputed_features(spark, odd_data):
    assert_valid_forecasts(
        serving.forecast_bare_series(spark, odd_data), odd_data, REPAIR_BARE_SERIES
    )


def test_end_to_end_pipeline_from_empty_storage(spark, odd_data, fits_per_pass):
    report_df = training.setup_to_forecast(spark, odd_data, boosting=SMALL_MODEL_PARAMS)
    assert fits_per_pass() == [6] * 15
    live_features_sql = f"""SELECT * REPLACE (pm25_lag_1h / nullif(wind_speed + 1, 0) AS pm25_wind_interaction)
               FROM (SELECT * REPLACE ({impute_columns(MEASURES)}) FROM ({REFRESH}))"""
    assert_valid_forecasts(report_df, odd_data, live_features_sql)
    table_sql = f"FROM ({BACKFILL}) ANTI JOIN ({REFRESH}) USING (station_id, timestamp) UNION ALL FROM ({REFRESH})"
    assert {row["n_train_rows"] for row in records(report_df)} == {
        run_sql(odd_data, training_set(table_sql)).num_rows
    }
