"""Tests for model performance on a time-based holdout, feature leakage and evaluation metric correctness."""

import json
import random
from datetime import date, timedelta
from itertools import pairwise
from math import log, sqrt
from statistics import fmean
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from shopfloor.clock import AS_OF
from shopfloor.commands import joint_anomalies
from shopfloor.ml import anomaly, defects, failure, jobs
from shopfloor.ml.evaluation import classification_report
from shopfloor.ml.linear import LinearModel
from shopfloor.ml.prediction_log import FailureForecasts
from shopfloor.sources.catalog import (
    INSPECTIONS,
    MACHINES,
    MOVEMENTS,
    ORDERS,
    READINGS,
    SPARE_PARTS,
    WORK_ORDERS,
)
from shopfloor.sources.extracts import Extracts
from shopfloor.sources.folders import Folder
from tests.rows import (
    BASE_TIME,
    minutes_after_base,
    parse_utc,
    collect_sorted,
    make_inspection,
    listed,
    machine,
    movement,
    order,
    make_reading,
    work_order,
)
from tests.sql_twins import assert_same_rows, run_sql

DAY = 24 * 60


def roc_area(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [s for s, label in scores_and_labels if label is target_label]
        for target_label in (True, False)
    )
    return fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)


def test_classification_report_matches_brute_force_with_tied_scores(frame, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(3)
    rows = [
        (score, rng.random() < score)
        for score in (rng.randrange(41) / 40 for _ in range(400))
    ]
    report = classification_report(
        frame(rows, "score double, label boolean"), "score", "label"
    ).first()
    outcomes = [(score >= 0.5, label) for score, label in rows]
    assert report[:4] == tuple(
        map(
            outcomes.count, [(True, True), (True, False), (False, False), (False, True)]
        )
    )
    assert report.roc_area == pytest.approx(roc_area(rows))
    assert report.pr_area == pytest.approx(
        fmean(fmean(y for t, y in rows if t >= s) for s, label in rows if label)
    )
    assert report.rmse == pytest.approx(
        sqrt(fmean((score - label) ** 2 for score, label in rows))
    )


def test_classification_report_has_null_auc_without_positives(frame):
    report = classification_report(
        frame([(0.25, False)], "score double, label boolean"), "score", "label"
    )
    assert listed(report) == [(0, 0, 1, 0, None, None, None, None, 0.25)]


def test_reloaded_model_recovers_signal_and_contributions_sum_to_log_odds(
    frame, spark, tmp_path
):
    rng = random.Random(5)
    rows = [
        (x, rng.random(), None, x + rng.gauss(0, 0.3) > 0)
        for x in (rng.gauss(0, 1) for _ in range(300))
    ]
    train_df = frame(rows, "signal double, noise double, absent double, label boolean")
    model_dir = Folder(spark, str(tmp_path))
    LinearModel.fit(
        LogisticRegression(regParam=0.01),
        train_df,
        ["signal", "noise", "absent"],
        "label",
    ).save(model_dir)
    model = LinearModel.load(model_dir)
    assert model.importances()["signal"] > 0.8
    for probability, total_contribution in listed(
        model.predict(train_df, "p").select("p", sum(model.contributions().values()))
    ):
        assert log(probability / (1 - probability)) == pytest.approx(
            model.regression.intercept + total_contribution
        )


def test_failure_risk_model_has_high_auc_on_holdout(spark, sample_dir, tmp_path):
    scored = jobs.failure_risk_model(spark, sample_dir, target=str(tmp_path))
    labels_sql = """
        SELECT *, EXISTS (
            FROM maintenance_logs w WHERE w.machine_id = days.machine_id AND event_type IN ('Unplanned', 'Emergency')
            AND downtime_start::DATE - score_date BETWEEN 1 AND 7
        ) AS failed_within_7d
        FROM (SELECT machine_id, DATE '2026-03-01' + unnest(range(24))::INT AS score_date FROM machines) days"""
    assert_same_rows(
        scored.select("machine_id", "score_date", failure.LABEL),
        run_sql(labels_sql, sample_dir),
    )
    for probability, level in listed(scored, failure.PROBABILITY, "risk_level"):
        assert 0 <= probability <= 1
        assert level == (
            "LOW" if probability < 0.3 else "MEDIUM" if probability < 0.6 else "HIGH"
        )
    report = json.loads((tmp_path / "models/failure_risk/report.json").read_text())
    assert report["roc_area"] == pytest.approx(
        roc_area(listed(scored, failure.PROBABILITY, failure.LABEL))
    )
    assert report["roc_area"] > 0.8
    assert set(report["importances"]) == set(failure.FEATURES)


def test_failure_risk_is_zero_without_failures_in_training_data(spark, plant):
    scored = jobs.failure_risk_model(
        spark, plant({MACHINES: [machine()], WORK_ORDERS: [work_order()]})
    )
    assert (
        collect_sorted(scored, failure.PROBABILITY, "risk_level") == [(0, "LOW")] * 24
    )


def test_failure_features_do_not_leak_future_data(spark, plant):
    past_readings = [
        make_reading(
            day, minutes_after_base(-day * DAY), 2 + day / 10, sensor_type="vibration"
        )
        for day in range(5)
    ]
    future_readings = [
        make_reading(9, minutes_after_base(DAY), 4, sensor_type="vibration")
    ]
    future_work_orders = [
        work_order("W1", downtime_start=minutes_after_base(DAY)),
        work_order("W2", event_type="Planned", downtime_end=minutes_after_base(DAY)),
    ]

    def build_features_through_base_date(tables: dict):
        source = Extracts(spark, plant({MACHINES: [machine()], **tables}))
        inputs = map(source.raw, (READINGS, WORK_ORDERS, MACHINES))
        features = failure.build_machine_day_features(
            *inputs, date(2026, 3, 1), date(2026, 3, 20)
        )
        return features.where(F.col("score_date") <= BASE_TIME.date()).drop(
            failure.LABEL
        )

    with_future_data = build_features_through_base_date(
        {READINGS: past_readings + future_readings, WORK_ORDERS: future_work_orders}
    )
    assert_same_rows(
        with_future_data, build_features_through_base_date({READINGS: past_readings})
    )


def test_failure_risk_drivers_returns_top_three_features_per_machine(spark, sample_dir):
    risk_drivers = (
        jobs.failure_risk_drivers(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("feature_rank")
    )
    assert set(risk_drivers.machine_id) == set(
        listed(Extracts(spark, sample_dir).raw(MACHINES), "machine_id")
    )
    assert set(risk_drivers.score_date) == {date(2026, 3, 31)}
    for _, top_features in risk_drivers.groupby("machine_id"):
        assert top_features.feature_rank.tolist() == [1, 2, 3]
        assert top_features.feature.is_unique
        assert top_features.contribution.abs().is_monotonic_decreasing
        assert 3 / len(failure.FEATURES) <= top_features.importance.sum() <= 1


def test_anomaly_scores_detect_days_with_source_alerts(spark, sample_dir):
    scored = jobs.sensor_anomaly_model(spark, sample_dir)
    daily_alerts_sql = """
        SELECT machine_id, reading_timestamp::DATE AS score_date, count(*) AS reading_count,
               20 * count(*) FILTER (is_anomaly_flagged) >= count(*) AS source_alert
        FROM (
            SELECT DISTINCT * FROM sensor_readings WHERE reading_id IN (
                SELECT min(reading_id) FROM sensor_readings GROUP BY machine_id, sensor_type, reading_timestamp
            )
        )
        WHERE value NOT IN (-999, 9999) AND sensor_type IN ('temperature', 'vibration', 'pressure', 'rpm')
            AND score_date >= DATE '2026-03-01'
        GROUP BY ALL"""
    assert_same_rows(
        scored.drop("anomaly_score", "is_anomaly"),
        run_sql(daily_alerts_sql, sample_dir),
    )
    predictions = collect_sorted(scored, "anomaly_score", "is_anomaly")
    assert -1 <= predictions[0][0] <= predictions[-1][0] <= 1
    assert predictions == sorted(predictions, key=lambda prediction: prediction[1])
    assert roc_area(listed(scored, "anomaly_score", "source_alert")) > 0.9


def test_anomaly_model_flags_five_percent_of_training_data_and_ignores_source_flags(
    spark, sample_dir
):
    daily_stats = anomaly.daily_sensor_stats(Extracts(spark, sample_dir).raw(READINGS))
    scores, scores_without_flags = (
        anomaly.AnomalyModel.fit(train_df)
        .score(train_df)
        .drop("source_alert")
        .toArrow()
        for train_df in (daily_stats, daily_stats.withColumn("flagged", F.lit(0)))
    )
    assert fmean(scores["is_anomaly"].to_pylist()) == pytest.approx(0.05, abs=0.005)
    assert_same_rows(
        scores.drop_columns("is_anomaly"),
        scores_without_flags.drop_columns("is_anomaly"),
    )


def test_defect_model_beats_mean_baseline_with_calibrated_intervals(spark, sample_dir):
    predictions = jobs.defect_rate_model(spark, sample_dir)
    rates_sql = """
        SELECT order_id, sum(defects_found) / sum(sample_size) AS actual_rate
        FROM (
            SELECT DISTINCT * FROM production_orders
            WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
        )
        JOIN quality_inspections USING (order_id)
        WHERE status = 'Complete' AND actual_start IS NOT NULL AND actual_end {} TIMESTAMPTZ '2026-03-01 00:00:00+00'
            AND inspection_type_code <> 'FIRST-ARTICLE' AND sample_size > 0 AND defects_found BETWEEN 0 AND sample_size
        GROUP BY ALL"""
    assert_same_rows(
        predictions.select("order_id", "actual_rate"),
        run_sql(rates_sql.format(">="), sample_dir),
    )
    training_mean = fmean(
        run_sql(rates_sql.format("<"), sample_dir)["actual_rate"].to_pylist()
    )
    rows = predictions.collect()
    assert all(
        0 <= row.lower_rate <= row.predicted_rate <= row.upper_rate <= 1 for row in rows
    )
    assert (
        0.8
        <= fmean(row.lower_rate <= row.actual_rate <= row.upper_rate for row in rows)
        <= 0.98
    )
    model_mse = fmean((row.predicted_rate - row.actual_rate) ** 2 for row in rows)
    assert model_mse < 0.9 * fmean(
        (training_mean - row.actual_rate) ** 2 for row in rows
    )


def test_order_features_do_not_leak_own_inspections(spark, plant):
    def make_order_inspection(
        inspection_id: str, order_id: str, days_before: int, defects_found: int
    ) -> dict:
        return make_inspection(
            inspection_id,
            order_id=order_id,
            inspection_timestamp=minutes_after_base(-days_before * DAY),
            defects_found=defects_found,
        )

    own_inspections = [
        make_order_inspection("Q1", "O1", 0, 9),
        make_order_inspection("Q2", "O1", 2, 7),
    ]
    other_inspections = [
        make_order_inspection("Q3", "O0", 7, 1),
        make_order_inspection("Q4", "O0", 8, 5),
        make_order_inspection("Q5", "O0", 0, 5),
    ]
    source = Extracts(
        spark,
        plant({ORDERS: [order()], INSPECTIONS: own_inspections + other_inspections}),
    )
    features = defects.build_order_features(
        *map(source.raw, (ORDERS, INSPECTIONS, READINGS))
    )
    assert listed(features, "actual_rate", "recent_defect_rate") == [(0.8, 0.1)]


def test_features_include_flagged_readings_and_do_not_clip_outliers(spark, plant):
    flagged_reading = make_reading(2, value=90, is_anomaly_flagged=True)
    completed_pm = work_order(
        event_type="Planned", downtime_end=minutes_after_base(-300 * DAY)
    )
    tables = {
        MACHINES: [machine(), machine("M2")],
        READINGS: [make_reading(1, minutes_after_base(-DAY), 45), flagged_reading],
    }
    source = Extracts(
        spark,
        plant(
            tables
            | {
                WORK_ORDERS: [completed_pm],
                ORDERS: [order()],
                INSPECTIONS: [make_inspection()],
            }
        ),
    )
    features = failure.build_machine_day_features(
        *map(source.raw, (READINGS, WORK_ORDERS, MACHINES)),
        date(2026, 3, 9),
        BASE_TIME.date(),
    )
    latest_features = collect_sorted(
        features.where("score_date = '2026-03-10'"),
        "no_pm_yet",
        "days_since_pm",
        "temperature_2d",
    )
    assert latest_features == [(0, 300, pytest.approx(log(2) / 2)), (1, None, None)]
    assert listed(
        defects.build_order_features(*map(source.raw, (ORDERS, INSPECTIONS, READINGS))),
        "temperature",
    ) == [90]


def test_prediction_log_is_point_in_time_correct_and_backfills_outcomes(
    spark, sample_dir, tmp_path
):
    prediction_log = jobs.failure_prediction_log(
        spark, sample_dir, target=str(tmp_path)
    ).toArrow()
    expected_sql = """
        SELECT *, (
            SELECT max(reading_timestamp) FROM sensor_readings r WHERE r.machine_id = runs.machine_id
                AND value NOT IN (-999, 9999) AND greatest(reading_timestamp, received_at) < scored_at
        ) AS last_reading_at, CASE WHEN scored_at + to_days(horizon_days) <= '2026-04-01' THEN EXISTS (
            FROM maintenance_logs w WHERE w.machine_id = runs.machine_id AND event_type IN ('Unplanned', 'Emergency')
                AND downtime_start >= scored_at AND downtime_start < scored_at + to_days(horizon_days)
        ) END AS failed
        FROM (
            SELECT machine_id, TIMESTAMPTZ '2026-03-04' + to_weeks(week::INT) AS scored_at, horizon_days
            FROM machines, range(5) weeks(week), (VALUES (7), (14)) horizons(horizon_days)
        ) runs"""
    assert_same_rows(
        prediction_log.drop_columns([failure.PROBABILITY, "model_version"]),
        run_sql(expected_sql, sample_dir),
    )
    scores_and_labels_7d = [
        (row[failure.PROBABILITY], row["failed"])
        for row in prediction_log.to_pylist()
        if row["horizon_days"] == 7
    ]
    assert roc_area(scores_and_labels_7d) > 0.7

    forecasts = FailureForecasts(spark, f"{tmp_path}/failure_forecasts")
    with mock.patch.object(
        LinearModel, "fit", side_effect=AssertionError("a model was trained")
    ):
        forecasts.score(Extracts(spark, sample_dir), [7], AS_OF)
        model_path = (
            f"{tmp_path}/failure_forecasts/models/{forecasts.newest_version(7)}"
        )
        risk_drivers = jobs.failure_risk_drivers(
            spark, sample_dir, saved_model=model_path
        )
    assert_same_rows(forecasts.log.read(), prediction_log)
    assert risk_drivers.count() == 3 * len(prediction_log) / 10


def test_detects_multivariate_anomaly_when_individual_sensors_are_normal(
    spark, plant, tmp_path
):
    rng = np.random.default_rng(1)
    sensor_types = ("temperature", "vibration", "rpm")
    baseline = (rng.normal(size=(60, 1)) + rng.normal(size=(60, 3)) / 10 + 10).round(3)
    observed = np.array([[11, 11, 11], [11, 9, 10]])
    samples = [
        *(
            (minutes_after_base(-20 * DAY + n), "M1", values)
            for n, values in enumerate(baseline)
        ),
        (minutes_after_base(9), "M1", [10, 10]),
    ]
    samples += [
        (minutes_after_base(n), "M1", values) for n, values in enumerate(observed)
    ]
    samples += [
        (timestamp, "M2", [5])
        for timestamp in (
            minutes_after_base(-20 * DAY),
            minutes_after_base(-19 * DAY),
            minutes_after_base(5),
        )
    ]
    rows = [
        make_reading(
            0, timestamp, float(value), machine_id=machine_id, sensor_type=sensor_type
        )
        for timestamp, machine_id, values in samples
        for sensor_type, value in zip(sensor_types, values, strict=False)
    ]
    data_dir = plant({READINGS: rows})
    scored = jobs.cross_sensor_anomalies(spark, data_dir, target=str(tmp_path)).orderBy(
        "reading_timestamp"
    )
    deviations = observed - baseline.mean(axis=0)
    mahalanobis_distances = np.sqrt(
        np.vecdot(deviations @ np.linalg.inv(np.cov(baseline.T)), deviations)
    )
    assert listed(scored, "sensor_count", "is_anomaly") == [
        (3, False),
        (3, True),
        (1, None),
    ]
    assert listed(scored, "distance")[:2] == pytest.approx(mahalanobis_distances)
    assert listed(scored, "max_z")[1] == pytest.approx(
        np.abs(deviations[1] / baseline.std(axis=0, ddof=1)).max()
    )
    assert listed(scored, "max_z")[1] < 2
    recent_anomalies = joint_anomalies(
        spark,
        data_dir,
        f"{tmp_path}/models/joint_baselines",
        as_of=minutes_after_base(4),
        lookback_hours=0.05,
    )
    assert listed(recent_anomalies, "reading_timestamp") == [minutes_after_base(1)]


def test_demand_forecast_beats_naive_baseline_with_calibrated_upper_bound(
    spark, sample_dir
):
    forecasts = jobs.spare_demand_forecast(spark, sample_dir, back_tests=4).orderBy(
        "part_code", "forecast_date"
    )
    rows = forecasts.collect()
    assert all(0 <= row.forecast_qty <= row.upper_qty for row in rows)
    pairs = [
        (prev, curr)
        for prev, curr in pairwise(rows)
        if prev.part_code == curr.part_code and curr.actual_qty is not None
    ]
    model_mse = fmean((curr.forecast_qty - curr.actual_qty) ** 2 for _, curr in pairs)
    assert model_mse < fmean(
        (prev.actual_qty - curr.actual_qty) ** 2 for prev, curr in pairs
    )
    assert 0.8 <= fmean(curr.actual_qty <= curr.upper_qty for _, curr in pairs) <= 0.98


def test_constant_demand_is_forecast_exactly_without_leakage(spark, plant):
    days = [date(2026, 3, 1) + timedelta(offset) for offset in range(40)]
    goods_issues = [
        movement(n, "GOODS_ISSUE", 2 if day.month == 3 else 99, movement_date=day)
        for n, day in enumerate(days)
    ]
    spare_parts = [
        {"part_code": "S1", "stock_qty": 20},
        {"part_code": "S2", "stock_qty": 0},
    ]
    data_dir = plant(
        {
            MOVEMENTS: [*goods_issues, movement(50, "GOODS_ISSUE", -7)],
            SPARE_PARTS: spare_parts,
        }
    )
    forecasts = jobs.spare_demand_forecast(
        spark, data_dir, first_day=days[0], back_tests=1
    )
    expected = [(28, 28, 28, None), (None, 28, 28, 8), (0, 0, 0, None), (None, 0, 0, 0)]
    assert [row[2:] for row in collect_sorted(forecasts)] == expected


def test_models_return_default_scores_without_training_data(spark, plant):
    data_dir = plant(
        {
            ORDERS: [order()],
            INSPECTIONS: [make_inspection()],
            READINGS: [make_reading(1, parse_utc("2026-03-05"))],
        }
    )
    assert listed(
        jobs.defect_rate_model(spark, data_dir),
        "lower_rate",
        "predicted_rate",
        "upper_rate",
    ) == [(0, 0, 1)]
    assert listed(
        jobs.sensor_anomaly_model(spark, data_dir), "anomaly_score", "is_anomaly"
    ) == [(-1, False)]


@pytest.mark.parametrize(
    "job", [jobs.failure_risk_model, jobs.sensor_anomaly_model, jobs.defect_rate_model]
)
def test_edge_case_input_produces_no_null_scores(spark, awkward_dir, job):
    scored = job(spark, awkward_dir).toArrow().to_pandas()
    assert len(scored) > 0
    assert scored.select_dtypes("float").abs().le(1).all(axis=None)
