"""Tests that the models beat simple baselines on held-out data without leaking future data."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from scalehouse.analytics import anomalies, models, queries
from scalehouse.plans.derived import read_staging
from tests.building import reading, make_staged_df, utc
from tests.comparing import assert_rows_equal, collect_records, rows, run_reference_sql

RISK_CUTOFF = utc("2024-01-21 00:00:00")
TRAINING_START = utc("2024-01-01 00:00:00")
FORECAST_CUTOFF = utc("2024-01-24 00:00:00")


def get_transitions(data_dir):
    readings = rows(
        run_reference_sql("timed_readings", data_dir),
        "device_id",
        "event_ts",
        "event_id",
        "device_status",
    )
    return [
        (row, next_row) for row, next_row in pairwise(readings) if row[0] == next_row[0]
    ]


def test_fault_risk_scores_every_held_out_example(spark, awkward_dir):
    scored = rows(queries.fault_risk_model(spark, awkward_dir))
    expected = [
        (a[2], a[0], a[1], b[3] == "FAULT")
        for a, b in get_transitions(awkward_dir)
        if a[1] >= RISK_CUTOFF
    ]
    assert_rows_equal([row[:4] for row in scored], expected)
    assert all(0 <= row[4] <= 1 for row in scored)


def test_fault_risk_beats_base_rate_baseline(spark, large_dir):
    base_rate = np.mean(
        [b[3] == "FAULT" for _, b in get_transitions(large_dir) if b[1] < RISK_CUTOFF]
    )
    y_true, y_prob = np.array(
        rows(
            queries.fault_risk_model(spark, large_dir),
            "next_is_fault",
            "fault_probability",
        )
    ).T
    assert np.mean((y_true - y_prob) ** 2) <= 0.9 * np.mean((y_true - base_rate) ** 2)


def test_fault_risk_does_not_leak_future_data(spark, awkward_dir):
    staging = read_staging(spark, awkward_dir)
    is_future = col("event_ts") > lit("2024-01-30 00:00:00").cast("timestamp_ntz")
    modified_df = staging.withColumn(
        "device_status", when(is_future, "FAULT").otherwise(col("device_status"))
    )
    original_scores, modified_scores = (
        rows(
            models.fault_risk(df, RISK_CUTOFF).filter(~is_future),
            "event_id",
            "fault_probability",
        )
        for df in (staging, modified_df)
    )
    assert original_scores and original_scores == modified_scores


def test_forecast_beats_seasonal_naive_and_site_mean_baselines(spark, large_dir):
    readings = rows(
        run_reference_sql("timed_readings", large_dir).select(["site_id", "event_ts"])
    )
    hourly = Counter(
        (site, time.replace(minute=0, second=0)) for site, time in readings
    )
    totals = Counter(
        site
        for site, time in readings
        if site is not None and TRAINING_START <= time < FORECAST_CUTOFF
    )
    forecast = rows(queries.throughput_forecast(spark, large_dir))

    grid = [
        (site, FORECAST_CUTOFF + timedelta(hours=hour))
        for site in sorted(totals)
        for hour in range(168)
    ]
    assert [row[:3] for row in forecast] == [
        (*site_hour, hourly[site_hour]) for site_hour in grid
    ]
    sse = sum((actual - predicted) ** 2 for _, _, actual, predicted in forecast)
    assert sse <= 0.8 * sum(
        (hourly[site, hour] - hourly[site, hour - timedelta(days=7)]) ** 2
        for site, hour in grid
    )
    assert sse <= 0.95 * sum(
        (hourly[site, hour] - totals[site] / 552) ** 2 for site, hour in grid
    )


def test_forecast_depends_only_on_the_training_rows(spark, awkward_dir):
    staging = read_staging(spark, awkward_dir)
    training = staging.filter(
        "event_ts >= '2024-01-01' AND event_ts < '2024-01-24' AND site_id IS NOT NULL"
    )
    full_data_forecast, training_only_forecast = (
        rows(
            models.throughput_forecast(df, TRAINING_START, FORECAST_CUTOFF).drop(
                "actual_readings"
            )
        )
        for df in (staging, training)
    )
    assert full_data_forecast == training_only_forecast and all(
        0 <= row[2] < np.inf for row in full_data_forecast
    )


def test_health_clusters_have_low_within_cluster_variance(spark, large_dir):
    devices = collect_records(queries.device_health_clusters(spark, large_dir))
    staging = (
        run_reference_sql("staging_view", large_dir)
        .select(["device_id", "device_status", "is_late"])
        .to_pandas()
    )
    expected = [
        (
            device,
            len(group),
            *(group.device_status.eq(s).mean() for s in ("FAULT", "CALIB_WARN")),
            group.late.mean(),
        )
        for device, group in staging.assign(late=staging.is_late.eq(True)).groupby(
            "device_id"
        )
        if len(group) >= 20
    ]
    assert_rows_equal([list(row.values())[:5] for row in devices], expected)

    points = np.array(
        [[row["fault_share"], row["warn_share"], row["late_share"]] for row in devices]
    )
    points /= points.std(axis=0)
    labels = np.array([row["cluster_id"] for row in devices])
    centroids = np.array([points[labels == label].mean(axis=0) for label in (1, 2, 3)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) + 1 == labels) >= 0.95
    assert ((points - centroids[labels - 1]) ** 2).sum() <= 0.75 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize(
    ("faults", "clusters"),
    [([3, 3], [1, 1]), ([0, 0, 9], [1, 1, 2]), ([0] * 20 + [1, 20], [1] * 20 + [2, 3])],
)
def test_health_clusters_with_few_distinct_profiles(spark, faults, clusters):
    readings = [
        reading(
            f"{device}/{i}",
            device_id=f"{device:02}",
            device_status="FAULT" if i < fault_count else "OK",
        )
        for device, fault_count in enumerate(faults)
        for i in range(20)
    ]
    result = models.health_clusters(
        make_staged_df(spark, [*readings, reading(device_id="too few readings")])
    )
    assert [
        cluster for _, cluster in rows(result, "device_id", "cluster_id")
    ] == clusters


def test_anomaly_scores_flag_injected_outliers_missed_by_fixed_limits(spark):
    rng = random.Random(6)

    def make_reading(
        event_id, kg=None, tare=None, hour=None, material="STEEL_COIL", **overrides
    ):
        day = rng.randrange(28)
        kg = kg or round(rng.gauss(3000 if material == "STEEL_COIL" else 500, 40), 2)
        tare = tare or round(rng.gauss(200 + day, 3), 2)
        time = utc("00:00:00") + timedelta(
            days=day, hours=rng.randrange(8, 16) if hour is None else hour
        )
        return (
            reading(
                event_id,
                time,
                kg,
                gross_weight=kg + tare,
                tare_weight=tare,
                material_code=material,
            )
            | overrides
        )

    normal = [
        make_reading(f"usual {n}", material=rng.choice(["STEEL_COIL", "COPPER_WIRE"]))
        for n in range(800)
    ]
    edge_cases = [
        make_reading("usual without time", event_ts=None),
        make_reading("usual on a new scale", kg=1, device_id="new"),
    ]
    outliers = [
        make_reading("LOAD", kg=3000, material="COPPER_WIRE"),
        make_reading("TARE", tare=400),
        make_reading("MATERIAL", kg=1500, material="GLASS"),
        make_reading("TIMING", kg=3000, hour=2),
        make_reading("over capacity", kg=9000),
    ]
    scores = {
        row["event_id"]: row
        for row in collect_records(
            anomalies.anomaly_scores(
                make_staged_df(spark, normal + edge_cases + outliers)
            )
        )
    }

    assert len(scores) == len(normal + edge_cases + outliers)
    normal_p95 = np.quantile(
        [
            row["anomaly_score"]
            for name, row in scores.items()
            if name.startswith("usual")
        ],
        0.95,
    )
    signals = {"LOAD", "TARE", "MATERIAL", "TIMING"}
    for signal in signals:
        assert (
            scores[signal]["leading_signal"] == signal
            and scores[signal]["anomaly_score"] > normal_p95
        )
    assert {name for name, row in scores.items() if row["is_unusual"]} == {
        *signals,
        "over capacity",
    }
    assert {name for name, row in scores.items() if row["missed_by_limits"]} == signals


def test_anomaly_scores_flag_underweight_among_partial_loads_and_off_hours_readings(
    spark,
):
    rng = random.Random(7)
    monday = utc("00:00:00") - timedelta(days=utc("00:00:00").weekday())

    def make_reading(event_id, kg, day=1, hour=10, **overrides):
        time = monday + timedelta(days=day, hours=hour)
        return (
            reading(event_id, time, kg, gross_weight=kg + 200, tare_weight=200.0)
            | overrides
        )

    def make_normal_reading(index, **overrides):
        day = rng.choices(range(7), [3] * 5 + [1] * 2)[0]
        hour = rng.choices([2, 10, 11], [day < 5, 7, 7])[0]
        kg = round(rng.choice([1000, 2000, 3000, 3000]) * rng.gauss(1, 0.03), 2)
        return make_reading(f"usual {index}", kg, day, hour, **overrides)

    readings = [
        *(make_normal_reading(i) for i in range(1500)),
        *(make_normal_reading(-i, device_id="quiet") for i in range(1, 40)),
        make_reading("light", 500.0),
        make_reading("light on a quiet scale", 500.0, device_id="quiet"),
        make_reading("weekend night", 3000.0, day=6, hour=2),
        make_reading(
            "weekend night on a quiet scale", 3000.0, day=5, hour=2, device_id="quiet"
        ),
        make_reading("weekday night", 1000.0, day=2, hour=2),
        make_reading("weekend morning", 1000.0, day=6),
    ]
    flagged = anomalies.anomaly_scores(make_staged_df(spark, readings)).filter(
        "is_unusual"
    )
    assert dict(rows(flagged, "event_id", "leading_signal")) == {
        "light": "LOAD",
        "light on a quiet scale": "LOAD",
        "weekend night": "TIMING",
        "weekend night on a quiet scale": "TIMING",
    }


def test_anomaly_scores_are_empty_for_empty_input(spark):
    assert anomalies.anomaly_scores(make_staged_df(spark, [])).isEmpty()


def test_anomaly_flags_are_evaluated_against_latest_inspection_per_event(spark):
    scores = [
        ("a", True, "LOAD"),
        ("b", True, "TARE"),
        ("c", False, "LOAD"),
        ("d", False, None),
        ("e", True, "LOAD"),
    ]
    findings = list(
        zip(range(6), "aabcdx", ["SOUND", "LOAD", "LOAD", "SOUND", None, "TARE"])
    )
    report = anomalies.evaluate_against_inspections(
        spark.createDataFrame(
            scores, "event_id string, is_unusual boolean, leading_signal string"
        ),
        spark.createDataFrame(
            findings, "inspection_id long, event_id string, finding string"
        ),
    )
    assert rows(report) == [
        ("LOAD", 2, 2, 1, 1.0),
        ("SOUND", 1, 0, 0, 0.0),
        (None, 1, 0, 0, 0.0),
    ]
