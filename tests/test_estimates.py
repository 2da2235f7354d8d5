"""Tests that sketches stay within their error bounds and iterative statistics match a pure-Python reference."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from operator import itemgetter
from statistics import fmean, mean, pvariance

import pytest

from scalehouse.analytics import calibration, queries, sketches
from scalehouse.sources.table import SourceBatch
from tests.building import make_df, reading, make_staged_df
from tests.comparing import assert_rows_equal, collect_records, rows, run_reference_sql

MILLISECOND = timedelta(milliseconds=1)


def exact_weight(row):
    return Fraction(row["net_weight_kg"])


def group_values_by_key(items, key_fn, value_fn):
    groups = defaultdict(list)
    for item in items:
        groups[key_fn(item)].append(value_fn(item))
    return groups


def assert_quantiles(values, estimates, rank_error):
    values, size = sorted(values), len(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        low_rank = bisect_left(values, estimate)
        high_rank = bisect_right(values, estimate)
        assert (
            low_rank < high_rank
            and high_rank >= (quantile - rank_error) * size - 1
            and low_rank <= (quantile + rank_error) * size + 1
        )


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_weight_quantiles(spark, data_dir):
    staging = collect_records(
        run_reference_sql("staging_view", data_dir).select(
            ["site_id", "material_code", "net_weight_kg"]
        )
    )
    weights = group_values_by_key(
        staging, itemgetter("site_id", "material_code"), itemgetter("net_weight_kg")
    )
    for site, material, count, min_weight, max_weight, p50, p90, p99 in rows(
        queries.approx_weight_quantiles(spark, data_dir)
    ):
        group_weights = weights.pop((site, material))
        assert (count, min_weight, max_weight) == (
            len(group_weights),
            min(group_weights),
            max(group_weights),
        )
        assert_quantiles(group_weights, {0.5: p50, 0.9: p90, 0.99: p99}, 0.005)
    assert not weights


def test_lag_quantiles(spark, data_dir):
    timestamped_rows = [
        row
        for row in collect_records(run_reference_sql("silver_build", data_dir))
        if row["event_ts"]
    ]
    lags = group_values_by_key(
        timestamped_rows,
        itemgetter("device_id"),
        lambda row: (row["ingest_ts"] - row["event_ts"]) // MILLISECOND,
    )
    for device, count, late_count, max_lag, p50, p95, p99 in rows(
        queries.approx_ingest_lag(spark, data_dir)
    ):
        device_lags = lags.pop(device)
        assert (count, late_count, max_lag) == (
            len(device_lags),
            sum(lag > 300_000 for lag in device_lags),
            max(device_lags),
        )
        assert_quantiles(device_lags, {0.5: p50, 0.95: p95, 0.99: p99}, 0.002)
    assert not lags


def test_distinct_events(spark, data_dir):
    delivered = collect_records(
        run_reference_sql("delivered_readings", data_dir).select(
            ["event_id", "ingest_ts"]
        )
    )
    dated_events = [
        (row["ingest_ts"].date(), row["event_id"])
        for row in delivered
        if row["event_id"] is not None
    ]
    first_day = min(dated_events)[0]
    ids_by_period = defaultdict(list)
    for day, event_id in dated_events:
        for period in (
            ("DAY", day),
            ("WEEK", day - timedelta(days=day.weekday())),
            ("ALL", first_day),
        ):
            ids_by_period[period].append(event_id)
    for grain, start, count, estimate in rows(
        queries.approx_distinct_events(spark, data_dir)
    ):
        event_ids = ids_by_period.pop((grain, start))
        assert count == len(event_ids) and estimate == pytest.approx(
            len(set(event_ids)), rel=0.05, abs=3
        )
    assert not ids_by_period


def test_daily_sketches_merge_across_batches(spark, lake):
    table = sketches.daily_sketch_table(lake)
    for position, ids in [(0, ["a", ""]), (1, ["a", "b"]), (1, ["a", "b"])]:
        sketches.upsert_daily_sketches(
            table, make_df(spark, map(reading, ids)), SourceBatch("log", position)
        )
    assert (
        rows(sketches.distinct_events(table.read()), "records", "distinct_events")
        == [(4, 3)] * 3
    )


def test_busiest_devices(spark, data_dir):
    counts = Counter(
        run_reference_sql("delivered_readings", data_dir)["device_id"]
        .drop_null()
        .to_pylist()
    )
    reported = rows(queries.approx_busiest_devices(spark, data_dir))
    total = counts.total()
    assert {device for device, count in counts.items() if count >= 0.02 * total} <= {
        row[0] for row in reported
    }
    for device, estimate, reported_total in reported:
        assert (
            counts[device] >= 0.015 * total
            and abs(estimate - counts[device]) <= 0.005 * total
        )
        assert reported_total == total


def test_busiest_devices_when_cardinality_exceeds_sketch_capacity(spark):
    device_expr = "CASE WHEN id % 50 = 0 THEN 'two percent' WHEN id % 100 = 1 THEN 'one percent' ELSE string(id) END"
    actual = rows(
        sketches.busiest_devices(
            spark.range(400_000).selectExpr(f"{device_expr} AS device_id")
        )
    )
    assert actual == [("two percent", pytest.approx(8000, abs=200), 400_000)]


@pytest.fixture(scope="module")
def weighings(spark):
    """Return staged readings covering heavy tails, a weight at its control limit, slow convergence (over ten iterations), ties and constants."""
    rng = random.Random(2)
    weights_by_device = {
        "SCL-A-01": [round(rng.paretovariate(1.5) * 40, 2) for _ in range(400)],
        "SCL-A-02": [round(rng.gauss(900, 200), 3) for _ in range(200)],
        "SCL-ON_LIMIT-03": [14000.01] * 9 + [14000.04],
        "SCL-SLOW-01": [0.0] * 12 + [round(0.002 * 2.9**step, 3) for step in range(15)],
        "SCL-TIED-02": [75.0, 125.0],
        "SCL-CONSTANT-03": [333.33] * 7,
        "SCL-NEGATIVE-01": [-0.002, -0.009],
        "SCL-PADDED- 2 ": [410.5, 77.0],
        "no capacity": [10.0],
    }
    readings = [
        reading(f"{device}/{i}", kg=max(kg, 0), net_weight=kg, device_id=device)
        | (
            {"material_code": rng.choice(["A", "B", "C", None])}
            if len(weights) > 100
            else {"material_code": "A"}
        )
        for device, weights in weights_by_device.items()
        for i, kg in enumerate(weights)
    ]
    return make_staged_df(spark, readings)


def test_control_limits(weighings):
    expected = []
    groups = group_values_by_key(
        collect_records(weighings),
        itemgetter("device_id", "material_code"),
        exact_weight,
    )
    for key, weights in groups.items():
        inliers = weights
        for _ in range(10):
            centre, variance = mean(inliers), pvariance(inliers)
            inliers = [
                weight for weight in inliers if (weight - centre) ** 2 <= 9 * variance
            ]
        centre, margin = float(mean(inliers)), 3 * math.sqrt(pvariance(inliers))
        expected.append(
            (*key, len(weights), len(inliers), centre, centre - margin, centre + margin)
        )
    assert_rows_equal(rows(calibration.control_limits(weighings)), expected)
    assert {row[0]: row[3] for row in expected}.items() >= {
        "SCL-ON_LIMIT-03": 10,
        "SCL-SLOW-01": 17,
    }.items()


def test_load_classes(weighings):
    expected = []
    for device, weights in group_values_by_key(
        collect_records(weighings), itemgetter("device_id"), exact_weight
    ).items():
        centroids = [mean(weights) * Fraction(numerator, 2) for numerator in (1, 2, 3)]
        for _ in range(10):
            clusters = [[], [], []]
            for weight in weights:
                distances = [abs(weight - centroid) for centroid in centroids]
                clusters[distances.index(min(distances))].append(weight)
            centroids = [
                mean(cluster) if cluster else centroid
                for cluster, centroid in zip(clusters, centroids)
            ]
        expected += [
            (device, index + 1, len(clusters[index]), float(centroids[index]))
            for index in range(3)
        ]
    assert_rows_equal(rows(calibration.load_classes(weighings)), expected)


def test_scale_bias(weighings):
    def get_capacity(device):
        scale_number = [*device.split("-"), "", ""][2].strip().lstrip("0")
        return {"1": 5000, "2": 10000, "3": 2000}.get(scale_number)

    points = [
        (device, material, math.log(weight / get_capacity(device)))
        for device, material, weight in rows(
            weighings, "device_id", "material_code", "net_weight_kg"
        )
        if weight > 0 and material is not None and get_capacity(device)
    ]
    by_device = group_values_by_key(
        points, lambda point: point[0], lambda point: point[1:]
    )
    by_material = group_values_by_key(
        points, lambda point: point[1], lambda point: point[::2]
    )
    device_effects = dict.fromkeys(by_device, 0.0)
    for _ in range(10):
        material_effects = {
            name: fmean(y - device_effects[device] for device, y in group)
            for name, group in by_material.items()
        }
        device_effects = {
            name: fmean(y - material_effects[material] for material, y in group)
            for name, group in by_device.items()
        }
    expected = [
        (device, len(by_device[device]), math.exp(effect))
        for device, effect in device_effects.items()
    ]
    assert_rows_equal(rows(calibration.scale_bias(weighings)), expected)
