"""Test reports on small inputs against hand-computed results, covering midnight, ties, nulls and exact thresholds."""

import json
from datetime import date

import pytest

from scalehouse.catalog import discover_queries
from scalehouse.schemas import PAYLOAD
from tests.building import log_record, reading, utc, write_data_folder
from tests.comparing import assert_rows_equal, rows

DAY_1, DAY_2 = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, readings=(), **tables):
        folder = write_data_folder(tmp_path, weigh_readings=readings, **tables)
        return discover_queries()[name](spark, folder).toArrow()

    return run_report


def make_gross_reading(event_id, kg, at="10:00:00", **overrides):
    return reading(event_id, at, kg, gross_weight=kg, tare_weight=0.0, **overrides)


def make_payload(**overrides):
    return {name: reading(**overrides)[name] for name in PAYLOAD}


def test_tonnage_rollup_has_subtotals_and_excludes_null_sites(report):
    readings = [
        reading("a", kg=100),
        reading("b", kg=300, material_code="COPPER_WIRE", device_id="SCL-SITE_A-02"),
        reading("c", kg=600, site_id="SITE_C"),
        reading("d", site_id=None),
    ]
    assert rows(report("tonnage_rollup", readings)) == [
        (0, None, None, None, 3, 1000, 2, None),
        (1, "South", None, None, 1, 600, 1, 0.6),
        (1, "Southeast", None, None, 2, 400, 2, 0.4),
        (2, "South", "SITE_C", None, 1, 600, 1, 1.0),
        (2, "Southeast", "SITE_A", None, 2, 400, 2, 1.0),
        (3, "South", "SITE_C", "Ferrous Metal", 1, 600, 1, 1.0),
        (3, "Southeast", "SITE_A", "Ferrous Metal", 1, 100, 1, 0.25),
        (3, "Southeast", "SITE_A", "Non-Ferrous Metal", 1, 300, 1, 0.75),
    ]


def test_histogram_bins_include_lower_bound(report):
    readings = [reading(str(kg), kg=kg) for kg in (249.75, 250, 499.75, 750)] + [
        reading(kg=10, material_code=None)
    ]
    assert rows(report("weight_histogram", readings)) == [
        ("STEEL_COIL", 0, 1, 0.25, 0.25),
        ("STEEL_COIL", 250, 2, 0.5, 0.75),
        ("STEEL_COIL", 750, 1, 0.25, 1.0),
        (None, 0, 1, 1.0, 1.0),
    ]


def test_night_shift_uses_start_date_and_tied_operators_share_rank(report):
    loads = [
        ("1", "01 23:00", 100),
        ("1", "02 05:59:59", 100),
        ("2", "02 00:00", 200),
        ("3", "01 22:00", 50),
    ]
    readings = [
        reading(time, f"2024-01-{time}", kg, operator_id=operator, shift="NIGHT")
        for operator, time, kg in [*loads, ("1", "02 06:00", 7)]
    ]
    columns = (
        "shift_date",
        "operator_id",
        "reading_count",
        "total_net_weight_kg",
        "weight_rank",
    )
    expected = [
        (DAY_1, "1", 2, 200, 1),
        (DAY_1, "2", 1, 200, 1),
        (DAY_1, "3", 1, 50, 3),
        (DAY_2, "1", 1, 7, 1),
    ]
    assert rows(report("operator_shift_report", readings), *columns) == expected


def test_trend_fills_missing_hours_resets_at_midnight_and_uses_rolling_24h_window(
    report,
):
    loads = {"01 23:59:59": 10, "02 00:00": 20, "02 23:00": 5, "02 23:30": 1}
    trend = report(
        "throughput_trend",
        [reading(at, f"2024-01-{at}", kg, site_id=None) for at, kg in loads.items()],
    )
    metrics_by_hour = {row[1]: row[2:] for row in rows(trend)}
    assert len(metrics_by_hour) == 48
    assert [
        metrics_by_hour[utc(f"2024-01-{hour}:00")]
        for hour in ("01 23", "02 00", "02 22", "02 23")
    ] == [
        (1, 10, 10, 1, 1),
        (1, 20, 20, 2, 1),
        (0, 0, 20, 2, 0),
        (2, 6, 26, 3, 1),
    ]


def test_peak_windows_break_ties_by_earliest_start(report):
    loads = {
        "10:04:59": 100,
        "10:05:00": 100,
        "10:10:00": 500,
        "23:59:59": 300,
        "2024-01-02 00:00": 1,
    }
    peaks = report("peak_windows", [reading(at, at, kg) for at, kg in loads.items()])
    assert rows(peaks, "event_date", "peak_rank", "window_start", "share_of_day") == [
        (DAY_1, 1, utc("10:10:00"), 0.5),
        (DAY_1, 2, utc("23:55:00"), 0.3),
        (DAY_1, 3, utc("10:00:00"), 0.1),
        (DAY_2, 1, utc("2024-01-02"), 1.0),
    ]


def test_reading_loaded_exactly_at_refresh_time_restates_its_window(report):
    readings = [
        reading(str(kg), "10:14:00", kg, delay_s)
        for kg, delay_s in ((1, 58), (10, 59), (100, 3600))
    ]
    assert rows(report("late_restatements", [*readings, reading("punctual")])) == [
        ("SITE_A", utc("10:10:00"), utc("10:15:00"), 1, 1, 3, 111, 2, utc("11:15:00"))
    ]


def test_weights_exactly_at_threshold_are_not_anomalies(report):
    readings = [
        make_gross_reading(event_id, kg)
        for event_id, kg in zip("abcd", (0.99, 1, 5000, 5000.01))
    ]
    readings += [
        make_gross_reading(event_id, kg, device_id="no capacity")
        for event_id, kg in zip("ef", (15000, 15000.01))
    ]
    flags = rows(
        report("flag_weight_anomalies", readings),
        "event_id",
        "out_of_range",
        "over_capacity",
        "is_anomaly",
    )
    assert len(flags) == 6
    assert [row[:3] for row in flags if row[3]] == [
        ("a", True, False),
        ("d", False, True),
        ("f", True, False),
    ]


def test_device_load_counts_out_of_range_weights_but_excludes_them_from_average(report):
    loads = {"10:00:00": 1000, "10:30:00": 20000, "10:59:59": 6000, "11:00:00": 500}
    actual = rows(
        report(
            "agg_device_load",
            [make_gross_reading(at, kg, at) for at, kg in loads.items()],
        )
    )
    assert [row[1:] for row in actual] == [
        (utc("10:00"), 3, 2, 3500, 6000, 0.7),
        (utc("11:00"), 1, 0, 500, 500, 0.1),
    ]


def test_fault_episodes_break_timestamp_ties_by_event_id(report):
    events = [
        ("a", "10:00", "FAULT"),
        ("c", "10:01", "OK"),
        ("b", "10:01", "FAULT"),
        ("d", "10:05", "FAULT"),
    ]
    episodes = report(
        "fault_episodes",
        [
            reading(event_id, at, 5, device_status=status)
            for event_id, at, status in events
        ],
    )
    assert [row[1:] for row in rows(episodes)] == [
        (1, utc("10:00"), utc("10:01"), utc("10:01"), 2, 10, 60, None),
        (2, utc("10:05"), utc("10:05"), None, 1, 5, None, 240),
    ]


def test_status_duration_is_capped_at_ten_minutes_and_spans_midnight(report):
    events = [
        ("01 23:55", "OK"),
        ("02 00:20", "OK"),
        ("02 00:20", "FAULT"),
        ("02 00:22", "CALIB_WARN"),
    ]
    readings = [
        reading(str(n), f"2024-01-{at}", device_status=status)
        for n, (at, status) in enumerate(events)
    ]
    daily_rows = [row[1:] for row in rows(report("device_availability", readings))]
    assert daily_rows == [(DAY_1, 300, 0, 0, 1.0), (DAY_2, 300, 600, 120, 900 / 1020)]


def test_inactivity_of_exactly_ten_minutes_is_not_a_gap(report):
    ingest_times = [
        utc("2024-01-30 23:40"),
        utc("2024-01-30 23:50"),
        utc("2024-01-31 00:00:00.5"),
    ]
    gaps = report(
        "device_silence_gaps", [reading(None, at, delay_s=0) for at in ingest_times]
    )
    assert [row[1:] for row in rows(gaps)] == [
        (ingest_times[1], ingest_times[2], 600),
        (ingest_times[2], None, 899),
    ]


def test_tare_drift_ignores_late_readings_and_requires_two_timestamps(report):
    def make_reading(day, tare, **overrides):
        return reading(
            str(tare),
            f"2024-01-0{day}",
            1000,
            gross_weight=1000.0 + tare,
            tare_weight=tare,
            **overrides,
        )

    readings = [
        make_reading(1, 200),
        make_reading(2, 202),
        make_reading(3, 204),
        make_reading(4, 999, delay_s=301),
        make_reading(1, 50, device_id="once"),
    ]
    expected = [("SCL-SITE_A-01", 3, 202.0, 2.0, 204.0), ("once", 1, 50.0, None, None)]
    assert_rows_equal(rows(report("tare_drift", readings)), expected)


def test_ingest_mix_distinguishes_retries_from_corrupt_records(report):
    # Synthetic payloads: the second to last fails validation and the last is malformed JSON.
    log = [
        *(
            json.dumps(make_payload(shift=shift))
            for shift in ("DAY", "DAY", "DAY", "noon")
        ),
        "{",
    ]
    assert rows(report("ingest_mix", weigh_log=list(map(log_record, log)))) == [
        (5, 1, 2, 2, 1)
    ]


def test_schema_drift_counts_missing_fields_but_not_null_values(report):
    incomplete = {
        name: value
        for name, value in make_payload(site_id=None).items()
        if name != "shift"
    }
    log = [
        log_record(json.dumps(payload | {"firmware": 4}))
        for payload in (make_payload(), incomplete)
    ] + [log_record("[]")]
    drift = rows(
        report("payload_schema_drift", weigh_log=log), "member", "drift", "records"
    )
    assert drift == [("firmware", "UNDECLARED", 2), ("shift", "MISSING", 1)]


def test_offset_gaps_are_detected_per_partition(report):
    offsets = [(0, 1), (0, 2), (0, 2), (0, 5), (1, 9), (1, 2**33)]
    log = [
        log_record("") | {"kafka_partition": partition, "kafka_offset": offset}
        for partition, offset in offsets
    ]
    gaps = [row[:4] for row in rows(report("log_offset_gaps", weigh_log=log))]
    assert gaps == [(0, 3, 4, 2), (1, 10, 2**33 - 1, 2**33 - 10)]


def test_reconciliation_counts_every_record_by_site_and_ingest_date(report):
    readings = [
        reading("a", "23:59:58"),
        reading("a", "23:59:59", site_id=None),
        reading("b", kg=20000),
        reading(None),
    ]
    expected = [("SITE_A", DAY_1, 3, 1, 0, 1, 1), (None, DAY_2, 1, 0, 1, 0, 0)]
    assert rows(report("layer_reconciliation", readings)) == expected


def test_reject_rate_of_exactly_ten_percent_is_not_a_breach_and_reason_ties_break_by_name(
    report,
):
    readings = [
        reading(None, device_id="a"),
        *[reading(device_id="a")] * 9,
        reading(device_id="clean"),
    ]
    readings += [
        reading(device_id="b", shift="x"),
        reading(device_id="b", tare_weight=-1.0),
    ]
    assert rows(report("reject_hotspots", readings)) == [
        ("a", DAY_1, 10, 1, 0.1, False, "NULL_KEY_FIELD", 1),
        ("b", DAY_1, 2, 2, 1.0, True, "NEGATIVE_WEIGHT", 1),
    ]


def test_valid_duplicate_with_same_timestamp_counts_as_already_accepted(report):
    readings = [
        *(
            reading(event_id, shift="x")
            for event_id in ("same", "later", "never", None)
        ),
        reading("same"),
    ]
    recovery = report(
        "dead_letter_recovery",
        readings,
        resent_readings=[reading("later", delay_s=1.001)],
    )
    expected = [
        ("later", "RECOVERED"),
        ("never", "LOST"),
        ("same", "ALREADY_ACCEPTED"),
        (None, "NO_ID"),
    ]
    assert rows(recovery, "event_id", "outcome") == expected


def test_hourly_audit_covers_empty_hours_and_uses_only_earlier_records(report):
    readings = [
        reading("a", "22:50:00", delay_s=0),
        reading(None, "2024-01-02 00:00", delay_s=0),
    ]
    history = report("hourly_audit_history", readings)
    assert rows(
        history, "audit_ts", "received", "reject_rate", "freshness_lag_s", "passed"
    ) == [
        (utc("23:00"), 1, 0.0, 600, True),
        (utc("2024-01-02 00:00"), 1, 0.0, 4200, False),
        (utc("2024-01-02 01:00"), 2, 0.5, 7800, False),
    ]


def test_unique_check_counts_rows_deliveries_and_variants_per_duplicate_id(report):
    duplicate = reading("a")
    readings = [
        duplicate,
        duplicate,
        reading("a"),
        reading("a", site_id=None),
        reading("A"),
        reading(None),
        reading(None),
    ]
    assert [row[:4] for row in rows(report("check_unique", readings))] == [
        ("a", 4, 3, 2)
    ]


def test_history_intervals_are_compared_with_max_preceding_end(report):
    hours = {
        "long": (1, 5),
        "inside": (2, 3),
        "too": (4, 5),
        "adjacent": (5, 6),
        "empty": (6, 6),
        "late": (7, None),
    }
    versions = [
        (name, "scale", None, "OK", *(at and utc(f"0{at}:00") for at in span))
        for name, span in hours.items()
    ]
    problems = rows(
        report("check_history_intervals", device_versions=versions), "scd_id", "problem"
    )
    assert problems == [
        ("empty", "EMPTY"),
        ("inside", "OVERLAP"),
        ("late", "GAP"),
        ("too", "OVERLAP"),
    ]


def test_backfill_uses_latest_reading_before_each_snapshot(report):
    events = [
        ("10:01:00", "FAULT"),
        ("10:14:59", "OK"),
        ("10:14:59", "CALIB_WARN"),
        ("10:15:00", "OK"),
    ]
    readings = [
        reading(str(n), at, delay_s=-1, device_status=status)
        for n, (at, status) in enumerate(events)
    ]
    versions = report("device_history_backfill", readings)
    assert rows(versions, "valid_from", "valid_to", "snapshot_ts", "device_status") == [
        (utc("10:14:59"), utc("10:15"), utc("10:15"), "CALIB_WARN"),
        (utc("10:15"), None, utc("10:30"), "OK"),
    ]


def test_last_seen_orders_by_load_time_and_groups_null_site_separately(report):
    readings = [
        reading("a", "09:00", delay_s=7199),
        reading("b", "10:00"),
        reading("c", "08:00", site_id=None),
    ]
    last_seen = rows(
        report("device_status_last_seen", readings),
        "site_id",
        "device_status",
        "updated_at",
    )
    assert last_seen == [
        ("SITE_A", "OK", utc("11:00:00")),
        (None, "OK", utc("08:00:02")),
    ]
