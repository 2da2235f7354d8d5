"""Boundary tests for the row-level rules."""

import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from scalehouse.functions import attributes, times
from scalehouse.functions.measures import mean_weight
from scalehouse.plans.bronze import (
    get_accepted_readings,
    classify_readings,
    get_rejected_readings,
)
from scalehouse.plans.silver import flag_readings
from scalehouse.runtime import setting
from tests.building import make_df, reading, make_staged_df, utc
from tests.comparing import rows


def evaluate(spark, column_fn, values, dtype="string"):
    input_df = make_df(spark, [(value,) for value in values], {"value": dtype})
    return dict(rows(input_df.withColumn("result", column_fn(col("value")))))


@pytest.mark.parametrize(
    ("changes", "reason"),
    [
        ({}, None),
        (
            {"event_id": "", "site_id": None, "net_weight": None, "event_ts": "junk"},
            None,
        ),
        ({"gross_weight": math.nan}, None),
        ({"gross_weight": 0.0, "tare_weight": -0.0}, None),
        ({"event_id": None, "gross_weight": -1.0}, "NULL_KEY_FIELD"),
        ({"gross_weight": -1200.5}, "NEGATIVE_WEIGHT"),
        ({"gross_weight": None, "tare_weight": -1.0}, "NEGATIVE_WEIGHT"),
        ({"gross_weight": 190.25, "device_status": "ok"}, "GROSS_LT_TARE"),
        ({"tare_weight": math.nan}, "GROSS_LT_TARE"),
        ({"device_status": "ok", "shift": "SWING"}, "UNKNOWN_STATUS"),
        ({"shift": "SWING", "device_status": None}, "UNKNOWN_SHIFT"),
        ({"tare_weight": None}, "OTHER"),
        ({"shift": None}, "OTHER"),
    ],
)
def test_reject_reason_is_first_violated_rule(spark, changes, reason):
    assert rows(
        classify_readings(make_df(spark, [reading() | changes])), "reject_reason"
    ) == [(reason,)]


def test_rejects_can_exclude_readings_with_null_rule_results(spark):
    readings_df = make_df(
        spark, [reading("undecided", shift=None), reading("wrong", shift="SWING")]
    )
    assert rows(
        get_rejected_readings(readings_df, keep_undecided=False), "event_id"
    ) == [("wrong",)]


def test_validation_accepts_custom_rules(spark):
    readings_df = make_df(
        spark, [reading("metric"), reading("imperial", unit_of_measure="lb")]
    )
    rules = {"WRONG_UNIT": col("unit_of_measure") != "kg"}
    assert rows(get_accepted_readings(readings_df, rules), "event_id") == [("metric",)]
    assert rows(
        get_rejected_readings(readings_df, rules), "event_id", "reject_reason"
    ) == [("imperial", "WRONG_UNIT")]


def test_parse_event_time(spark):
    valid = [
        "2024-01-01T10:07:23.987654+00:00",
        "2024-01-01T10:07:23.9999999999Z",
        "2024-01-01 10:07:23",
        "2024-01-01T12:07:23+02:00",
        "2024-01-01T04:37:23.5-05:30",
    ]
    invalid = [
        None,
        "",
        "junk",
        "2024-01-01",
        "2024-1-1 10:07:23",
        " 2024-01-01 10:07:23",
        "2024-01-01 10:07:23\n",
        "2024-01-01 10:07:23.",
        "2024-01-01T10:07:23+0200",
        "2024-01-01T10:07:23+25:00",
        "2024-02-30T10:07:23Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T10:07:60Z",
        "1704103643000",
    ]
    expected = dict.fromkeys(valid, utc("10:07:23")) | dict.fromkeys(invalid)
    assert evaluate(spark, times.parse_event_time, expected) == expected


def test_quality_flags(spark):
    def make_weights(gross, tare, net):
        return {"gross_weight": gross, "tare_weight": tare, "net_weight": net}

    cases = [
        (make_weights(1.0, 0.0, 1.0), (True, True, False)),
        (make_weights(15000.0, 0.0, 15000.0), (True, True, False)),
        (make_weights(0.99, 0.0, 0.99), (False, True, False)),
        (make_weights(15000.01, 0.0, 15000.01), (False, True, False)),
        (make_weights(math.nan, 0.0, math.nan), (False, False, False)),
        (make_weights(150.0, 50.0, None), (True, None, False)),
        # Floating-point error can put a nominal difference of 0.01 on either side of the tolerance.
        (make_weights(150.0, 50.0, 100.01), (True, False, False)),
        (make_weights(1050.0, 50.0, 1000.01), (True, True, False)),
        ({"ingest_ts": utc("10:12:23")}, (True, True, False)),
        ({"ingest_ts": utc("10:12:23.001")}, (True, True, True)),
        ({"event_ts": "junk"}, (True, True, None)),
    ]
    flagged_df = flag_readings(
        make_df(
            spark,
            [reading(f"{n:02}") | changes for n, (changes, _) in enumerate(cases)],
        )
    )
    actual = rows(flagged_df, "event_id", "dq_gross_ok", "dq_net_matches", "is_late")
    assert [row[1:] for row in actual] == [flags for _, flags in cases]


def test_load_time_can_be_overridden(spark):
    readings_df = make_df(spark, [reading()])
    assert rows(flag_readings(readings_df), "silver_ts") == [(utc("10:07:25"),)]
    assert rows(flag_readings(readings_df, loaded_at=utc("12:00:00")), "silver_ts") == [
        (utc("12:00:00"),)
    ]


def test_deduplication_runs_after_validation_and_before_quality_filter(spark):
    readings = [
        reading("gated", net_weight=1.0),
        reading("gated", delay_s=9),
        reading("repaired", shift="SWING"),
        reading("repaired", delay_s=9),
    ]
    assert rows(make_staged_df(spark, readings), "event_id") == [("repaired",)]


def test_device_capacity(spark):
    expected = {
        "SCL-SITE_A-01": 5000,
        "SCL-SITE_A-2": 10000,
        "a-b- 003 -d": 2000,
        "SCL-SITE_A-04": 0,
        "SCL-SITE_A-xx": 0,
        "SCL-SITE_A-1.0": 0,
        "SCL-SITE_A-99999999999999999999": 0,
        "X": 0,
        None: 0,
    }
    assert evaluate(spark, attributes.device_capacity, expected) == expected


def test_shift_of(spark):
    shifts = {
        5: "NIGHT",
        6: "DAY",
        13: "DAY",
        14: "EVENING",
        21: "EVENING",
        22: "NIGHT",
    }
    expected = {utc(f"{hour:02}:30:00"): shift for hour, shift in shifts.items()} | {
        None: None
    }
    assert evaluate(spark, attributes.shift_of, expected, "timestamp_ntz") == expected


def test_surrogate_key(spark):
    keys = evaluate(spark, attributes.surrogate_key, ["SCL-SITE_A-01", "", None])
    assert keys["SCL-SITE_A-01"] == "9f372a653df97644dc210555c0885589"
    assert len(set(keys.values())) == 3


def test_mean_is_rounded_only_once(spark):
    total = lit(Decimal("50.000")).cast("decimal(38,3)")
    means_df = spark.range(100_000, 100_002).select("id", mean_weight(total, col("id")))
    assert rows(means_df) == [(100_000, Decimal("0.001")), (100_001, Decimal("0.000"))]


def test_utc_times_ignore_daylight_saving(spark):
    timestamps = [
        utc("2024-03-10 02:30:00"),
        utc("2024-11-03 05:30:00"),
        utc("2024-11-03 06:30:00.25"),
    ]
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert evaluate(spark, times.utc_time, timestamps, "timestamp") == {
            ts: ts for ts in timestamps
        }
        assert evaluate(spark, times.utc_date, timestamps, "timestamp") == {
            ts: ts.date() for ts in timestamps
        }
