"""Incremental refreshes must match a full build regardless of how the readings are batched or ordered."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from scalehouse import Lakehouse
from scalehouse.plans import gold, rollups
from scalehouse.plans.bronze import get_accepted_readings
from scalehouse.plans.history import snapshot_devices
from scalehouse.plans.silver import (
    apply_catch_up,
    build_silver,
    clean_readings,
    upsert_silver,
)
from scalehouse.plans.staging import read_silver_changes
from scalehouse.plans.star import (
    build_device_rows,
    load_fact,
    get_recent_device_readings,
    update_devices,
)
from scalehouse.runtime import setting
from tests.awkward import generate_edge_case_readings
from tests.building import (
    list_data_files,
    make_df,
    reading,
    make_staged_df,
    fail_before_write,
    list_lake_files,
    unreadable,
    utc,
)
from tests.comparing import assert_results_equal, rows, read_rows_from_folder

NOON = utc("2024-02-01 12:00:00")


def upsert_readings(lake, readings):
    upsert_silver(lake, get_accepted_readings(make_df(lake.spark, readings)))


def with_natural_keys(models):
    """Return the models with natural keys in the fact table, since surrogate keys depend on arrival order."""
    fact = models["fact_weighments"]
    for dimension, key in (("dim_site", "site_sk"), ("dim_material", "material_sk")):
        fact = fact.join(models[dimension].drop("updated_at"), key, "left").drop(key)
    return [
        fact,
        models["dim_device"],
        models["agg_throughput_5m"],
        models["agg_site_daily"],
    ]


def assert_equals_full_build(lake, readings):
    expected = gold.derive_models(make_staged_df(lake.spark, readings), NOON)
    for actual_df, expected_df in zip(
        with_natural_keys(gold.read_stored_models(lake)), with_natural_keys(expected)
    ):
        assert_results_equal(actual_df, expected_df)


def test_incremental_refresh_matches_full_build_in_any_arrival_order(lake):
    readings = generate_edge_case_readings(random.Random(3), 300)
    for batch_index in range(3):
        upsert_readings(lake, readings[batch_index::3])
        gold.refresh_gold(lake, NOON)
    assert lake.displaced.read().count() > 10
    assert_equals_full_build(lake, readings)

    files_before = list_lake_files(lake)
    gold.refresh_gold(Lakehouse(lake.spark, lake.root), utc("2024-02-02 00:00:00"))
    assert list_lake_files(lake) == files_before


def test_displaced_reading_leaves_no_stale_rows(lake):
    other_site_fields = {
        "site_id": "SITE_B",
        "device_id": "SCL-SITE_B-02",
        "device_status": "FAULT",
    }
    first_batch = [
        reading("moved", "2024-01-05 08:00:00", **other_site_fields),
        reading("light", kg=5),
        reading("heavy", kg=900, delay_s=9),
    ]
    earlier_duplicates = [
        reading("moved", kg=7),
        reading("heavy", kg=6, delay_s=0, device_status="FAULT"),
    ]
    upsert_readings(lake, first_batch)
    gold.build_gold(lake, NOON)
    upsert_readings(lake, earlier_duplicates)
    gold.refresh_gold(lake, NOON)
    assert rows(
        lake.site_daily.read(), "site_id", "total_readings", "max_net_weight_kg"
    ) == [("SITE_A", 3, Decimal(7))]
    assert_equals_full_build(lake, first_batch + earlier_duplicates)
    assert (
        len(read_rows_from_folder(lake.silver))
        == len(read_rows_from_folder(lake.fact))
        == 3
    )


def test_displaced_latest_reading_is_replaced_without_scanning_older_loads(
    spark, lake, capsys
):
    first_batch = [
        reading("old", "2024-01-02 08:00:00"),
        reading("same week", "2024-01-23 08:00:00"),
        reading(
            "late from another week",
            "2024-01-14 09:00:00",
            delay_s=9 * 86400,
            device_status="CALIB_WARN",
        ),
        reading("moved", "2024-01-24 08:00:00", device_status="FAULT"),
    ]
    upsert_readings(lake, first_batch)
    update_devices(lake.dim_device, read_silver_changes(lake, after=None))
    upsert_readings(lake, [reading("moved", "2024-01-03 08:00:00")])
    changes = read_silver_changes(lake, after=1)

    recent_df = get_recent_device_readings(
        lake.dim_device.read().select("device_id"), changes
    )
    assert rows(recent_df, "event_id") == [("late from another week",), ("same week",)]
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        recent_df.explain("formatted")
    assert "GreaterThanOrEqual(silver_ts" in capsys.readouterr().out

    update_devices(lake.dim_device, changes)
    assert rows(lake.dim_device.read(), "last_event_id", "device_status") == [
        ("late from another week", "CALIB_WARN")
    ]


def test_refresh_recovers_from_interrupted_run(lake, monkeypatch):
    readings = generate_edge_case_readings(random.Random(4), 90)
    upsert_readings(lake, readings[0::3])
    gold.refresh_gold(lake, NOON)
    upsert_readings(lake, readings[1::3])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_write(patch, lake.fact)
        fail_before_write(patch, lake.site_daily)
        gold.refresh_gold(lake, NOON)
    upsert_readings(lake, readings[2::3])
    gold.refresh_gold(lake, NOON)
    assert_equals_full_build(lake, readings)


def test_refresh_preserves_surrogate_keys_and_full_build_reassigns_them(spark, lake):
    gold.refresh_gold(lake, NOON)
    upsert_readings(lake, [reading("b", site_id="SITE_B")])
    gold.refresh_gold(lake, NOON)
    readings = [reading("a"), reading("b", site_id="SITE_B", kg=3)]
    build_silver(lake, clean_readings(make_df(spark, readings)))
    gold.refresh_gold(lake, NOON)
    assert rows(lake.dim_site.read(), "site_sk", "site_id") == [
        (1, "SITE_B"),
        (2, "SITE_A"),
    ]
    assert_equals_full_build(lake, readings)

    assert rows(gold.build_gold(lake, NOON).filter("NOT passed")) == []
    assert rows(lake.dim_site.read(), "site_sk", "site_id") == [
        (1, "SITE_A"),
        (2, "SITE_B"),
    ]
    assert rows(lake.fact.read(), "event_id", "site_sk") == [("a", 1), ("b", 2)]


def test_late_reading_updates_its_bucket_after_empty_first_run(spark, lake):
    on_time = [
        reading("a", kg=100),
        reading("b", kg=200),
        reading("other", "2024-01-01 10:06:00", site_id=None),
    ]
    late = reading("c", kg=50, delay_s=5 * 86400, device_id="SCL-SITE_A-02")
    for run_no, readings in enumerate([[], on_time, [*on_time, late]], start=1):
        rollups.refresh_throughput(lake, make_staged_df(spark, readings), run_no, NOON)
        rollups.refresh_site_daily(lake, make_staged_df(spark, readings), run_no, NOON)

    files_before = list_lake_files(lake)
    rollups.refresh_throughput(lake, make_staged_df(spark, [*on_time, late]), 4, NOON)
    rollups.refresh_site_daily(lake, make_staged_df(spark, [*on_time, late]), 4, NOON)
    assert list_lake_files(lake) == files_before

    columns = ("site_id", "avg_net_weight_kg", "first_run", "last_run")
    expected = [("SITE_A", Decimal("116.667"), 2, 3), (None, Decimal("1000.25"), 2, 2)]
    assert (
        rows(lake.throughput.read(), *columns)
        == rows(lake.site_daily.read(), *columns)
        == expected
    )
    assert rows(lake.site_daily.read(), "total_readings", "active_devices") == [
        (1, 1),
        (3, 2),
    ]


@pytest.mark.parametrize("name", ["site_daily", "site_daily_detail"])
def test_daily_refresh_does_not_double_count_after_failed_write(
    spark, lake, monkeypatch, name
):
    readings = [reading("a"), reading("b", delay_s=60)]
    rollups.refresh_site_daily(lake, make_staged_df(spark, readings[:1]), 1, NOON)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_write(patch, lake.tables()[name])
        rollups.refresh_site_daily(lake, make_staged_df(spark, readings), 2, NOON)
    rollups.refresh_site_daily(lake, make_staged_df(spark, readings), 2, NOON)
    assert rows(lake.site_daily.read(), "total_readings") == [(2,)]


def test_fact_load_inserts_rows_at_watermark_exactly_once(spark, lake):
    first = reading("first")
    tied = reading("tied", site_id="SITE_0")
    load_fact(lake, make_staged_df(spark, [first]), utc("11:00:00"))
    load_fact(lake, make_staged_df(spark, [first, tied]), utc("12:00:00"))
    files_before = list_lake_files(lake)
    load_fact(lake, make_staged_df(spark, [first, tied]), utc("13:00:00"))
    assert list_lake_files(lake) == files_before
    expected = [("first", 1, utc("11:00:00")), ("tied", 2, utc("12:00:00"))]
    assert rows(lake.fact.read(), "event_id", "site_sk", "gold_loaded_at") == expected


def test_catch_up_quarantines_invalid_rows_and_is_idempotent(spark, lake):
    upsert_readings(
        lake, [reading("kept"), reading("replaced", delay_s=60, site_id="SITE_B")]
    )
    batch = make_df(
        spark,
        [
            reading("kept", delay_s=60, kg=1),
            reading("replaced"),
            reading("bad", shift=None),
        ],
    )
    apply_catch_up(lake, batch, batch_no=1)
    files_before = list_lake_files(lake)
    apply_catch_up(lake, batch, batch_no=1)
    assert list_lake_files(lake) == files_before
    expected = [("kept", "SITE_A", 1000.25), ("replaced", "SITE_A", 1000.25)]
    assert rows(lake.silver.read(), "event_id", "site_id", "net_weight") == expected
    assert rows(lake.dead_letters.read(), "event_id", "reject_reason") == [
        ("bad", "OTHER")
    ]


def test_history_tracks_device_changes_and_closes_version_on_delete(spark, lake):
    def make_batch(event_time, status):
        return [reading(at=event_time, delay_s=-1, device_status=status)]

    batches = [make_batch("01:00:00", "OK")] * 2 + [
        make_batch("02:00:00", "FAULT"),
        make_batch("03:00:00", "FAULT"),
        [],
        [],
    ]
    for hour, readings in enumerate(batches, start=10):
        snapshot_devices(
            lake.device_snapshot,
            build_device_rows(make_staged_df(spark, readings)),
            utc(f"{hour}:00:00"),
        )

    history = lake.device_snapshot.read()
    assert rows(history, "valid_from", "valid_to", "calibration_state") == [
        (utc("01:00:00"), utc("02:00:00"), "CALIBRATED"),
        (utc("02:00:00"), utc("03:00:00"), "UNCALIBRATED"),
        (utc("03:00:00"), utc("14:00:00"), "UNCALIBRATED"),
    ]
    assert len(set(rows(history, "scd_id"))) == 3
    files_before = list_lake_files(lake)
    snapshot_devices(
        lake.device_snapshot,
        build_device_rows(make_staged_df(spark, [])),
        utc("20:00:00"),
    )
    assert list_lake_files(lake) == files_before


def test_rollups_count_rows_at_watermark_exactly_once(spark, lake):
    initial = [reading("earlier", delay_s=0, kg=1), reading("first", kg=10)]
    tied = [reading("same group", kg=100), reading("new group", site_id=None, kg=1000)]
    for run_no, readings in enumerate(
        [initial, initial + tied, initial + tied], start=1
    ):
        files_before = list_lake_files(lake)
        rollups.refresh_throughput(lake, make_staged_df(spark, readings), run_no, NOON)
        rollups.refresh_site_daily(lake, make_staged_df(spark, readings), run_no, NOON)
    assert list_lake_files(lake) == files_before
    columns = ("site_id", "total_net_weight_kg", "first_run", "last_run")
    expected = [("SITE_A", 111, 1, 2, 3), (None, 1000, 2, 2, 1)]
    assert rows(lake.throughput.read(), *columns, "reading_count") == expected
    assert rows(lake.site_daily.read(), *columns, "total_readings") == expected


def test_history_is_corrected_when_the_latest_reading_is_displaced(lake):
    upsert_readings(
        lake,
        [
            reading("a"),
            reading(
                "b", "11:00:00", delay_s=59, site_id="SITE_B", device_status="FAULT"
            ),
        ],
    )
    gold.refresh_gold(lake, utc("12:00:00"))
    upsert_readings(lake, [reading("b", "11:00:00")])
    gold.refresh_gold(lake, utc("13:00:00"))
    assert rows(lake.dim_device.read(), "site_id", "device_status") == [
        ("SITE_A", "OK")
    ]
    assert rows(
        lake.device_snapshot.read(),
        "valid_from",
        "valid_to",
        "site_id",
        "device_status",
    ) == [
        (utc("11:01:00"), utc("13:00:00"), "SITE_B", "FAULT"),
        (utc("13:00:00"), None, "SITE_A", "OK"),
    ]


def test_refresh_prunes_older_silver_and_gold_partitions(lake, monkeypatch):
    monkeypatch.setattr(gold, "check_gold", lambda *_: None)
    old = reading("old", device_id="SCL-SITE_A-02")
    recent = reading("recent", "2024-01-20 10:00", delay_s=60)
    batch = [
        reading("recent", "2024-01-20 10:00", kg=5),
        reading("new", "2024-01-29 10:00"),
    ]
    latest = reading("latest", "2024-01-21 10:00")
    upsert_readings(lake, [old, recent, latest])
    gold.refresh_gold(lake, NOON)
    upsert_readings(lake, batch)
    tables = (
        lake.silver,
        lake.fact,
        lake.throughput,
        lake.site_daily,
        lake.site_daily_detail,
    )
    with unreadable(
        set().union(*(list_data_files(table, "*=2024-01-01") for table in tables))
    ):
        gold.refresh_gold(lake, NOON)
    assert_equals_full_build(lake, [old, recent, latest, *batch])


def test_refresh_keeps_reporting_orphan_keys_out_of_range_weights_and_duplicates(lake):
    upsert_readings(lake, [reading("a")])
    gold.refresh_gold(lake, NOON)
    assert rows(lake.range_results.read(), "checked_rows", "passed") == [(1, True)] * 9

    invalid_values = {
        "event_id": lit("b"),
        "device_sk": lit("unknown"),
        "net_weight_kg": lit(15000.001),
    }
    lake.fact.append(lake.fact.read().withColumns(invalid_values))
    for event_id in ("b", "c"):
        upsert_readings(lake, [reading(event_id)])
        failed_checks = gold.refresh_gold(lake, NOON).filter("NOT passed")
        assert rows(failed_checks, "model", "test", "failures") == [
            ("fact_weighments", "unique", 1)
        ]
    failed_checks = rows(
        lake.range_results.read(~col("passed")), "column_name", "test", "failures"
    )
    assert failed_checks == [
        ("device_sk", "relationships", 1),
        ("net_weight_kg", "accepted_range", 1),
    ]
