"""Tests with many low-volume sites, where the file count dominates job cost."""

import pytest

from scalehouse import Lakehouse
from scalehouse.plans import gold
from scalehouse.plans.publishing import measure_layers, publish_layers
from scalehouse.plans.silver import build_from_readings, clean_readings
from scalehouse.plans.staging import read_silver_changes
from scalehouse.sources.layouts import SilverTable
from scalehouse.sources.table import Table
from tests.building import list_data_files, make_df, reading, unreadable
from tests.comparing import assert_results_equal, rows
from tests.test_gold import NOON, assert_equals_full_build, upsert_readings


def make_weekly_readings(num_sites):
    """Return one reading per site for each week of January."""
    return [
        reading(
            f"{site}/{day}",
            f"2024-01-{day:02} 10:00",
            delay_s=40 * 86400,
            site_id=f"SITE_{site}",
        )
        for site in range(num_sites)
        for day in (2, 9, 16, 23, 30)
    ]


def make_invalid_timestamp_readings(arrival_time):
    timestamps = {"timeless": None, "reset": "1970-01-01T00:00:07"}
    return [
        reading(event_id, arrival_time, site_id="SITE_0", event_ts=ts)
        for event_id, ts in timestamps.items()
    ]


@pytest.fixture
def sparse_lake(lake, monkeypatch):
    """Return a lakehouse with the partition count threshold lowered so that three sites exceed it."""
    monkeypatch.setattr(SilverTable, "FEW_FOLDERS", 10)
    return lake


def test_low_volume_sites_get_one_file_per_month(spark, lake):
    readings = make_df(
        spark, make_weekly_readings(60) + make_invalid_timestamp_readings("2024-01-20")
    )
    build_from_readings(lake, readings)
    assert (
        len(list_data_files(lake.silver))
        == len(list_data_files(lake.silver, "*/site=SITE_*/device_status=OK"))
        == 60
    )
    reopened = Lakehouse(spark, lake.root).silver
    assert reopened.period == "month"
    assert_results_equal(reopened.read(), clean_readings(readings))


def test_explicit_or_existing_partition_period_is_preserved(
    spark, sparse_lake, tmp_path
):
    upsert_readings(sparse_lake, make_weekly_readings(1))
    for lake in (sparse_lake, Lakehouse(spark, str(tmp_path / "chosen"), "week")):
        build_from_readings(lake, make_df(spark, make_weekly_readings(3)))
        assert (lake.silver.period, len(list_data_files(lake.silver))) == ("week", 15)


def test_refresh_reads_sparse_silver_once_and_matches_full_build(
    sparse_lake, monkeypatch
):
    first_batch = make_weekly_readings(3) + make_invalid_timestamp_readings(
        "2024-03-20"
    )
    first_batch += [
        reading("stays", "2024-04-20", site_id="SITE_0", event_ts="1970-01-01T00:00:09")
    ]
    second_batch = [
        reading("0/30", "2024-02-02 10:00", kg=5),
        reading("new"),
        reading("timeless"),
        reading("reset"),
    ]
    original_read_folders = Table._read_folders
    read_paths = []

    def record_read(table, *args):
        read_paths.append(table.path)
        return original_read_folders(table, *args)

    for readings in (first_batch, second_batch):
        upsert_readings(sparse_lake, readings)
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_read_folders", record_read)
            gold.refresh_gold(sparse_lake, NOON)
    assert read_paths.count(sparse_lake.silver.path) == 2
    assert_equals_full_build(sparse_lake, first_batch + second_batch)


def test_publishing_and_measuring_layers_avoid_one_task_per_partition_directory(
    spark, lake
):
    build_from_readings(lake, make_df(spark, make_weekly_readings(140)))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", lake.root)
    try:
        publish_layers(lake)
        counts = rows(
            measure_layers(spark.newSession()).filter("layer = 'silver'"), "row_count"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(lake.root)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert counts == [(700,), (700,)]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stages) if stage)
        < 140
    )


def test_incremental_reads_skip_earlier_load_files_and_include_rewritten_rows(lake):
    upsert_readings(lake, [reading("old", delay_s=99)])
    first_load_files = list_data_files(lake.silver)
    upsert_readings(lake, [reading("new")])
    with unreadable(first_load_files):
        assert rows(read_silver_changes(lake, 1).added, "event_id") == [("new",)]
    upsert_readings(lake, [reading("old")])
    assert rows(read_silver_changes(lake, 1).added, "event_id") == [("new",), ("old",)]
    lake.silver.compact()
    assert rows(read_silver_changes(lake, 2).added, "event_id") == [("old",)]
    assert rows(read_silver_changes(lake, 3).added) == []
