"""Tests that table scans use small input splits, so the highest-volume sites do not skew a single task."""

import pytest

from scalehouse import runtime
from scalehouse.operators.merge import delete_rows
from scalehouse.plans.derived import iter_staged_runs
from scalehouse.plans.silver import build_from_readings
from scalehouse.plans.staging import stage
from tests import building, test_gold
from tests.test_many_sites import make_weekly_readings


@pytest.fixture
def fleet(spark, lake, monkeypatch):
    """Return a lake with a sparse Silver table of 60 files, each filling one small input split."""
    build_from_readings(lake, building.make_df(spark, make_weekly_readings(60)))
    monkeypatch.setattr(runtime, "SMALL_SPLIT_BYTES", 100_000)
    return lake


def test_silver_is_cached_in_small_splits(spark, fleet):
    with fleet.reading_silver_once() as lake:
        assert lake.silver.read().rdd.getNumPartitions() == 60
        assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_multi_run_staging_is_materialized_in_small_splits(fleet):
    ((_, _, staged_df),) = iter_staged_runs(
        stage(fleet.silver.read()), [], test_gold.NOON
    )
    assert (len(staged_df.inputFiles()), staged_df.count()) == (60, 300)


def test_hot_partition_is_rewritten_in_small_splits(spark, fleet):
    test_gold.upsert_readings(fleet, [building.reading("more", site_id="SITE_0")])
    with runtime.setting(spark, "spark.sql.files.minPartitionNum", "1"):
        delete_rows(
            fleet.silver,
            runtime.reliable_checkpoint(fleet.silver.read().filter("event_id = '0/2'")),
        )
    assert (
        len(building.list_data_files(fleet.silver, "*/site=SITE_0")),
        fleet.silver.read().count(),
    ) == (2, 300)
