"""A Gold refresh scans each file of a sparse Silver table once and compares event IDs only if duplicates may exist."""

import pytest
from pyspark.sql.functions import col

from scalehouse import runtime
from scalehouse.operators import checks, joins
from scalehouse.plans import gold
from scalehouse.plans.staging import read_silver_changes
from tests.building import list_data_files, reading, unreadable
from tests.comparing import rows
from tests.test_gold import NOON, upsert_readings
from tests.test_many_sites import make_weekly_readings


def test_incremental_load_reads_cached_silver_with_few_partitions(
    spark, lake, monkeypatch
):
    upsert_readings(lake, make_weekly_readings(60))
    upsert_readings(lake, [reading("new")])
    monkeypatch.setattr(runtime, "SMALL_SPLIT_BYTES", 2 * runtime.FILE_OPEN_COST_BYTES)
    with runtime.setting(
        spark, "spark.sql.files.minPartitionNum", "1"
    ), lake.reading_silver_once() as cached_lake:
        with unreadable(list_data_files(lake.silver)):
            assert rows(read_silver_changes(cached_lake, 1).added, "event_id") == [
                ("new",)
            ]
        assert cached_lake.silver.read().rdd.getNumPartitions() == 8


@pytest.mark.parametrize("planted", [False, True])
def test_large_load_compares_ids_only_on_duplicate_hash(lake, monkeypatch, planted):
    upsert_readings(lake, [reading("a"), reading("b")])
    all_changes = read_silver_changes(lake, None)
    gold.build_models(lake, all_changes, NOON)
    if planted:
        lake.fact.append(lake.fact.read(col("event_id") == "b"))
    run_checks, compared = checks.run_checks, []

    def run_checks_spy(models, check_specs, only):
        compared.append(rows(only["event_id"], "event_id") if only else "all")
        return run_checks(models, check_specs, only)

    monkeypatch.setattr(checks, "run_checks", run_checks_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    failed = rows(
        gold.check_gold(lake, NOON, all_changes.added).filter("NOT passed"),
        "model",
        "test",
        "failures",
    )
    assert (compared, failed) == (
        (["all"], [("fact_weighments", "unique", 1)]) if planted else ([[]], [])
    )
