"""Tests for dashboard parameters, tie-breaking and refreshes."""

from datetime import date

import pytest

from scalehouse.monitoring import dashboard, panels, queries
from scalehouse.plans.gold import build_models
from scalehouse.plans.rollups import throughput
from scalehouse.plans.staging import StagedChanges
from scalehouse.plans.star import Star
from tests.building import list_data_files, reading, make_staged_df, unreadable, utc
from tests.comparing import assert_results_equal, rows, run_reference_sql

NOON = utc("12:00:00")


@pytest.fixture
def staging(spark):
    sites = ["SITE_D", "SITE_C", "SITE_B", "SITE_A", None]
    return make_staged_df(
        spark, [reading(f"e{i}", site_id=site) for i, site in enumerate(sites)]
    )


def test_kpi_summary_filters_by_site(staging):
    star = Star.derive(staging, NOON)
    for sites, expected in [
        (None, (4, 6756)),
        (["SITE_B", "site_a"], (1, 6756)),
        ([], (0, None)),
    ]:
        assert rows(
            panels.kpi_summary(star, sites, NOON), "total_readings", "freshness_lag_s"
        ) == [expected]


def test_limits_break_ties_deterministically(staging):
    sites = ["SITE_A", "SITE_B", "SITE_C"]
    throughput_df = panels.recent_throughput(throughput(staging, NOON), sites, limit=2)
    assert rows(throughput_df, "row_rank", "site_id") == [(1, "SITE_A"), (2, "SITE_B")]
    assert rows(panels.throughput_pivot(throughput_df, sites)) == [
        (utc("10:05:00"), 1, 1, 0)
    ]
    readings_df = panels.recent_readings(Star.derive(staging, NOON), None, limit=2)
    assert rows(readings_df, "row_rank", "event_id") == [(1, "e0"), (2, "e1")]


def test_device_history_filters_by_device(spark, awkward_dir):
    expected = [
        row
        for row in rows(run_reference_sql("device_history", awkward_dir))
        if row[1] == "SCL-SITE_A-02"
    ]
    assert (
        expected
        and rows(queries.device_history(spark, awkward_dir, "SCL-SITE_A-02"))
        == expected
    )


def test_failing_panel_does_not_block_other_panels(lake, monkeypatch):
    def raise_error(*_):
        raise InterruptedError

    monkeypatch.setattr(panels, "kpi_summary", raise_error)
    with pytest.raises(InterruptedError):
        dashboard.refresh_dashboard(lake, None, date(2024, 1, 1), NOON)
    assert rows(
        lake.table("dashboard/reject_summary", {"bronze_ok": "bigint"}).read()
    ) == [(0,)]


def test_dashboard_reads_only_latest_and_null_timestamp_fact_rows(spark, lake):
    latest = [
        reading(f"new {i}", "2024-01-03 10:00")
        for i in range(panels.RECENT_READINGS - 1)
    ]
    excluded = [
        reading(name, "2024-01-03 11:00", **{name: None})
        for name in ("site_id", "material_code", "event_ts")
    ]
    staging = make_staged_df(
        spark,
        [reading("old"), reading("last shown", "2024-01-02 10:00"), *latest, *excluded],
    )
    build_models(lake, StagedChanges(staging, complete=True), NOON)
    with unreadable(list_data_files(lake.fact, "event_date=2024-01-01")):
        panel_results = dashboard.refresh_dashboard(lake, None, date(2024, 1, 3), NOON)
    assert_results_equal(
        panel_results["kpi_summary"], panels.kpi_summary(Star.stored(lake), None, NOON)
    )
    assert_results_equal(
        panel_results["recent_readings"],
        panels.recent_readings(Star.stored(lake), None),
    )
