"""End-to-end tests for the command-line interface."""

import pytest

from scalehouse.cli import main
from scalehouse.streaming.exact import throughput_table
from scalehouse.streaming.monitors import alert_table
from tests.building import make_df, reading
from tests.comparing import rows


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_end_to_end_from_publish_to_dashboard(spark, lake, run, tmp_path, capsys):
    root = ("--root", lake.root)
    log = ("--log-folder", tmp_path / "log")
    as_of = ("--at", "2024-01-01T12:10:00+02:00")
    make_df(spark, [reading("a")] * 9 + [reading("b", kg=6000)]).write.parquet(
        str(tmp_path / "readings")
    )
    make_df(spark, [reading("c", site_id="SITE_B", shift="day")]).write.parquet(
        str(tmp_path / "resent")
    )
    output = ("--output", tmp_path / "out")

    assert run("publish", "--readings", tmp_path / "readings", *log) == 0
    assert (
        run(
            "ingest",
            *root,
            *log,
            "--option",
            "maxFilesPerTrigger",
            100,
            "--live",
            "throughput"
        )
        == 0
    )
    assert run("live", "alerts", *root, *log) == 0
    assert run("build", *root, *as_of, "--strict") == 0
    assert (
        run("catch-up", *root, "--readings", tmp_path / "resent", "--batch-no", 1) == 0
    )
    assert run("replay", *root) == 0
    assert run("refresh", *root, *as_of, "--strict") == 0
    assert run("snapshot", *root, *as_of) == 0
    assert run("compact", *root) == 0
    assert run("check", *root, *as_of, "--strict") == 0
    assert run("audit", *root, *as_of, "--strict") == 0
    assert run("dashboard", *root, *as_of, "--sites", "SITE_A") == 0
    assert (
        run(
            "sql",
            *root,
            "SELECT site_id, total_readings FROM gold.agg_site_daily",
            *output
        )
        == 0
    )

    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("SITE_A", 2),
        ("SITE_B", 1),
    ]
    assert rows(throughput_table(lake).read(), "reading_count") == [(2,)]
    assert rows(alert_table(lake).read(), "event_id", "anomaly") == [
        ("b", "OVER_CAPACITY")
    ]
    assert rows(
        lake.table("dashboard/kpi_summary", {"total_readings": "bigint"}).read()
    ) == [(2,)]

    capsys.readouterr()
    assert run("audit", *root, "--at", "2024-01-02", "--strict") == 1
    assert "check_name=freshness" in capsys.readouterr().err


def test_runs_builtin_query(run, small_dir, capsys):
    assert run("query", "reject_summary", "--data-dir", small_dir) == 0
    assert "bronze_reject" in capsys.readouterr().out
