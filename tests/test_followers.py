"""Tests that live tables receive micro-batch rows from the stream instead of rereading the Silver files."""

from scalehouse.streaming import exact
from tests.building import reading, utc
from tests.comparing import rows
from tests.test_streaming import replay_batches


def test_new_readings_update_live_windows_without_scanning_silver(lake, monkeypatch):
    original_scan, scan_calls = lake.silver.scan, []
    monkeypatch.setattr(
        lake.silver,
        "scan",
        lambda *partitions: scan_calls.append(partitions) or original_scan(*partitions),
    )
    replay_batches(
        lake,
        exact.start_throughput,
        [reading("a")],
        [reading("a", delay_s=99), reading("b")],
    )
    assert rows(
        exact.throughput_table(lake).read(), "window_start", "reading_count"
    ) == [(utc("10:05:00"), 2)]
    assert scan_calls == []
