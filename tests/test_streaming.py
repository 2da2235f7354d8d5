"""Test streaming jobs with out-of-order data, restarts and retried micro-batches."""

import itertools
import json
import random
from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from scalehouse import schemas
from scalehouse.period import RUN_TIME
from scalehouse.plans.silver import apply_catch_up
from scalehouse.sources.inputs import read_input
from scalehouse.sources.log import decode, stream_log_folder
from scalehouse.sources.replay import replay
from scalehouse.sources.table import Table
from scalehouse.streaming import exact, ingest, monitors, provisional, queries, retries
from tests.building import (
    list_data_files,
    make_df,
    log_record,
    reading,
    unreadable,
    utc,
)
from tests.comparing import (
    assert_results_equal,
    collect_records,
    rows,
    run_reference_sql,
)


def replay_batches(lake, start_stream, *batches, schema=schemas.READING):
    replay(
        [make_df(lake.spark, readings, schema) for readings in batches],
        partial(start_stream, lake),
    )


def with_injected_crash(start_stream, lake, monkeypatch, writes=1):
    """Wrap ``start_stream`` so the second micro-batch fails once after ``writes`` table writes and Spark retries it."""
    original_write = Table._write
    started_sources = []
    write_counter = itertools.count(1)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        if next(write_counter) >= writes:
            raise InterruptedError

    def start_with_crash(source_df):
        started_sources.append(source_df)
        if len(started_sources) == 2:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Table, "_write", write_then_fail)
                start_stream(lake, source_df).awaitTermination()
        return start_stream(lake, source_df)

    return start_with_crash


# Reference SQL name -> (input table, function that starts the stream, function that reads the result).
EXACT_JOBS = {
    "ingest_log_to_silver": (
        "weigh_log",
        ingest.start_ingestion,
        lambda lake: lake.silver.read(),
    ),
    "stream_silver_upsert": (
        "weigh_readings",
        ingest.start_silver,
        lambda lake: lake.silver.read(),
    ),
    "stream_throughput_5m": (
        "weigh_readings",
        exact.start_throughput,
        lambda lake: exact.throughput_table(lake).read().select(*schemas.THROUGHPUT),
    ),
    "stream_weighing_sessions": (
        "weigh_readings",
        exact.start_sessions,
        lambda lake: exact.session_table(lake).read(),
    ),
    "stream_anomaly_alerts": (
        "weigh_log",
        lambda lake, log_df: monitors.start_alerts(lake, decode(log_df)),
        lambda lake: monitors.alert_table(lake).read(),
    ),
    "stream_device_state": (
        "weigh_readings",
        monitors.start_device_state,
        lambda lake: monitors.mark_stale(
            monitors.device_state_table(lake).read(), RUN_TIME
        ),
    ),
    "stream_reject_rate": (
        "weigh_readings",
        monitors.start_reject_rate,
        lambda lake: monitors.reject_rate_table(lake).read(),
    ),
}


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_arrival_order_and_crashes_do_not_change_the_result(
    spark, lake, awkward_dir, monkeypatch, name
):
    table, start_stream, read_result = EXACT_JOBS[name]
    source_df = read_input(spark, awkward_dir, table)
    batches = [
        source_df.filter(pmod(F.hash("kafka_offset"), lit(3)) == bucket)
        for bucket in range(3)
    ]
    replay(batches, with_injected_crash(start_stream, lake, monkeypatch))
    assert_results_equal(read_result(lake), run_reference_sql(name, awkward_dir))


def test_landing_writes_records_exactly_once_and_keeps_raw_payload_of_rejects(
    lake, monkeypatch
):
    # Synthetic payloads: a valid reading delivered twice, and bytes that are not valid UTF-8.
    valid = log_record(json.dumps({name: reading()[name] for name in schemas.PAYLOAD}))
    batches = [
        make_df(lake.spark, batch, schemas.LOG_RECORD)
        for batch in ([valid], [valid, log_record(b"\xff{")])
    ]
    replay(batches, with_injected_crash(ingest.start_landing, lake, monkeypatch))
    assert rows(lake.bronze.read(), "event_id") == [("e1",), ("e1",)]
    assert rows(lake.dead_letters.read(), "reject_reason", "raw_payload") == [
        ("NULL_KEY_FIELD", b"\xff{")
    ]


def test_window_is_deleted_when_it_becomes_empty(lake):
    replay_batches(
        lake,
        exact.start_throughput,
        [reading(at="10:07:00", delay_s=3600)],
        [reading(at="10:12:00")],
    )
    assert rows(
        exact.throughput_table(lake).read(), "window_start", "reading_count"
    ) == [(utc("10:10:00"), 1)]


def test_late_reading_merges_sessions_and_replacing_it_splits_them(lake):
    before = "2024-01-07 23:55:00"
    after = "2024-01-08 00:05:00"
    endpoints = [reading("before", before), reading("after", after)]
    late_reading = reading("bridge", "2024-01-08 00:00:00", delay_s=86400)
    table = exact.session_table(lake)
    columns = ("session_start", "session_end", "reading_count")
    snapshots = []
    batches = [
        make_df(lake.spark, batch)
        for batch in (endpoints, [late_reading], [reading("bridge", event_ts="junk")])
    ]
    replay(
        batches,
        partial(exact.start_sessions, lake),
        lambda _: snapshots.append(rows(table.read(), *columns)),
    )

    split_sessions = [(utc(before), utc(before), 1), (utc(after), utc(after), 1)]
    assert snapshots == [split_sessions, [(utc(before), utc(after), 3)], split_sessions]


def test_retry_filter_emits_first_record_and_expires_its_state(lake, monkeypatch):
    batches = [
        [reading(delay_s=delay) for delay in (9, 5, 1, 7)],
        [reading(delay_s=30.999), reading("e2", delay_s=200)],
        [reading(delay_s=500), reading("far behind", delay_s=2)],
    ]
    start_stream = with_injected_crash(retries.start_retry_filter, lake, monkeypatch)
    replay([make_df(lake.spark, batch) for batch in batches], start_stream)
    emitted = rows(retries.retry_free_table(lake).read(), "event_id", "ingest_ts")
    delays = [
        (event_id, (ingest_ts - utc("10:07:23")).total_seconds())
        for event_id, ingest_ts in emitted
    ]
    assert delays == [("e1", 1), ("e1", 500), ("e2", 200), ("far behind", 2)]
    assert rows(retries.recent_ids_table(lake).read(), "event_id") == [("e1",)]


def test_retry_report_accounts_for_every_event(spark, awkward_dir):
    ingest_times_by_id = {}
    for row in collect_records(run_reference_sql("bronze_accepted", awkward_dir)):
        ingest_times_by_id.setdefault(row["event_id"], []).append(row["ingest_ts"])
    report = collect_records(queries.stream_dedup_bounded(spark, awkward_dir))
    assert sorted(row["event_id"] for row in report) == sorted(ingest_times_by_id)
    for row in report:
        times = ingest_times_by_id[row["event_id"]]
        late_count = sum(ts - min(times) >= timedelta(seconds=30) for ts in times)
        assert (row["first_ingest_ts"], row["copies"], row["slow_copies"]) == (
            min(times),
            len(times),
            late_count,
        )
        assert 1 <= row["passed"] <= 1 + late_count


def test_provisional_window_is_published_once_after_watermark_delay(lake):
    replay_batches(
        lake,
        provisional.start_provisional_windows,
        [
            reading("first", "10:01:00"),
            reading("almost closes", "10:05:29"),
            reading("fast clock", "18:00:00", delay_s=-8 * 3600),
            reading("no time", event_ts=None),
        ],
        [
            reading("in time", "10:02:00", delay_s=200),
            reading("first", "10:01:00"),
            reading("closes", "10:05:30"),
        ],
        [
            reading("too late", "10:03:00", delay_s=200),
            reading("still open", "10:06:00"),
        ],
    )
    assert rows(
        provisional.provisional_table(lake).read(), "window_start", "reading_count"
    ) == [(utc("10:00:00"), 2)]
    assert rows(provisional.set_aside_table(lake).read(), "event_id", "reason") == [
        ("fast clock", "CLOCK_AHEAD"),
        ("no time", "NO_EVENT_TIME"),
        ("too late", "WINDOW_CLOSED"),
    ]


def test_every_reading_is_either_published_or_quarantined(lake, monkeypatch):
    rng = random.Random(5)
    events = [
        (rng.choice(["SITE_A", None]), utc("10:00:00") + timedelta(seconds=20 * n))
        for n in range(240)
    ]
    readings = [
        reading(f"e{n}", ts, delay_s=rng.choice([1, 100, 900]), site_id=site)
        for n, (site, ts) in enumerate(events)
    ]
    readings.sort(key=lambda row: row["ingest_ts"])
    batches = [
        readings[:80],
        readings[80:160],
        [*readings[160:], reading("flush", "23:00:00")],
    ]
    start_stream = with_injected_crash(
        provisional.start_provisional_windows, lake, monkeypatch
    )
    replay([make_df(lake.spark, batch) for batch in batches], start_stream)

    published_df = provisional.provisional_table(lake).read()
    report = collect_records(
        provisional.provisional_report(lake).filter("open_count = 0")
    )
    totals = {
        (row["site_id"], row["window_start"]): row["reading_count"]
        + row["set_aside_count"]
        for row in report
    }
    assert totals == Counter(
        (site, ts.replace(minute=ts.minute // 5 * 5, second=0)) for site, ts in events
    )
    assert sum(row["set_aside_count"] for row in report) > 0
    assert published_df.count() == sum(row["published"] for row in report)


def test_reading_an_hour_late_within_one_batch_is_quarantined(lake):
    readings = [
        reading("in time", "10:01:00"),
        reading("next", "10:30:00"),
        reading("late", "10:02:00", delay_s=3600),
    ]
    earlier_duplicates = [
        reading("in time", "10:01:00", delay_s=0),
        reading("next", "10:30:00", delay_s=0, kg=7),
    ]
    replay_batches(
        lake, provisional.start_provisional_windows, readings, earlier_duplicates
    )
    assert rows(
        provisional.provisional_table(lake).read(), "window_start", "reading_count"
    ) == [(utc("10:00:00"), 1)]
    quarantined = rows(provisional.set_aside_table(lake).read(), "event_id", "reason")
    assert quarantined == [("in time", "RESTATED"), ("late", "WINDOW_CLOSED")]
    assert rows(
        provisional.open_readings_table(lake).read(), "event_id", "net_weight_kg"
    ) == [("next", 7)]


def test_provisional_windows_account_for_every_staged_event_regardless_of_restart_point(
    spark, small_dir
):
    report = queries.stream_provisional_windows(spark, small_dir).toArrow()
    assert_results_equal(
        queries.stream_provisional_windows(
            spark, small_dir, [utc("2024-01-17 09:02:00")]
        ),
        report,
    )

    def get_window_start(ts):
        return ts and ts.replace(minute=ts.minute // 5 * 5, second=0)

    count_cols = ("reading_count", "set_aside_count", "open_count")
    staged = collect_records(run_reference_sql("staging_view", small_dir))
    totals = {
        (row["site_id"], row["window_start"]): sum(map(row.get, count_cols))
        for row in collect_records(report)
    }
    assert totals == Counter(
        (row["site_id"], get_window_start(row["event_ts"])) for row in staged
    )


def test_inserts_skip_silver_scan_and_replacements_read_only_affected_partitions(
    spark, lake, tmp_path
):
    def ingest_batch(*readings):
        make_df(spark, readings).write.mode("append").parquet(str(tmp_path / "inbox"))
        source_df = spark.readStream.schema(schemas.to_ddl(schemas.READING)).parquet(
            str(tmp_path / "inbox")
        )
        ingest.start_silver(lake, source_df).awaitTermination()

    ingest_batch(
        reading("old"), reading("moves", "2024-01-09 10:00", delay_s=30 * 86400)
    )
    with unreadable(list_data_files(lake.silver)):
        ingest_batch(reading("new"), reading("old", delay_s=99))
    with unreadable(list_data_files(lake.silver, "event_period=2024-01-01")):
        ingest_batch(reading("moves", "2024-01-16 10:00", site_id="SITE_B"))
    expected = [("moves", "SITE_B"), ("new", "SITE_A"), ("old", "SITE_A")]
    assert rows(lake.silver.read(), "event_id", "site_id") == expected

    apply_catch_up(
        lake,
        make_df(spark, [reading("resent", kg=1), reading("beaten", delay_s=99)]),
        batch_no=1,
    )
    ingest_batch(reading("resent", delay_s=99), reading("beaten", kg=2))
    actual_df = lake.silver.read(col("event_id").isin("resent", "beaten"))
    assert rows(actual_df, "event_id", "net_weight") == [("beaten", 2), ("resent", 1)]


@pytest.mark.parametrize("writes", [2, 3, 4])
def test_replacement_recovers_from_crash_after_any_write(lake, monkeypatch, writes):
    batches = [
        [reading("a", delay_s=60), reading("b")],
        [reading("a", site_id="SITE_B"), reading("c")],
    ]
    start_stream = with_injected_crash(
        exact.start_throughput, lake, monkeypatch, writes
    )
    replay([make_df(lake.spark, batch) for batch in batches], start_stream)
    assert rows(lake.silver.read(), "event_id", "site_id") == [
        ("a", "SITE_B"),
        ("b", "SITE_A"),
        ("c", "SITE_A"),
    ]
    assert rows(exact.throughput_table(lake).read(), "site_id", "reading_count") == [
        ("SITE_A", 2),
        ("SITE_B", 1),
    ]


def test_micro_batch_adds_one_file_to_a_small_partition(lake):
    replay_batches(lake, ingest.start_silver, [reading(f"e{n}") for n in range(50)])
    assert len(list_data_files(lake.silver)) == 1


def test_backlog_is_processed_in_bounded_batches(spark, lake, awkward_dir, tmp_path):
    read_input(spark, awkward_dir, "weigh_log").repartition(3).write.parquet(
        str(tmp_path / "log")
    )
    log_df = stream_log_folder(
        spark, str(tmp_path / "log"), {"maxBytesPerTrigger": "1"}
    )
    ingest.start_ingestion(lake, log_df).awaitTermination()
    assert list(lake.bronze.positions().values()) == [2]
    assert_results_equal(
        lake.silver.read(), run_reference_sql("ingest_log_to_silver", awkward_dir)
    )

    lake.bronze.compact()
    ingest.start_ingestion(lake, log_df).awaitTermination()
    assert_results_equal(
        lake.silver.read(), run_reference_sql("ingest_log_to_silver", awkward_dir)
    )
