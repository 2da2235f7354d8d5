"""Tests for table storage: plain Parquet, idempotent writes, crash recovery, compaction and file layouts."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, expr, lit, md5, sequence

from scalehouse.operators.merge import delete_rows, upsert
from scalehouse.plans.queries import bronze_compaction
from scalehouse.plans.silver import build_silver, clean_readings
from scalehouse.sources.files import Storage
from scalehouse.sources.layouts import DatePartitionedTable, EvolvingTable
from scalehouse.sources.table import SourceBatch, Table
from tests.building import list_data_files, make_df, reading, unreadable, utc
from tests.comparing import (
    assert_results_equal,
    collect_records,
    rows,
    read_rows_from_folder,
    run_reference_sql,
)

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}
EVENT_SCHEMA = {"key": "string", "time": "timestamp_ntz"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "lake[prod]" / "pairs"), KEY_VALUE_SCHEMA, ["key"]
    )


@pytest.fixture
def dated(spark, tmp_path):
    return DatePartitionedTable(
        spark,
        str(tmp_path / "lake[prod]" / "events"),
        EVENT_SCHEMA,
        ["key"],
        time="time",
        date_column="day",
    )


@pytest.fixture
def pairs(spark):
    return lambda *items: make_df(spark, items, KEY_VALUE_SCHEMA)


@pytest.fixture
def events(spark):
    return lambda **days: make_df(
        spark,
        [(key, day and utc(f"2024-01-0{day}")) for key, day in days.items()],
        EVENT_SCHEMA,
    )


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    return spark.range(0, 8, 1, 4).selectExpr(
        "'x' AS key", "if(id = 7, raise_error('lost'), id) AS value"
    )


def assert_table_rows_equal(table, expected_df):
    """Assert that both `table.read()` and a direct read of its directory return exactly the expected rows."""
    assert rows(table.read()) == read_rows_from_folder(table) == rows(expected_df)


def test_unwritten_table_is_empty(table):
    assert (table.is_written(), table.read().dtypes, rows(table.read())) == (
        False,
        list(KEY_VALUE_SCHEMA.items()),
        [],
    )


def test_write_rejects_directory_with_unmanaged_files(table, pairs):
    pairs(("theirs", 1)).write.parquet(table.path)
    for write in (table.append, table.replace):
        with pytest.raises(FileExistsError):
            write(pairs(("a", 2)))
    assert_table_rows_equal(table, pairs(("theirs", 1)))


def test_append_skips_duplicate_batches_per_source(table, pairs):
    for batch in (
        SourceBatch("a", 0),
        SourceBatch("a", 0),
        SourceBatch("b_2", 0),
        SourceBatch("a", 1),
        SourceBatch("a", 0),
    ):
        table.append(pairs((batch.source, batch.position)), batch)
    assert_table_rows_equal(table, pairs(("a", 0), ("a", 1), ("b_2", 0)))


def test_replace_accepts_df_derived_from_same_table(table, pairs, tmp_path):
    table.append(pairs(("a", 1)))
    table.replace(table.read().withColumn("value", col("value") + 1))
    assert_table_rows_equal(table, pairs(("a", 2)))
    assert set(tmp_path.rglob("*.parquet")) == list_data_files(table)


def test_upsert_moves_rows_between_partitions_and_skips_unaffected_partitions(
    dated, events
):
    upsert(dated, events(moves=1, stays=1, leaves=2, timeless=None, untouched=3))
    unaffected_files = list_data_files(dated, "day=2024-01-03")
    upsert(dated, events(moves=4, leaves=None, timeless=1, new=1))
    assert_table_rows_equal(
        dated, events(moves=4, stays=1, leaves=None, timeless=1, untouched=3, new=1)
    )
    assert list_data_files(dated, "day=2024-01-03") == unaffected_files


def test_small_delete_does_not_shuffle_remaining_rows(
    dated, events, monkeypatch, capsys
):
    dated.append(events(a=1, b=1, c=2, d=2))
    original_writer = Table._writer
    monkeypatch.setattr(
        Table, "_writer", lambda table, df: df.explain() or original_writer(table, df)
    )
    delete_rows(dated, events(a=1, c=2))
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
    assert_table_rows_equal(dated, events(b=1, d=2))


def test_upsert_of_unchanged_rows_writes_no_files(table, pairs):
    upsert(table, pairs(("a", 1), ("b", None), (None, 3)))
    files_before = list_data_files(table)
    upsert(table, pairs(("a", 1), ("b", None), (None, 3)))
    assert list_data_files(table) == files_before


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_changes_nothing_and_can_be_retried(spark, table, pairs, write):
    table.append(pairs(("a", 1)))
    with pytest.raises(Exception, match="lost"):
        write(table, make_failing_df(spark), SourceBatch("s", 0))
    table.append(pairs(("b", 2)), SourceBatch("s", 0))
    assert_table_rows_equal(table, pairs(("a", 1), ("b", 2)))


@pytest.mark.parametrize("moves", range(5))
def test_append_interrupted_at_any_step_commits_exactly_once_on_retry(
    dated, events, monkeypatch, moves
):
    dated.append(events(a=1), SourceBatch("s", 0))
    original_move = Storage.move
    allowed_moves = iter(range(moves))

    def move_or_interrupt(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "move", move_or_interrupt)
        dated.append(events(b=1, c=2), SourceBatch("s", 1))
    dated.append(events(b=1, c=2), SourceBatch("s", 1))
    assert_table_rows_equal(dated, events(a=1, b=1, c=2))


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_move_on_mounted_storage_includes_checksums_and_bypasses_jvm(
    spark, tmp_path, scheme
):
    root = f"{scheme}{tmp_path}/lake[prod] %20"
    storage = Storage(spark, root)
    for name in ("aside/a/new", "aside/b/new", "aside/_SUCCESS", "table/a/old"):
        storage.write(f"{root}/{name}", name.encode())
    storage._file_system = None
    storage.move_contents(f"{root}/aside", f"{root}/table")
    assert sorted(storage.names(f"{root}/table/a")) == ["new", "old"]
    assert len(list(tmp_path.glob("*/table/*/.new.crc"))) == 2
    with pytest.raises(FileExistsError):
        storage.move(f"{root}/table/a/old", f"{root}/table/a/new")
    assert Storage(spark, root).read(f"{root}/table/a/new") == b"aside/a/new"


def test_interrupted_overwrite_recovers_without_data_loss_or_duplicates(
    dated, events, monkeypatch
):
    def delete_files_and_interrupt(*_):
        for file in list_data_files(dated, "day=2024-01-01"):
            file.unlink()
        raise InterruptedError

    dated.append(events(a=1, b=2))
    dated.append(events(c=1))
    steps = [
        (dated.compact, events(a=1, b=2, c=1)),
        (lambda: delete_rows(dated, events(a=1, b=2)), events(c=1)),
    ]
    for step, expected_df in steps:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "_overwrite", delete_files_and_interrupt)
            step()
        dated.recover()
        assert_table_rows_equal(dated, expected_df)


def test_compaction_reaches_target_file_size(spark, table):
    expected_df = spark.range(40_000).selectExpr(
        "md5(string(id)) AS key", "int(id) AS value"
    )
    for part in range(4):
        table.append(expected_df.filter(f"value % 4 = {part}").repartition(8))
    target_bytes = 300_000
    table.compact(target_bytes)
    files = list_data_files(table)
    assert len(files) > 1 and all(
        target_bytes / 2 < file.stat().st_size < target_bytes * 1.25 for file in files
    )
    assert_table_rows_equal(table, expected_df)

    table.compact(target_bytes)
    assert list_data_files(table) == files


def test_compaction_splits_partition_larger_than_target_file_size(spark, lake):
    same_timestamp_df = make_df(spark, [reading()]).withColumn(
        "number", explode(sequence(lit(1), lit(30_000)))
    )
    lake.bronze.append(
        same_timestamp_df.withColumn(
            "event_id", md5(col("number").cast("string"))
        ).repartition(24)
    )
    lake.bronze.compact(target_bytes=300_000)
    assert (
        3 <= len(list_data_files(lake.bronze)) <= 5
        and lake.bronze.read().count() == 30_000
    )


def test_silver_preserves_arbitrary_site_ids_and_prunes_by_site(spark, lake):
    site_ids = [
        "SITE_A",
        "SITE_B",
        "007",
        "1E3",
        "",
        " ",
        None,
        "~other",
        "a/b=%20",
        "工場",
        "X" * 400,
    ]
    silver_df = clean_readings(
        make_df(
            spark,
            [reading(f"e{i}", site_id=site_id) for i, site_id in enumerate(site_ids)],
        )
    )
    build_silver(lake, silver_df)
    assert_table_rows_equal(lake.silver, silver_df)
    assert Path(
        lake.silver.path, "event_period=2024-01-01/site=SITE_A/device_status=OK"
    ).is_dir()
    with unreadable(list_data_files(lake.silver, "*/site=SITE_B")):
        assert rows(lake.silver.read(col("site") == "SITE_A"), "site_id") == [
            ("SITE_A",)
        ]


def test_partition_pruning_handles_many_non_contiguous_dates(spark, dated, events):
    dated.append(events(first=1, second=2, third=3, timeless=None))
    alternate_days_df = spark.range(-1500, 1500).selectExpr(
        "date_add(DATE '2024-01-01', int(2 * nullif(id, 99)))"
    )
    with unreadable(list_data_files(dated, "day=2024-01-02")):
        actual_df = dated.read(
            partitions=dated.periods_of(alternate_days_df.toDF("day"))
        )
        assert_results_equal(actual_df, events(first=1, third=3, timeless=None))


def test_date_partitioned_table_can_be_filtered_by_date(spark, lake):
    lake.bronze.append(
        make_df(
            spark,
            [reading("a", "2024-01-01 23:59:58"), reading("b", "2024-01-01 23:59:59")],
        )
    )
    assert rows(lake.bronze.read(expr("ingest_date = '2024-01-02'")), "event_id") == [
        ("b",)
    ]


def test_schema_evolution_adds_columns_in_any_order(spark, tmp_path, pairs):
    table = EvolvingTable(spark, str(tmp_path / "evolving"), KEY_VALUE_SCHEMA)
    table.append(
        make_df(
            spark,
            [("new", 2, "b")],
            {"note": "string", "value": "int", "key": "string"},
        )
    )
    initial_files = list_data_files(table)
    table.append(pairs(("a", 1)))
    assert initial_files < list_data_files(table)

    reopened = EvolvingTable(spark, table.path, KEY_VALUE_SCHEMA)
    reopened.compact()
    assert rows(reopened.read()) == [("a", 1, None), ("b", 2, "new")]
    with pytest.raises(ValueError, match="value"):
        reopened.append(
            make_df(spark, [("c", "three")], {"key": "string", "value": "string"})
        )


def test_bronze_compaction_preserves_rows_per_ingest_date(spark, awkward_dir):
    accepted_rows = collect_records(run_reference_sql("bronze_accepted", awkward_dir))
    daily_stats = collect_records(bronze_compaction(spark, awkward_dir))
    assert sum(stats["row_count"] for stats in daily_stats) == len(accepted_rows)
    assert max(stats["files_before"] for stats in daily_stats) > 1
    for stats in daily_stats:
        day_rows = [
            row
            for row in accepted_rows
            if row["ingest_ts"].date() == stats["ingest_date"]
        ]
        ingest_times = [row["ingest_ts"] for row in day_rows]
        assert (stats["row_count"], stats["distinct_events"]) == (
            len(day_rows),
            len({row["event_id"] for row in day_rows}),
        )
        assert (
            stats["first_ingest_ts"],
            stats["last_ingest_ts"],
            stats["files_after"],
        ) == (min(ingest_times), max(ingest_times), 1)
