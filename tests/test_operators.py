"""Tests comparing the skew-resistant operators with naive implementations on synthetic data with a hot key."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, spark_partition_id, zeroifnull

from scalehouse.operators.asof import join_as_of
from scalehouse.operators.joins import (
    semi_join_null_safe,
    anti_join_null_safe,
    join_lookup,
)
from scalehouse.operators.keys import extend_keys
from scalehouse.operators.ordering import Ordered, number_rows
from scalehouse.operators.sessions import merge_sessions
from scalehouse.runtime import setting
from scalehouse.schemas import SITE_KEYS
from tests.building import list_data_files, make_df, utc
from tests.comparing import assert_rows_equal, assert_results_equal, rows

pytestmark = pytest.mark.usefixtures("many_slices")

START = utc("00:00:00")


def timestamp_at(offset_s):
    return None if offset_s is None else START + timedelta(seconds=offset_s)


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None] * 4 + ["a", "b", "c", ""]
    records = [
        (rng.choice(keys), step, None if step % 400 < 250 else rng.randrange(-9, 99))
        for step in range(900)
    ]
    return make_df(
        spark,
        rng.sample(records, len(records)),
        {"key": "string", "step": "int", "value": "int"},
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scans_match_native_window_functions(skewed, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy(desc("step"))
    expected = skewed.withColumns(
        {
            "before": lag(value).over(window),
            "after": lead(value).over(window),
            "total": zeroifnull(F.sum(value).over(window)),
            "record": F.max(value).over(window),
            "to_beat": F.max(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    ordered = (
        Ordered.of(skewed, keys, [desc("step")])
        .with_previous(before=value)
        .with_next(after=value)
        .with_running_sum(total=value)
        .with_running_max(record=value)
        .with_earlier_max(to_beat=value)
    )
    assert_results_equal(ordered.result(), expected)


def test_hot_key_is_split_into_balanced_partitions(skewed):
    partitioned_df = Ordered.of(skewed, ["key"], ["step"]).result()
    partition_sizes = Counter(rows(partitioned_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 2 * 900 / 11


def test_row_numbers_are_consecutive_across_partitions(skewed):
    numbered = number_rows(skewed, ["step"], "number", after=40)
    assert rows(numbered, "step", "number") == [
        (step, step + 41) for step in range(900)
    ]
    assert rows(number_rows(skewed.limit(0), ["step"], "number")) == []


def test_new_surrogate_keys_follow_existing_keys_in_code_point_order(spark, lake):
    members = make_df(
        spark,
        [(m,) for m in ["b", None, "\U0001f9f1", "Ａ", "B", "old", "b"]],
        {"site_id": "string"},
    )
    existing = [(2, "old"), (7, "unused")]
    table = lake.table("keys", SITE_KEYS)
    table.append(make_df(spark, existing, SITE_KEYS))
    for _ in range(2):
        files_before = list_data_files(table)
        extend_keys(table, members)
    assert rows(table.read()) == [
        *existing,
        (8, "B"),
        (9, "b"),
        (10, "Ａ"),
        (11, "\U0001f9f1"),
        (12, None),
    ]
    assert list_data_files(table) == files_before


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_above_broadcast_threshold_salts_hot_key(spark, skewed, how):
    lookup_df = make_df(
        spark,
        [("hot", 1), ("a", 2), ("", 3), (None, 4)],
        {"key": "string", "found": "int"},
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        salted = join_lookup(skewed, lookup_df, ["key"], how, max_bytes=0)
        rows_per_task = Counter(
            rows(
                salted.withColumn("task", spark_partition_id()).filter("key = 'hot'"),
                "task",
            )
        )
        assert_results_equal(salted, skewed.join(lookup_df, "key", how))
    assert_results_equal(join_lookup(skewed, lookup_df, ["key"], how), salted)
    assert max(rows_per_task.values()) < sum(rows_per_task.values()) / 4


def test_semi_and_anti_joins_match_null_keys(spark, skewed):
    keys_df = make_df(spark, [("a",), (None,), ("absent",)], {"key": "string"})
    assert_results_equal(
        semi_join_null_safe(skewed, keys_df, ["key"]),
        skewed.filter("key = 'a' OR key IS NULL"),
    )
    assert_results_equal(
        anti_join_null_safe(skewed, keys_df, ["key"]), skewed.filter("key <> 'a'")
    )


@pytest.mark.parametrize("seed", range(4))
def test_as_of_join_matches_brute_force_search(spark, seed):
    rng = random.Random(seed)
    versions = []
    for i in range(150):
        start = rng.randrange(1000)
        end = (
            None
            if rng.random() < 0.01 * seed
            else start + rng.choice([-1, 0, 1, 2, 3, 5, 8, 20, 40 * seed])
        )
        versions.append((rng.choice("aaab"), f"v{i}", start, end))
    probes = [
        (key, time)
        for key in ("a", "b", "unknown", None)
        for time in [None, *range(-2, 1150)]
    ]

    def find_version(key, time):
        candidates = [
            row
            for row in versions
            if row[0] == key and time is not None and row[2] <= time
        ]
        valid = [
            (start, version)
            for _, version, start, end in candidates
            if end is None or time < end
        ]
        return max(valid)[1] if valid else None

    probe_schema = {"n": "int", "key": "string", "at": "timestamp_ntz"}
    version_schema = {
        "key": "string",
        "id": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    }
    joined = join_as_of(
        make_df(
            spark,
            [(n, key, timestamp_at(time)) for n, (key, time) in enumerate(probes)],
            probe_schema,
        ),
        make_df(
            spark,
            [(k, v, timestamp_at(s), timestamp_at(e)) for k, v, s, e in versions],
            version_schema,
        ),
        key="key",
        time="at",
        row_id="n",
        version_id="id",
        attributes=[],
    )
    assert rows(joined.select("n", "version.id")) == [
        (n, find_version(*probe)) for n, probe in enumerate(probes)
    ]


def test_sessions_merge_when_contained_or_exactly_at_gap_threshold(spark):
    intervals = [("a", 0, 0), ("a", 300, 300), ("a", 601, 601)]
    intervals += [("b", 0, 2000), ("b", 900, 900), ("b", 2300, 2400), ("b", 2701, 2701)]
    schema = {
        "key": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "n": "int",
    }
    sessions = make_df(
        spark,
        [
            (key, timestamp_at(start), timestamp_at(end), 1)
            for key, start, end in intervals
        ],
        schema,
    )
    merged = merge_sessions(sessions, "key", 300, ["n"])
    expected = [
        ("a", 0, 300, 2),
        ("a", 601, 601, 1),
        ("b", 0, 2400, 3),
        ("b", 2701, 2701, 1),
    ]
    assert_rows_equal(
        rows(merged),
        [(k, timestamp_at(s), timestamp_at(e), n) for k, s, e, n in expected],
    )
