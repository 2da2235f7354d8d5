"""Test the contents of the Silver stream's state store and that deduplication keeps the earliest record per event."""

from pathlib import Path

from scalehouse.plans.silver import clean_readings
from scalehouse.streaming.ingest import start_silver
from tests.building import make_df, reading, utc
from tests.comparing import assert_results_equal
from tests.test_streaming import replay_batches


def test_state_excludes_payload_and_catch_up_leaves_no_changelog(spark, lake):
    replay_batches(lake, start_silver, [reading("a"), reading("b")])
    state_df = spark.read.format("statestore").load(lake.checkpoint("silver"))
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} <= {
        "timestamp",
        "int",
        "bigint",
        "boolean",
    }
    assert not list(Path(lake.checkpoint("silver")).glob("state/**/*.changelog"))


def test_deduplication_keeps_earliest_with_ties_redeliveries_and_null_event_times(
    spark, lake
):
    def make_row(event_id, offset, at="10:00", **overrides):
        return reading(
            event_id,
            at,
            kg=offset,
            kafka_offset=offset,
            ingest_ts=utc("2024-06-01"),
            **overrides
        )

    batch_1 = [
        make_row("holds", 1),
        make_row("loses", 4),
        make_row("repeated", 5),
        make_row("timeless", 7, event_ts=None),
    ]
    batch_1 += [
        make_row("middle", 9, "2024-02-01"),
        make_row("middle", 10, "2023-11-01"),
        make_row("reset", 12, "1970-01-01"),
    ]
    batch_2 = [
        make_row("holds", 2),
        make_row("loses", 3),
        make_row("repeated", 5),
        make_row("timeless", 6),
    ]
    batch_2 += [make_row("middle", 8, "2024-05-01")]
    batch_3 = [make_row("reset", 11)]
    replay_batches(lake, start_silver, batch_1, batch_2, batch_3)
    assert_results_equal(
        lake.silver.read(), clean_readings(make_df(spark, batch_1 + batch_2 + batch_3))
    )
