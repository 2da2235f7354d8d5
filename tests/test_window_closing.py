"""Tests that provisional window closure is evaluated per reading, even though only the windows are sorted."""

import random
from datetime import datetime, timedelta

from scalehouse.operators.ordering import Ordered
from scalehouse.streaming import provisional
from tests.building import reading, utc
from tests.comparing import rows
from tests.test_gold import upsert_readings


def test_late_readings_match_per_record_watermark_without_sorting_readings(
    lake, monkeypatch
):
    rng = random.Random(3)
    event_times = {
        f"e{i}": utc("10:00") + timedelta(seconds=10 * rng.randrange(360))
        for i in range(400)
    }
    readings = [
        reading(event_id, event_time, delay_s=rng.choice([0, 10, 40, 50, 200, 900]))
        for event_id, event_time in event_times.items()
    ]
    max_event_time, expected_late = datetime.min, []
    for _, event_time, event_id in sorted(
        (row["ingest_ts"], event_times[row["event_id"]], row["event_id"])
        for row in readings
    ):
        if (
            event_time.replace(minute=event_time.minute // 5 * 5, second=0)
            + timedelta(seconds=330)
            <= max_event_time
        ):
            expected_late.append((event_id, "WINDOW_CLOSED"))
        max_event_time = max(max_event_time, event_time)

    original_sort, sort_row_counts = Ordered.of, []
    monkeypatch.setattr(
        Ordered,
        "of",
        lambda df, *sort_args: sort_row_counts.append(df.count())
        or original_sort(df, *sort_args),
    )
    upsert_readings(lake, readings)
    provisional.follow_provisional_windows(lake)
    assert expected_late and rows(
        provisional.set_aside_table(lake).read(), "event_id", "reason"
    ) == sorted(expected_late)
    assert max(sort_row_counts) <= 14
