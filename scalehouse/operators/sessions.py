"""Sessionization: group each key's activity into sessions separated by inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_interval

from scalehouse.functions.times import elapsed_seconds, period_number


def merge_sessions(
    intervals: DataFrame, key: str, gap_s: int, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap_s`` seconds apart, summing ``sum_columns``.

    An interval runs from ``session_start`` to ``session_end`` in whole seconds. It may be a single event or an
    existing session, so the same operator both builds and extends sessions.

    Intervals starting in the same ``gap_s``-second bucket always share a session and are pre-aggregated. The
    session window's input per key is therefore bounded by the time range, regardless of the number of events.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]
    buckets = intervals.groupBy(
        key, period_number("session_start", gap_s).alias("period")
    ).agg(*agg_exprs)
    # Add half a second so that a gap of exactly gap_s continues the session.
    window_duration_s = elapsed_seconds(col("session_start"), col("session_end")) + (
        gap_s + 0.5
    )
    session_window = F.session_window(
        "session_start", make_interval(secs=window_duration_s)
    )
    return (
        buckets.groupBy(key, session_window)
        .agg(*agg_exprs)
        .select(key, "session_start", "session_end", *sum_columns)
    )
