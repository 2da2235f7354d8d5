"""Live tables that always match their batch result, regardless of the order in which readings arrive.

They are updated incrementally from Silver's added and superseded rows after each micro-batch. There is no watermark,
so late readings are never dropped.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    isnotnull,
    lit,
    sequence,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from scalehouse import schemas
from scalehouse.domain import SESSION_GAP_S
from scalehouse.functions.measures import is_fault
from scalehouse.functions.times import period_number, seconds
from scalehouse.operators.joins import (
    semi_join_null_safe,
    anti_join_null_safe,
    union_all,
)
from scalehouse.operators.sessions import merge_sessions
from scalehouse.plans.rollups import update_throughput
from scalehouse.plans.silver import get_last_load_no
from scalehouse.plans.staging import SILVER_SOURCE, StagedChanges, read_silver_changes
from scalehouse.runtime import reliable_checkpoint
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.layouts import DatePartitionedTable
from scalehouse.sources.table import SourceBatch, Table
from scalehouse.streaming.ingest import start_silver

SESSION = {
    "device_id": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "reading_count": "bigint",
    "fault_count": "bigint",
    "total_net_weight_kg": schemas.TOTAL_WEIGHT,
}
_SESSION_KEY = ("device_id", "session_start")
_SESSION_TOTALS = ("reading_count", "fault_count", "total_net_weight_kg")


def throughput_table(lake: Lakehouse) -> Table:
    """Return the throughput table, with one row per site and five-minute event-time window."""
    return lake.series(
        "live/throughput",
        schemas.THROUGHPUT | schemas.ROLLUP_LINEAGE,
        ["site_id"],
        "window_start",
    )


def follow_throughput(lake: Lakehouse) -> None:
    """Apply new Silver changes to the live five-minute throughput table."""
    _sync_from_silver(
        lake,
        throughput_table(lake),
        lambda table, changes: update_throughput(
            table, changes, changes.origin.position
        ),
    )


def start_throughput(
    lake: Lakehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains Silver and five-minute throughput, deduplicated and including late readings."""
    return start_silver(lake, readings, every, [follow_throughput])


class _SessionTable(DatePartitionedTable):
    """Sessions partitioned by start and end period, so that pruning by date works for sessions of any length."""

    def __init__(self, lake: Lakehouse):
        layout = {
            "time": "session_start",
            "date_column": "first_period",
            "period": lake.period,
        }
        super().__init__(
            lake.spark, f"{lake.root}/live/sessions", SESSION, _SESSION_KEY, **layout
        )
        self.partition_by = {**self.partition_by, "last_period": "date"}

    def partition_values(self) -> dict[str, Column]:
        return {
            **super().partition_values(),
            "last_period": self.period_of("session_end", "timestamp_ntz"),
        }

    def spanning(self, times: DataFrame) -> Column:
        """Return a partition filter for :meth:`read` that selects sessions overlapping the periods of ``times``."""
        periods = (
            times.select(unix_date(self.period_of(*times.dtypes[0])))
            .dropna()
            .distinct()
            .collect()
        )
        days = array(*(lit(day) for (day,) in periods)).cast("array<int>")
        return exists(
            days,
            lambda day: day.between(
                unix_date("first_period"), unix_date("last_period")
            ),
        )


def session_table(lake: Lakehouse) -> _SessionTable:
    """Return the session table, with one row per loading session of a scale."""
    return _SessionTable(lake)


def follow_sessions(lake: Lakehouse) -> None:
    """Apply new Silver changes to the session table. A late reading may extend a session or merge two."""
    _sync_from_silver(lake, session_table(lake), _update_sessions)


def start_sessions(
    lake: Lakehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains Silver and each scale's loading sessions."""
    return start_silver(lake, readings, every, [follow_sessions])


def sessionise_readings(
    staged_readings: DataFrame, existing_sessions: DataFrame | None = None
) -> DataFrame:
    """Group staged readings into loading sessions, merging them with ``existing_sessions`` if given."""
    intervals = staged_readings.filter(isnotnull("event_ts")).select(
        "device_id",
        col("event_ts").alias("session_start"),
        col("event_ts").alias("session_end"),
        lit(1).alias("reading_count"),
        is_fault().cast("int").alias("fault_count"),
        col("net_weight_kg").alias("total_net_weight_kg"),
    )
    intervals = (
        intervals
        if existing_sessions is None
        else intervals.unionByName(existing_sessions)
    )
    return merge_sessions(intervals, "device_id", SESSION_GAP_S, _SESSION_TOTALS)


def _update_sessions(table: _SessionTable, changes: StagedChanges) -> None:
    """Merge new readings into the stored sessions for the same devices and days, replacing only those sessions."""
    if changes.complete:
        table.replace(sessionise_readings(changes.added), changes.origin)
        return

    event_ts = col("event_ts")
    gap = seconds(SESSION_GAP_S)
    events = union_all(
        df for df in (changes.added, changes.displaced) if df is not None
    )
    days_within_gap = explode(
        array(to_date(event_ts - gap), to_date(event_ts + gap))
    ).alias("day")
    device_days = reliable_checkpoint(
        events.select("device_id", days_within_gap).distinct()
    )
    session_days = explode(sequence(to_date("session_start"), to_date("session_end")))
    candidates = table.read(table.spanning(device_days.select("day"))).withColumn(
        "day", session_days
    )
    affected = reliable_checkpoint(
        candidates.join(device_days, device_days.columns, "left_semi")
        .drop("day")
        .distinct()
    )

    readings, valid_sessions = (
        (changes.added, affected)
        if changes.displaced is None
        else _expand_invalidated_sessions(affected, changes)
    )
    merged = reliable_checkpoint(sessionise_readings(readings, valid_sessions))
    partitions = table.partitions_of(affected.unionByName(merged))
    unchanged = anti_join_null_safe(
        table.read(partitions=partitions), affected, _SESSION_KEY
    )
    table.rewrite(partitions, unchanged.unionByName(merged), changes.origin)


def _expand_invalidated_sessions(
    sessions: DataFrame, changes: StagedChanges
) -> tuple[DataFrame, DataFrame]:
    """Expand sessions that contain a superseded reading back into readings, since they may now split.

    Returns all readings to merge and the sessions that are still valid. Each (device, period) bucket is one
    session gap long and belongs to at most one session, so readings can be matched to sessions with an equi-join.
    """
    join_keys = ["device_id", "period"]

    def with_period(readings: DataFrame) -> DataFrame:
        return readings.withColumn("period", period_number("event_ts", SESSION_GAP_S))

    session_periods = sequence(
        period_number("session_start", SESSION_GAP_S),
        period_number("session_end", SESSION_GAP_S),
    )
    matched = sessions.withColumn("period", explode(session_periods)).join(
        with_period(changes.displaced), join_keys, "left_semi"
    )
    invalidated = reliable_checkpoint(matched.drop("period").distinct())
    periods = invalidated.select("device_id", explode(session_periods).alias("period"))
    days = invalidated.select(
        explode(sequence(to_date("session_start"), to_date("session_end"))).alias("day")
    )

    # These rows are read from Silver, so they already include the new readings in the same periods.
    reloaded = semi_join_null_safe(
        with_period(changes.staged_on(days)), periods, join_keys
    )
    readings = anti_join_null_safe(
        with_period(changes.added), periods, join_keys
    ).unionByName(reloaded)
    return readings, anti_join_null_safe(sessions, invalidated, _SESSION_KEY)


def _sync_from_silver(
    lake: Lakehouse, table: Table, apply_changes: Callable[[Table, StagedChanges], None]
) -> None:
    load_no = get_last_load_no(lake)
    if not table.has_applied(SourceBatch(SILVER_SOURCE, load_no)):
        apply_changes(
            table,
            read_silver_changes(lake, table.positions().get(SILVER_SOURCE), load_no),
        )
