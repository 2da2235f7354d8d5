"""Deduplicate retries within a time window using bounded state, for consumers that cannot wait for Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from scalehouse.domain import WATERMARK_DELAY_S
from scalehouse.functions.times import seconds
from scalehouse.operators.dedup import keep_first
from scalehouse.operators.joins import join_lookup, union_all
from scalehouse.plans.bronze import get_accepted_readings
from scalehouse.plans.silver import ARRIVAL_ORDER
from scalehouse.runtime import cached
from scalehouse.schemas import READING
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.table import SourceBatch, Table
from scalehouse.streaming.runner import start_stream

RECENT_ID = {"event_id": "string", "ingest_ts": "timestamp"}


def retry_free_table(lake: Lakehouse) -> Table:
    """Return the table of accepted readings, excluding retries within the deduplication window."""
    return lake.table("live/retry_free_readings", READING)


def recent_ids_table(lake: Lakehouse) -> Table:
    """Return the filter's only state table: ids emitted within the deduplication window before the latest one."""
    return lake.table("live/recent_event_ids", RECENT_ID)


def start_retry_filter(
    lake: Lakehouse,
    readings: DataFrame,
    every: str | None = None,
    allowance_s: int = WATERMARK_DELAY_S,
) -> StreamingQuery:
    """Emit the first record of each valid event, drop duplicates within ``allowance_s``, then evict the id from state.

    Spark's ``dropDuplicatesWithinWatermark`` is unsuitable: it shuffles all duplicates of an id to one task, emits
    the first it processes rather than the earliest, and drops new events that fall behind the watermark.
    With this filter, input that is out of ingest order may let a duplicate through but never loses an event.
    """
    output_table = retry_free_table(lake)
    state_table = recent_ids_table(lake)

    def deduplicate_batch(batch: DataFrame, origin: SourceBatch) -> None:
        # State is committed last, so a retried batch sees the same ids as on its first attempt.
        if state_table.has_applied(origin):
            return
        seen_ids = state_table.read()
        with cached(keep_first(batch, ["event_id"], ARRIVAL_ORDER)) as deduplicated:
            new_events = deduplicated.join(seen_ids, "event_id", "left_anti")
            output_table.append(new_events, origin)
            updated_state = seen_ids.unionByName(new_events.select(*RECENT_ID))
            eviction_cutoff = updated_state.agg(
                F.max("ingest_ts") - seconds(allowance_s)
            ).scalar()
            state_table.replace(
                updated_state.filter(col("ingest_ts") > eviction_cutoff), origin
            )

    return start_stream(
        get_accepted_readings(readings),
        lake.checkpoint("retry_filter"),
        deduplicate_batch,
        every,
    )


def build_retry_report(
    accepted: DataFrame, emitted: DataFrame, allowance_s: int = WATERMARK_DELAY_S
) -> DataFrame:
    """Count, per event, the records accepted, those arriving after the deduplication window, and those emitted."""
    ingest_ts = col("ingest_ts")
    deadline = col("deadline")
    events_with_late_retries = (
        accepted.groupBy("event_id")
        .agg(
            (F.min(ingest_ts) + seconds(allowance_s)).alias("deadline"),
            F.max(ingest_ts).alias("last_arrival"),
        )
        .filter(col("last_arrival") >= deadline)
    )
    deliveries = join_lookup(
        accepted.select("event_id", ingest_ts), events_with_late_retries, ["event_id"]
    )
    return (
        union_all([deliveries, emitted.select("event_id")])
        .groupBy("event_id")
        .agg(
            F.min(ingest_ts).alias("first_ingest_ts"),
            count(ingest_ts).alias("copies"),
            count_if(ingest_ts >= deadline).alias("slow_copies"),
            count_if(ingest_ts.isNull()).alias("passed"),
        )
    )
