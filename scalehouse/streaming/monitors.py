"""Live monitors that process every delivery without deduplication: weight alerts, device state and reject rates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when, window, xxhash64
from pyspark.sql.streaming import StreamingQuery

from scalehouse import domain
from scalehouse.functions.attributes import device_capacity
from scalehouse.functions.measures import is_fault, rate
from scalehouse.functions.rules import weight_anomaly
from scalehouse.functions.times import (
    HOUR_S,
    instant_literal,
    parse_event_time,
    period_start,
    seconds,
)
from scalehouse.operators.merge import merge_aggregates, replace_groups
from scalehouse.plans.bronze import get_accepted_readings, classify_readings
from scalehouse.plans.silver import ARRIVAL_ORDER
from scalehouse.schemas import LOG_METADATA
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.table import SourceBatch, Table
from scalehouse.streaming.runner import start_stream, stateful

ALERT = {
    **LOG_METADATA,
    "event_id": "string",
    "device_id": "string",
    "site_id": "string",
    "gross_weight": "double",
    "max_capacity_kg": "int",
    "anomaly": "string",
}
DEVICE_STATE = {
    "device_id": "string",
    "site_id": "string",
    "device_status": "string",
    "last_event_ts": "timestamp",
    "records": "bigint",
    "last_ingest_ts": "timestamp",
    "last_fault_ts": "timestamp",
}
REJECT_WINDOW = {
    "site_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "received": "bigint",
    "rejected": "bigint",
    "reject_rate": "double",
    "breached": "boolean",
}


def alert_table(lake: Lakehouse) -> Table:
    """Return the alert table, with one row per accepted delivery that has an anomalous weight."""
    return lake.table("live/alerts", ALERT)


def start_alerts(
    lake: Lakehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Emit an alert for each valid delivery whose weight is out of range or exceeds its scale's capacity."""
    alerts = (
        get_accepted_readings(readings)
        .withColumn("max_capacity_kg", device_capacity(col("device_id")))
        .withColumn("anomaly", weight_anomaly(col("max_capacity_kg")))
        .filter(isnotnull("anomaly"))
        .select(*ALERT)
    )
    return start_stream(
        alerts, lake.checkpoint("alerts"), alert_table(lake).append, every
    )


def device_state_table(lake: Lakehouse) -> Table:
    """Return the device state table, with one row per scale holding its latest status and last-seen time."""
    return lake.table("live/device_state", DEVICE_STATE, ["device_id"])


def start_device_state(
    lake: Lakehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each scale's latest state by event time, so a late reading never overwrites a newer one.

    The state is a plain streaming aggregation: one small row per scale, partially aggregated before the shuffle.
    """
    states = (
        get_accepted_readings(readings)
        .withColumn("event_ts", parse_event_time(col("event_ts")))
        .groupBy("device_id")
        .agg(
            F.max(struct("event_ts", *ARRIVAL_ORDER, "site_id", "device_status")).alias(
                "latest"
            ),
            count("*").alias("records"),
            F.max("ingest_ts").alias("last_ingest_ts"),
            F.max(when(is_fault(), col("event_ts"))).alias("last_fault_ts"),
        )
        .select(
            "*",
            "latest.site_id",
            "latest.device_status",
            col("latest.event_ts").alias("last_event_ts"),
        )
        .select(*DEVICE_STATE)
        # Discard the aggregate's output ordering, which makes Spark 4.1 fail when caching a micro-batch.
        .repartition(xxhash64("device_id"))
    )

    def upsert_states(updates_df: DataFrame, origin: SourceBatch) -> None:
        replace_groups(
            device_state_table(lake),
            updates_df.select("device_id"),
            lambda _: updates_df,
            origin,
        )

    return start_stream(
        states,
        lake.checkpoint("device_state"),
        stateful(upsert_states),
        every,
        output_mode="update",
    )


def mark_stale(
    states: DataFrame, as_of: datetime, max_lag_s: int = domain.MAX_FRESHNESS_LAG_S
) -> DataFrame:
    """Add ``is_stale``. It is computed at read time because an inactive scale sends no events to trigger an update."""
    return states.withColumn(
        "is_stale", col("last_ingest_ts") + seconds(max_lag_s) < instant_literal(as_of)
    )


def reject_rate_table(lake: Lakehouse) -> Table:
    """Return the reject rate table, with one row per site and one-hour sliding window of ingest time."""
    return lake.series("live/reject_rate", REJECT_WINDOW, ["site_id"], "window_start")


def start_reject_rate(
    lake: Lakehouse,
    readings: DataFrame,
    every: str | None = None,
    limit: float = domain.MAX_REJECT_RATE,
) -> StreamingQuery:
    """Maintain each site's reject rate over one-hour sliding windows, flagging windows where it exceeds ``limit``.

    Each micro-batch's counts are merged into the stored windows. A streaming aggregation would have to either
    drop late records or keep every window in state indefinitely.
    """
    table = reject_rate_table(lake)
    slide_s = domain.REFRESH_PERIOD_S

    def aggregate_windows(counts: DataFrame) -> DataFrame:
        reject_rate = rate(col("rejected"), col("received"))
        return (
            counts.groupBy("site_id", "window_start", "window_end")
            .agg(
                F.sum("received").alias("received"), F.sum("rejected").alias("rejected")
            )
            .withColumns({"reject_rate": reject_rate, "breached": reject_rate > limit})
        )

    def merge_batch(batch_df: DataFrame, origin: SourceBatch) -> None:
        # Pre-aggregate by slide interval to avoid copying every record into each overlapping window.
        counts = (
            batch_df.groupBy(
                "site_id", period_start("ingest_ts", slide_s).alias("slide")
            )
            .agg(count("*").alias("received"), count("reject_reason").alias("rejected"))
            .withColumn(
                "hour", window("slide", f"{HOUR_S} seconds", f"{slide_s} seconds")
            )
            .selectExpr(
                "site_id",
                "hour.start AS window_start",
                "hour.end AS window_end",
                "received",
                "rejected",
            )
        )
        merge_aggregates(table, counts, aggregate_windows, origin)

    classified = classify_readings(readings).select(
        "site_id", "ingest_ts", "reject_reason"
    )
    return start_stream(classified, lake.checkpoint("reject_rate"), merge_batch, every)
