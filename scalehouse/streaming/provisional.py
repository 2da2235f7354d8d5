"""Provisional throughput windows, published once when the watermark passes their end and never restated.

The event clock is the maximum valid event time among previously ingested readings. Unlike a Spark watermark, it
advances per reading rather than per micro-batch, so for a stream in ingest order the result is independent of batch
boundaries. Every staged event is either published, set aside for the batch refresh, or buffered in an open window.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    pmod,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from scalehouse import schemas
from scalehouse.domain import THROUGHPUT_WINDOW_S, WATERMARK_DELAY_S
from scalehouse.functions.times import (
    epoch_seconds,
    period_number,
    seconds,
    utc_literal,
)
from scalehouse.operators.joins import anti_join_null_safe, join_lookup, union_all
from scalehouse.operators.ordering import Ordered
from scalehouse.plans import rollups
from scalehouse.plans.silver import get_last_load_no
from scalehouse.plans.staging import SILVER_SOURCE, StagedChanges, read_silver_changes
from scalehouse.runtime import reliable_checkpoint, run_concurrently
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.table import SourceBatch, Table
from scalehouse.streaming.ingest import start_silver

_EVENT_CLOCK_SOURCE = "event-clock"
_MIN_EVENT_TIME_S = -(2**62)


def provisional_table(lake: Lakehouse) -> Table:
    """Return the table of five-minute window aggregates as of the time each window closed."""
    return lake.table("live/provisional_windows", schemas.THROUGHPUT)


def set_aside_table(lake: Lakehouse) -> Table:
    """Return the table of staged readings excluded from provisional windows, each with a ``reason``."""
    return lake.table("live/set_aside_readings", schemas.STAGING | {"reason": "string"})


def open_readings_table(lake: Lakehouse) -> Table:
    """Return the table of staged readings in open windows. Its source positions also store the event clock."""
    return lake.table("live/open_readings", schemas.STAGING)


def start_provisional_windows(
    lake: Lakehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts readings into Silver and publishes each five-minute window once."""
    return start_silver(lake, readings, every, [follow_provisional_windows])


def follow_provisional_windows(
    lake: Lakehouse, delay_s: int = WATERMARK_DELAY_S
) -> None:
    """Process new Silver readings, publishing windows ``delay_s`` after their end and setting aside late data.

    Readings are set aside as ``WINDOW_CLOSED``, as ``NO_EVENT_TIME``, as ``RESTATED`` if they supersede a record that
    is no longer in an open window, or as ``CLOCK_AHEAD`` if their event time is over ``delay_s`` past their ingest
    time. Without that last check, one scale with clock skew would close the windows of all the others.
    """
    tables = open_readings_table(lake), provisional_table(lake), set_aside_table(lake)
    for table in tables:
        table.recover()
    committed_load_no, *output_load_nos = (
        table.positions().get(SILVER_SOURCE, 0) for table in tables
    )
    # Retry any partially committed step with its original load range before processing newer loads.
    for end_load_no in sorted({max(output_load_nos), get_last_load_no(lake)}):
        if end_load_no > committed_load_no:
            _advance_event_clock(
                lake, read_silver_changes(lake, committed_load_no, end_load_no), delay_s
            )
            committed_load_no = end_load_no


def _advance_event_clock(lake: Lakehouse, changes: StagedChanges, delay_s: int) -> None:
    open_table = open_readings_table(lake)
    event_time_s = epoch_seconds("event_ts")
    buffered = open_table.read(lit(not changes.complete))
    incoming = changes.added.withColumn("restated", lit(False))
    clock_s = (
        _MIN_EVENT_TIME_S
        if changes.complete
        else open_table.positions()[_EVENT_CLOCK_SOURCE]
    )
    if changes.displaced is not None:
        restated_ids = anti_join_null_safe(
            changes.displaced, buffered, ["event_id"]
        ).selectExpr("event_id", "true AS restated")
        incoming = changes.added.join(restated_ids.distinct(), "event_id", "left")
        buffered = anti_join_null_safe(buffered, changes.displaced, ["event_id"])

    invalid_reason = (
        when(col("restated"), "RESTATED")
        .when(isnull("event_ts"), "NO_EVENT_TIME")
        .when(col("event_ts") > col("ingest_ts") + seconds(delay_s), "CLOCK_AHEAD")
    )
    window_no = period_number("event_ts", THROUGHPUT_WINDOW_S)
    close_time_s = (window_no + 1) * THROUGHPUT_WINDOW_S + delay_s
    incoming = incoming.withColumns(
        {
            "window_no": window_no,
            "usable_s": when(invalid_reason.isNull(), event_time_s),
            "arrival": coalesce("ingest_ts", utc_literal(datetime.min)),
        }
    )
    close_arrivals, max_event_time_s = _find_window_close_arrivals(incoming, delay_s)
    late_reason = when(
        (close_time_s <= clock_s) | (col("closed_at") < col("arrival")), "WINDOW_CLOSED"
    )
    classified = join_lookup(incoming, close_arrivals, ["window_no"]).withColumn(
        "reason", coalesce(invalid_reason, late_reason)
    )

    clock_s = max(clock_s, max_event_time_s)
    on_time = buffered.union(
        classified.filter(isnull("reason")).select(*buffered.columns)
    )
    is_closed = close_time_s <= clock_s
    write = Table.replace if changes.complete else Table.append
    run_concurrently(
        lake.spark,
        lambda: write(
            provisional_table(lake),
            rollups.throughput(on_time.filter(is_closed), None),
            changes.origin,
        ),
        lambda: write(
            set_aside_table(lake),
            classified.filter(isnotnull("reason")),
            changes.origin,
        ),
    )
    open_table.replace(
        on_time.filter(~is_closed),
        changes.origin,
        SourceBatch(_EVENT_CLOCK_SOURCE, clock_s),
    )


def _find_window_close_arrivals(
    incoming: DataFrame, delay_s: int
) -> tuple[DataFrame, int]:
    """Return the arrival time of the first reading that closes each window, and the maximum valid event time.

    A reading that closes a window also closes all earlier ones, so only the windows need sorting, not the readings.
    """
    last_closed_window_no = (
        floor((col("usable_s") - delay_s) / THROUGHPUT_WINDOW_S) - 1
    ).alias("closes_no")
    grouped = incoming.filter(isnotnull("usable_s")).groupBy(
        "window_no", last_closed_window_no
    )
    first_arrivals = reliable_checkpoint(
        grouped.agg(
            F.min("arrival").alias("arrival"), F.max("usable_s").alias("latest_s")
        )
    )
    windows = union_all(
        [
            first_arrivals.select("window_no"),
            first_arrivals.selectExpr("closes_no AS window_no", "arrival"),
        ]
    )
    windows = windows.groupBy("window_no").agg(F.min("arrival").alias("arrival"))
    close_arrivals = (
        Ordered.of(windows, [], [desc("window_no")])
        .with_running_min(closed_at=col("arrival"))
        .result()
    )
    max_event_time_s = first_arrivals.agg(
        coalesce(F.max("latest_s"), lit(_MIN_EVENT_TIME_S))
    ).first()[0]
    return close_arrivals.select("window_no", "closed_at"), max_event_time_s


def provisional_report(lake: Lakehouse) -> DataFrame:
    """Return each site's published windows with counts of set-aside and still-open events.

    Windows with only such events have ``published`` set to false. Events with no event time fall under a null window.
    """
    window_start = col("event_ts") - make_dt_interval(
        secs=pmod(epoch_seconds("event_ts"), lit(THROUGHPUT_WINDOW_S))
    )
    unpublished_counts = (
        table.read()
        .groupBy("site_id", window_start.alias("window_start"))
        .agg(count("*").alias(name))
        for name, table in {
            "set_aside_count": set_aside_table(lake),
            "open_count": open_readings_table(lake),
        }.items()
    )
    metric_columns = (
        "reading_count",
        "total_net_weight_kg",
        "fault_count",
        "late_count",
        "set_aside_count",
        "open_count",
    )
    return (
        union_all([provisional_table(lake).read(), *unpublished_counts])
        .groupBy("site_id", "window_start")
        .agg(
            *(zeroifnull(F.max(name)).alias(name) for name in metric_columns),
            F.max("avg_net_weight_kg").alias("avg_net_weight_kg"),
            isnotnull(F.max("window_end")).alias("published"),
        )
        .withColumn("window_end", col("window_start") + seconds(THROUGHPUT_WINDOW_S))
        .select(*schemas.THROUGHPUT, "published", "set_aside_count", "open_count")
    )
