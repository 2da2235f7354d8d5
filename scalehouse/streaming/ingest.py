"""Streaming ingestion: from the raw log to Bronze and dead letters, then to Silver and its downstream tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    count,
    current_timestamp,
    date_from_unix_date,
    explode_outer,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scalehouse.functions.times import utc_date
from scalehouse.operators.dedup import keep_first
from scalehouse.operators.joins import broadcast_if_small, union_all
from scalehouse.plans.bronze import get_accepted_readings, land
from scalehouse.plans.silver import (
    ARRIVAL_ORDER,
    flag_readings,
    get_last_load_no,
    read_from_other_sources,
    merge_into_silver,
)
from scalehouse.runtime import run_concurrently
from scalehouse.schemas import READING, SILVER, to_ddl
from scalehouse.sources.files import literal_path
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.layouts import SilverTable
from scalehouse.sources.log import decode, folder_options
from scalehouse.sources.table import SourceBatch
from scalehouse.streaming.runner import start_stream, stateful, with_ingest_watermark

DownstreamUpdater = Callable[[Lakehouse], None]

_DAY_BITS = 64

# If an event's duplicates span more days than this, scan all of Silver instead of selected partitions.
_LONGEST_SPAN_DAYS = 366


def start_landing(
    lake: Lakehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Decode and validate a stream of log records, appending each to Bronze or to the dead-letter table."""
    return start_stream(
        decode(with_ingest_watermark(log)),
        lake.checkpoint("log"),
        partial(land, lake),
        every,
    )


def start_ingestion(
    lake: Lakehouse,
    log: DataFrame,
    every: str | None = None,
    followers: Sequence[DownstreamUpdater] = (),
) -> StreamingQuery:
    """Create missing tables and start the log-to-Bronze and Bronze-to-Silver queries.

    Returns the Silver query. If ``every`` is set, both run concurrently; otherwise the Bronze query finishes first.
    Files rewritten by Bronze compaction are read again, and their readings are dropped as duplicates.
    """
    for table in (lake.bronze, lake.dead_letters, lake.silver):
        table.create()
    bronze_query = start_landing(lake, log, every)
    if not every:
        bronze_query.awaitTermination()
    reader = lake.spark.readStream.schema(to_ddl(READING)).options(
        **folder_options({"recursiveFileLookup": "true"})
    )
    return start_silver(
        lake, reader.parquet(literal_path(lake.bronze.path)), every, followers
    )


def start_silver(
    lake: Lakehouse,
    readings: DataFrame,
    every: str | None = None,
    followers: Sequence[DownstreamUpdater] = (),
) -> StreamingQuery:
    """Merge a stream of decoded readings into Silver, running the ``followers`` callbacks after each micro-batch.

    The state store holds a small summary of every event, with no TTL; see :func:`summarise_redelivered_events`.
    New events are therefore appended and redeliveries dropped without reading Silver. Existing rows are read in only
    two cases: when a duplicate arrived no later than the stored row (limited to that event's partitions), and when
    other jobs have loaded rows that the state does not track.

    Spark's built-in streaming deduplication would keep the first duplicate processed, not the earliest to arrive.
    """
    deliveries = flag_readings(get_accepted_readings(readings))
    # A sink accepts only one stream, so union the state summaries with the readings.
    stream = union_all(
        [
            deliveries.withColumn("from_state", lit(False)),
            summarise_redelivered_events(deliveries),
        ]
    )

    @stateful
    def load_batch(batch_df: DataFrame, origin: SourceBatch) -> None:
        current_lake = lake
        if not lake.silver.has_applied(origin):
            incoming_df, partitions = _drop_redeliveries(lake.silver, batch_df)
            scans = (
                lake.silver.scan(partitions) if partitions else None,
                read_from_other_sources(lake, origin.source),
            )
            existing_dfs = [df for df in scans if df is not None]
            added_df = merge_into_silver(
                lake,
                incoming_df,
                origin,
                union_all(existing_dfs) if existing_dfs else None,
            )
            current_lake = lake.holding_load(get_last_load_no(lake), added_df)
        run_concurrently(
            lake.spark, *(partial(updater, current_lake) for updater in followers)
        )

    def deduplicate_and_load(batch_df: DataFrame, origin: SourceBatch) -> None:
        load_batch(
            keep_first(batch_df, ["event_id", "from_state"], ARRIVAL_ORDER), origin
        )

    return start_stream(
        stream,
        lake.checkpoint("silver"),
        deduplicate_and_load,
        every,
        output_mode="update",
    )


def summarise_redelivered_events(deliveries: DataFrame) -> DataFrame:
    """Summarise all deliveries so far of each event in the micro-batch that also appeared in an earlier one.

    The summary holds ``first_arrival``, ``all_alike`` (whether all deliveries tie in arrival order), the first and last
    event day, a bitmap of event days and a null event time flag. Spark updates such fixed-width values in place.
    """
    # In a stream, current_timestamp() is the micro-batch timestamp and does not change when the batch is retried.
    timestamped = deliveries.withColumns(
        {"batch_time": current_timestamp(), "day": unix_date(utc_date("event_ts"))}
    )
    return (
        timestamped.groupBy("event_id")
        .agg(
            (F.min("batch_time") < F.max("batch_time")).alias("from_state"),
            F.min("ingest_ts").alias("first_arrival"),
            (
                struct(*map(F.min, ARRIVAL_ORDER)) == struct(*map(F.max, ARRIVAL_ORDER))
            ).alias("all_alike"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            expr(f"bit_or(shiftleft(1L, pmod(day, {_DAY_BITS})))").alias("day_bits"),
            bool_or(isnull("day")).alias("timeless"),
        )
        .filter("from_state")
    )


def _drop_redeliveries(
    silver: SilverTable, batch_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the rows that are new or may supersede a stored row, and the Silver partitions to check for duplicates."""
    rows = batch_df.filter("NOT from_state").select(*SILVER)
    summaries = batch_df.filter("from_state")
    if summaries.isEmpty():
        return rows, []
    summaries = broadcast_if_small(summaries.drop(*SILVER.keys() - {"event_id"}))
    is_redelivery = expr("(all_alike OR ingest_ts > first_arrival) IS TRUE")
    rows = rows.join(summaries, "event_id", "left").filter(
        ~is_redelivery | greatest(*map(isnull, ARRIVAL_ORDER))
    )

    spans = rows.filter("from_state").select(
        "first_day", "last_day", "day_bits", "timeless"
    )
    conflict_count, max_span_days = spans.agg(
        count("*"), expr("zeroifnull(max(last_day - first_day))")
    ).first()
    if not conflict_count or max_span_days > _LONGEST_SPAN_DAYS:
        return rows.select(*SILVER), [""] if conflict_count else []
    days = expr(
        f"filter(sequence(first_day, last_day), day -> bit_get(day_bits, pmod(day, {_DAY_BITS})) = 1)"
    )
    days = when(col("timeless"), array_append(days, lit(None).cast("int"))).otherwise(
        days
    )
    dates = spans.select(explode_outer(days).alias("day")).select(
        date_from_unix_date("day").alias("date")
    )
    return rows.select(*SILVER), silver.periods_of(dates)
