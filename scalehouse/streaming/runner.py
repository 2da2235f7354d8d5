"""Start streaming queries that write each micro-batch to its target tables exactly once."""

from collections.abc import Callable
from concurrent.futures import Future
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scalehouse.domain import WATERMARK_DELAY_S
from scalehouse.runtime import cached, setting
from scalehouse.sources.table import SourceBatch

BatchHandler = Callable[[DataFrame, SourceBatch], None]

# Use RocksDB to keep state on executor disks rather than on the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Counting the keys for progress reports would cost a second lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A micro-batch is bounded and cached for a few passes only. Compressing it takes nearly as long as decoding it.
CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

# Changelog checkpointing makes frequent micro-batches cheap, but each restart replays the changelog key by key.
# availableNow runs therefore checkpoint the state store's new files instead, which the next run only has to fetch.
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def with_ingest_watermark(
    stream: DataFrame, delay_s: int = WATERMARK_DELAY_S
) -> DataFrame:
    """Add a watermark on ``ingest_ts``. It appears in progress reports but drops no rows by itself."""
    return stream.withWatermark("ingest_ts", f"{delay_s} seconds")


def start_stream(
    stream: DataFrame,
    checkpoint: str,
    handle: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handle(batch, origin)`` for each micro-batch, resuming from ``checkpoint``.

    ``every`` is the trigger interval, such as ``"30 seconds"``. Without it, the query processes all available data
    and stops.

    On restart, Spark replays any interrupted micro-batch. Passing ``origin`` to a table write makes it idempotent.
    The origin includes the query id, which is stored in the checkpoint, so batches from a stream started with
    a new checkpoint are not mistaken for replays.
    """
    query_id: Future[str] = Future()

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        handle(batch, SourceBatch(query_id.result(), batch_id))

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with ExitStack() as stack:
        for key, value in {
            **STATE_STORE_SETTINGS,
            **CACHE_SETTINGS,
            _CHANGELOG_CHECKPOINTING_KEY: "true" if every else "false",
        }.items():
            stack.enter_context(setting(stream.sparkSession, key, value))
        query = writer.foreachBatch(handle_batch).start()
    query_id.set_result(query.id)
    return query


def stateful(handle: BatchHandler) -> BatchHandler:
    """Wrap a handler for a stateful stream, where every batch, including replays, must be fully materialized once."""

    def materialize_and_handle(batch: DataFrame, origin: SourceBatch) -> None:
        with cached(batch):
            batch.count()
            # Spark disables adaptive query execution for the stream, but writes need it to avoid many small files.
            with setting(batch.sparkSession, "spark.sql.adaptive.enabled", "true"):
                handle(batch, origin)

    return materialize_and_handle
