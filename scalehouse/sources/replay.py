"""Replay a stored table as a stream, for backfills and restart testing."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from scalehouse.functions.times import instant_literal
from scalehouse.runtime import use_small_splits
from scalehouse.sources.files import Storage
from scalehouse.sources.log import folder_options

# Small row groups keep read parallelism high even when a chunk has only a few files.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def split_at_timestamps(
    df: DataFrame, column: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` at ascending timestamps of a non-null column. Each row falls in exactly one chunk."""
    timestamp = col(column)
    bounds = [instant_literal(boundary) for boundary in boundaries]
    if not bounds:
        return [df]
    range_filters = (
        (timestamp >= start) & (timestamp < end) for start, end in pairwise(bounds)
    )
    return [
        df.filter(condition)
        for condition in (
            timestamp < bounds[0],
            *range_filters,
            timestamp >= bounds[-1],
        )
    ]


def replay(
    chunks: Sequence[DataFrame],
    start_query: Callable[[DataFrame], StreamingQuery],
    after_each: Callable[[int], object] | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Feed chunks to a streaming query one at a time, restarting the query between chunks.

    ``start_query`` receives the stream and must start a query that terminates once caught up. ``after_each`` receives
    the index of the chunk just processed. ``options`` can override the default micro-batch size limit.
    """
    spark = chunks[0].sparkSession
    with Storage.temporary_folder(spark) as source_folder:
        for index, chunk in enumerate(chunks):
            # A chunk of a time-ordered table is contiguous, so with large splits only a few tasks would read it.
            with use_small_splits(spark):
                chunk.write.mode("append").option(
                    "parquet.block.size", _ROW_GROUP_BYTES
                ).parquet(source_folder)
            reader = spark.readStream.schema(chunk.schema).options(
                **folder_options(options)
            )
            start_query(reader.parquet(source_folder)).awaitTermination()
            if after_each:
                after_each(index)
