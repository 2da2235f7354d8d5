"""Find keys, such as hashed shingles, that occur in multiple documents.

Most keys occur once and are dropped after being counted per bucket. A hot key that would skew its bucket is already
detectable within individual tasks, so hot keys are collected up front and then resolved with a broadcast lookup.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2

from scalehouse.llm.arrays import splitmix64, run_offsets
from scalehouse.llm.exchange import PAYLOAD_SCHEMA, Exchange
from scalehouse.llm.tasks import (
    Columns,
    Work,
    columns_of,
    coalesce_batches,
    map_batches,
    release_memory,
    take,
)
from scalehouse.runtime import reliable_checkpoint

MAX_TABLE_KEYS = 1 << 20
MIN_CHUNK_FREQUENCY = 8

Label = Callable[[Columns], np.ndarray]


@dataclass(frozen=True)
class FrequentKeys:
    """Broadcast lookup table of the most frequent keys, with their ``count`` and any other integer columns."""

    table: Broadcast

    @classmethod
    def of(cls, counts: DataFrame) -> "FrequentKeys":
        """Build from one row per ``key``, using the lowest count cutoff that keeps at most ``MAX_TABLE_KEYS`` rows."""
        counts = reliable_checkpoint(counts)
        level = floor(8 * log2("count")).alias("level")
        histogram = sorted(
            counts.groupBy(level).agg(count("*")).collect(), reverse=True
        )
        running_totals = accumulate(n_keys for _, n_keys in histogram)
        cutoff = next(
            (
                bin_id
                for (bin_id, _), total in zip(histogram, running_totals)
                if total > MAX_TABLE_KEYS
            ),
            -1,
        )
        table = counts.sparkSession.sparkContext.broadcast(
            columns_of(counts.filter(level > cutoff).toArrow())
        )
        release_memory()
        return cls(table)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.table.value["key"])

    def look_up(self, keys: np.ndarray) -> Columns:
        """Return the non-key columns for ``keys``, defaulting to 0 for keys missing from the table."""
        rows = self._index.get_indexer(keys)
        matched = np.flatnonzero(rows >= 0)
        result = {
            name: np.zeros(len(keys), np.int64)
            for name in self.table.value
            if name != "key"
        }
        for name, values in result.items():
            values[matched] = self.table.value[name][rows[matched]]
        return result


def no_label(entries: Columns) -> np.ndarray:
    """Return the default label, 0, for every entry."""
    return np.zeros(len(entries["key"]), np.int64)


def find_frequent_keys(
    rows: DataFrame, extract: Work, label: Label = no_label
) -> FrequentKeys:
    """Find keys frequent in any chunk of extracted entries, with their count and minimum label over those chunks."""

    def summarise_chunks(batches: Iterator[Columns]) -> Iterator[Columns]:
        for chunk in coalesce_batches(extract(batches)):
            entries, offsets = _filter_repeated_keys(chunk, MIN_CHUNK_FREQUENCY)
            min_labels = np.minimum.reduceat(label(entries), offsets[:-1])
            yield {
                "key": entries["key"][offsets[:-1]],
                "count": np.diff(offsets),
                "label": min_labels,
            }

    summaries = map_batches(rows, summarise_chunks, "key long, count long, label long")
    return FrequentKeys.of(
        summaries.groupBy("key").agg(
            F.sum("count").alias("count"), F.min("label").alias("label")
        )
    )


def map_shared_entries(
    docs: DataFrame,
    extract: Work,
    n_entries: float,
    frequent_keys: FrequentKeys,
    func: Callable[[Columns], Iterable[Columns]],
    schema: str,
    label: Label = no_label,
) -> DataFrame:
    """Apply ``func``, per document bucket, to entries whose key is in ``frequent_keys`` or in multiple documents.

    ``extract`` yields about ``n_entries`` entries with a ``key``, a ``doc_id`` and any other integer columns. Each
    entry is passed to ``func`` with a per-key ``count`` and ``label``: the values from ``frequent_keys`` if the key is
    present there, otherwise the key's entry count and minimum label.
    """

    def get_partition_keys(entries: Columns) -> np.ndarray:
        partition_keys = entries["key"].copy()
        hot_rows = np.flatnonzero(frequent_keys.look_up(entries["key"])["count"])
        partition_keys[hot_rows] = splitmix64(entries["doc_id"][hot_rows])
        return partition_keys

    by_key = Exchange.of(n_entries, get_partition_keys, ascending=("doc_id",))
    by_document = Exchange.of(
        n_entries, lambda entries: splitmix64(entries["doc_id"]), ascending=("doc_id",)
    )

    def filter_shared(bucket: Columns) -> Iterator[Columns]:
        stats = frequent_keys.look_up(bucket["key"])
        unmatched = np.flatnonzero(stats["count"] == 0)
        entries, offsets = _filter_repeated_keys(
            {"key": bucket["key"][unmatched], "row": unmatched}, 2
        )
        rows = entries["row"]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        entries = take(bucket, rows)
        is_shared = np.minimum.reduceat(
            entries["doc_id"], starts
        ) < np.maximum.reduceat(entries["doc_id"], starts)
        stats["count"][rows] = np.repeat(counts * is_shared, counts)
        stats["label"][rows] = np.repeat(
            np.minimum.reduceat(label(entries), starts), counts
        )
        shared = np.flatnonzero(stats["count"])
        return by_document.parcels(
            [
                take(
                    bucket | stats,
                    shared[np.argsort(bucket["doc_id"][shared], kind="stable")],
                )
            ]
        )

    payloads = map_batches(
        docs, lambda batches: by_key.parcels(extract(batches)), PAYLOAD_SCHEMA
    )
    return by_document.map_buckets(
        by_key.map_buckets(payloads, filter_shared, PAYLOAD_SCHEMA), func, schema
    )


def _filter_repeated_keys(
    entries: Columns, min_count: int
) -> tuple[Columns, np.ndarray]:
    """Return the entries whose key occurs at least ``min_count`` times, sorted by key, and the key group offsets."""
    keys = np.sort(entries["key"])
    shifted = keys[min_count - 1 :]
    repeated_keys = pd.Index(np.unique(shifted[shifted == keys[: len(shifted)]]))
    rows = np.flatnonzero(repeated_keys.get_indexer(entries["key"]) >= 0)
    entries = take(entries, rows[np.argsort(entries["key"][rows])])
    return entries, run_offsets(entries["key"])
