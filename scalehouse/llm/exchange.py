"""A batched shuffle for many small records, where Spark's per-row overhead would be several times the data size.

Each task sorts its records by bucket and emits one row per bucket, with the records serialized as a compressed
Parquet payload in the ``parcel`` column. Spark shuffles and groups the payloads.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from scalehouse.llm.arrays import run_offsets
from scalehouse.llm.tasks import Columns, columns_of, coalesce_batches, map_groups, take

PAYLOAD_SCHEMA = "bucket long, parcel binary"
BUCKET_ROWS = 1_000_000
MAX_FAN_OUT = 512


def serialize_table(table: pa.Table, ascending: tuple[str, ...] = ()) -> bytes:
    """Serialize integer and binary columns to Parquet, delta-encoding the mostly increasing ``ascending`` columns."""

    def choose_encoding(field: pa.Field) -> str:
        if not pa.types.is_integer(field.type):
            return "DELTA_LENGTH_BYTE_ARRAY"
        return "DELTA_BINARY_PACKED" if field.name in ascending else "BYTE_STREAM_SPLIT"

    sink = pa.BufferOutputStream()
    options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    encodings = {field.name: choose_encoding(field) for field in table.schema}
    pq.write_table(
        table, sink, compression="zstd", column_encoding=encodings, **options
    )
    return sink.getvalue().to_pybytes()


def deserialize_table(parcel: pa.BinaryScalar) -> pa.Table:
    """Deserialize a payload written by :func:`serialize_table`."""
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)


@dataclass(frozen=True)
class Exchange:
    """Partitions records into buckets by ``route``, a 64-bit hash function.

    The bucket count scales with the record count, so each bucket fits in memory as long as the caller has
    pre-aggregated or split its hot keys. A task builds at most ``fan_out`` payloads at a time to keep them large;
    higher bucket counts take multiple shuffle hops.
    """

    route: Callable[[Columns], np.ndarray]
    ascending: tuple[str, ...]
    buckets: int
    fan_out: int
    hops: int

    @classmethod
    def of(
        cls,
        rows: float,
        route: Callable[[Columns], np.ndarray],
        ascending: tuple[str, ...] = (),
    ) -> "Exchange":
        """Create an exchange sized for approximately ``rows`` records."""
        n_buckets = int(rows // BUCKET_ROWS) + 1
        n_hops = max(math.ceil(math.log(n_buckets, MAX_FAN_OUT)), 1)
        return cls(
            route, ascending, n_buckets, math.ceil(n_buckets ** (1 / n_hops)), n_hops
        )

    def parcels(self, records: Iterable[Columns], hop: int = 1) -> Iterator[Columns]:
        """Bucket and serialize records into ``PAYLOAD_SCHEMA`` rows. Must be called inside a Spark task."""
        bucket_stride = self.fan_out ** (self.hops - hop)
        salt = TaskContext.get().partitionId() % bucket_stride
        for chunk in coalesce_batches(records):
            targets = (
                ((self.route(chunk) >> 32) & 0xFFFFFFFF) * self.buckets >> 32
            ) // bucket_stride
            order = np.argsort(
                (targets - targets.min()).astype(np.uint16), kind="stable"
            )
            table, offsets = pa.table(take(chunk, order)), run_offsets(targets[order])
            payloads = [
                serialize_table(table[start:end], self.ascending)
                for start, end in zip(offsets, offsets[1:])
            ]
            yield {
                "bucket": targets[order[offsets[:-1]]] * bucket_stride + salt,
                "parcel": payloads,
            }

    def map_buckets(
        self,
        payloads: DataFrame,
        func: Callable[[Columns], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` once per non-empty bucket with all of its records."""
        for hop in range(2, self.hops + 1):
            payloads = map_groups(
                payloads, ["bucket"], partial(self._forward, hop=hop), PAYLOAD_SCHEMA
            )

        def process_bucket(batches: Iterator[Columns]) -> Iterable[Columns]:
            return func(columns_of(pa.concat_tables(_deserialize_batches(batches))))

        return map_groups(payloads, ["bucket"], process_bucket, schema)

    def _forward(self, batches: Iterator[Columns], hop: int) -> Iterator[Columns]:
        return self.parcels(map(columns_of, _deserialize_batches(batches)), hop)


def _deserialize_batches(batches: Iterator[Columns]) -> Iterator[pa.Table]:
    return (
        deserialize_table(payload) for batch in batches for payload in batch["parcel"]
    )
