"""Helpers for running vectorised code inside Spark tasks, per text block, partition or group.

That code consumes and produces ``Columns``: NumPy arrays for numeric columns without nulls, Arrow arrays otherwise.
Malformed UTF-8 sequences in input strings are replaced with U+FFFD.
"""

import io
import pickle
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scalehouse.llm.texts import BLOCK_BYTES, Texts, block_slices
from scalehouse.runtime import new_scratch_dir
from scalehouse.sources.files import Storage

Model = TypeVar("Model")
Columns = dict[str, Any]
Work = Callable[[Iterator[Columns]], Iterable[Columns]]

BATCH_BYTES = 12 << 20
CHUNK_BYTES = 20 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_APPS_WITH_LIBRARY = WeakSet()


def columns_of(table: pa.Table | pa.RecordBatch) -> Columns:
    """Convert an Arrow table or record batch to a dict of arrays keyed by column name."""

    def convert_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray | pa.Array:
        if pa.types.is_primitive(column.type) and not column.null_count:
            return column.to_numpy(zero_copy_only=False)
        return _ensure_valid_utf8(
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )

    return {
        name: convert_column(column)
        for name, column in zip(table.column_names, table.columns)
    }


def take(columns: Columns, indices: np.ndarray) -> Columns:
    """Select the rows at ``indices`` from every column."""
    return {name: column.take(indices) for name, column in columns.items()}


def concat_batches(batches: Iterable[Columns]) -> Columns:
    """Concatenate one or more batches row-wise."""
    return columns_of(pa.concat_tables(map(pa.table, batches)))


def coalesce_batches(batches: Iterable[Columns]) -> Iterator[Columns]:
    """Merge small batches until they reach ``CHUNK_BYTES``. Never yields an empty chunk."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += sum(column.nbytes for column in batch.values() if len(column))
        if pending_bytes >= CHUNK_BYTES:
            chunk = concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield chunk
    if pending_bytes:
        yield concat_batches(pending)


def text_blocks(
    batches: Iterable[Columns], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[Any, Texts]]:
    """Yield the ``doc_id`` and ``text`` columns in blocks small enough for vectorised processing."""
    for batch in batches:
        for block in block_slices(batch["text"], block_bytes):
            yield batch["doc_id"][block], Texts.of(batch["text"][block])


def map_batches(df: DataFrame, func: Work, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batches."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(_wrap_for_arrow(func, schema), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Work, schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group's iterator of batches."""
    _configure_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(_wrap_for_arrow(func, schema), schema)


def make_block_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Build a struct-valued UDF that calls ``func`` on blocks of Arrow columns, sized by the first column's bytes."""
    _configure_session(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply(*inputs: pa.Array) -> pa.Array:
        columns = [_ensure_valid_utf8(column) for column in inputs]
        batches = (
            func(*(column[block] for column in columns))
            for block in block_slices(columns[0], block_bytes)
        )
        results = [
            pa.record_batch(batch, schema=arrow_schema).to_struct_array()
            for batch in batches
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    return arrow_udf(apply, return_type)


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """Fit a model on a bounded ``sample`` in a single task, so that training uses no driver memory."""
    _configure_session(sample.sparkSession)
    schema = to_arrow_schema(sample.schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(
            (pa.record_batch(columns_of(batch), schema=schema) for batch in batches),
            schema,
        )
        yield pa.record_batch({"model": [pickle.dumps(fit(table))]})
        release_memory()

    model_rows = sample.repartition(1).mapInArrow(apply, "model binary").collect()
    # Spark runs no task for an empty sample, so fit on the driver in that case.
    return (
        pickle.loads(model_rows[0].model) if model_rows else fit(schema.empty_table())
    )


def release_memory() -> None:
    """Release unused Arrow memory after a one-off peak. Between ordinary tasks, reallocation outweighs the benefit."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _wrap_for_arrow(func: Work, schema: str) -> Callable:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(map(columns_of, batches)):
            yield pa.record_batch(result, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return apply


def _ensure_valid_utf8(column: pa.Array) -> pa.Array:
    """Replace malformed UTF-8, which Spark strings may contain. Validating here is much cheaper than in the JVM."""
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        texts = column.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [None if text is None else text.decode(errors="replace") for text in texts],
            column.type,
        )
    return column


def _configure_session(spark: SparkSession) -> None:
    """Ship the library and, unless configured, lower the Arrow batch size, as each batch has several live copies."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so that it need not be installed there."""
    if spark.sparkContext in _APPS_WITH_LIBRARY:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{new_scratch_dir(spark)}.zip"
    Storage(spark, path).write(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _APPS_WITH_LIBRARY.add(spark.sparkContext)
