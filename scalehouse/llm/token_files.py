"""A compact file format for token ids.

``documents/`` contains one Parquet row per document, sorted by ``doc_id`` within and across its ``shard`` partitions:
``start`` (the global token offset), ``n_tokens``, the Huffman-encoded ``bits``, and ``checkpoints``, the bit offset
of each block of ``block_ids`` ids. Blocks can be decoded independently. ``code/`` stores each id's code length,
which is enough to rebuild a canonical Huffman code. It is written last, so output without it is incomplete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from scalehouse.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from scalehouse.llm.corpus import WIDE_ROW_OPTIONS, has_id, deduplicate_by_id, stored
from scalehouse.llm.huffman import HuffmanCode, code_lengths
from scalehouse.llm.tasks import Columns, make_block_udf, columns_of, map_batches
from scalehouse.llm.texts import block_slices
from scalehouse.llm.tokenizing import narrowest_id_type, with_token_ids
from scalehouse.operators.ordering import Ordered

_CODE_SCHEMA = "id long, bits int, block_ids int"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, checkpoints array<long>, bits binary, shard int"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    max_bits: int = 20,
    block_ids: int = 128,
    shard_ids: int = 1 << 24,
) -> None:
    """Tokenise every text, append ``eos_id``, and write the token ids to the new directory ``path``.

    A single Huffman code of at most ``max_bits`` per id is built from corpus-wide token counts. Documents that start
    within the same range of ``shard_ids`` tokens go to the same shard.

    A null or empty text is stored as just ``eos_id``. Rows are deduplicated by id (see ``deduplicate_by_id``). Rows
    without an id cannot be ordered and are dropped. Other columns are ignored. Empty input produces empty files.
    """
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text").filter(has_id())
    )
    id_type = narrowest_id_type(tokenizer_path, eos_id)
    n_tokens_expr = f"octet_length(ids) DIV {np.dtype(id_type).itemsize} AS n_tokens"
    tokenised = stored(
        with_token_ids(texts, tokenizer_path, eos_id, id_type).selectExpr(
            "doc_id", "ids", n_tokens_expr
        )
    )
    ids, counts = _count_token_ids(tokenised, id_type)
    code = HuffmanCode(ids, code_lengths(counts, max_bits), block_ids)
    shard_boundaries = _compute_shard_boundaries(tokenised, shard_ids)

    def encode(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            for block in block_slices(batch["ids"]):
                data, byte_offsets, *checkpoints = code.encode(
                    *from_binary(batch["ids"][block], id_type)
                )
                shard = (
                    np.searchsorted(
                        shard_boundaries["doc_id"], batch["doc_id"][block], "right"
                    )
                    - 1
                )
                yield {
                    "doc_id": batch["doc_id"][block],
                    "start": shard_boundaries["start"][shard],
                    "n_tokens": batch["n_tokens"][block],
                    "checkpoints": to_lists(*checkpoints),
                    "bits": to_binary(data, byte_offsets),
                    "shard": shard,
                }

    offset_in_shard = F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("doc_id")
    ) - col("n_tokens")
    encoded = map_batches(tokenised, encode, _DOCUMENT_SCHEMA).withColumn(
        "start", col("start") + offset_in_shard
    )
    writer = encoded.sortWithinPartitions("shard", "doc_id").write.options(
        **WIDE_ROW_OPTIONS
    )
    writer.partitionBy("shard").parquet(f"{path}/documents", compression="none")

    code_table = pa.table(
        {
            "id": code.ids,
            "bits": code.lengths,
            "block_ids": np.full(len(ids), block_ids),
        }
    )
    docs.sparkSession.createDataFrame(code_table, _CODE_SCHEMA).coalesce(
        1
    ).write.parquet(f"{path}/code")


def read_code(spark: SparkSession, path: str) -> HuffmanCode:
    """Load the Huffman code for the token files in ``path``."""
    code_table = columns_of(
        spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow().sort_by("id")
    )
    return HuffmanCode(
        code_table["id"],
        code_table["bits"],
        int(code_table["block_ids"].max(initial=1)),
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document. Filters on the first three are pushed down."""
    code = read_code(spark, path)

    def decode(bits: pa.Array, checkpoints: pa.Array, n_tokens: pa.Array) -> Columns:
        (data, byte_offsets), n_blocks = (
            from_binary(bits),
            checkpoints.value_lengths().to_numpy(),
        )
        bit_offsets = checkpoints.flatten().to_numpy() + np.repeat(
            8 * byte_offsets[:-1], n_blocks
        )
        remaining_tokens = np.repeat(
            n_tokens.to_numpy(), n_blocks
        ) - code.block_ids * concat_ranges(0, n_blocks)
        ids = code.decode(
            data, bit_offsets, np.minimum(remaining_tokens, code.block_ids)
        )
        return {"ids": to_binary(ids, lengths_to_offsets(n_tokens.to_numpy()))}

    decoded = make_block_udf(spark, decode, "ids binary")(
        "bits", "checkpoints", "n_tokens"
    )
    documents = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")
    return documents.select("doc_id", "start", "n_tokens", decoded["ids"].alias("ids"))


def _count_token_ids(
    tokenised: DataFrame, id_type: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids in ascending order and their counts. The vocabulary size bounds the result."""

    def count_ids(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            for block in block_slices(batch["ids"], 4 << 20):
                counts = np.bincount(from_binary(batch["ids"][block], id_type)[0])
                yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        tokenised.select("ids"), count_ids, "id long, count long"
    )
    totals = columns_of(
        partial_counts.groupBy("id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("id")
    )
    return totals["id"], totals["count"]


def _compute_shard_boundaries(tokenised: DataFrame, shard_ids: int) -> Columns:
    """Return the first ``doc_id`` and ``start`` offset of each shard.

    Only document sizes are sorted here, so the token ids are shuffled just once, after encoding.
    """
    sizes = Ordered.of(tokenised.select("doc_id", "n_tokens"), [], ["doc_id"])
    offsets = (
        sizes.with_running_sum(end=col("n_tokens"))
        .result()
        .selectExpr("doc_id", "end - n_tokens AS start")
    )
    boundaries = offsets.groupBy(expr(f"start DIV {shard_ids}")).agg(
        *(F.min(name).alias(name) for name in offsets.columns)
    )
    return columns_of(boundaries.select("doc_id", "start").toArrow().sort_by("doc_id"))
