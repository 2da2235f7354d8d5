"""Byte-level BPE that encodes each distinct word in the corpus only once.

Each block of documents is exploded into pre-tokens ("words") and dictionary-encoded. The distinct words are shuffled
by hash and encoded, while the block's layout stores the dictionary index (``slot``) at each position. The token ids
are then joined back to the block and reassembled by position. A word is shuffled once per block that contains it,
regardless of its frequency.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from scalehouse.llm.arrays import (
    from_binary,
    splitmix64,
    lengths_to_offsets,
    run_offsets,
    slices_within,
    to_binary,
)
from scalehouse.llm.corpus import id_and_text, text_bytes, with_struct_fields
from scalehouse.llm.exchange import (
    PAYLOAD_SCHEMA,
    Exchange,
    serialize_table,
    deserialize_table,
)
from scalehouse.llm.tasks import (
    Columns,
    make_block_udf,
    columns_of,
    map_batches,
    release_memory,
    take,
)
from scalehouse.llm.texts import Texts, block_slices
from scalehouse.llm.tokenizing import ID_TYPE

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 16 << 20

_BYTES_PER_SHUFFLED_WORD = 24
_WORDS_PER_BATCH = 1 << 17
_UNASSIGNED = "\uffff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, which has one Base64-encoded token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some single bytes have no rank."
        )
    return ranks


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging the lowest-ranked adjacent pair, leftmost first, until no merges remain."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merges = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = ends[start]
        if middle is None or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, None, start
        if start > 0 and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merges, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merges, (rank, start, ends[end]))
    return [
        ranks[word[start:end]]
        for start, end in zip(range(size), ends)
        if end is not None
    ]


def encode_documents(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row, encoding each match of ``pattern`` separately without special tokens.

    Token ids are little-endian unsigned 32-bit integers. Null or empty text yields no tokens. Rows are encoded
    independently, even if ``doc_id`` is null or duplicated. Other columns are ignored, and empty input gives empty
    output. The pattern must not have capturing groups. Letters and digits follow the Unicode tables of the
    installed ``tiktoken``.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    n_words = text_bytes(docs) / _BYTES_PER_SHUFFLED_WORD
    unsupported_chars = _unsupported_char_class()
    word_exchange = Exchange.of(n_words, _word_hashes, ascending=("slot",))
    block_exchange = Exchange.of(
        n_words, lambda words: splitmix64(words["block"]), ascending=("slot",)
    )

    def explode_words(batches: Iterator[Columns]) -> Iterator[Columns]:
        splitter = regex.compile(pattern)
        for batch in batches:
            for doc_slice in block_slices(batch["text"], BLOCK_BYTES):
                words, layout = _dictionary_encode_block(
                    batch["doc_id"][doc_slice],
                    _pretokenize(batch["text"][doc_slice], splitter, unsupported_chars),
                )
                yield {"bucket": words["block"][:1], "parcel": [layout]}
                yield from word_exchange.parcels([words])
                release_memory()

    def encode_bucket(bucket: Columns) -> Iterator[Columns]:
        words = bucket.pop("word").dictionary_encode()
        token_ranks = broadcast_ranks.value
        ids = [
            np.array(encode_word(word, token_ranks), ID_TYPE).tobytes()
            for word in words.dictionary.to_pylist()
        ]
        yield from block_exchange.parcels(
            [bucket | {"ids": pa.array(ids, pa.binary()).take(words.indices)}]
        )
        release_memory()

    # Words and layouts share one shuffle, so texts are split only once and layouts are never reshuffled.
    shuffled = map_batches(
        id_and_text(docs).sortWithinPartitions("doc_id", "text"),
        explode_words,
        PAYLOAD_SCHEMA,
    ).repartition("bucket")
    encoded = word_exchange.map_buckets(
        _filter_without_pushdown(shuffled, col("bucket") >= 0),
        encode_bucket,
        PAYLOAD_SCHEMA,
    )
    vocabularies = block_exchange.map_buckets(
        encoded, _build_block_vocabularies, "bucket long, vocabulary binary"
    )
    blocks = _filter_without_pushdown(shuffled, col("bucket") < 0).join(
        vocabularies, "bucket", "left"
    )
    return map_batches(blocks, _reassemble_documents, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ids give empty bytes, and unknown ids raise an error.

    The token lookup table is only as large as the vocabulary, so it is broadcast for a map-side join.
    """
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(
        pa.array(tokens, pa.large_binary())
    )

    def decode(column: pa.Array) -> Columns:
        ids, offsets = from_binary(column, ID_TYPE)
        token_bytes = broadcast_tokens.value.take(ids)
        if token_bytes.null_count:
            raise ValueError("Some ids are not in the vocabulary.")
        data, token_offsets = from_binary(token_bytes)
        return {"decoded": to_binary(data, token_offsets[offsets])}

    return with_struct_fields(
        encoded, make_block_udf(encoded.sparkSession, decode, "decoded binary")("ids")
    )


@cache
def _unsupported_char_class() -> str:
    """Build a character class of the letters and digits known to ``regex`` but missing from ``tiktoken``."""
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alphanumerics = "".join(regex.findall(f"{pattern}+", all_chars))
    probe = tiktoken.Encoding(
        "letters", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    unsupported = set(alphanumerics).difference(
        bytes(probe.encode_ordinary(alphanumerics)).decode()
    )
    code_points = np.array(sorted(map(ord, unsupported | {_UNASSIGNED})))
    offsets = run_offsets(code_points - np.arange(len(code_points)))
    char_ranges = (
        f"{chr(code_points[start])}-{chr(code_points[end - 1])}"
        for start, end in zip(offsets, offsets[1:])
    )
    return f"[{''.join(char_ranges)}]"


def _pretokenize(
    texts: pa.Array, splitter: regex.Pattern, unsupported_chars: str
) -> Iterator[list[str]]:
    """Split each text into words, treating characters in the ``unsupported_chars`` class as unassigned."""
    for text, has_unsupported in zip(
        texts, pc.match_substring_regex(texts, unsupported_chars).to_pylist()
    ):
        text = text.as_py() or ""
        if has_unsupported:
            yield [
                text[slice(*word.span())]
                for word in splitter.finditer(
                    regex.sub(unsupported_chars, _UNASSIGNED, text)
                )
            ]
        else:
            yield splitter.findall(text)


def _dictionary_encode_block(
    doc_ids: np.ndarray | pa.Array, texts: Iterator[list[str]]
) -> tuple[Columns, bytes]:
    """Return a block's distinct words with their slots, and its serialized layout (documents and slot sequence)."""
    word_arrays = [pa.array(words, pa.string()) for words in texts]
    # Append an empty sentinel word so that even a block of empty texts emits a record and gets a vocabulary back.
    encoded_chunks = (
        pa.chunked_array([*word_arrays, pa.array([""])]).dictionary_encode().chunks
    )
    documents = pa.table(
        {"doc_id": doc_ids, "words": [len(doc_words) for doc_words in word_arrays]}
    )
    word_arrays.clear()
    indices = pa.concat_arrays([chunk.indices for chunk in encoded_chunks])
    # Assign the lowest slots to the most frequent words for better compression.
    frequency_order = np.argsort(
        -indices.value_counts().field("counts").to_numpy(), kind="stable"
    )
    slots = pa.array(np.argsort(frequency_order), pa.int32())
    words = encoded_chunks[-1].dictionary.cast(pa.binary()).take(frequency_order)

    # The block id is a hash of its words, so it is stable across task retries. Block ids are always negative.
    block_id = ~(xxhash.xxh3_64_intdigest(_word_hashes({"word": words})) >> 1)
    layout = serialize_table(
        pa.table(
            {
                "part": [
                    serialize_table(documents),
                    serialize_table(pa.table({"slot": slots.take(indices[:-1])})),
                ]
            }
        )
    )
    return {
        "block": np.full(len(words), block_id),
        "slot": np.arange(len(words), dtype=np.int32),
        "word": words,
    }, layout


def _word_hashes(words: Columns) -> np.ndarray:
    texts = Texts.packed(words["word"])
    return splitmix64(texts.hashes(texts.offsets[:-1], texts.offsets[1:]))


def _build_block_vocabularies(words: Columns) -> Iterator[Columns]:
    """Yield the token ids of each block's words in slot order. Duplicate blocks share one row."""
    order = np.lexsort((words["slot"], words["block"]))
    words = take(
        words, order[run_offsets(words["block"][order], words["slot"][order])[:-1]]
    )
    offsets = run_offsets(words["block"])
    for start, end in zip(offsets, offsets[1:]):
        yield {
            "bucket": [words["block"][start]],
            "vocabulary": [serialize_table(pa.table({"ids": words["ids"][start:end]}))],
        }


def _reassemble_documents(batches: Iterator[Columns]) -> Iterator[Columns]:
    for batch in batches:
        for layout, vocabulary in zip(batch["parcel"], batch["vocabulary"]):
            documents, positions = (
                columns_of(deserialize_table(part))
                for part in deserialize_table(layout)["part"]
            )
            ids_by_slot = columns_of(deserialize_table(vocabulary))["ids"]
            word_offsets = lengths_to_offsets(documents["words"])
            for doc_slice in slices_within(documents["words"], _WORDS_PER_BATCH):
                bounds = word_offsets[doc_slice.start : doc_slice.stop + 1]
                ids, offsets = from_binary(
                    ids_by_slot.take(positions["slot"][bounds[0] : bounds[-1]]), ID_TYPE
                )
                yield {
                    "doc_id": documents["doc_id"][doc_slice],
                    "ids": to_binary(ids, offsets[bounds - bounds[0]]),
                }


def _filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows, referencing the partition id so that Spark cannot push the predicate below the shuffle."""
    return rows.filter(when(spark_partition_id() >= 0, condition).otherwise(True))
