"""Pack tokenised documents into fixed-length sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it exceeds the sequence length. Pieces are hash-partitioned into shards, so each shard
follows the corpus's length distribution and packs about as efficiently as the whole corpus would.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from scalehouse.llm.corpus import stored
from scalehouse.llm.tasks import Columns, map_groups
from scalehouse.llm.tokenizing import ID_BYTES
from scalehouse.operators.joins import broadcast_if_small

SHARD_PIECES = 50_000


class OpenWindowIndex:
    """Segment tree that indexes partially filled windows by free space."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def add(self, window: int, free_space: int) -> None:
        """Add a window with the given free space to the index."""
        self._windows[free_space].append(window)
        self._update(free_space)

    def take_tightest(self, required_space: int) -> tuple[int, int] | None:
        """Remove the best-fitting window and return ``(window, free_space)``, or None if no window fits."""
        if self._most_room[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < required_space)
        free_space = node - self._leaves
        window = self._windows[free_space].pop()
        self._update(free_space)
        return window, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._windows[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the best-fit ``(window, offset)`` for each length, in input order. Lengths must be positive."""
    open_windows = OpenWindowIndex(capacity)
    n_windows = 0
    for length in lengths:
        window, free_space = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        if free_space > length:
            open_windows.add(window, free_space - length)
        yield window, capacity - free_space


def pack_documents(tokenised: DataFrame, capacity: int = 2048) -> DataFrame:
    """Split each document's ``ids`` into full windows plus a remainder, and assign each piece to a sequence.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids``. Sequences are filled contiguously from offset 0. Sequence ids are unique
    but not consecutive.

    Each input row is a separate document, even if its id is null or duplicated. Null or empty ``ids`` produce no
    pieces. Ties in piece length are broken by ascending ``doc_id``. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    n_tokens = f"octet_length(ids) DIV {ID_BYTES}"
    slice_expr = f"substring(ids, int({ID_BYTES} * start + 1), {ID_BYTES * capacity})"
    split_expr = f"transform(sequence(0, {n_tokens} - 1, {capacity}), start -> struct(start, {slice_expr} AS ids))"
    pieces = stored(
        tokenised.select(col("doc_id").cast("long"), "ids")
        .selectExpr(
            "doc_id",
            f"{n_tokens} AS doc_tokens",
            f"inline(if({n_tokens} > 0, {split_expr}, NULL))",
        )
        .selectExpr(
            "*", f"{n_tokens} AS length", "monotonically_increasing_id() AS piece"
        )
    )
    n_shards = pieces.count() // SHARD_PIECES + 1

    def pack_shard(batches: Iterator[Columns]) -> Iterator[Columns]:
        shard_batches = list(batches)
        shard, piece, doc_id, start, length = (
            np.concatenate([batch[name] for batch in shard_batches])
            for name in shard_batches[0]
        )
        order = np.lexsort((piece, start, doc_id, -length))
        windows, offsets = np.array(list(best_fit(length[order].tolist(), capacity))).T
        yield {
            "piece": piece[order],
            "sequence_id": windows * n_shards + shard[0],
            "offset": offsets,
        }

    piece_sizes = pieces.selectExpr(
        f"pmod(xxhash64(coalesce(doc_id, piece), start), {n_shards}) AS shard",
        "piece",
        "zeroifnull(doc_id) AS doc_id",
        "start",
        "length",
    )
    assignments = map_groups(
        piece_sizes, ["shard"], pack_shard, "piece long, sequence_id long, offset long"
    )
    packed = pieces.join(broadcast_if_small(assignments), "piece")
    return packed.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids``, ``n_tokens`` (excluding padding) and ``pieces`` for attention masks.

    Each sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )

    def append_ids(acc: Column, piece: Column) -> Column:
        return concat(acc, piece["ids"])

    token_ids = aggregate("parts", lit(b""), append_ids)
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        rpad(token_ids, ID_BYTES * padded_length, padding).alias("ids"),
    )
