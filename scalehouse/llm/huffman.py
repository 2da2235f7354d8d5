"""Length-limited canonical Huffman codes, with a decoder vectorized across blocks."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from scalehouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    unaligned_word_view,
)

# A code and its offset inside a byte must fit in 32 bits.
LONGEST_CODE = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` from symbol counts using package-merge."""
    if not 1 <= max_bits <= LONGEST_CODE or len(counts) > 1 << max_bits:
        raise ValueError(
            f"{len(counts)} symbols cannot have codes of at most {max_bits} bits."
        )
    frequency_order = np.argsort(counts, kind="stable")
    weights = counts[frequency_order]
    items, levels = weights[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([weights, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        levels.append(order < len(weights))

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(counts) - 2, 0)
    for is_symbol in reversed(levels):
        n_symbols = np.count_nonzero(is_symbol[:n_selected])
        lengths[frequency_order[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return np.maximum(lengths, 1)


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code for ascending ``ids`` and their code ``lengths``, assigned by length, then by id.

    Each encoded document is byte-aligned. Its checkpoints are the bit offsets of every ``block_ids``-th id.
    """

    ids: np.ndarray
    lengths: np.ndarray
    block_ids: int

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode documents and return (bytes, byte offsets, checkpoints, checkpoint offsets)."""
        entries = self._encoding[ids]
        counts = np.diff(offsets)
        unaligned_offsets = lengths_to_offsets(entries & 0xFF)
        byte_offsets = lengths_to_offsets(-(-np.diff(unaligned_offsets[offsets]) // 8))
        bit_offsets = unaligned_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unaligned_offsets[offsets[:-1]], counts
        )

        # Shift each code into position within a 64-bit window that starts at its 32-bit word.
        run_starts = run_offsets(bit_offsets >> 5)[:-1]
        word_pairs = np.bitwise_or.reduceat(
            entries >> 8 << 8 >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[bit_offsets[run_starts] >> 5] = word_pairs >> 32
        words[(bit_offsets[run_starts] >> 5) + 1] |= word_pairs.astype(np.uint32)

        block_counts = -(-counts // self.block_ids)
        block_starts = np.repeat(
            offsets[:-1], block_counts
        ) + self.block_ids * concat_ranges(0, block_counts)
        checkpoints = bit_offsets[block_starts] - np.repeat(
            8 * byte_offsets[:-1], block_counts
        )
        return (
            words.astype(">u4").view(np.uint8),
            byte_offsets,
            checkpoints,
            lengths_to_offsets(block_counts),
        )

    def decode(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks of ``data`` that begin at bit offsets ``starts`` and contain ``counts`` ids."""
        max_length, id_table, length_table = self._decoding
        steps = int(counts.max(initial=0))
        windows = unaligned_word_view(
            np.concatenate([data, np.zeros(3 * steps + 4, np.uint8)]), ">u4"
        ).astype(np.uint32)
        ids = np.empty((steps, len(starts)), id_table.dtype)
        bit_offsets = starts.astype(np.int64)
        for step in range(steps):
            lookahead = windows[bit_offsets >> 3] >> (
                32 - max_length - (bit_offsets & 7)
            ) & ((1 << max_length) - 1)
            ids[step] = id_table[lookahead]
            bit_offsets += length_table[lookahead]
        return np.ascontiguousarray(ids.T)[np.arange(steps) < counts[:, None]]

    @cached_property
    def _canonical_order(self) -> np.ndarray:
        return np.argsort(self.lengths, kind="stable")

    @cached_property
    def _encoding(self) -> np.ndarray:
        """Lookup table indexed by id, with the code in the highest bits and its length in the lowest byte."""
        lengths = self.lengths[self._canonical_order].astype(np.int64)
        codes = lengths_to_offsets(1 << (LONGEST_CODE - lengths))[:-1]
        table = np.zeros(self.ids.max(initial=0) + 1, np.int64)
        table[self.ids[self._canonical_order]] = codes << (64 - LONGEST_CODE) | lengths
        return table.view(np.uint64)

    @cached_property
    def _decoding(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The maximum code length, and tables mapping each bit string that long to its first id and code length."""
        ids = self.ids[self._canonical_order]
        lengths = self.lengths[self._canonical_order]
        max_length = int(lengths.max(initial=1))
        tables = (
            np.repeat(values, 1 << (max_length - lengths))
            for values in (ids.astype("<u4"), lengths.astype(np.uint8))
        )
        return max_length, *(np.resize(table, 1 << max_length) for table in tables)
