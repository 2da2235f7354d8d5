"""Text blocks stored in a contiguous UTF-8 buffer, with vectorised word, line and shingle operations."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scalehouse.llm.arrays import (
    from_binary,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    slices_within,
    unaligned_word_view,
)

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"

_NOT_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = 0x2545F4914F6CDD1D


class WordSpans(NamedTuple):
    """Byte spans of the words in a block. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Newline-terminated texts in one buffer. ``offsets`` includes the newlines, and nulls become empty texts."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a block from an Arrow string or binary column."""
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the buffer so that a 64-bit word can be read at any byte offset.
        return cls(
            b"\n".join([*texts, b" " * 8]),
            lengths_to_offsets([len(text) + 1 for text in texts]),
        )

    @classmethod
    def packed(cls, column: pa.Array) -> "Texts":
        """Pack many short texts without separators, which is sufficient for :meth:`hashes`."""
        data, offsets = from_binary(column)
        return cls(data.tobytes() + bytes(8), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        bounds = self.offsets.tolist()
        return (self.data[start : end - 1] for start, end in zip(bounds, bounds[1:]))

    @property
    def codes(self) -> np.ndarray:
        """A ``uint8`` view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return replace(self, data=self.data.lower())

    def words(self, word_byte_mask: bytes = _NOT_WHITE_SPACE) -> WordSpans:
        """Return word spans: maximal runs of bytes that the lookup table ``word_byte_mask`` maps to 1."""
        in_word = np.frombuffer(b"\0" + self.data.translate(word_byte_mask), bool)
        starts, ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def lines(self) -> tuple["Texts", np.ndarray]:
        """Return a block with one text per line, and each original text's offset into those lines."""
        starts = np.concatenate([[0], np.flatnonzero(self.codes == ord("\n")) + 1])
        return Texts(self.data, starts), np.searchsorted(starts, self.offsets)

    def count(self, target_bytes: bytes) -> np.ndarray:
        """Count the bytes in each text that occur in ``target_bytes``, which must not contain a newline."""
        is_match = np.frombuffer(
            self.data.translate(bytes(byte in target_bytes for byte in range(256))),
            bool,
        )
        return np.diff(np.searchsorted(np.flatnonzero(is_match), self.offsets))

    def code_points(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte ``positions`` in the buffer to code point offsets within the texts at ``rows``."""
        continuations = np.flatnonzero((self.codes & 0xC0) == 0x80)
        starts = self.offsets[rows]
        return (
            positions
            - starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, starts)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        word_view = unaligned_word_view(self.data)
        lengths = ends - starts
        hashes = splitmix64(word_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths * _ODD_MULTIPLIER
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_spans] - 1) >> 3
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunk_sizes = np.minimum(
            np.repeat(lengths[long_spans], n_extra_chunks) - chunk_offsets, 8
        )
        chunk_hashes = splitmix64(
            word_view[np.repeat(starts[long_spans], n_extra_chunks) + chunk_offsets]
            & _LOW_BYTE_MASKS[chunk_sizes]
        )
        hashes[long_spans] += np.add.reduceat(
            splitmix64(chunk_hashes + chunk_offsets),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return hashes


def block_slices(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a text column into slices of at most ``block_bytes``. An oversized text gets its own slice."""
    return slices_within(
        pc.binary_length(column).fill_null(0).to_numpy() + 1, block_bytes
    )


def window_hashes(hashes: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Compute a combined hash for each full sliding window of ``width`` hashes spaced ``step`` apart."""
    n_windows = max(len(hashes) - (width - 1) * step, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(step, width * step, step):
        combined *= _ODD_MULTIPLIER
        combined += hashes[shift : shift + n_windows]
    return combined
