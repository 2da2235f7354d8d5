"""NumPy helpers for ragged arrays. Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, modulo 2**64. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    n_rows = len(columns[0])
    is_boundary = np.zeros(n_rows + 1, bool)
    is_boundary[[0, n_rows]] = True
    for column in columns:
        is_boundary[1:n_rows] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_overlap_groups(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of adjacent or overlapping spans per group. Spans must be sorted."""
    gaps = np.zeros(len(starts), np.int64)
    gaps[1:] = starts[1:] > ends[:-1]
    offsets = run_offsets(group_ids, gaps.cumsum())
    return offsets[:-1], offsets[1:] - 1


def slices_within(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 finaliser, which is well distributed and collision-free."""
    bits = values.astype(np.uint64)
    bits += 0x9E3779B97F4A7C15
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits.view(np.int64)


def unaligned_word_view(data: bytes | np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a view in which element ``i`` is the machine word starting at byte ``i``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment, without copying ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into values and offsets, treating nulls as empty. Inverse of :func:`to_binary`."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, value_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(value_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Build an Arrow list of ``(start, end)`` structs for each of ``n_rows`` rows. Spans must be sorted by row."""
    spans = pa.StructArray.from_arrays(
        [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["start", "end"]
    )
    return to_lists(spans, np.searchsorted(row_indices, np.arange(n_rows + 1)))
