"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (those smaller than their successor, about half of all) are sorted by comparing bytes.
The order of the L-type (larger) suffixes is then induced in a single scan over the first-byte buckets.
"""

import numpy as np

from scalehouse.llm.arrays import concat_ranges, run_offsets, unaligned_word_view

# If the XOR of two 64-bit words is below the k-th bound, their 8 - k leading bytes are equal.
_BYTE_BOUNDS = np.array([1 << 8 * count for count in range(8)], np.uint64)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array ``text``, sorted by their first ``depth`` bytes.

    The text is treated as zero-padded. The order of suffixes with the same first ``depth`` bytes is unspecified.
    """
    offsets = run_offsets(text)
    symbols = text[offsets[:-1]]
    run_lengths = np.diff(offsets)
    # Suffixes starting in the same run of a byte share a type, found by comparing that byte with the next run's.
    is_l_type = np.repeat(symbols > np.append(symbols[1:], 0), run_lengths)
    s_suffixes = _radix_sort_suffixes(
        _leading_words(text, depth), np.flatnonzero(~is_l_type), depth
    )

    l_run_length_before = np.zeros(len(text) + 1, np.int32)
    l_run_length_before[offsets[1:]] = run_lengths * is_l_type[offsets[:-1]]
    return _induced_sort(text, s_suffixes, l_run_length_before)


def adjacent_common_prefixes(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP array: bytes each suffix shares with the previous one, capped at ``depth``; 0 for the first."""
    words = _leading_words(text, depth)
    lcp = np.zeros(len(suffixes), np.int32)
    is_equal = np.ones(len(suffixes), bool)[1:]
    for offset in range(0, depth, 8):
        keys = words[offset:].take(suffixes)
        diff_bits = keys[1:] ^ keys[:-1]
        mismatches = np.flatnonzero(is_equal & (diff_bits != 0))
        lcp[mismatches + 1] = (
            offset + 8 - np.searchsorted(_BYTE_BOUNDS, diff_bits[mismatches], "right")
        )
        is_equal[mismatches] = False
    lcp[1:][is_equal] = depth
    return np.minimum(lcp, depth)


def _leading_words(text: np.ndarray, depth: int) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, which preserves lexicographic order."""
    return unaligned_word_view(
        np.concatenate([text, np.zeros(depth + 8, np.uint8)]), ">u8"
    ).astype(np.uint64)


def _radix_sort_suffixes(
    words: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes eight bytes per pass, re-sorting only the tied groups that differ in those bytes."""
    suffixes = suffixes[np.argsort(words[suffixes])]
    keys = words[suffixes]
    is_tied = keys[1:] == keys[:-1]
    for offset in range(8, depth, 8):
        keys = words[offset:].take(suffixes)
        splits = np.flatnonzero(is_tied & (keys[1:] != keys[:-1]))
        if len(splits):
            group_ids = np.concatenate([[0], np.cumsum(~is_tied)])
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[splits]] = True
            indices = np.flatnonzero(needs_sort[group_ids])
            by_key = indices[np.argsort(keys[indices])]
            order = by_key[
                np.sort(group_ids[by_key] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
            ]
            suffixes[indices], keys[indices] = suffixes[order], keys[order]
            is_tied &= keys[1:] == keys[:-1]
    return suffixes


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, l_run_length_before: np.ndarray
) -> np.ndarray:
    """Scan the buckets in ascending order, inducing each suffix's L-type predecessor into a later bucket."""
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce_predecessors(successors: np.ndarray) -> None:
        successors = successors[l_run_length_before[successors] > 0]
        successors = successors[np.argsort(text[successors - 1], kind="stable")]
        first_bytes = text[successors - 1]
        offsets = run_offsets(first_bytes).tolist()
        for start, end in zip(offsets, offsets[1:]):
            pending[first_bytes[start]].append(successors[start:end])

    induce_predecessors(np.array([len(text)]))
    bounds = np.searchsorted(text[s_suffixes], np.arange(257))
    buckets = [s_suffixes[:0]]
    for symbol in np.flatnonzero(np.bincount(text, minlength=256)):
        # Suffixes within a run of this byte would be induced one step at a time; vectorise all steps instead.
        successors = np.concatenate([s_suffixes[:0], *pending[symbol]])
        steps = concat_ranges(1, l_run_length_before[successors])
        l_suffixes = (np.repeat(successors, l_run_length_before[successors]) - steps)[
            np.argsort(steps, kind="stable")
        ]
        buckets.append(
            np.concatenate(
                [l_suffixes, s_suffixes[bounds[symbol] : bounds[symbol + 1]]]
            )
        )
        induce_predecessors(buckets[-1])
    return np.concatenate(buckets)
