"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations

from tests.llm.corpora import Row


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    return bool(left and right) and 100 * len(left & right) >= percent * len(
        left | right
    )


def near_duplicate_groups(
    rows: list[Row], width: int, percent: int
) -> dict[int, tuple[int, int]]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if roots[a] != roots[b] and meets_jaccard_threshold(
            shingles[a], shingles[b], percent
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {doc_id: (len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles}


def removed_lines(rows: list[Row], percent: int) -> dict[int, list[int]]:
    seen_word_sets: set[frozenset] = set()
    removed_lines = {doc_id: [] for doc_id, _ in rows}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate((text or "").encode().lower().split(b"\n")):
            words = frozenset(line.split())
            if any(
                meets_jaccard_threshold(words, other, percent)
                for other in seen_word_sets
            ):
                removed_lines[doc_id].append(line_no)
            seen_word_sets.add(words)
    return removed_lines


def repeated_passages(
    rows: list[Row], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Remove substrings seen in earlier documents and return each document's removed byte spans and remaining bytes."""
    seen_windows: set[bytes] = set()
    results = {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows, duplicate_mask = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[start : start + length] = b"x" * length
        seen_windows.update(windows)
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return results


def compute_text_statistics(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_distinct_words": len(set(words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for n in range(5)
            }
        ),
    }


def find_secret_spans(text: str | None, group: int = 2) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment_pattern, text or "")
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def find_rule_matches(text: str | None) -> list[tuple[str, int, int]]:
    return find_secret_spans(text, group=0)
