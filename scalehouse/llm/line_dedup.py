"""Near-duplicate line removal using an exact set-similarity join (Xiao et al., 2008).

The words of each line are sorted in a global order, rarest first. Similar lines must then share a word in their
prefixes (prefix filter), have comparable word counts (length filter), and have enough words left after the shared one
(positional filter). A 128-bit signature per line gives a lower bound on the number of differing words, which prunes
most remaining pairs before word-level verification.

One earlier match is enough to remove a line, so the first pass tries a single candidate per prefix word. This
resolves clusters of near duplicates at linear cost. Only unresolved lines go through the exhaustive search.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from scalehouse.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    slices_within,
    segment_sums,
    to_lists,
)
from scalehouse.llm.corpus import (
    has_id,
    id_and_text,
    deduplicate_by_id,
    stored,
    text_bytes,
    join_derived_fields,
)
from scalehouse.llm.exchange import PAYLOAD_SCHEMA, Exchange
from scalehouse.llm.repeats import FrequentKeys, find_frequent_keys
from scalehouse.llm.tasks import (
    Columns,
    make_block_udf,
    coalesce_batches,
    map_batches,
    take,
    text_blocks,
)
from scalehouse.llm.texts import Texts
from scalehouse.operators.dedup import keep_first
from scalehouse.operators.joins import broadcast_if_small, join_lookup
from scalehouse.runtime import reliable_checkpoint

LIST_PART = 1 << 14
PAIRS_PER_BATCH = 1 << 17

_BYTES_PER_COUNTED_WORD = 32
# Block size at which the working arrays fit in the CPU cache.
_CACHED_BYTES = 1 << 18
_LEVEL_SLOTS = 1 << 23
_STRONG_MATCH_PERCENT = 50
_PROBE_STRIDE_THRESHOLD = 128
_LINE_KEYS = ["doc_id", "line"]
_OTHER_LINE_KEYS = ["other_doc_id", "other_line"]
_SKETCH_SCHEMA = "doc_id long, line int, size int, low_bits long, high_bits long, fingerprint long, prefix array<int>"


def remove_similar_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``percent`` with an earlier line's.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Comparisons use the original input, so
    a removed line can still match later ones. Words are split on whitespace, with ASCII letters lowercased.
    Replaces ``text`` with the remaining lines, and adds ``removed_lines`` (zero-based line numbers) and ``emptied``
    (true if the text lost all its words).

    Blank lines and null texts are preserved. Rows are deduplicated by id (see ``deduplicate_by_id``). Rows without an
    id are excluded from matching and keep their text. Empty input returns an empty DataFrame.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100.")
    docs = deduplicate_by_id(docs)
    texts = id_and_text(docs.filter(has_id()))
    frequent = _word_counts(texts, text_bytes(docs))
    sketches = map_batches(
        texts,
        partial(_build_line_sketches, frequent=frequent, percent=percent),
        _SKETCH_SCHEMA,
    )
    lines = stored(
        keep_first(sketches, ["fingerprint", "low_bits", "high_bits"], _LINE_KEYS).drop(
            "fingerprint"
        )
    )

    initial_pairs = reliable_checkpoint(_initial_candidates(lines, percent).distinct())
    matched = reliable_checkpoint(
        _verify_candidates(initial_pairs.dropna(), texts, percent)
    )
    unresolved = broadcast_if_small(initial_pairs.select(*_LINE_KEYS).subtract(matched))
    remaining_pairs = _all_candidates(
        lines.join(unresolved, _LINE_KEYS, "left_semi"), lines, percent
    )
    matched = matched.union(_verify_candidates(remaining_pairs, texts, percent))

    retained_lines = lines.select(*_LINE_KEYS).join(
        broadcast_if_small(matched), _LINE_KEYS, "left_anti"
    )
    keep_lines_udf = make_block_udf(
        docs.sparkSession,
        _keep_lines,
        "text string, removed_lines array<int>, emptied boolean",
    )
    retained_by_doc = retained_lines.groupBy("doc_id").agg(
        collect_list("line").alias("lines")
    )

    def clean_text(row: Column) -> Column:
        result = keep_lines_udf("text", row["lines"], has_id())
        return result.withField("text", coalesce(result["text"], "text"))

    return join_derived_fields(docs, retained_by_doc, clean_text)


# Line sketches


def _word_counts(texts: DataFrame, n_bytes: int) -> FrequentKeys:
    """Return corpus-wide counts of frequent words. All other words are treated as equally rare."""
    exchange = Exchange.of(
        n_bytes / _BYTES_PER_COUNTED_WORD, lambda counts: counts["key"]
    )

    def hash_words(batches: Iterator[Columns]) -> Iterator[Columns]:
        for _, block in text_blocks(batches, _CACHED_BYTES):
            words = block.words()
            yield {"key": block.lower().hashes(words.starts, words.ends)}

    def compute_partial_counts(batches: Iterator[Columns]) -> Iterator[Columns]:
        for chunk in coalesce_batches(hash_words(batches)):
            keys, counts = np.unique(chunk["key"], return_counts=True)
            yield {"key": keys, "count": counts}

    def merge_counts(counts: Columns) -> Iterator[Columns]:
        key_idx, keys = pd.factorize(counts["key"])
        totals = np.bincount(key_idx, counts["count"]).astype(np.int64)
        yield {"key": keys[totals > 1], "count": totals[totals > 1]}

    payloads = map_batches(
        texts,
        lambda batches: exchange.parcels(compute_partial_counts(batches)),
        PAYLOAD_SCHEMA,
    )
    return FrequentKeys.of(
        exchange.map_buckets(payloads, merge_counts, "key long, count long")
    )


def sort_rarest_first(
    line_ids: np.ndarray, levels: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Sort word ``hashes`` within each line by 8-bit frequency level, then hash. ``line_ids`` must be ascending."""
    unsigned = hashes.view(np.uint64)
    line_bits = int(line_ids.max(initial=1)).bit_length()
    index_bits = len(hashes).bit_length()
    # Sorting a packed key is several times faster than lexsort, and correct unless the truncated hashes collide.
    packed = (
        line_ids.view(np.uint64) << 64 - line_bits
        | (levels.astype(np.uint64) << 56 | unsigned >> 8) >> line_bits
    )
    packed = np.sort(
        packed >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    sorted_hashes = hashes.take(packed.view(np.int64) & (1 << index_bits) - 1)
    keys = packed >> index_bits
    if np.any((keys[1:] == keys[:-1]) & (sorted_hashes[1:] != sorted_hashes[:-1])):
        return hashes[np.lexsort((unsigned, levels, line_ids))]
    return sorted_hashes


def _build_line_sketches(
    batches: Iterator[Columns], frequent: FrequentKeys, percent: int
) -> Iterator[Columns]:
    """Yield the distinct word count, signature, fingerprint and rarest-word prefix of each non-blank line.

    Word counts are stored as log-scale levels in a hash table without collision handling. A word that collides with
    a more frequent one sorts later than it should, but the filters only require a consistent order across lines.
    """
    levels = np.zeros(_LEVEL_SLOTS, np.uint8)
    word_counts = frequent.table.value
    np.maximum.at(
        levels,
        word_counts["key"] & _LEVEL_SLOTS - 1,
        (4 * np.log2(word_counts["count"])).astype(np.uint8),
    )
    for doc_ids, texts in text_blocks(batches, _CACHED_BYTES):
        lines, first_lines = texts.lower().lines()
        words = lines.words()
        hashes = lines.hashes(words.starts, words.ends)
        line_ids = segment_ids(words.offsets)
        hashes = sort_rarest_first(
            line_ids, levels.take(hashes & _LEVEL_SLOTS - 1), hashes
        )
        distinct_idx = run_offsets(line_ids, hashes)[:-1]
        hashes = hashes[distinct_idx]
        line_ids = line_ids[distinct_idx]
        offsets = run_offsets(line_ids)
        starts, sizes = offsets[:-1], np.diff(offsets)
        line_ids = line_ids[starts]
        doc_idx = np.searchsorted(first_lines, line_ids, "right") - 1

        bits = 1 << (hashes & 63)
        high_half_mask = -(hashes >> 6 & 1)
        prefix_lengths = sizes + (-percent * sizes) // 100 + 1
        yield {
            "doc_id": doc_ids[doc_idx],
            "line": line_ids - first_lines[doc_idx],
            "size": sizes,
            "low_bits": np.bitwise_xor.reduceat(bits & ~high_half_mask, starts),
            "high_bits": np.bitwise_xor.reduceat(bits & high_half_mask, starts),
            "fingerprint": segment_sums(splitmix64(hashes), offsets),
            # Words whose truncated hashes collide share a posting list, which causes no false negatives.
            "prefix": to_lists(
                (hashes[concat_ranges(starts, prefix_lengths)] >> 32).astype(np.int32),
                lengths_to_offsets(prefix_lengths),
            ),
        }


# First pass: one candidate per prefix word


def _initial_candidates(lines: DataFrame, percent: int) -> DataFrame:
    """Pair lines with earlier candidates. A line with no candidate in a salted posting list is paired with nulls."""
    list_lengths = find_frequent_keys(
        lines.select("prefix"),
        lambda batches: ({"key": _prefix_words(b)} for b in batches),
    )
    n_postings = lines.agg(F.sum(F.size("prefix"))).first()[0] or 0
    # Postings are twice as wide as the records that buckets are sized for.
    exchange = Exchange.of(
        2 * n_postings, lambda postings: splitmix64(postings["list"])
    )

    def build_postings(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            words = _prefix_words(batch)
            prefix_lengths = batch.pop("prefix").value_lengths().to_numpy()
            postings = take(batch, segment_ids(lengths_to_offsets(prefix_lengths)))
            n_salts = list_lengths.look_up(words)["count"] // LIST_PART + 1
            salt = (
                splitmix64(splitmix64(postings["doc_id"] + words) + postings["line"])
                % n_salts
            )
            yield postings | {
                "list": (splitmix64(words << 32 | salt) >> 32).astype(np.int32),
                "position": concat_ranges(0, prefix_lengths).astype(np.int32),
                "divided": (n_salts > 1).astype(np.int8),
            }

    payloads = map_batches(
        lines, lambda batches: exchange.parcels(build_postings(batches)), PAYLOAD_SCHEMA
    )
    schema = "doc_id long, line int, other_doc_id long, other_line int"
    return exchange.map_buckets(
        payloads, partial(_probe_lists, percent=percent), schema
    )


def _prefix_words(batch: Columns) -> np.ndarray:
    return batch["prefix"].flatten().to_numpy().astype(np.int64)


def _probe_lists(postings: Columns, percent: int) -> Iterator[Columns]:
    """Find up to one candidate per posting by scanning size-compatible lines in its list in growing strides.

    Each scan starts at the most likely matches: lines of the same size with the lowest prefix position.
    """

    def pack_sort_key(size: np.ndarray, position: np.ndarray | int) -> np.ndarray:
        return (
            postings["list"].astype(np.int64) << 32
            | np.minimum(size, 0x7FFFFF) << 8
            | np.minimum(position, 0xFF)
        )

    postings = take(
        postings, np.argsort(pack_sort_key(postings["size"], postings["position"]))
    )
    doc_ids = postings["doc_id"]
    line_numbers = postings["line"]
    # Use unsigned views because NumPy counts the bits of a signed integer's absolute value.
    low = postings["low_bits"].view(np.uint64)
    high = postings["high_bits"].view(np.uint64)
    sizes = postings["size"].astype(np.int64)
    sort_keys = pack_sort_key(postings["size"], postings["position"])
    # Maximum size of a similar line, assuming this is the first word the two lines share.
    max_sizes = (sizes - postings["position"]) * (100 + percent) // percent - sizes
    starts = np.searchsorted(sort_keys, pack_sort_key(-(-percent * sizes // 100), 0))
    lengths = (
        np.searchsorted(sort_keys, pack_sort_key(max_sizes, 0xFF), "right") - starts
    )
    initial_offsets = np.searchsorted(sort_keys, pack_sort_key(sizes, 0)) - starts

    def score_pairs(
        probe: np.ndarray, other: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter pairs and return ``(probe, score << 32 | other)``, scored by percentage of allowed distance used."""
        size_matches = np.flatnonzero(max_sizes[other] >= sizes[probe])
        probe = probe[size_matches]
        other = other[size_matches]
        hamming_distance = np.bitwise_count(low[probe] ^ low[other]) + np.bitwise_count(
            high[probe] ^ high[other]
        )
        max_distance = (
            (100 - percent) * (sizes[probe] + sizes[other]) // (100 + percent)
        )
        passing = np.flatnonzero(hamming_distance <= max_distance)
        probe = probe[passing]
        other = other[passing]
        score = (
            100
            * hamming_distance[passing].astype(np.int64)
            // (max_distance[passing] + 1)
        )
        is_earlier = np.where(
            doc_ids[other] == doc_ids[probe],
            line_numbers[other] < line_numbers[probe],
            doc_ids[other] < doc_ids[probe],
        )
        return probe[is_earlier], (score << 32 | other)[is_earlier]

    no_match = 100 << 32
    best = np.full(len(sort_keys), no_match)
    active = np.flatnonzero(lengths > 0)
    n_scanned = 0
    stride = 8
    while len(active):
        counts = np.minimum(lengths[active] - n_scanned, stride)
        for chunk in slices_within(counts, PAIRS_PER_BATCH):
            probe, offsets = np.repeat(active[chunk], counts[chunk]), concat_ranges(
                initial_offsets[active[chunk]], counts[chunk]
            )
            np.minimum.at(
                best,
                *score_pairs(
                    probe, starts[probe] + (offsets + n_scanned) % lengths[probe]
                ),
            )
        # Signatures underestimate the distance, so stop at a borderline candidate only after a longer scan.
        stop_threshold = (
            _STRONG_MATCH_PERCENT << 32
            if stride < _PROBE_STRIDE_THRESHOLD
            else no_match
        )
        n_scanned, stride = n_scanned + stride, 4 * stride
        active = active[
            (best[active] >= stop_threshold) & (lengths[active] > n_scanned)
        ]

    matched = np.flatnonzero(best < no_match)
    unresolved = np.flatnonzero(postings["divided"] & (best == no_match))
    candidates = best[matched] & 0xFFFFFFFF
    yield dict(
        zip(
            _LINE_KEYS + _OTHER_LINE_KEYS,
            (
                doc_ids[matched],
                line_numbers[matched],
                doc_ids[candidates],
                line_numbers[candidates],
            ),
        )
    )
    yield dict(
        zip(
            _LINE_KEYS + _OTHER_LINE_KEYS,
            (
                doc_ids[unresolved],
                line_numbers[unresolved],
                *[pa.nulls(len(unresolved))] * 2,
            ),
        )
    )


# Second pass: exhaustive search


def _all_candidates(probes: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Return every pair of a probe line and an earlier line that passes the filters."""
    fields = [*_LINE_KEYS, "size", "low_bits", "high_bits", "position"]
    probe_postings, other_postings = (
        df.withColumn("size", col("size").cast("long"))
        .select("*", posexplode("prefix").alias("position", "word"))
        .select("word", *fields)
        for df in (probes, lines)
    )
    size_bounds = broadcast_if_small(
        probe_postings.groupBy("word").agg(
            F.min("size").alias("least"), F.max("size").alias("most")
        )
    )
    length_filter = (
        f"100 * size >= {percent} * least AND {percent} * size <= 100 * most"
    )
    other_postings = stored(
        other_postings.join(size_bounds, "word")
        .filter(length_filter)
        .select("word", *fields)
    )
    skewed_words = (
        other_postings.groupBy("word")
        .agg(ceil(count("*") / LIST_PART).alias("parts"))
        .filter("parts > 1")
    )
    skewed_words = broadcast_if_small(skewed_words)
    n_salts = coalesce("parts", lit(1))
    probe_postings = probe_postings.join(skewed_words, "word", "left").withColumn(
        "part", explode(sequence(lit(0), n_salts - 1))
    )
    other_postings = other_postings.join(skewed_words, "word", "left").select(
        "word",
        pmod(xxhash64(*_LINE_KEYS), n_salts).alias("part"),
        *(col(f).alias(f"other_{f}") for f in fields),
    )

    hamming_distance = (
        "bit_count(low_bits ^ other_low_bits) + bit_count(high_bits ^ other_high_bits)"
    )
    # Lines that share ``min_overlap`` words share m among the first size - min_overlap + m of each. Signatures are
    # less selective for long lines, so require more matches from them, up to what their prefix lengths allow.
    min_overlap = (
        f"(({percent} * (size + other_size) + {99 + percent}) DIV {100 + percent})"
    )
    required_matches = f"least({min_overlap} - ({percent} * greatest(size, other_size) - 1) DIV 100, 1 + size DIV 64)"
    return (
        probe_postings.join(other_postings, ["word", "part"])
        .filter("other_doc_id < doc_id OR other_doc_id = doc_id AND other_line < line")
        .filter(
            f"100 * least(size, other_size) >= {percent} * greatest(size, other_size)"
        )
        .filter(
            f"{100 + percent} * ({hamming_distance}) <= {100 - percent} * (size + other_size)"
        )
        .filter(
            f"least(size - position, other_size - other_position) > {min_overlap} - {required_matches}"
        )
        .groupBy(
            *_LINE_KEYS, *_OTHER_LINE_KEYS, expr(required_matches).alias("required")
        )
        .count()
        .filter("count >= required")
        .select(*_LINE_KEYS, *_OTHER_LINE_KEYS)
    )


# Verification and removal


def _verify_candidates(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Return the lines whose exact Jaccard similarity with at least one candidate in ``pairs`` meets the threshold."""
    pairs = broadcast_if_small(pairs)
    candidate_lines = pairs.select(*_LINE_KEYS).union(pairs.select(*_OTHER_LINE_KEYS))
    lines_by_doc = broadcast_if_small(
        candidate_lines.groupBy("doc_id").agg(collect_set("line").alias("lines"))
    )

    def extract_lines(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            split_texts = (
                text.lower().split(b"\n") for text in Texts.of(batch["text"])
            )
            yield {
                "doc_id": np.repeat(batch["doc_id"], batch["lines"].value_lengths()),
                "line": batch["lines"].flatten(),
                "words": [
                    text[line]
                    for text, lines in zip(split_texts, batch["lines"].to_pylist())
                    for line in lines
                ],
            }

    def filter_similar(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            word_sets = (
                (set(line.split()) for line in batch[name].to_pylist())
                for name in ("words", "other_words")
            )
            is_similar = [
                (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
                for a, b in zip(*word_sets)
            ]
            yield {name: batch[name][np.flatnonzero(is_similar)] for name in _LINE_KEYS}

    line_texts = stored(
        map_batches(
            texts.join(lines_by_doc, "doc_id"),
            extract_lines,
            "doc_id long, line int, words binary",
        )
    )
    other_texts = line_texts.toDF(*_OTHER_LINE_KEYS, "other_words").join(
        pairs, _OTHER_LINE_KEYS, "left_semi"
    )
    text_pairs = join_lookup(
        line_texts.join(pairs, _LINE_KEYS), other_texts, _OTHER_LINE_KEYS
    ).drop(*_OTHER_LINE_KEYS)
    return map_batches(text_pairs, filter_similar, "doc_id long, line int").distinct()


def _keep_lines(texts: pa.Array, kept: pa.Array, compared: pa.Array) -> Columns:
    """Drop non-blank lines not in ``kept`` from rows where ``compared`` is true. ``text`` is null if unchanged."""
    line_numbers = kept.flatten().to_numpy().tolist()
    offsets = lengths_to_offsets(kept.value_lengths().fill_null(0)).tolist()
    cleaned_texts = [None] * len(texts)
    removed_lines = [[]] * len(texts)
    emptied = [False] * len(texts)
    for row, (text, is_compared) in enumerate(
        zip(texts.cast(pa.binary()).to_pylist(), compared.to_pylist())
    ):
        if not (text and is_compared):
            continue
        lines, to_keep = (
            text.split(b"\n"),
            line_numbers[offsets[row] : offsets[row + 1]],
        )
        if to_remove := {
            number
            for number in set(range(len(lines))).difference(to_keep)
            if lines[number].strip()
        }:
            cleaned_texts[row] = b"\n".join(
                [line for number, line in enumerate(lines) if number not in to_remove]
            )
            removed_lines[row], emptied[row] = sorted(to_remove), not to_keep
    return {"text": cleaned_texts, "removed_lines": removed_lines, "emptied": emptied}
