"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

A corpus-wide suffix array does not fit in one task, so windows of ``length`` bytes are partitioned by content:

1. A window's anchor (minimizer) is the minimum hash of its substrings of two thirds that length. Identical windows
   share an anchor, as do most adjacent ones. A window whose anchor occurs in only one document cannot be a duplicate.
2. Each shared anchor gets a partition key, ``home``, derived from one of the text segments that contain it. The
   anchors of a duplicated passage share that key, so the passage is shuffled as one contiguous region.
3. A suffix array over the regions of several partitions groups identical windows, and only the earliest document's
   are kept. An oversized partition is split by salting, and the distinct windows of its parts are compared afterwards.

Hashes only determine where bytes are compared, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from scalehouse.llm import arrays
from scalehouse.llm.corpus import (
    has_id,
    deduplicate_by_id,
    stored,
    text_bytes,
    join_derived_fields,
)
from scalehouse.llm.repeats import find_frequent_keys, map_shared_entries
from scalehouse.llm.suffix_array import adjacent_common_prefixes, suffix_array
from scalehouse.llm.tasks import (
    Columns,
    make_block_udf,
    map_groups,
    concat_batches,
    take,
    text_blocks,
)
from scalehouse.llm.texts import Texts, window_hashes
from scalehouse.operators.joins import broadcast_if_small, join_lookup

PART_BYTES = 2 << 20
BUCKET_BYTES = 2 << 20
SUFFIX_ARRAY_BYTES = 1 << 18
SEGMENT_BYTES = 1 << 15

_CLEANED_SCHEMA = "text string, kept_bytes binary, n_removed long, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove each byte covered by a substring of ``length`` bytes that also occurs in a document with a smaller id.

    Substrings are matched against the input and never span documents. Adds ``removed_spans`` (maximal runs, as input
    byte offsets), ``n_removed`` and ``kept_bytes``. ``text`` becomes the remaining text, minus any partial characters.

    A null text stays null, with empty ``kept_bytes``. Duplicates within a document are kept. Rows are first
    deduplicated by id (see ``deduplicate_by_id``). Rows without an id are excluded from matching and keep their text.
    Empty input produces empty output.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes.")
    docs = deduplicate_by_id(docs)
    texts = docs.filter(has_id()).select(
        col("doc_id").cast("long"), col("text").cast("binary")
    )
    regions = _extract_region_bytes(
        texts, stored(_find_candidate_regions(texts, length))
    )
    schema = "doc_id long, starts array<int>, length int, window binary"
    results = stored(
        map_groups(regions, ["bucket"], partial(_search_bucket, length=length), schema)
    )

    min_doc_id = F.min("doc_id").over(Window.partitionBy("window"))
    cross_part_duplicates = (
        results.filter("window IS NOT NULL")
        .withColumn("earliest", min_doc_id)
        .filter("doc_id > earliest")
    )
    duplicates = results.filter("window IS NULL").unionByName(
        cross_part_duplicates.drop("earliest")
    )
    # Pack start and end into one bigint, which takes a quarter of the space of a struct.
    spans = expr(
        "flatten(collect_list(transform(starts, start -> shiftleft(bigint(start), 32) + start + length)))"
    )
    removals = duplicates.groupBy("doc_id").agg(sort_array(spans).alias("spans"))

    remove_udf = make_block_udf(docs.sparkSession, _remove_spans, _CLEANED_SCHEMA)
    return join_derived_fields(
        docs,
        removals,
        lambda removal: remove_udf(col("text").cast("binary"), removal["spans"]),
    )


# Window partitioning


def _find_candidate_regions(texts: DataFrame, length: int) -> DataFrame:
    """Return the byte ranges covering windows with shared anchors, each with its ``home`` partition key."""
    anchor_words = max(length // 12, 1)
    n_anchors = 2 * text_bytes(texts) // (length - 8 * anchor_words + 2)
    # Anchor collisions only cause extra comparisons, so keep just enough hash bits to make them rare.
    spare_bits = max(64 - n_anchors.bit_length() - 12, 0) // 8 * 8
    extract = partial(
        _extract_anchors,
        length=length,
        anchor_words=anchor_words,
        spare_bits=spare_bits,
    )

    def merge_regions(anchors: Columns) -> Iterator[Columns]:
        anchors = take(anchors, np.lexsort((anchors["start"], anchors["doc_id"])))
        doc_ids = anchors["doc_id"]
        partition_keys = anchors["label"]
        starts = anchors["start"]
        ends = starts + anchors["windows"] + length - 1
        first, last = arrays.find_overlap_groups(
            arrays.segment_ids(arrays.run_offsets(doc_ids, partition_keys)),
            starts,
            ends,
        )
        yield {
            "doc_id": doc_ids[first],
            "home": partition_keys[first],
            "start": starts[first],
            "end": ends[last],
        }

    frequent_keys = find_frequent_keys(texts, extract, _segment_key)
    schema = "doc_id long, home int, start int, end int"
    return map_shared_entries(
        texts, extract, n_anchors, frequent_keys, merge_regions, schema, _segment_key
    )


def _segment_key(anchors: Columns) -> np.ndarray:
    return (
        arrays.splitmix64(
            arrays.splitmix64(anchors["doc_id"]) + anchors["start"] // SEGMENT_BYTES
        )
        & 0x7FFFFFFF
    )


def _extract_anchors(
    batches: Iterator[Columns], length: int, anchor_words: int, spare_bits: int
) -> Iterator[Columns]:
    """Yield one entry per run of consecutive windows sharing an anchor, with its ``start`` and ``windows`` count."""
    for doc_ids, texts in text_blocks(batches, 1 << 16):
        hashes = window_hashes(
            arrays.splitmix64(arrays.unaligned_word_view(texts.data)),
            anchor_words,
            step=8,
        )
        min_hashes = _sliding_minimum(hashes, length - 8 * anchor_words + 1)
        n_windows = np.maximum(np.diff(texts.offsets) - length, 0)
        n_segments = -(-n_windows // SEGMENT_BYTES)

        is_boundary = np.zeros(len(texts.data), bool)
        is_boundary[1 : len(min_hashes)] = min_hashes[1:] != min_hashes[:-1]
        is_boundary[
            np.repeat(texts.offsets[:-1], n_segments)
            + SEGMENT_BYTES * arrays.concat_ranges(0, n_segments)
        ] = True
        is_boundary[texts.offsets[:-1] + n_windows] = True
        bounds = np.flatnonzero(is_boundary)
        rows = arrays.segment_ids(np.searchsorted(bounds, texts.offsets))
        starts = bounds - texts.offsets[rows]
        valid_runs = np.flatnonzero(starts < n_windows[rows])
        yield {
            "key": arrays.splitmix64(min_hashes[bounds[valid_runs]])
            >> spare_bits
            << spare_bits,
            "doc_id": doc_ids[rows[valid_runs]],
            "start": starts[valid_runs].astype(np.int32),
            "windows": (bounds[valid_runs + 1] - bounds[valid_runs]).astype(np.int32),
        }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_region_bytes(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """Extract each region's bytes and assign its ``part`` (``home``, salted if oversized) and that part's ``bucket``."""
    total_bytes = F.sum(col("end") - col("start"))
    n_buckets = (regions.agg(total_bytes).first()[0] or 0) // BUCKET_BYTES + 1
    skewed_keys = (
        regions.groupBy("home")
        .agg(ceil(total_bytes / PART_BYTES).alias("parts"))
        .filter("parts > 1")
    )

    by_document = regions.groupBy("doc_id").agg(
        collect_list(struct("home", "start", "end")).alias("regions")
    )
    by_document = broadcast_if_small(
        by_document.select("doc_id", "regions.home", "regions.start", "regions.end")
    )
    region_expr = "struct(r.home, r.start, substring(text, r.start + 1, r.end - r.start) AS bytes)"
    explode_expr = (
        f"inline(transform(arrays_zip(home, start, end), r -> {region_expr}))"
    )
    region_bytes = texts.join(by_document, "doc_id").selectExpr("doc_id", explode_expr)
    salted_key = xxhash64("home", pmod(xxhash64("doc_id", "start"), "parts"))
    return join_lookup(region_bytes, skewed_keys, ["home"]).select(
        "doc_id",
        "start",
        "bytes",
        col("parts").isNotNull().alias("divided"),
        salted_key.alias("part"),
        pmod(salted_key, lit(n_buckets)).alias("bucket"),
    )


# Window comparison


def _search_bucket(batches: Iterator[Columns], length: int) -> Iterator[Columns]:
    regions = concat_batches(batches)
    order = np.argsort(regions["part"])
    part_offsets = arrays.run_offsets(regions["part"][order])
    sizes = np.diff(arrays.from_binary(regions["bytes"])[1])
    for chunk in arrays.slices_within(
        arrays.segment_sums(sizes[order], part_offsets), SUFFIX_ARRAY_BYTES
    ):
        yield from _find_repeated_spans(
            take(regions, order[part_offsets[chunk.start] : part_offsets[chunk.stop]]),
            length,
        )


def _find_repeated_spans(regions: Columns, length: int) -> Iterator[Columns]:
    """Yield duplicate spans, then each distinct window of salted partitions with its earliest document's offsets."""
    text, offsets = arrays.from_binary(regions["bytes"])
    suffixes = suffix_array(text, length)
    group_ids = np.cumsum(adjacent_common_prefixes(text, suffixes, length) < length)

    region_ids = arrays.segment_ids(offsets)
    is_full_window = suffixes + length <= offsets[1:][region_ids[suffixes]]
    windows = suffixes[is_full_window]
    group_ids = group_ids[is_full_window]
    doc_ids = regions["doc_id"][region_ids[windows]]
    group_offsets = arrays.run_offsets(group_ids)
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )

    def to_doc_offsets(positions: np.ndarray, row_offsets: np.ndarray) -> Columns:
        starts = positions + (regions["start"] - offsets[:-1])[region_ids[positions]]
        return {
            "doc_id": regions["doc_id"][region_ids[positions[row_offsets[:-1]]]],
            "starts": arrays.to_lists(starts, row_offsets),
        }

    duplicates = np.sort(windows[is_duplicate])
    first, last = arrays.find_overlap_groups(
        region_ids[duplicates], duplicates, duplicates + length
    )
    lengths = duplicates[last] + length - duplicates[first]
    yield to_doc_offsets(duplicates[first], np.arange(len(first) + 1)) | {
        "length": lengths,
        "window": pa.nulls(len(first)),
    }

    is_unresolved = ~is_duplicate & regions["divided"][region_ids[windows]]
    positions = windows[is_unresolved]
    row_offsets = arrays.run_offsets(group_ids[is_unresolved])
    for chunk in arrays.slices_within(
        np.full(len(row_offsets) - 1, length), SUFFIX_ARRAY_BYTES
    ):
        bounds = row_offsets[chunk.start : chunk.stop + 1]
        lengths = np.full(chunk.stop - chunk.start, length)
        contents = arrays.to_binary(
            text[arrays.concat_ranges(positions[bounds[:-1]], lengths)],
            arrays.lengths_to_offsets(lengths),
        )
        yield to_doc_offsets(positions[bounds[0] : bounds[-1]], bounds - bounds[0]) | {
            "length": lengths,
            "window": contents,
        }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Remove the given spans from each text. Spans must be sorted and may overlap."""
    block = Texts.of(texts)
    rows = np.repeat(
        np.arange(len(block)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = block.offsets[rows] + np.divmod(spans.flatten().to_numpy(), 1 << 32)
    ends = np.maximum.accumulate(ends)
    first, last = arrays.find_overlap_groups(rows, starts, ends)
    rows = rows[first]
    starts = starts[first]
    ends = ends[last]

    bounds = np.sort(
        np.concatenate([block.offsets[:-1], starts, ends, block.offsets[1:] - 1])
    ).tolist()
    fragments = [block.data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    offsets = np.searchsorted(rows, np.arange(len(block) + 1))
    fragments_by_row = [
        fragments[offsets[row] + row : offsets[row + 1] + row + 1]
        for row in range(len(block))
    ]
    decoded = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in fragments_by_row
    ]
    return {
        "text": pa.array(decoded, mask=texts.is_null().to_numpy(zero_copy_only=False)),
        "kept_bytes": [b"".join(parts) for parts in fragments_by_row],
        "n_removed": arrays.segment_sums(ends - starts, offsets),
        "removed_spans": arrays.to_spans(
            rows, starts - block.offsets[rows], ends - block.offsets[rows], len(block)
        ),
    }
