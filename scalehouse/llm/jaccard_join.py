"""Near-duplicate document detection using an exact Jaccard join on word shingles with adaptive prefix filtering.

When shingles are sorted in a global order, rarest first, two documents that share ``overlap`` shingles share at
least ``m`` among the first ``size - overlap + m`` of each (Wang, Li and Feng, 2012). A longer prefix produces more
postings but fewer candidates, so ``m`` is chosen per document.

A cluster of near duplicates would generate a quadratic number of candidates. To avoid this, each document is first
compared with the leaders of its posting lists, which connects the cluster at linear cost. An exhaustive search then
covers only pairs in different components, using bitmap signatures to prune false positives before verification.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from scalehouse.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_lists,
)
from scalehouse.llm.components import component_roots
from scalehouse.llm.corpus import (
    has_id,
    id_and_text,
    deduplicate_by_id,
    stored,
    join_derived_fields,
)
from scalehouse.llm.repeats import find_frequent_keys, map_shared_entries
from scalehouse.llm.tasks import Columns, map_batches, take, text_blocks
from scalehouse.llm.texts import Texts, window_hashes
from scalehouse.operators.joins import broadcast_if_small, join_lookup
from scalehouse.runtime import reliable_checkpoint

MAX_MATCHES = 8
LEADERS_TRIED = 2
LIST_PART = 2048
SIGNATURE_WORDS = 8

# Per-shingle cost of verifying a candidate, relative to the cost of reading one posting.
_VERIFY_COST = 0.05
_POSTING_COLUMNS = ("doc_id", "size", "matches", "position")


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    Each document is represented by its distinct shingles of ``width`` words, with ASCII letters lowercased. Shorter
    texts produce a single shingle. Two documents are connected if the Jaccard similarity of their shingle sets is at
    least ``percent``. Shingles are compared by 64-bit hash.

    Null or blank texts have no shingles and match nothing. Rows are deduplicated by id (see ``deduplicate_by_id``).
    Rows without an id get null in both columns. Empty input returns an empty DataFrame.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1.")
    docs = deduplicate_by_id(docs)
    texts = id_and_text(docs.filter(has_id()))
    members = _group_identical_sets(texts, width)
    duplicate_ids = broadcast_if_small(
        members.filter(col("doc_id") != col("component_id")).select("doc_id")
    )

    extract_shingles = partial(_shingle_entries, width=width)
    sets = map_shared_entries(
        texts.join(duplicate_ids, "doc_id", "left_anti"),
        extract_shingles,
        members.agg(F.sum("n_shingles")).first()[0] or 0,
        find_frequent_keys(texts, extract_shingles),
        partial(_ordered_sets, percent=percent),
        "doc_id long, size long, matches int, shared array<long>, signature array<long>",
    )
    sets = stored(sets)
    postings = _prefix_postings(sets, percent)

    leader_roots = component_roots(
        _verify_candidates(_leader_candidates(postings, percent), sets, percent)
    )
    postings = _relabel_with_roots(
        postings.withColumn("component_id", col("doc_id")), leader_roots, "component_id"
    )
    edges = _verify_candidates(_remaining_candidates(postings, percent), sets, percent)
    merged_roots = component_roots(
        _relabel_with_roots(
            _relabel_with_roots(edges, leader_roots, "doc_id"),
            leader_roots,
            "other_doc_id",
        )
    )
    return join_derived_fields(
        docs,
        _relabel_with_roots(
            _relabel_with_roots(members, leader_roots, "component_id"),
            merged_roots,
            "component_id",
        ),
        _result_struct,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, plus all rows without an id."""
    docs = deduplicate_by_id(docs)
    groups = near_duplicate_groups(docs.select("doc_id", "text"), width, percent)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").to(
        docs.schema
    )


def choose_prefix_matches(
    list_lengths: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return the number of required prefix matches that minimises the estimated cost for each document.

    ``list_lengths`` holds the number of other documents containing each shared shingle, rarest first. The cost of a
    prefix is the total length of its posting lists. Every ``m`` postings yield at most one candidate, whose
    verification cost is proportional to the set size.
    """
    matches = np.arange(1, MAX_MATCHES + 1)
    n_shared = np.diff(offsets)[:, None]
    prefix_lengths = np.minimum(
        n_shared + (-percent * sizes[:, None]) // 100 + matches, n_shared
    )
    cumulative_lengths = lengths_to_offsets(list_lengths)
    n_postings = (
        cumulative_lengths[offsets[:-1, None] + prefix_lengths]
        - cumulative_lengths[offsets[:-1, None]]
    )
    return matches[
        np.argmin(
            n_postings + _VERIFY_COST * sizes[:, None] * (n_postings // matches), axis=1
        )
    ]


# Shingle sets


def _shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and their offsets."""
    words = texts.words()
    word_counts = np.diff(words.offsets)
    pad_width = width - 1
    # Zero-pad each text so that windows never cross into the next one and short texts still fill a window.
    padded = np.insert(
        texts.lower().hashes(words.starts, words.ends),
        np.repeat(words.offsets[1:], pad_width),
        0,
    )
    n_windows = np.maximum(word_counts - pad_width, word_counts > 0)
    shingles = splitmix64(
        window_hashes(padded, width)[
            concat_ranges(
                words.offsets[:-1] + pad_width * np.arange(len(texts)), n_windows
            )
        ]
    )
    offsets = lengths_to_offsets(n_windows)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_idx = run_offsets(segment_ids(offsets), shingles)[:-1]
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _shingle_entries(batches: Iterator[Columns], width: int) -> Iterator[Columns]:
    for doc_ids, texts in text_blocks(batches):
        shingles, offsets = _shingle_sets(texts, width)
        sizes = np.diff(offsets).astype(np.int32)
        yield {
            "key": shingles,
            "doc_id": np.repeat(doc_ids, sizes),
            "size": np.repeat(sizes, sizes),
        }


def _group_identical_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id with an identical shingle set."""

    def compute_fingerprints(batches: Iterator[Columns]) -> Iterator[Columns]:
        for doc_ids, block in text_blocks(batches):
            shingles, offsets = _shingle_sets(block, width)
            hash_sums = {
                "low": segment_sums(shingles, offsets),
                "high": segment_sums(splitmix64(shingles), offsets),
            }
            yield {"doc_id": doc_ids, "n_shingles": np.diff(offsets), **hash_sums}

    fingerprints = stored(
        map_batches(
            texts,
            compute_fingerprints,
            "doc_id long, n_shingles long, low long, high long",
        )
    )
    groups = (
        fingerprints.filter("n_shingles > 0")
        .groupBy("low", "high")
        .agg(F.min("doc_id").alias("first"), count("*"))
    )
    with_min_id = join_lookup(
        fingerprints,
        groups.filter(col("count(1)") > 1).select("low", "high", "first"),
        ["low", "high"],
    )
    return with_min_id.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("component_id")
    )


def _ordered_sets(entries: Columns, percent: int) -> Iterator[Columns]:
    """Yield each document's shared shingles, rarest first, skipping documents with too few to meet the threshold."""
    _, doc_idx, n_shared = np.unique(
        entries["doc_id"], return_inverse=True, return_counts=True
    )
    entries = take(
        entries,
        np.flatnonzero(
            100 * n_shared[doc_idx] >= percent * entries["size"].astype(np.int64)
        ),
    )
    entries = take(
        entries, np.lexsort((entries["key"], entries["count"], entries["doc_id"]))
    )
    offsets = run_offsets(entries["doc_id"])
    sizes = entries["size"][offsets[:-1]].astype(np.int64)
    # Each shingle flips one bit, so the signatures' Hamming distance is a lower bound on the symmetric difference.
    signatures = np.zeros((len(sizes), SIGNATURE_WORDS), np.int64)
    word, bit = np.divmod(entries["key"], 64)
    np.bitwise_xor.at(
        signatures.ravel(),
        segment_ids(offsets) * SIGNATURE_WORDS + word % SIGNATURE_WORDS,
        1 << bit,
    )
    yield {
        "doc_id": entries["doc_id"][offsets[:-1]],
        "size": sizes,
        "matches": choose_prefix_matches(entries["count"] - 1, offsets, sizes, percent),
        "shared": to_lists(entries["key"], offsets),
        "signature": to_lists(
            signatures.ravel(), SIGNATURE_WORDS * np.arange(len(offsets))
        ),
    }


def _prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Return one posting per shared prefix shingle. Unshared shingles are the rarest and take the first positions."""
    prefix_length = expr(
        f"size(shared) - ({percent} * size + 99) DIV 100 + matches"
    ).cast("int")
    prefixes = sets.select(
        "doc_id",
        "size",
        "matches",
        "signature",
        (col("size") - F.size("shared")).alias("unshared"),
        F.slice("shared", 1, prefix_length).alias("prefix"),
    )
    postings = prefixes.select("*", posexplode("prefix").alias("index", "shingle"))
    return postings.withColumn("position", col("unshared") + col("index")).drop(
        "prefix", "index"
    )


# Candidate generation


def _leader_candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each document with its most frequent leaders. A posting list's leader has the lowest prefix position."""
    leader = F.min(struct("position", "doc_id", "size", "matches"))
    list_stats = (
        postings.groupBy("shingle")
        .agg(leader.alias("best"), count("*").alias("length"))
        .filter("length > 1")
    )
    leaders = list_stats.select(
        "shingle",
        *(col("best")[name].alias(f"other_{name}") for name in _POSTING_COLUMNS),
    )
    posting_pairs = join_lookup(postings, leaders, ["shingle"], "inner").filter(
        "doc_id != other_doc_id"
    )
    rank_window = Window.partitionBy("doc_id").orderBy(desc("count"), "other_doc_id")
    pairs = _filter_by_prefix_overlap(
        posting_pairs, col("doc_id"), col("other_doc_id"), percent
    )
    ranked = pairs.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= LEADERS_TRIED)


def _remaining_candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Return all cross-component candidates, probing only from outside each posting list's largest component."""
    component_stats = postings.groupBy("shingle", "component_id").agg(
        count("*").alias("n"), F.min("size").alias("size")
    )
    list_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("n", "component_id"))["component_id"].alias("largest"),
        F.min("size").alias("least_size"),
        ceil(F.sum("n") / LIST_PART).alias("parts"),
        count("*").alias("components"),
    )
    eligible = join_lookup(
        postings,
        list_stats.filter("components > 1").drop("components"),
        ["shingle"],
        "inner",
    )
    eligible = eligible.filter(
        _passes_position_filter(
            "position", "size", "least_size", col("matches"), percent
        )
    )

    probe_postings = eligible.filter("component_id != largest").select(
        "*", _explode_salts()
    )
    other_postings = eligible.select(
        "shingle",
        _salt_by_doc_id(),
        *(
            col(name).alias(f"other_{name}")
            for name in (*_POSTING_COLUMNS, "component_id", "unshared", "signature")
        ),
    )
    hamming_terms = (
        f"bit_count(signature[{word}] ^ other_signature[{word}])"
        for word in range(SIGNATURE_WORDS)
    )
    min_distance = " + ".join(["unshared", "other_unshared", *hamming_terms])
    signature_filter = (
        f"{100 + percent} * ({min_distance}) <= {100 - percent} * (size + other_size)"
    )
    posting_pairs = probe_postings.join(other_postings, ["shingle", "part"]).filter(
        signature_filter
    )
    posting_pairs = posting_pairs.filter(
        "other_component_id = largest OR other_component_id < component_id"
    )
    # Normalise the id order: a pair appears once per list, but its order depends on that list's largest component.
    return _filter_by_prefix_overlap(
        posting_pairs,
        greatest("doc_id", "other_doc_id"),
        least("doc_id", "other_doc_id"),
        percent,
    )


def _salt_by_doc_id() -> Column:
    return pmod(xxhash64("doc_id"), "parts").alias("part")


def _explode_salts() -> Column:
    return explode(sequence(lit(0), col("parts") - 1)).alias("part")


def _passes_position_filter(
    position: str, size: str, other_size: str, matches: Column, percent: int
) -> Column:
    """Check if ``position`` can hold one of the first ``matches`` shared shingles of similar sets of these sizes."""
    max_overlap = col(size) - col(position) + matches - 1
    return (100 + percent) * least(max_overlap, size) >= percent * (
        col(size) + col(other_size)
    )


def _filter_by_prefix_overlap(
    posting_pairs: DataFrame, first: Column, second: Column, percent: int
) -> DataFrame:
    """Return the id pairs ``(first, second)`` whose prefix overlap meets the lower of their required match counts."""
    matches = least("matches", "other_matches")
    min_overlap = expr(
        f"({percent} * (size + other_size) + {99 + percent}) DIV {100 + percent}"
    )
    return (
        posting_pairs.filter(
            _passes_position_filter("position", "size", "other_size", matches, percent)
        )
        .filter(
            _passes_position_filter(
                "other_position", "other_size", "size", matches, percent
            )
        )
        .groupBy(
            first.alias("doc_id"),
            second.alias("other_doc_id"),
            least(matches, min_overlap).alias("required"),
        )
        .count()
        .filter(col("count") >= col("required"))
    )


# Verification and component labelling


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the candidates whose full sets meet the threshold. The join is salted to handle skew on leaders."""
    pairs = reliable_checkpoint(candidates.select("doc_id", "other_doc_id"))
    salt_counts = pairs.groupBy("other_doc_id").agg(
        ceil(count("*") / LIST_PART).alias("parts")
    )
    pairs = join_lookup(pairs, salt_counts, ["other_doc_id"]).select(
        *pairs.columns, _salt_by_doc_id()
    )
    other_sets = sets.select(
        *(col(name).alias(f"other_{name}") for name in ("doc_id", "size", "shared"))
    )
    other_sets = other_sets.join(
        broadcast_if_small(salt_counts), "other_doc_id"
    ).select("*", _explode_salts())
    set_pairs = sets.join(broadcast_if_small(pairs), "doc_id").join(
        other_sets, ["other_doc_id", "part"]
    )
    overlap = F.size(array_intersect("shared", "other_shared")).cast("long")
    is_similar = (100 + percent) * overlap >= percent * (
        col("size") + col("other_size")
    )
    return set_pairs.filter(is_similar).select("doc_id", "other_doc_id")


def _relabel_with_roots(rows: DataFrame, roots: DataFrame, name: str) -> DataFrame:
    """Replace each id in column ``name`` with its component root, if it has one."""
    with_root = join_lookup(rows, roots.withColumnRenamed("node", name), [name])
    return with_root.withColumn(name, coalesce("root", name)).drop("root")


def _result_struct(member: Column) -> Column:
    return struct(
        member["n_shingles"].alias("n_shingles"),
        member["component_id"].alias("component_id"),
    )
