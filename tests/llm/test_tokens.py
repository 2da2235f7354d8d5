"""Tests for tokenization, packing, byte-level BPE and token files, using reference libraries and exact round trips."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scalehouse.llm import bpe, packing, tokenizing
from scalehouse.llm.huffman import code_lengths
from scalehouse.llm.queries import MULTILINGUAL_RANKS, TOKENIZER
from scalehouse.llm.token_files import read_code, read_token_files, write_token_files
from scalehouse.llm.tokenizing import get_tokenizer_path, with_token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_near_duplicate_texts,
    assign_doc_ids,
    with_duplicate_and_null_ids,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "a",
    "Word",
    "'s",
    "'",
    "é",
    "12",
    ".",
    "東",
]


def generate_word_boundary_texts(count):
    """Generate random texts that cover every kind of word boundary."""
    rng = random.Random(8)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def encode_with_reference_tokenizer(rows, eos_id, name=TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id])
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rows = assign_doc_ids(EDGE_CASE_TEXTS + generate_word_boundary_texts(3000))
    actual = collect_by_id(
        with_token_ids(make_documents_df(spark, rows), get_tokenizer_path(name), 7)
    )
    assert {
        doc_id: unpack_token_ids(row["ids"]) for doc_id, row in actual.items()
    } == dict(encode_with_reference_tokenizer(rows, 7, name))


def test_token_ids_are_correct_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 500)
    with open(get_tokenizer_path(TOKENIZER), encoding="utf-8") as tokenizer_file:
        encoder = tokenizing._BroadcastTokenizer(tokenizer_file.read()).encoder
    rows = assign_doc_ids(generate_word_boundary_texts(500))
    for (_, text), (_, expected) in zip(rows, encode_with_reference_tokenizer(rows, 0)):
        assert encoder.encode(pa.array([text]))[0].tolist() == expected[:-1]


@given(st.lists(st.integers(1, 16), max_size=60))
@settings(deadline=None, database=None)
def test_best_fit_selects_fullest_window_with_enough_capacity(lengths):
    remaining = {}
    for length, (window, offset) in zip(lengths, packing.best_fit(lengths, 16)):
        best_capacity = min(
            (capacity for capacity in remaining.values() if capacity >= length),
            default=16,
        )
        assert 16 - offset == remaining.get(window, 16) == best_capacity
        remaining[window] = best_capacity - length


@pytest.mark.usefixtures("cramped")
def test_every_token_is_packed_once_without_gaps_and_with_little_padding(spark):
    rows = with_duplicate_and_null_ids(
        assign_doc_ids(generate_near_duplicate_texts(seed=9))
    )
    packed = packing.pack_documents(
        with_token_ids(
            make_documents_df(spark, rows), get_tokenizer_path(TOKENIZER), 1
        ),
        256,
    )
    pieces = packed.toArrow().sort_by("offset").to_pylist()
    assert Counter(
        (p["doc_id"], p["start"], p["doc_tokens"], *unpack_token_ids(p["ids"]))
        for p in pieces
    ) == Counter(
        (doc_id, start, len(ids), *ids[start : start + 256])
        for doc_id, ids in encode_with_reference_tokenizer(rows, 1)
        for start in range(0, len(ids), 256)
    )

    sequences = defaultdict(list)
    for piece in pieces:
        assert (piece["offset"], piece["length"]) == (
            len(sequences[piece["sequence_id"]]),
            len(piece["ids"]) // 4,
        )
        sequences[piece["sequence_id"]] += unpack_token_ids(piece["ids"])
    assert max(map(len, sequences.values())) == 256 and sum(
        map(len, sequences.values())
    ) > 0.97 * 256 * len(sequences)

    padded = {
        key: ids + [9] * (256 - len(ids)) * (len(ids).bit_count() > 1)
        for key, ids in sequences.items()
    }
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in packing.assemble_sequences(packed, 256, 9).collect()
    } == padded


@pytest.mark.parametrize("bounds", ["spark", "cramped"])
def test_bpe_matches_tiktoken_and_round_trips(spark, request, bounds):
    request.getfixturevalue(bounds)
    ranks = bpe.read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    recent_unicode_texts = [
        f"a{char}'s 1{char}2 ({char}) {char}'t"
        for char in "\u088f\u0c5c\U00011de0\U000323b0\uffff"
    ]
    rows = with_duplicate_and_null_ids(
        assign_doc_ids(
            generate_near_duplicate_texts(seed=10)
            + generate_word_boundary_texts(1000)
            + recent_unicode_texts
        )
    )
    actual = bpe.decode_documents(
        bpe.encode_documents(make_documents_df(spark, rows), ranks), ranks
    ).collect()
    assert Counter(
        (row.doc_id, bytes(row.decoded), *unpack_token_ids(row.ids)) for row in actual
    ) == Counter(
        (doc_id, (text or "").encode(), *reference.encode_ordinary(text or ""))
        for doc_id, text in rows
    )


def test_pretokenization_matches_tiktoken_for_every_character():
    ranks = bpe.read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s".join(chars[start : start + 64]) + "'s"
        for start in range(0, len(chars), 64)
    ]
    pretokenized = bpe._pretokenize(
        pa.array(texts), regex.compile(bpe.SPLIT_PATTERN), bpe._unsupported_char_class()
    )
    for text, words in zip(texts, pretokenized, strict=True):
        ids = [
            token for word in words for token in bpe.encode_word(word.encode(), ranks)
        ]
        assert ids == reference.encode_ordinary(text)


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=7))
@settings(deadline=None, database=None)
def test_huffman_code_lengths_are_optimal_with_and_without_length_limit(counts):
    valid_lengths = (
        lengths
        for lengths in product((1, 2, 3), repeat=len(counts))
        if sum(2.0**-n for n in lengths) <= 1
    )
    limited_lengths = code_lengths(np.array(counts), 3)
    assert limited_lengths.max() <= 3 and np.sum(2.0**-limited_lengths) == 1
    assert limited_lengths @ counts == min(
        np.dot(lengths, counts) for lengths in valid_lengths
    )

    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert code_lengths(np.array(counts), 20) @ counts == cost


def test_token_files_are_sorted_by_doc_id_and_blocks_decode_independently(
    spark, tmp_path
):
    rows = assign_doc_ids(generate_near_duplicate_texts(seed=11))
    path = str(tmp_path / "tokens")
    docs = make_documents_df(spark, with_duplicate_and_null_ids(rows))
    write_token_files(
        docs,
        path,
        get_tokenizer_path(TOKENIZER),
        2,
        max_bits=9,
        block_ids=16,
        shard_ids=5000,
    )
    expected = encode_with_reference_tokenizer(rows, 2)
    starts = accumulate((len(ids) for _, ids in expected), initial=0)
    assert sorted(
        (*row[:3], unpack_token_ids(row.ids))
        for row in read_token_files(spark, path).collect()
    ) == [
        (doc_id, start, len(ids), ids) for (doc_id, ids), start in zip(expected, starts)
    ]

    files = sorted(
        tmp_path.glob("tokens/documents/*/*.parquet"),
        key=lambda file: int(file.parent.name[6:]),
    )
    written = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert len(files) > 3 and [row["doc_id"] for row in written] == [
        doc_id for doc_id, _ in rows
    ]
    code = read_code(spark, path)
    long_doc = next(row for row in written if 64 < row["n_tokens"] < 1000)
    block = code.decode(
        np.frombuffer(long_doc["bits"], np.uint8),
        np.array(long_doc["checkpoints"][2:3]),
        np.array([16]),
    )
    assert (
        code.lengths.max() == 9
        and block.tolist() == dict(expected)[long_doc["doc_id"]][32:48]
    )


def test_token_files_support_single_distinct_token_id(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, [(4, None), (3, "")]),
        str(tmp_path / "t"),
        get_tokenizer_path(TOKENIZER),
        2,
    )
    actual = read_token_files(spark, str(tmp_path / "t")).collect()
    assert sorted(
        (row.doc_id, row.start, unpack_token_ids(row.ids)) for row in actual
    ) == [(3, 0, [2]), (4, 1, [2])]


def test_invalid_utf8_is_tokenized_as_replacement_characters(spark):
    # The text intentionally contains invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF2062' AS STRING) AS text")
    actual = (
        with_token_ids(docs, get_tokenizer_path(TOKENIZER), 2).select("ids").first()
    )
    assert [(1, unpack_token_ids(actual.ids))] == encode_with_reference_tokenizer(
        [(1, "a\ufffd b")], 2
    )
