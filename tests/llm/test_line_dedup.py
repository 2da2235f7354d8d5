"""Tests for line deduplication against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scalehouse.llm.line_dedup import sort_rarest_first, remove_similar_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    generate_near_duplicate_texts,
    assign_doc_ids,
    generate_words,
    with_duplicate_and_null_ids,
)


def assert_matches_brute_force(actual, rows, percent):
    removed = brute_force.removed_lines(rows, percent)
    assert {doc_id: row["removed_lines"] for doc_id, row in actual.items()} == removed
    for doc_id, text in rows:
        expected_text = text and "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed[doc_id]
        )
        assert (
            actual[doc_id]["text"] == expected_text
            and actual[doc_id]["line"] == "extra"
        )
        assert actual[doc_id]["emptied"] == bool(
            removed[doc_id] and not expected_text.encode().strip()
        )


def test_removes_later_lines_at_or_above_threshold_with_duplicate_and_null_ids(spark):
    chain = ["a b c d", "D c b a e\nx y z\n\nx y z w\nX Y Z", "a b c d e f"]
    rng = random.Random(4)
    originals = [generate_words(rng, 30, 10**6) for _ in range(200)]
    single_match_texts = [
        " ".join(words) + "\n" + " ".join(apply_random_edits(rng, words, 6))
        for words in originals
    ]
    rows = assign_doc_ids(
        chain + single_match_texts + generate_near_duplicate_texts(seed=4)
    )
    actual = collect_by_id(
        remove_similar_lines(
            make_documents_df(spark, with_duplicate_and_null_ids(rows))
        )
    )
    assert [actual[doc_id]["text"] for doc_id, _ in rows[:3]] == [
        "a b c d",
        "x y z\n\nx y z w",
        "",
    ]
    assert actual.pop(None)["removed_lines"] == []
    assert_matches_brute_force(actual, rows, 80)


@pytest.mark.usefixtures("cramped")
def test_matches_lines_exceeding_signature_capacity_with_small_size_limits(spark):
    rng = random.Random(5)
    long_line = generate_words(rng, 900, vocabulary=10**6)
    long_lines = [
        " ".join(apply_random_edits(rng, long_line, edits))
        for edits in range(100, 1100, 100)
    ]
    short_lines = [
        "\n".join(
            " ".join(generate_words(rng, rng.randrange(9), 30)) for _ in range(10)
        )
        for _ in range(40)
    ]
    rows = assign_doc_ids(
        long_lines + short_lines + generate_near_duplicate_texts(seed=5)
    )
    assert_matches_brute_force(
        collect_by_id(remove_similar_lines(make_documents_df(spark, rows), 60)),
        rows,
        60,
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 2**30]),
            st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1),
        )
    )
)
@settings(deadline=None, database=None)
def test_word_order_is_consistent_for_nearly_equal_hashes(words):
    lines, hashes = (
        np.array(sorted(words, key=lambda word: word[0]), np.int64)
        .reshape(-1, 2)
        .T.copy()
    )
    expected = sorted(
        words, key=lambda word: (word[0], 127 * (word[1] % 3), word[1] % 2**64)
    )
    assert sort_rarest_first(
        lines, (127 * (hashes % 3)).astype(np.uint8), hashes
    ).tolist() == [key for _, key in expected]
