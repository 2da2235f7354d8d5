"""Tests for suffix arrays and substring deduplication against a brute-force reference."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scalehouse.llm.substring_dedup import remove_repeated_passages
from scalehouse.llm.suffix_array import adjacent_common_prefixes, suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_near_duplicate_texts,
    assign_doc_ids,
    with_duplicate_and_null_ids,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"ab" * 9, b"b" * 20, b"\xff"]), max_size=40
).map(b"".join)


@given(REPETITIVE_BYTES | st.binary(max_size=200), st.integers(1, 70))
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffixes = suffix_array(text, depth)
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(data))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert adjacent_common_prefixes(text, suffixes, depth).tolist() == expected_lcp


def extract_removals(rows_by_id):
    return {
        doc_id: (
            [tuple(span.values()) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for doc_id, row in rows_by_id.items()
    }


def test_removes_passages_only_from_later_documents_with_duplicate_and_null_ids(spark):
    passage = "".join(f"{i:02}" for i in range(25))
    cases = [
        f"é{passage} {passage}",
        f"<{passage[:49]}>",
        passage[:30],
        passage[30:],
        f"(©{passage})",
    ]
    rows = assign_doc_ids(cases + generate_near_duplicate_texts(seed=6))
    actual = collect_by_id(
        remove_repeated_passages(
            make_documents_df(spark, with_duplicate_and_null_ids(rows))
        )
    )
    assert [actual[doc_id]["n_removed"] for doc_id, _ in rows[:5]] == [0, 0, 0, 0, 51]
    assert (actual[rows[4][0]]["text"], actual[rows[4][0]]["kept_bytes"]) == (
        "()",
        b"(\xc2)",
    )
    assert actual.pop(None)["n_removed"] == 0
    assert extract_removals(actual) == brute_force.repeated_passages(rows, 50)
    assert all(
        actual[doc_id]["text"] == text
        for doc_id, text in rows
        if not actual[doc_id]["n_removed"]
    )


@pytest.mark.usefixtures("cramped")
def test_removed_passages_match_brute_force_with_small_size_limits(spark):
    rows = assign_doc_ids(generate_near_duplicate_texts(seed=7))
    actual = collect_by_id(remove_repeated_passages(make_documents_df(spark, rows), 21))
    assert extract_removals(actual) == brute_force.repeated_passages(rows, 21)
