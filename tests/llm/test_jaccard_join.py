"""Test near-duplicate grouping against the brute-force reference implementation."""

import random

import numpy as np
import pytest

from scalehouse.llm.components import component_roots
from scalehouse.llm.jaccard_join import choose_prefix_matches, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_near_duplicate_texts,
    assign_doc_ids,
    with_duplicate_and_null_ids,
)


def collect_duplicate_groups(spark, rows, *args):
    rows_by_id = collect_by_id(
        near_duplicate_groups(make_documents_df(spark, rows), *args)
    )
    return {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in rows_by_id.items()
    }


def make_text_variants(prefix, length, *edit_positions):
    """Return one variant of a synthetic text per list in ``edit_positions``, with unique words at those positions."""
    return [
        " ".join(
            (
                f"{prefix}{position}x{variant_no}"
                if position in positions
                else f"{prefix}{position}"
            )
            for position in range(length)
        )
        for variant_no, positions in enumerate(edit_positions)
    ]


def test_groups_match_brute_force_at_threshold_and_with_duplicate_and_null_ids(spark):
    at_threshold = ["a b c d e f g", "A b c d e f g h"]
    below_threshold = ["p q r s t u", "p q r s t u v"]
    rows = assign_doc_ids(
        at_threshold + below_threshold + generate_near_duplicate_texts(seed=1)
    )
    actual = collect_duplicate_groups(spark, with_duplicate_and_null_ids(rows))
    assert actual == brute_force.near_duplicate_groups(rows, 5, 75) | {
        None: (None, None)
    }
    assert [actual[doc_id][1] for doc_id, _ in rows[:4]] == [
        rows[0][0],
        rows[0][0],
        rows[2][0],
        rows[3][0],
    ]


@pytest.mark.usefixtures("cramped")
def test_groups_match_brute_force_on_large_corpus_code_paths(spark):
    rows = assign_doc_ids(generate_near_duplicate_texts(seed=2, families=30))
    assert collect_duplicate_groups(
        spark, rows, 2, 80
    ) == brute_force.near_duplicate_groups(rows, 2, 80)


@pytest.mark.parametrize("divided", [False, True])
def test_groups_match_brute_force_for_variants_near_threshold(spark, request, divided):
    if divided:
        request.getfixturevalue("cramped")
    rng = random.Random(4)
    texts = make_text_variants("w", 100, [25], [94], [10, 95])
    for group in range(150):
        length = rng.randrange(60, 140)
        edit_positions = [
            rng.sample(range(length), rng.randrange(1, 4))
            for _ in range(rng.randrange(3, 7))
        ]
        texts += make_text_variants(f"g{group}w", length, *edit_positions)
    rows = assign_doc_ids(texts)
    actual = collect_duplicate_groups(spark, rows)
    expected = brute_force.near_duplicate_groups(rows, 5, 75)
    assert actual == expected
    assert {actual[doc_id][1] for doc_id, _ in rows[:3]} == {rows[0][0]}


def test_prefix_extends_over_short_posting_lists_and_stops_before_long_ones():
    short_postings = np.ones(80, int)
    skewed_postings = np.repeat([1, 10_000], [6, 74])
    offsets = np.array([0, 80, 160])
    sizes = np.array([100, 100])
    matches = choose_prefix_matches(
        np.hstack([short_postings, skewed_postings]), offsets, sizes, 75
    )
    assert matches[0] > 1 and matches[1] == 1


def test_connected_components_resolve_long_chains(spark):
    path = random.Random(3).sample(range(100, 140), 40)
    edges = [*zip(range(1, 20), range(19)), *zip(path, path[1:]), (500, 500)]
    roots = dict(
        component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 20), 0) | dict.fromkeys(range(101, 140), 100)
