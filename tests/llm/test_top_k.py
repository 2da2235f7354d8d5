"""Tests for top-k inner-product search against a brute-force reference."""

import math
import operator

import numpy as np
import pytest

from scalehouse.llm.top_k import quantise_embeddings, top_inner_products

SCHEMA = "vec_id long, embedding array<double>, score string, band string"


def search(spark, rows, query_stride, k):
    vectors = quantise_embeddings(
        spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)
    )
    return sorted(
        map(
            tuple,
            top_inner_products(
                vectors.filter(f"vec_id % {query_stride} = 0"), vectors, k
            ).collect(),
        )
    )


def brute_force_top_k(rows, query_stride, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    hits = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        products = {
            vec_id: sum(map(operator.mul, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors.keys() - {query_id}
        }
        scores = {
            vec_id: min(product, 2**63 - 1) for vec_id, product in products.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return hits


@pytest.mark.parametrize("bounds", ["spark", "cramped"])
def test_top_k_matches_brute_force_with_ties_and_edge_case_vectors(
    spark, request, bounds
):
    request.getfixturevalue(bounds)
    rng = np.random.default_rng(12)
    matrix = (
        rng.standard_normal((600, 12))
        * np.geomspace(1, 0.1, 12)
        * rng.lognormal(0, 1, (600, 1))
    )
    matrix[::3] = 4 * matrix[0]
    valid_rows = [
        *enumerate(matrix.tolist()),
        (700, [0.0] * 12),
        (710, []),
        (720, [-0.0001, 3.0]),
        (-10, [2e5] * 12),
    ]
    valid_rows += [(730, [1e9, -1e9]), (731, [2e9])]
    invalid_rows = [
        (800, None),
        (810, [1.0, None]),
        (820, [math.nan]),
        (830, [-math.inf]),
        (None, [9.0]),
    ]
    assert search(
        spark, valid_rows + valid_rows[:40] + invalid_rows, 10, 5
    ) == brute_force_top_k(valid_rows, 10, 5)


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1.0]), (1, [-1.0]), (2, [-0.5])]
    assert search(spark, rows, 100, 10) == [(0, 1, 2, -524288), (0, 2, 1, -1048576)]
