"""Tests for the CRF against exhaustive enumeration and for the toxicity tagger on held-out documents."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from scalehouse.llm.crf import Crf, forward_backward
from scalehouse.llm.queries import toxicity_scores
from scalehouse.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_input_column,
    assign_doc_ids,
    generate_words,
    with_duplicate_and_null_ids,
)

# Synthetic insults used as test data.
INSULTS = ["grôxwit", "grôxling", "grôxhead", "zzyphfool"]


@pytest.mark.parametrize("size", [1, 2, 7, 10])
def test_marginals_match_exhaustive_enumeration(size):
    emissions = np.random.default_rng(size).normal(0, 3, size)
    is_start = np.isin(np.arange(size), [0, 4, 5])
    labellings = np.array(list(product((0, 1), repeat=size)))
    pairs = (labellings[:, :-1] * labellings[:, 1:]) @ ~is_start[1:]
    potentials = np.exp(labellings @ emissions + 1.5 * pairs)
    marginals, expected_pairs, log_partition = forward_backward(
        emissions, is_start, 1.5
    )
    assert marginals == pytest.approx(potentials @ labellings / potentials.sum())
    assert expected_pairs == pytest.approx(potentials @ pairs / potentials.sum())
    assert log_partition == pytest.approx(np.log(potentials.sum()))


def test_crf_learns_context_dependent_toxicity():
    words = np.tile([0, 1, 0, 0, 2, 1, 0], 50)
    labels = np.tile([0, 0, 0, 0, 1, 1, 0], 50).astype(bool)
    features = np.arange(3)[:, None]
    is_start = np.arange(len(words)) % 7 == 0
    crf = Crf.fit(features, 3, words, is_start, labels)
    assert crf.coupling > 0 and np.array_equal(
        crf.marginals(features, words, is_start) > 0.5, labels
    )


@pytest.mark.parametrize(
    "columns", [("doc_id", "toxic"), ("doc_id", "toxic", "toxic_spans")]
)
def test_learns_spans_and_scores_from_document_or_span_labels(spark, columns):
    rng = random.Random(13)
    rows = []
    labels = [(None, 1, None), (0, None, None)]
    for doc_id in range(400):
        prefix = " ".join(generate_words(rng, 40))
        insult = " ".join(rng.sample(INSULTS, 2)) * (doc_id % 4 == 0)
        rows.append((doc_id, f"{prefix} {insult} {' '.join(generate_words(rng, 9))}"))
        labels.append(
            (
                doc_id,
                int(bool(insult)),
                [(len(prefix) + 1, len(prefix) + 1 + len(insult))] * bool(insult),
            )
        )
    labels_df = spark.createDataFrame(
        labels,
        "doc_id long, toxic int, toxic_spans array<struct<start: int, end: int>>",
    )
    model = train_toxicity_model(
        make_documents_df(spark, rows + rows[:9] + [(1, None)]),
        labels_df.select(*columns),
    )

    toxic_texts = [
        "🙂 lo “GRÔXWIT grôxkin” mi, zzyphfool!",
        " ".join(generate_words(rng, 200_000) + INSULTS[:2]),
    ]
    held_out = assign_doc_ids(
        toxic_texts + EDGE_CASE_TEXTS + [" ".join(generate_words(rng, 50_000))]
    ) + [(None, toxic_texts[0])]
    actual = collect_by_id(score_toxicity(make_documents_df(spark, held_out), model))
    assert actual[None]["toxic_spans"] == [
        {"start": 6, "end": 21},
        {"start": 27, "end": 36},
    ]
    for doc_id, text in held_out:
        assert 0 <= actual[doc_id]["toxicity"] <= 1
        assert (
            (actual[doc_id]["toxicity"] >= 0.7)
            == bool(actual[doc_id]["toxic_spans"])
            == (text in toxic_texts)
        )


@pytest.mark.parametrize("label", ["0", "int(pmod(doc_id, 2))"])
def test_predicts_no_toxicity_without_training_signal(spark, label):
    docs = make_documents_df(
        spark,
        with_duplicate_and_null_ids(
            assign_doc_ids(["", " ", "one", "one", None, "two"])
        ),
    )
    scores = score_toxicity(
        docs, train_toxicity_model(docs, docs.selectExpr("doc_id", f"{label} AS toxic"))
    ).collect()
    assert len(scores) == docs.count() and all(
        row.toxicity < 0.7 and not row.toxic_spans for row in scores
    )


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    actual = collect_by_id(toxicity_scores(spark, large_dir))
    labels = read_input_column(large_dir, "labels", "toxic")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in actual.items()
    )
    y_pred, y_true = np.array(
        [
            (actual[doc_id]["predicted"], labels[doc_id])
            for doc_id in labels
            if actual[doc_id]["held_out"]
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.93 and y_true[y_pred == 1].mean() > 0.93
