"""Tests for text statistics against a brute-force reference and for learned rules on held-out documents."""

import numpy as np

from scalehouse.llm.corpus import read_table
from scalehouse.llm.decision_list import Rule, Threshold, learn_rules
from scalehouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_near_duplicate_texts,
    read_input_column,
    assign_doc_ids,
)


def test_statistics_match_brute_force_and_first_matching_rule_applies(spark):
    words = [f"w{i}" for i in range(45)]
    cases = {
        " ".join(words[:9]): "too few words",
        " ".join(words[:10]): None,
        " ".join(words + words[:5]): None,
        " ".join(words[:44] + words[:5]): "too repetitive",
        "#! ".join(words): "symbols_per_word > 0.5 AND n_words <= 45",
        "#! ".join([*words, "more"]): "exclamations_per_word > 0.5",
    }
    rules = [
        Rule(
            (Threshold("symbols_per_word", True, 0.5), Threshold("n_words", False, 45))
        ),
        Rule((Threshold("exclamations_per_word", True, 0.5),)),
    ]
    rows = assign_doc_ids([*cases, *generate_near_duplicate_texts(seed=17)]) + [
        (None, "no id")
    ]
    actual = collect_by_id(apply_quality_rules(make_documents_df(spark, rows), rules))
    assert [actual[doc_id]["rejected_by"] for doc_id, _ in rows[:6]] == list(
        cases.values()
    )
    for doc_id, text in rows:
        expected, row = brute_force.compute_text_statistics(text), actual[doc_id]
        assert {name: row[name] for name in expected} == expected
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
        assert row["kept"] == (row["rejected_by"] is None)


def test_sequential_covering_recovers_known_conjunctions_despite_label_noise():
    rng = np.random.default_rng(18)
    train, held_out = ({name: rng.random(6000) for name in "abcd"} for _ in range(2))

    def true_labels(x):
        return (x["a"] > 0.7) & (x["b"] <= 0.4) | (x["c"] > 0.9)

    rules = learn_rules(train, true_labels(train) ^ (rng.random(6000) < 0.02))
    assert (
        np.mean(
            np.any([rule.holds(held_out) for rule in rules], axis=0)
            == true_labels(held_out)
        )
        > 0.99
    )
    assert len(rules) <= 4 and learn_rules(train, np.zeros(6000, bool)) == []


def test_learned_rules_classify_held_out_documents_correctly(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    labels = read_input_column(large_dir, "labels", "quality")
    rules = learn_quality_rules(
        docs, read_table(spark, large_dir, "labels").filter("doc_id % 2 = 0")
    )
    actual = collect_by_id(
        apply_quality_rules(docs, rules).select("doc_id", "kept", "base_failed")
    )
    held_out = [
        doc_id for doc_id in labels if doc_id % 2 and not actual[doc_id]["base_failed"]
    ]
    kept, quality = np.array(
        [(actual[doc_id]["kept"], labels[doc_id]) for doc_id in held_out]
    ).T
    assert kept[quality == 1].mean() > 0.99 and kept[quality == 0].mean() < 0.1
