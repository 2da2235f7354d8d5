"""Tests for secret rules against brute force and for the model on held-out secrets. All credentials are synthetic."""

import hashlib
import random
import string
import zlib

import numpy as np
import pytest

from scalehouse.llm import convnet
from scalehouse.llm.convnet import ConvNet, encode_example
from scalehouse.llm.queries import secret_findings
from scalehouse.llm.secret_scan import (
    SecretModel,
    label_findings_by_rules,
    scan_secrets,
    train_secret_model,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    generate_words,
)

HEX = "0123456789abcdef"


def test_gradients_match_finite_differences():
    net = ConvNet.untrained(np.random.default_rng(1))
    labels = np.array([1.0, 0.0])
    examples = [
        encode_example("key: ", "a8Zq_31", " é"),
        encode_example("", "10.0.0.1", ""),
    ]

    def loss():
        logits = net.logits(examples)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(net, net.gradients(examples, labels)):
        max_index = np.abs(gradient).argmax()
        loss_before = loss()
        weights.flat[max_index] += 1e-7
        assert (loss() - loss_before) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


def test_batched_logits_match_single_example_logits():
    net = ConvNet.untrained(np.random.default_rng(2))
    examples = [encode_example("a", "b1" * size, "c") for size in (4, 90, 40_000, 5)]
    assert net.logits(examples) == pytest.approx(
        [net.logits([example])[0] for example in examples]
    )


def test_rules_match_brute_force_and_overlapping_secrets_are_redacted_once(spark):
    rng = random.Random(14)
    parts = [
        "PassWord",
        "token",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        " : ",
        "'",
        '"',
        "AKIA",
        "Z9" * 6,
        HEX,
        "🙂",
        " ",
    ]
    fuzzed_texts = ["".join(rng.choices(parts, k=12)) for _ in range(3000)]
    rows = assign_doc_ids(EDGE_CASE_TEXTS + fuzzed_texts) + [
        (None, f'é token = "{HEX * 2}" or passwd=1234567, AKIA{"B" * 12}.')
    ]
    actual = collect_by_id(scan_secrets(make_documents_df(spark, rows), None))
    assert (
        actual[None]["redacted_text"]
        == 'é token = "[REDACTED]" or passwd=1234567, [REDACTED].'
    )
    for doc_id, text in rows:
        assert [
            tuple(span.values())[:3] for span in actual[doc_id]["secrets"]
        ] == brute_force.find_secret_spans(text)
        assert (actual[doc_id]["redacted_text"] == text) == (
            not actual[doc_id]["secrets"]
        )


def test_assignment_spans_start_at_keyword(spark, tmp_path):
    expected = {
        f'🙂 Token = "{HEX * 2}"': "assign:2:43,hex:11:43",
        f"AKIA{'B' * 12}TOKEN=AKIA{'C' * 12}": "access:0:21,assign:16:38,access:22:38",
        "passwd=1234567": "",
        None: "",
    }
    rows = assign_doc_ids(expected)
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(secret_findings(spark, str(tmp_path)))
    for doc_id, text in rows:
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(expected[text].encode()).hexdigest()
        )
        assert (
            ",".join(
                span
                for span in actual[doc_id]["spans"].split(",")
                if "model" not in span
            )
            == expected[text]
        )


def test_model_detects_unseen_secrets_missed_by_rules(spark):
    rng = random.Random(15)

    def embed_in_text(value):
        return " ".join(
            [*generate_words(rng, 12, 10**6), value, *generate_words(rng, 12)]
        )

    def make_secret():
        return "".join(
            rng.choices(rng.choice([HEX, string.ascii_letters + string.digits]), k=20)
        )

    def make_non_secret():
        return rng.choice(
            [
                ".".join(str(rng.randrange(256)) for _ in range(4)),
                str(rng.randrange(10**15, 10**16)),
            ]
        )

    train_texts = [
        embed_in_text(f"password={make_secret()}" if i % 2 else make_non_secret())
        for i in range(600)
    ]
    model = train_secret_model(
        label_findings_by_rules(
            make_documents_df(spark, assign_doc_ids(train_texts + EDGE_CASE_TEXTS))
        ),
        recall=0.99,
    )
    values = [make_secret() for _ in range(200)] + [
        make_non_secret() for _ in range(200)
    ]
    rows = assign_doc_ids(map(embed_in_text, values))
    actual = collect_by_id(scan_secrets(make_documents_df(spark, rows), model))
    is_redacted = [
        value not in actual[doc_id]["redacted_text"]
        for value, (doc_id, _) in zip(values, rows)
    ]
    assert (
        model.threshold <= 0.5
        and np.mean(is_redacted[:200]) >= 0.97
        and np.mean(is_redacted[200:]) <= 0.02
    )
    assert {span["kind"] for row in actual.values() for span in row["secrets"]} == {
        "model"
    }


def test_model_scores_alphabetic_keys_passwords_with_symbols_and_unmatched_key_fragments(
    spark,
):
    # The keys and passwords are synthetic test data.
    redactions = {
        "Bearer qzvkxwjrtplmnbhd": "Bearer [REDACTED]",
        "é (QZVKXWJR).": "é ([REDACTED]).",
        "pwd: Tr0ub4d&or3!x": "pwd: [REDACTED]",
        '{"pwd":"Tr0ub4dor3&x!"}': '{"pwd":"[REDACTED]"}',
        f"key Zq_{HEX * 2}-Xy7TuvW9.": "key [REDACTED][REDACTED][REDACTED].",
        "only short words": "only short words",
    }
    zero_threshold_model = SecretModel(
        ConvNet.untrained(np.random.default_rng(3)), np.array([1.0, 0.0]), 0.0
    )
    actual = collect_by_id(
        scan_secrets(
            make_documents_df(spark, assign_doc_ids(redactions)), zero_threshold_model
        )
    ).values()
    assert {row["text"]: row["redacted_text"] for row in actual} == redactions
    assert all(
        a["end"] <= b["start"]
        for row in actual
        for a, b in zip(row["secrets"], row["secrets"][1:])
    )


def test_model_learns_alphabetic_keys_and_passwords_with_symbols_from_labelled_findings(
    spark,
):
    rng = random.Random(17)

    def make_secret():
        return "".join(
            rng.choices(
                rng.choice(
                    [string.ascii_lowercase, string.ascii_letters + "!#$%&*@" * 3]
                ),
                k=16,
            )
        )

    labelled = [("see ", make_secret(), " now", True) for _ in range(600)]
    labelled += [
        ("see ", word.replace("é", "e"), " now", False)
        for word in generate_words(rng, 600, 10**9)
    ]
    findings = spark.createDataFrame(
        labelled, "before string, value string, after string, is_secret boolean"
    )
    values = [make_secret() for _ in range(200)] + [
        word.replace("é", "e") for word in generate_words(rng, 200, 10**9)
    ]
    rows = assign_doc_ids(f"see {value} now" for value in values)
    actual = collect_by_id(
        scan_secrets(make_documents_df(spark, rows), train_secret_model(findings))
    )
    is_redacted = [
        actual[doc_id]["redacted_text"] == "see [REDACTED] now" for doc_id, _ in rows
    ]
    assert np.mean(is_redacted[:200]) >= 0.97 and np.mean(is_redacted[200:]) <= 0.02


def test_threshold_is_lowered_to_meet_target_recall(spark):
    rng = random.Random(16)
    numbers = [
        ("", str(rng.randrange(10**11, 10**12)), "", rng.random() < 0.2)
        for _ in range(900)
    ]
    words = [
        ("", "".join(rng.choices(string.ascii_letters, k=12)), "", True)
        for _ in range(300)
    ]
    findings = spark.createDataFrame(
        numbers + words, "before string, value string, after string, is_secret boolean"
    )
    high_recall_threshold, low_recall_threshold = (
        train_secret_model(findings, recall).threshold for recall in (0.99, 0.4)
    )
    assert high_recall_threshold < low_recall_threshold == 0.5


def test_gradients_are_independent_of_chunk_size(monkeypatch):
    net = ConvNet.untrained(np.random.default_rng(4))
    labels = np.array([1.0, 0.0, 1.0])
    examples = [
        encode_example("key: ", "a8Zq_31", " é"),
        encode_example("", string.printable * 3, ""),
        encode_example("", "x", ""),
    ]
    expected = net.gradients(examples, labels).flat()
    monkeypatch.setattr(convnet, "_WINDOWS_AT_ONCE", 7)
    assert net.gradients(examples, labels).flat() == pytest.approx(expected)


def test_fit_uses_every_example_regardless_of_length(monkeypatch):
    secrets = [encode_example("", HEX * size, "") for size in (2, 5000)]
    non_secrets = [encode_example("", str(i), "") for i in range(500)]
    original_gradients = ConvNet.gradients
    seen = set()
    monkeypatch.setattr(
        ConvNet,
        "gradients",
        lambda net, *batch: seen.update(batch[0]) or original_gradients(net, *batch),
    )
    ConvNet.fit(secrets, non_secrets, steps=1)
    assert seen == {*secrets, *non_secrets}


def test_probabilities_and_threshold_are_calibrated_on_all_findings(spark):
    rng = random.Random(18)
    labelled = [
        ("", str(rng.randrange(10**11, 10**12)), "", i % 40 == 0) for i in range(40_000)
    ]
    findings = spark.createDataFrame(
        labelled, "before string, value string, after string, is_secret boolean"
    )
    model = train_secret_model(findings)
    held_out = [row for row in labelled if zlib.crc32(row[1].encode()) % 3 == 0]
    probabilities = model.probabilities([encode_example(*row[:3]) for row in held_out])
    is_secret = np.array([row[3] for row in held_out])
    # The classes are indistinguishable, so expect the base rate. Each secret counts twice, once per context.
    assert probabilities.mean() == pytest.approx(
        2 * is_secret.sum() / (len(held_out) + is_secret.sum()), rel=0.02
    )
    assert 0.99 <= np.mean(probabilities[is_secret] >= model.threshold) < 1
