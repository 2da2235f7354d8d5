"""Tests for the built-in corpus queries on sample and empty tables, and for the pipeline on synthetic cases."""

import hashlib
import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from scalehouse.llm import queries
from scalehouse.llm.corpus import CORPUS_TABLES, stored
from scalehouse.plain_sql import statement
from tests.comparing import assert_results_equal, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    read_input_column,
    generate_words,
)
from tests.llm.test_tokens import encode_with_reference_tokenizer

QUERY_NAMES = [
    "toxicity_scores",
    "deduplicated_lines",
    "deduplicated_passages",
    "secret_findings",
    "packed_pieces",
    "encoded_and_decoded",
    "nearest_vectors",
    "token_file_contents",
    "quality_verdicts",
    "near_duplicate_groups",
]


def run_queries_concurrently(spark, data_dir, query_fns):
    """Run the queries concurrently, since a single small query uses only a few cores."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return list(
            pool.map(
                lambda query: query(spark.newSession(), data_dir).toArrow(), query_fns
            )
        )


@pytest.fixture(scope="module")
def results(spark, small_dir):
    return dict(
        zip(
            QUERY_NAMES,
            run_queries_concurrently(
                spark, small_dir, [getattr(queries, name) for name in QUERY_NAMES]
            ),
        )
    )


@pytest.fixture(scope="module")
def texts(small_dir):
    return sorted(read_input_column(small_dir, "documents", "text").items())


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["nearest_vectors", "near_duplicate_groups"])
def test_query_matches_reference_sql(results, small_dir, name):
    with duckdb.connect() as connection:
        for table in CORPUS_TABLES:
            connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        assert_results_equal(
            results[name], connection.sql(statement(name)).to_arrow_table()
        )


def test_removed_lines_and_passages_match_brute_force(results, texts):
    lines = results["deduplicated_lines"].to_pydict()
    assert dict(
        zip(lines["doc_id"], lines["removed_lines"])
    ) == brute_force.removed_lines(texts, 80)
    assert rows(results["deduplicated_passages"]) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256_hex(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts, brute_force.repeated_passages(texts, 50).values()
        )
    ]


def test_secret_digests_and_statistics_match_brute_force(results, texts):
    spans = {
        doc_id: ",".join(
            ":".join(map(str, s)) for s in brute_force.find_rule_matches(text)
        )
        for doc_id, text in texts
    }
    assert rows(results["secret_findings"].drop(["spans"])) == [
        (
            doc_id,
            *map(serialized.count, ("assign", "access", "hex")),
            sha256_hex(serialized.encode()),
        )
        for doc_id, serialized in spans.items()
    ]
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    expected = [
        (doc_id, *map(brute_force.compute_text_statistics(text).get, columns))
        for doc_id, text in texts
    ]
    assert rows(results["quality_verdicts"], "doc_id", *columns) == expected


def test_token_digests_match_reference_tokenizer(results, texts):
    assert rows(results["packed_pieces"], "doc_id", "start", "ids_crc32") == [
        (doc_id, start, checksum(ids[start : start + 2048]))
        for doc_id, ids in encode_with_reference_tokenizer(texts, 1)
        for start in range(0, len(ids), 2048)
    ]
    expected_contents = [
        (doc_id, len(ids), checksum(ids))
        for doc_id, ids in encode_with_reference_tokenizer(texts, 2)
    ]
    assert (
        rows(results["token_file_contents"], "doc_id", "n_tokens", "ids_crc32")
        == expected_contents
    )
    expected_digests = [(doc_id, sha256_hex(text.encode())) for doc_id, text in texts]
    assert (
        rows(results["encoded_and_decoded"], "doc_id", "decoded_sha256")
        == expected_digests
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    for name, schema in CORPUS_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    query_fns = [corpus_pipeline.run, *(getattr(queries, name) for name in QUERY_NAMES)]
    assert [
        result.num_rows
        for result in run_queries_concurrently(spark, str(tmp_path), query_fns)
    ] == [0] * len(query_fns)


def test_each_pipeline_stage_affects_only_its_target_documents(spark, large_dir):
    rng = random.Random(19)
    first, second, third = (generate_words(rng, 60, 10**5) for _ in range(3))
    # The insults and the password are synthetic test data.
    texts = {
        1: " ".join(first),
        2: "you stupid idiot and worthless moron",
        3: " ".join(first[:-1]) + "\n" + " ".join(second),
        4: " ".join(second),
        5: " ".join(first[:30]) + "\n" + " ".join(first[30:]),
        6: " ".join(third) + " password=0a1b2c3d4e5f",
        7: None,
        8: "",
        None: " ".join(first),
    }
    docs = make_documents_df(spark, [*texts.items(), (1, texts[1])]).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        ids_before, docs = {row.doc_id for row in docs.collect()}, stored(
            stage(spark, docs, large_dir)
        )
        dropped_ids.append(ids_before - {row.doc_id for row in docs.collect()})
        assert docs.dtypes == input_dtypes
    assert dropped_ids == [{2}, {4}, {5}, set()]

    retained = collect_by_id(docs)
    changed = {
        doc_id: row["text"]
        for doc_id, row in retained.items()
        if row["text"] != texts[doc_id]
    }
    assert changed == {3: " ".join(second), 6: " ".join(third) + " password=[REDACTED]"}
    assert all(
        retained[doc_id]["n_chars"] == len(text) for doc_id, text in changed.items()
    )
    assert {row["toxicity"] for row in retained.values()} == {"extra"}
    assert (
        collect_by_id(corpus_pipeline.pack_sequences(spark, docs, large_dir)).keys()
        == retained.keys()
    )
