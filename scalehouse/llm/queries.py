"""Predefined queries that run each operator on a full corpus table and summarise the result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from scalehouse.llm import (
    bpe,
    jaccard_join,
    line_dedup,
    packing,
    quality_rules,
    secret_scan,
    top_k,
    toxicity,
)
from scalehouse.llm.corpus import read_table
from scalehouse.llm.substring_dedup import remove_repeated_passages
from scalehouse.llm.token_files import read_token_files, write_token_files
from scalehouse.llm.tokenizing import ID_BYTES, get_tokenizer_path, with_token_ids
from scalehouse.runtime import new_scratch_dir

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_END_ID = 1
FILE_END_ID = 2
TOXICITY_THRESHOLD = 0.7


def is_held_out() -> Column:
    """Return a predicate selecting the third of the documents held out for toxicity model evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity_model(_read_texts(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    return toxicity.score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document and report which lines were removed."""
    deduplicated = line_dedup.remove_similar_lines(_read_texts(spark, data_dir))
    return deduplicated.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in earlier documents; return removal counts and a digest of the rest."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        (octet_length("kept_bytes") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's secrets: counts and a digest of rule matches, and all spans as ``kind:start:end``.

    A rule's span covers its full match, so an assignment span starts at the keyword.
    """
    docs = _read_texts(spark, data_dir)
    scanned = secret_scan.scan_secrets(
        docs, secret_scan.train_secret_model(secret_scan.label_findings_by_rules(docs))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        sorted_spans = sort_array(
            transform(
                spans, lambda span, i: struct(span.match_start, i, span.alias("span"))
            )
        )
        parts = transform(
            sorted_spans["span"],
            lambda span: concat_ws(":", span.kind, span.match_start, span.end),
        )
        return array_join(parts, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    tokenised = with_token_ids(
        _read_texts(spark, data_dir),
        get_tokenizer_path(TOKENIZER, tokenizer_dir),
        PACKING_END_ID,
    )
    return packing.pack_documents(tokenised).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def encoded_and_decoded(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded output."""
    ranks = bpe.read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    return bpe.decode_documents(
        bpe.encode_documents(_read_texts(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        expr(f"octet_length(ids) DIV {ID_BYTES}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours by inner product for every hundredth embedding, excluding self-matches."""
    vectors = top_k.quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k.top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors)


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to Huffman-coded token files, then read them back and summarise the contents."""
    path = new_scratch_dir(spark)
    write_token_files(
        _read_texts(spark, data_dir),
        path,
        get_tokenizer_path(TOKENIZER, tokenizer_dir),
        FILE_END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the fixed and learned rules, and which rule rejects it."""
    docs = _read_texts(spark, data_dir)
    rules = quality_rules.learn_quality_rules(
        docs, read_table(spark, data_dir, "labels")
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality_rules.apply_quality_rules(docs, rules)
    return evaluated.select(
        "doc_id", *stat_columns, "base_failed", "kept", "rejected_by"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id in its near-duplicate group."""
    return jaccard_join.near_duplicate_groups(_read_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
