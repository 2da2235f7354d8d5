"""Pipeline from raw documents to packed training sequences, built on the ``scalehouse.llm`` operators.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns and update ``n_chars`` when the text changes. See each stage's operator for how it handles
null text and null or duplicate ids. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from scalehouse.llm import jaccard_join, line_dedup, packing, secret_scan, toxicity
from scalehouse.llm.corpus import read_table, stored
from scalehouse.llm.queries import (
    PACKING_END_ID,
    TOKENIZER,
    TOXICITY_THRESHOLD,
    toxicity_model,
)
from scalehouse.llm.tokenizing import get_tokenizer_path, with_token_ids


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labels in ``sf_dir``."""
    scored = toxicity.score_toxicity(
        _nest_metadata(docs), toxicity_model(spark, sf_dir)
    )
    return _restore_columns(scored.filter(col("toxicity") < TOXICITY_THRESHOLD), docs)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents left with no words as a result."""
    cleaned = line_dedup.remove_similar_lines(_nest_metadata(docs))
    return _restore_columns(
        cleaned.filter(~col("emptied")), docs, edits="removed_lines"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials detected by the rules or by a neural network trained on the rules' findings."""
    model = secret_scan.train_secret_model(secret_scan.label_findings_by_rules(docs))
    scanned = secret_scan.scan_secrets(_nest_metadata(docs), model)
    return _restore_columns(
        scanned.withColumn("text", col("redacted_text")), docs, edits="secrets"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning each chunk's token ids and position."""
    return packing.pack_documents(
        with_token_ids(docs, get_tokenizer_path(TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_similar_lines),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting all columns except ``text`` in a struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))


def _restore_columns(
    result: DataFrame, docs: DataFrame, edits: str | None = None
) -> DataFrame:
    """Restore the columns of ``docs``, recomputing ``n_chars`` where the array named by ``edits`` is non-empty."""
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if edits and "n_chars" in columns:
        columns["n_chars"] = when(size(edits) > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return result.select(*(value.alias(name) for name, value in columns.items()))
