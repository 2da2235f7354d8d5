"""Interpretable document quality filtering: two fixed rules, then a decision list learned from labelled documents."""

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, isnull, lit, when, xxhash64

from scalehouse.llm.arrays import splitmix64, segment_ids, concat_ranges, segment_sums
from scalehouse.llm.corpus import with_struct_fields
from scalehouse.llm.decision_list import Rule, learn_rules
from scalehouse.llm.tasks import Columns, make_block_udf, columns_of
from scalehouse.llm.texts import Texts, window_hashes
from scalehouse.operators.dedup import keep_first

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Maps each statistic to the characters it counts.
CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_full_stops": ".",
}
WORD_COUNTS = ("n_words", "word_chars", "n_distinct_words", "n_repeat_words")
STATISTICS = (*WORD_COUNTS, "n_lines", "n_dup_lines", *CHARACTER_COUNTS)

# Ratio features available to rules, as (numerator, denominator) columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "full_stops_per_word": ("n_full_stops", "n_words"),
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text. Words are split on ASCII whitespace; null texts have no words.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by 5-grams that occur more than
    once in the text.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_struct_fields(
        docs, make_block_udf(docs.sparkSession, _compute_statistics, schema)("text")
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> list[Rule]:
    """Learn rules that reject documents labelled ``quality`` 0, training only on those that pass the fixed rules.

    Samples at most ``max_examples`` labelled documents by id hash. Null labels and ids are ignored, and conflicting
    labels resolve to 0. Returns no rules unless the sample contains both classes.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    doc_stats = keep_first(with_text_statistics(labelled), ["doc_id"], STATISTICS)
    features = [column.alias(name) for name, column in _feature_columns().items()]
    sample = (
        doc_stats.filter(rejection_reason([]).isNull())
        .select("doc_id", "quality", *features)
        .toArrow()
        .sort_by("doc_id")
    )
    return learn_rules(
        columns_of(sample.select(list(_feature_columns()))),
        sample["quality"].to_numpy() == 0,
    )


def rejection_reason(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression over the statistics that returns the first rule to reject a document, or null."""
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    reason = when(col("n_words") < MIN_WORDS, "too few words").when(
        too_repetitive, "too repetitive"
    )
    for rule in rules:
        reason = reason.when(rule.holds(_feature_columns()), str(rule))
    return reason


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the statistics, ``base_failed`` (fails a fixed rule), ``rejected_by`` (first rejecting rule) and ``kept``.

    Null or empty texts fail the minimum word count. Each row is evaluated independently, regardless of its id.
    Empty input returns an empty DataFrame.
    """
    result_columns = {
        "base_failed": rejection_reason([]).isNotNull(),
        "rejected_by": rejection_reason(rules),
    }
    return (
        with_text_statistics(docs)
        .withColumns(result_columns)
        .withColumn("kept", isnull("rejected_by"))
    )


def _feature_columns() -> dict[str, Column]:
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": col("n_words").cast("double"), **ratios}


def _compute_statistics(column: pa.Array) -> Columns:
    texts = Texts.of(column)
    words, (lines, first_lines) = texts.words(), texts.lines()
    n_words = np.diff(words.offsets)
    # Salt hashes with the row index so that one pass over the block finds the duplicates within each text.
    hashes = splitmix64(
        texts.hashes(words.starts, words.ends) + segment_ids(words.offsets)
    )

    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(n_words - REPEAT_WINDOW + 1, 0)
    )
    repeat_starts = window_starts[
        pd.Series(window_hashes(hashes, REPEAT_WINDOW)[window_starts]).duplicated(
            keep=False
        )
    ]
    in_repeat = np.zeros(len(hashes), bool)
    in_repeat[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True

    nonblank_idx = np.flatnonzero(np.diff(np.searchsorted(words.starts, lines.offsets)))
    line_offsets = np.searchsorted(nonblank_idx, first_lines)
    line_hashes = lines.hashes(
        lines.offsets[nonblank_idx], lines.offsets[nonblank_idx + 1]
    ) + segment_ids(line_offsets)
    n_spaces = (
        np.diff(texts.offsets)
        - 1
        - segment_sums(words.ends - words.starts, words.offsets)
    )
    return {
        "n_words": n_words,
        "word_chars": pc.utf8_length(column).fill_null(0).to_numpy() - n_spaces,
        "n_distinct_words": n_words
        - segment_sums(pd.Series(hashes).duplicated().to_numpy(), words.offsets),
        "n_repeat_words": segment_sums(in_repeat, words.offsets),
        "n_lines": np.diff(line_offsets),
        "n_dup_lines": segment_sums(
            pd.Series(line_hashes).duplicated().to_numpy(), line_offsets
        ),
        **{
            name: texts.count(characters.encode())
            for name, characters in CHARACTER_COUNTS.items()
        },
    }
