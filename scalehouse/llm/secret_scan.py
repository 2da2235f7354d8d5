"""Detect and redact credentials using regex rules and a character-level network that scores every candidate.

A candidate is any run of eight or more visible ASCII characters other than the double quote, including plain words.
Each run of eight or more key characters within it, such as a value in a URL, is also a candidate. Rule matches are
always reported, and any remainder of a candidate outside them is scored separately, regardless of length. The network
adds the candidates that it classifies as secrets given their context.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    crc32,
    explode,
    left,
    length,
    lit,
    pmod,
    right,
    sequence,
    when,
    xxhash64,
)

from scalehouse.llm.convnet import ConvNet, encode_example
from scalehouse.llm.corpus import with_struct_fields
from scalehouse.llm.fitting import apply_calibration, fit_calibration
from scalehouse.llm.tasks import Columns, make_block_udf, map_batches, map_groups
from scalehouse.llm.texts import block_slices
from scalehouse.runtime import reliable_checkpoint

# Maps each kind to (pattern, minimum secret length). The pattern's last group captures the secret.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
LEARNED_KIND = "model"
CONTEXT_CHARS = 24
PLACEHOLDER = "[REDACTED]"
SHARD_EXAMPLES = 5_000

_SHARD_CHARS = 4 << 20
_MIN_EXAMPLES_PER_CLASS = 256
_LOGIT_STEP = 1 / 256
_KEY_CHARACTER = re.compile("[A-Za-z0-9+/_.-]")
_KEY_TOKEN_PATTERN = re.compile(f"{_KEY_CHARACTER.pattern}{{8,}}")
_TOKEN_PATTERN = re.compile("[!#-~]{8,}")
_OPENING, _CLOSING = "([{<'`", ")]}>'`.,;:"
_NON_WORD_PATTERN = re.compile("[0-9+/_]|[a-z][A-Z]")
_PADDING = re.compile(r"={1,2}(?![\w=])")
_KINDS = [*RULES, LEARNED_KIND]
_FINDING_SCHEMA = "before string, value string, after string, is_secret boolean"
_SECRET_TYPE = (
    "struct<kind: string, start: int, end: int, probability: double, match_start: int>"
)
_RESULT_SCHEMA = f"secrets array<{_SECRET_TYPE}>, redacted_text string"


class _Span(NamedTuple):
    start: int
    kind: int
    end: int
    # Number of characters in the rule match that precede the secret.
    lead: int = 0


@dataclass(frozen=True)
class SecretModel:
    """Secret classifier: a network, its probability calibration weights and a decision threshold."""

    net: ConvNet
    calibration: np.ndarray
    threshold: float

    def probabilities(self, examples: list[bytes]) -> np.ndarray:
        """Return the calibrated probability that each example is a secret."""
        return apply_calibration(self.net.logits(examples)[:, None], self.calibration)


def label_findings_by_rules(docs: DataFrame) -> DataFrame:
    """Generate weakly labelled findings from an unlabelled corpus: ``before, value, after, is_secret``.

    Rule matches are positives. Other candidates are negatives, except those that extend a secret with key characters,
    which are skipped. Words would dominate the negatives, so they are downsampled: each text that contains more than
    plain words contributes its first and longest word, both with and without punctuation.
    """

    def label_batches(batches: Iterator[Columns]) -> Iterator[Columns]:
        for texts in (
            batch["text"][block]
            for batch in batches
            for block in block_slices(batch["text"])
        ):
            findings = []
            patterns = [
                *(pattern for pattern, _ in RULES.values()),
                _NON_WORD_PATTERN.pattern,
            ]
            for _, text, rule_spans, candidates in _find_candidates(
                texts.filter(_prefilter_texts(texts, patterns).any(axis=0))
            ):
                findings += [
                    (*_extract_context(text, span), True) for span in rule_spans
                ]
                findings += [
                    (*_extract_context(text, span), False)
                    for span in _select_negative_spans(text, rule_spans, candidates)
                ]
            if findings:
                yield dict(
                    zip(
                        ("before", "value", "after", "is_secret"),
                        map(list, zip(*findings)),
                    )
                )

    return map_batches(docs.select("text"), label_batches, _FINDING_SCHEMA)


def train_secret_model(findings: DataFrame, recall: float = 0.99) -> SecretModel | None:
    """Train the network on two thirds of the labelled values and calibrate it on the held-out third.

    Every distinct finding is used, regardless of length. Findings are sharded: one shard provides a warm start, then
    all shards train in parallel and their weights are averaged. Positives are augmented with the contexts of
    negatives so that the network cannot rely on a keyword.

    The threshold is 0.5, lowered as needed to reach the target ``recall`` on held-out secrets.
    Findings with nulls are dropped. Returns None if either split is missing a class.
    """
    context = {
        "before": right("before", lit(CONTEXT_CHARS)),
        "after": left("after", lit(CONTEXT_CHARS)),
    }
    dataset = (
        findings.select("before", "value", "after", "is_secret")
        .withColumns(context)
        .dropna()
        .distinct()
    )
    dataset, is_held_out = reliable_checkpoint(dataset), crc32("value") % 3 == 0
    (train, n_train_shards), (holdout, n_holdout_shards) = (
        _assign_shards(dataset.filter(split)) for split in (~is_held_out, is_held_out)
    )
    if not (n_train_shards and n_holdout_shards):
        return None
    net = _train_and_average(train.filter(col("shard") == 0))
    if n_train_shards > 1:
        net = _train_and_average(train, start=net)

    logits, is_secret, counts = _logit_histogram(holdout, net)
    calibration = fit_calibration(logits, is_secret, counts=counts)
    # Use the lower edge of each bin so that rounding does not reduce recall.
    min_probs = np.minimum(
        *(
            apply_calibration(logits[is_secret] + sign * _LOGIT_STEP / 2, calibration)
            for sign in (-1, 1)
        )
    )
    descending_order = np.argsort(-min_probs)
    true_positives = np.cumsum(counts[is_secret][descending_order])
    cutoff_bin = descending_order[
        np.searchsorted(true_positives, math.ceil(recall * true_positives[-1]))
    ]
    return SecretModel(net, calibration, min(float(min_probs[cutoff_bin]), 0.5))


def scan_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Add ``secrets`` (spans sorted by start, then kind) and ``redacted_text`` (secrets replaced by a placeholder).

    Spans are in code points, end exclusive. Spans of the same kind never overlap, and model spans overlap no others.
    If model spans are nested, the outer one is kept. Without a model, only the rules apply and probabilities are
    null. A null text has no spans and stays null. Each row is scanned independently, regardless of its id.

    ``start`` is the offset of the secret. ``match_start`` is that of the full match, e.g. an assignment's keyword.
    """

    def scan_block(texts: pa.Array) -> Columns:
        row_spans = [
            (row, text, rule_spans + candidates)
            for row, text, rule_spans, candidates in _find_candidates(texts)
        ]
        examples = [
            encode_example(*_extract_context(text, span))
            for _, text, spans in row_spans
            for span in spans
        ]
        probs = iter(
            model.probabilities(examples).tolist() if model else [None] * len(examples)
        )
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row, text, spans in row_spans:
            detections = [
                (span, prob)
                for span, prob in zip(spans, probs)
                if span.kind < len(RULES) or model and prob >= model.threshold
            ]
            secrets[row] = [
                (_KINDS[kind], start, end, prob, start - prefix_length)
                for (start, kind, end, prefix_length), prob in _drop_nested_spans(
                    detections
                )
            ]
            redacted[row] = _redact(text, secrets[row]) if secrets[row] else None
        return {"secrets": secrets, "redacted_text": redacted}

    scanned = with_struct_fields(
        docs, make_block_udf(docs.sparkSession, scan_block, _RESULT_SCHEMA)("text")
    )
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))


def _assign_shards(findings: DataFrame) -> tuple[DataFrame, int]:
    """Return the findings with a ``shard`` column, and the shard count, which is 0 if a class is missing.

    A class with too few examples to fill every shard is replicated across shards, with copies marked ``is_repeat``.
    """
    totals = findings.agg(
        count_if("is_secret"), count_if(~col("is_secret")), F.sum(length("value"))
    )
    n_positives, n_negatives, n_chars = totals.first()
    if not (n_positives and n_negatives):
        return findings, 0
    n_shards = math.ceil(
        max(max(n_positives, n_negatives) / SHARD_EXAMPLES, n_chars / _SHARD_CHARS)
    )
    n_pos_splits, n_neg_splits = (
        min(n_shards, math.ceil(count / _MIN_EXAMPLES_PER_CLASS))
        for count in (n_positives, n_negatives)
    )
    n_splits = when(col("is_secret"), n_pos_splits).otherwise(n_neg_splits)
    sharded = findings.withColumn("key", xxhash64(*findings.columns))
    sharded = sharded.withColumn(
        "shard",
        explode(
            sequence(pmod("key", n_splits).cast("int"), lit(n_shards - 1), n_splits)
        ),
    )
    # Shards are small but compute-heavy, so Spark must not coalesce their partitions by size.
    return (
        sharded.withColumn("is_repeat", col("shard") >= n_splits).repartition(
            2 * n_shards, "shard"
        ),
        n_shards,
    )


def _build_examples(
    batches: Iterator[Columns], repeats: bool
) -> tuple[list[bytes], list[bytes]]:
    """Encode a shard's positives (augmented with negative contexts) and negatives in a deterministic order."""
    columns = ("key", "before", "value", "after", "is_repeat", "is_secret")
    rows = sorted(
        row
        for batch in batches
        for row in zip(*(batch[name].tolist() for name in columns))
    )
    positives, negatives = (
        [row[1:-1] for row in rows if row[-1] == label] for label in (True, False)
    )
    positives += [
        (before, value, after, is_repeat)
        for (_, value, _, is_repeat), (before, _, after, _) in zip(positives, negatives)
    ]
    return tuple(
        [
            encode_example(*parts)
            for *parts, is_repeat in examples
            if repeats or not is_repeat
        ]
        for examples in (positives, negatives)
    )


def _train_and_average(shards: DataFrame, start: ConvNet | None = None) -> ConvNet:
    """Train one network per shard, from scratch or for one pass from ``start``, and average the weights."""

    def fit_shard(batches: Iterator[Columns]) -> Iterator[Columns]:
        examples = _build_examples(batches, repeats=True)
        weights = (
            ConvNet.fit(*examples)
            if start is None
            else ConvNet.fit(*examples, steps=1, start=start)
        ).flat()
        yield {"place": np.arange(len(weights)), "weight": weights}

    shard_weights = map_groups(shards, ["shard"], fit_shard, "place long, weight float")
    # Sum as decimals so that the result does not depend on the order in which shards finish.
    means = (
        shard_weights.groupBy("place")
        .agg(avg(col("weight").cast("decimal(24, 14)")).cast("double"))
        .collect()
    )
    return ConvNet.from_flat(
        np.array([weight for _, weight in sorted(means)], np.float32)
    )


def _logit_histogram(
    shards: DataFrame, net: ConvNet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return binned logits as a column vector, their class labels, and the example count per (bin, class) pair."""

    def score_shard(batches: Iterator[Columns]) -> Iterator[Columns]:
        positives, negatives = _build_examples(batches, repeats=False)
        bins = np.rint(net.logits(positives + negatives) / _LOGIT_STEP).astype(np.int64)
        yield {"step": bins, "is_secret": np.arange(len(bins)) < len(positives)}

    scored = map_groups(shards, ["shard"], score_shard, "step long, is_secret boolean")
    bins, is_secret, counts = map(
        np.array, zip(*sorted(scored.groupBy("step", "is_secret").count().collect()))
    )
    return bins[:, None] * _LOGIT_STEP, is_secret, counts


def _prefilter_texts(texts: pa.Array, patterns: list[str]) -> np.ndarray:
    """Return a mask per pattern of the texts to search for match positions, using Arrow's linear-time regex engine."""
    return np.array(
        [
            pc.match_substring_regex(texts, pattern).fill_null(False)
            for pattern in patterns
        ],
        bool,
    )


def _find_candidates(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[_Span], list[_Span]]]:
    """Yield the row index, text, rule matches and remaining candidates for each non-empty text."""
    has_match = _prefilter_texts(texts, [pattern for pattern, _ in RULES.values()])
    for row, text in enumerate(texts.to_pylist()):
        if not text:
            continue
        rule_spans = [
            _Span(
                match.start(match.lastindex),
                kind,
                match.end(),
                match.start(match.lastindex) - match.start(),
            )
            for kind, (pattern, min_length) in enumerate(RULES.values())
            if has_match[kind, row]
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[match.lastindex]) >= min_length
        ]
        yield row, text, rule_spans, (
            _subtract_spans(rule_spans, _find_token_spans(text))
            if rule_spans
            else list(_find_token_spans(text))
        )


def _find_token_spans(text: str) -> Iterator[_Span]:
    """Yield each token's span, trimmed of brackets and punctuation, and the runs of key characters within it."""
    for match in _TOKEN_PATTERN.finditer(text):
        token, (start, end) = match[0], match.span()
        if token.isalnum():
            yield _Span(start, len(RULES), end)
            continue
        token_span = _Span(
            end - len(token.lstrip(_OPENING)),
            len(RULES),
            start + len(token.rstrip(_CLOSING)),
        )
        if token_span.start < token_span.end:
            yield token_span
        for key_match in _KEY_TOKEN_PATTERN.finditer(text, start, end):
            if (
                span := _adjust_span_bounds(text, key_match)
            ) != token_span and span.start < span.end:
                yield span


def _adjust_span_bounds(text: str, match: re.Match) -> _Span:
    """Return the match's span, extended to include Base64 padding or else trimmed of trailing full stops."""
    padding = _PADDING.match(text, match.end())
    return _Span(
        match.start(),
        len(RULES),
        padding.end() if padding else match.start() + len(match[0].rstrip(".")),
    )


def _subtract_spans(excluded: list[_Span], spans: Iterator[_Span]) -> list[_Span]:
    """Return the distinct parts of ``spans`` not covered by any ``excluded`` span."""
    excluded = sorted(excluded)
    starts = [span.start for span in excluded]
    max_ends = list(accumulate((span.end for span in excluded), max, initial=0))
    parts = []
    for start, kind, end, _ in spans:
        for other in excluded[
            bisect_right(max_ends, start) - 1 : bisect_left(starts, end)
        ]:
            if start < other.start:
                parts.append(_Span(start, kind, other.start))
            start = max(start, other.end)
        if start < end:
            parts.append(_Span(start, kind, end))
    return list(dict.fromkeys(parts))


def _select_negative_spans(
    text: str, rule_spans: list[_Span], candidates: list[_Span]
) -> list[_Span]:
    """Select the candidates in a text to use as negative examples."""
    starts = {span.start for span in rule_spans}
    ends = {span.end for span in rule_spans}
    negatives, words, punctuated_words = [], [], []
    for span in candidates:
        value = text[span.start : span.end]
        if span.start in ends or span.end in starts:
            if not _KEY_CHARACTER.search(
                value[0] * (span.start in ends) + value[-1] * (span.end in starts)
            ):
                negatives.append(span)
        elif _NON_WORD_PATTERN.search(value):
            negatives.append(span)
        else:
            (words if value.isalpha() else punctuated_words).append(span)
    for group in filter(None, (words, punctuated_words)):
        negatives += sorted(
            {group[0], max(group, key=lambda span: span.end - span.start)}
        )
    return negatives


def _drop_nested_spans(
    detections: list[tuple[_Span, float | None]],
) -> Iterator[tuple[_Span, float | None]]:
    """Yield (span, probability) pairs sorted by start, then kind, dropping model spans nested in another span."""
    max_end = 0
    for span, prob in sorted(
        detections, key=lambda item: (item[0].start, item[0].kind, -item[0].end)
    ):
        if span.kind < len(RULES) or span.end > max_end:
            yield span, prob
        max_end = max(max_end, span.end)


def _extract_context(text: str, span: _Span) -> tuple[str, str, str]:
    start, _, end, _ = span
    return (
        text[max(start - CONTEXT_CHARS, 0) : start],
        text[start:end],
        text[end : end + CONTEXT_CHARS],
    )


def _redact(text: str, secrets: list[tuple]) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in secrets:
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
