"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

A word's features are its lowercased form and its byte prefixes and suffixes, so inflections share learned weights.
The CRF is trained on word labels. With only document labels, a word is weakly labelled as toxic if it occurs in a
toxic document and has a cue: a feature that almost never appears in clean documents.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnotnull,
    octet_length,
    when,
    xxhash64,
)

from scalehouse.llm.arrays import (
    find_overlap_groups,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    to_binary,
    to_spans,
)
from scalehouse.llm.corpus import with_struct_fields
from scalehouse.llm.crf import Crf
from scalehouse.llm.fitting import apply_calibration, fit_calibration
from scalehouse.llm.tasks import Columns, make_block_udf, fit_in_task
from scalehouse.llm.texts import Texts, WordSpans, block_slices, window_hashes
from scalehouse.operators.dedup import keep_first
from scalehouse.runtime import reliable_checkpoint

PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
SUFFIX_BYTES = (4, 6)
TOP_K_WORDS = 3

# Cue thresholds: minimum log-likelihood ratio against chance, and minimum toxic-to-clean frequency ratio.
CUE_MIN_SUPPORT = 10
CUE_MIN_LIFT = 12

_SNIPPET_WORDS = 8
_WORD_BYTE_MASK = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# UTF-8 patterns for Latin-1 symbols, general punctuation and CJK punctuation.
_MULTIBYTE_PUNCTUATION = [
    re.compile(pattern, re.DOTALL)
    for pattern in (b"\xc2.", b"\xe2[\x80\x81].", b"\xe3\x80.")
]
_RESULT_SCHEMA = "toxicity double, toxic_spans array<struct<start: int, end: int>>"


class _Tokens(NamedTuple):
    """A batch of tokenised texts. ``words`` maps each token to its row of hashed ``features``."""

    features: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @property
    def first(self) -> np.ndarray:
        is_first = np.zeros(len(self.words) + 1, bool)
        is_first[self.offsets] = True
        return is_first[:-1]


@dataclass(frozen=True)
class ToxicityModel:
    """The known feature hashes, the trained CRF, and calibration weights that map marginals to a document score."""

    feature_keys: np.ndarray
    crf: Crf
    calibration: np.ndarray

    def score(self, column: pa.Array) -> Columns:
        """Return the toxicity score and toxic spans of each text."""
        texts = Texts.of(column)
        word_spans, marginals = self._marginals(texts)
        toxic_indices = np.flatnonzero(marginals >= 0.5)
        rows = np.searchsorted(word_spans.offsets, toxic_indices, "right") - 1
        first, last = find_overlap_groups(rows, toxic_indices, toxic_indices + 1)
        bounds = texts.code_points(
            rows[first],
            np.stack(
                [
                    word_spans.starts[toxic_indices[first]],
                    word_spans.ends[toxic_indices[last]],
                ]
            ),
        )
        scores = apply_calibration(
            _top_marginals(marginals, word_spans.offsets), self.calibration
        )
        return {
            "toxicity": scores,
            "toxic_spans": to_spans(rows[first], *bounds, len(texts)),
        }

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Return the ``TOP_K_WORDS`` highest word marginals of each text."""
        word_spans, marginals = self._marginals(Texts.of(column))
        return _top_marginals(marginals, word_spans.offsets)

    @cached_property
    def _numbers(self) -> pd.Index:
        return pd.Index(self.feature_keys)

    def _marginals(self, texts: Texts) -> tuple[WordSpans, np.ndarray]:
        word_spans, tokens = _tokenise(texts)
        return word_spans, self.crf.marginals(
            _index_features(tokens.features, self._numbers), tokens.words, tokens.first
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 8 << 20,
    max_tokens: int = 400_000,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    If ``labels`` has ``toxic_spans``, in the format returned by :func:`score_toxicity`, they provide the word labels.
    Whole documents are sampled by id hash, up to ``max_documents`` and a total of ``max_bytes`` per class. The CRF
    is trained on at most ``max_tokens`` of their words.

    Rows with a null label, id or text are dropped, and an id with conflicting labels is treated as toxic. Unless both
    classes are present, the model is left untrained and every text scores 0.5 or less.
    """
    return fit_in_task(
        _sample_training_docs(docs, labels, max_documents, max_bytes),
        partial(_fit_model, max_tokens=max_tokens),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (runs of likely toxic words, as end-exclusive code point offsets).

    The score depends only on the full text, and clean text around toxic words does not lower it. Null texts and texts
    without words score the same as text with no toxic content. Rows are scored independently, regardless of id.
    """
    return with_struct_fields(
        docs, make_block_udf(docs.sparkSession, model.score, _RESULT_SCHEMA)("text")
    )


# Tokenisation and feature extraction


def _tokenise(texts: Texts) -> tuple[WordSpans, _Tokens]:
    data = texts.data
    for pattern in _MULTIBYTE_PUNCTUATION:
        data = pattern.sub(lambda match: b" " * len(match[0]), data)
    word_spans = replace(texts, data=data).words(_WORD_BYTE_MASK)
    word_ids, unique_hashes = pd.factorize(
        texts.lower().hashes(word_spans.starts, word_spans.ends)
    )
    example_indices = np.empty(len(unique_hashes), np.int64)
    example_indices[word_ids] = np.arange(len(word_ids))
    sizes = word_spans.ends[example_indices] - word_spans.starts[example_indices]
    vocabulary = to_binary(
        texts.codes[concat_ranges(word_spans.starts[example_indices], sizes)],
        lengths_to_offsets(sizes),
    )
    return word_spans, _Tokens(
        _hash_features(pc.utf8_lower(vocabulary.cast(pa.large_string()))),
        word_ids,
        word_spans.offsets,
    )


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word, then its prefixes and suffixes, using 0 where the word is shorter than the affix."""
    words = Texts.packed(vocabulary)
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    columns = [words.hashes(starts, ends)]
    for size in PREFIX_BYTES:
        columns.append(
            (words.hashes(starts, np.minimum(starts + size, ends)) + 1)
            * (ends - starts >= size)
        )
    for size in SUFFIX_BYTES:
        columns.append(
            (words.hashes(np.maximum(ends - size, starts), ends) + 2)
            * (ends - starts >= size)
        )
    return np.column_stack(columns)


def _index_features(features: np.ndarray, feature_index: pd.Index) -> np.ndarray:
    return feature_index.get_indexer(features.ravel()).reshape(features.shape)


def _top_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the ``TOP_K_WORDS`` highest marginals of each text, in descending order and zero-padded."""
    result = np.zeros((len(offsets) - 1, TOP_K_WORDS))
    for row, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        top = np.sort(marginals[start:end])[: -TOP_K_WORDS - 1 : -1]
        result[row, : len(top)] = top
    return result


# Training


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    valid_labels = labels.filter(col("toxic").isin(0, 1) & isnotnull("doc_id"))
    valid_labels = valid_labels.select(
        "doc_id", "toxic", *{"toxic_spans"}.intersection(labels.columns)
    )
    valid_labels = keep_first(valid_labels, ["doc_id"], [desc("toxic")])
    id_hash = xxhash64("doc_id")
    text_bytes = octet_length("text")
    clean, toxic = (
        valid_labels.filter(col("toxic") == label).orderBy(id_hash).limit(max_documents)
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", "text")
        .filter(text_bytes <= max_bytes)
        .join(broadcast(clean.union(toxic)), "doc_id")
    )
    sample = reliable_checkpoint(keep_first(texts, ["doc_id"], ["text"]))

    total_bytes, hash_cutoffs = [0, 0], [None, None]
    for hash_value, label, n_bytes in sorted(
        sample.select(id_hash, "toxic", text_bytes).collect()
    ):
        total_bytes[label] += n_bytes
        if total_bytes[label] <= max_bytes:
            hash_cutoffs[label] = hash_value
    return sample.filter(
        id_hash <= when(col("toxic") == 0, hash_cutoffs[0]).otherwise(hash_cutoffs[1])
    )


def _fit_model(sample: pa.Table, max_tokens: int) -> ToxicityModel:
    sample = _drop_near_duplicates(sample.sort_by("doc_id"))
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            np.zeros(0, np.int64),
            Crf(np.zeros(0), -10.0, 0.0),
            np.zeros(TOP_K_WORDS + 1),
        )

    tokens = _tokenise_blocks(texts)
    word_labels = (
        _label_words_from_spans(sample)
        if "toxic_spans" in sample.column_names
        else _label_words_from_cues(tokens, is_toxic)
    )
    feature_keys = np.setdiff1d(
        tokens.features[np.unique(tokens.words[word_labels])], [0]
    )
    features = _index_features(tokens.features, pd.Index(feature_keys))
    token_indices, is_first = _sample_snippets(tokens, word_labels, max_tokens)
    crf = Crf.fit(
        features,
        len(feature_keys),
        tokens.words[token_indices],
        is_first,
        word_labels[token_indices],
    )

    model = ToxicityModel(feature_keys, crf, np.zeros(TOP_K_WORDS + 1))
    top_marginals = np.concatenate(
        [model.evidence(texts[block]) for block in block_slices(texts)]
    )
    return replace(model, calibration=fit_calibration(top_marginals, is_toxic))


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Drop near-duplicates of earlier texts. Otherwise every word in a heavily duplicated text would become a cue."""
    seen: set[int] = set()

    def iter_keep_flags() -> Iterator[bool]:
        for block in block_slices(sample["text"]):
            texts = Texts.of(sample["text"][block])
            words = texts.words()
            shingles = splitmix64(
                window_hashes(texts.hashes(words.starts, words.ends), 4)
            )
            for start, end in zip(words.offsets, words.offsets[1:]):
                sketch = set(
                    np.sort(shingles[start : max(end - 3, start)])[:16].tolist()
                )
                yield 3 * len(sketch & seen) <= len(sketch)
                seen.update(sketch)

    return sample.filter(pa.array(iter_keep_flags(), pa.bool_()))


def _tokenise_blocks(texts: pa.Array) -> _Tokens:
    """Tokenise texts block by block and merge the results, keeping one feature row per distinct word."""
    features = np.zeros((0, 1 + len(PREFIX_BYTES) + len(SUFFIX_BYTES)), np.int64)
    words = []
    counts = []
    for block in block_slices(texts):
        _, tokens = _tokenise(Texts.of(texts[block]))
        word_ids, unique_hashes = pd.factorize(
            np.concatenate([features[:, 0], tokens.features[:, 0]])
        )
        word_ids = word_ids[len(features) :]
        features = np.pad(features, ((0, len(unique_hashes) - len(features)), (0, 0)))
        features[word_ids] = tokens.features
        words.append(word_ids[tokens.words].astype(np.int32))
        counts.append(np.diff(tokens.offsets))
    return _Tokens(
        features, np.concatenate(words), lengths_to_offsets(np.concatenate(counts))
    )


def _label_words_from_spans(sample: pa.Table) -> np.ndarray:
    """Label a word as toxic if it starts inside one of its text's ``toxic_spans``."""
    labels = []
    for block in block_slices(sample["text"]):
        texts = Texts.of(sample["text"][block])
        word_spans, _ = _tokenise(texts)
        starts_by_text = np.split(
            texts.code_points(segment_ids(word_spans.offsets), word_spans.starts),
            word_spans.offsets[1:-1],
        )
        for starts, spans in zip(
            starts_by_text, sample["toxic_spans"][block].to_pylist()
        ):
            labels.append(np.zeros(len(starts), bool))
            for span in spans or ():
                labels[-1][
                    slice(*np.searchsorted(starts, [span["start"], span["end"]]))
                ] = True
    return np.concatenate(labels)


def _label_words_from_cues(tokens: _Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Label a word as toxic if it is in a toxic document and has a cue feature. Words are counted once per document."""
    doc_word_pairs = np.sort(segment_ids(tokens.offsets) << 32 | tokens.words)
    doc_word_pairs = doc_word_pairs[run_offsets(doc_word_pairs)[:-1]]
    in_toxic_doc = is_toxic[doc_word_pairs >> 32]
    word_ids = doc_word_pairs & 0xFFFFFFFF
    toxic_doc_freq, clean_doc_freq = (
        np.bincount(word_ids[mask], minlength=len(tokens.features))
        for mask in (in_toxic_doc, ~in_toxic_doc)
    )
    prior = (toxic_doc_freq.sum() + 1) / (len(doc_word_pairs) + 2)

    has_cue = np.zeros(len(tokens.features), bool)
    for column in tokens.features.T:
        feature_ids, keys = pd.factorize(column)
        n_toxic = np.bincount(feature_ids, toxic_doc_freq)
        n_clean = np.bincount(feature_ids, clean_doc_freq)
        toxic_rate = np.clip(n_toxic / (n_toxic + n_clean), 1e-9, 1 - 1e-9)
        llr = n_toxic * np.log(toxic_rate / prior) + n_clean * np.log(
            (1 - toxic_rate) / (1 - prior)
        )
        has_cue |= (
            (keys != 0)
            & (llr >= CUE_MIN_SUPPORT)
            & (n_toxic * (1 - prior) >= CUE_MIN_LIFT * n_clean * prior)
        )[feature_ids]
    return has_cue[tokens.words] & np.repeat(is_toxic, np.diff(tokens.offsets))


def _sample_snippets(
    tokens: _Tokens, labels: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample short training snippets, returning their token indices and a mask of sequence starts.

    Up to half of the token budget goes to snippets containing a word that is labelled toxic anywhere in the sample.
    """
    is_toxic_word = np.zeros(len(tokens.features), bool)
    is_toxic_word[tokens.words[labels]] = True
    starts = np.arange(0, len(labels), _SNIPPET_WORDS)
    has_toxic_word = np.logical_or.reduceat(is_toxic_word[tokens.words], starts)
    max_per_group = max(max_tokens // _SNIPPET_WORDS // 2, 1)
    starts = np.concatenate(
        [
            group[:: len(group) // max_per_group + 1]
            for group in (starts[has_toxic_word], starts[~has_toxic_word])
        ]
    )
    token_indices = concat_ranges(
        starts, np.minimum(len(labels) - starts, _SNIPPET_WORDS)
    )
    return token_indices, tokens.first[token_indices] | (
        token_indices % _SNIPPET_WORDS == 0
    )
