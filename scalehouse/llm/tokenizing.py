"""Token ids by the ``tokenizers`` library. A column of ids holds them as little-endian unsigned 32-bit integers."""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from scalehouse.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    slices_within,
    to_binary,
)
from scalehouse.llm.corpus import with_struct_fields
from scalehouse.llm.tasks import Columns, make_block_udf

ID_TYPE = "<u4"
ID_BYTES = 4
CACHE_BYTES = 48 << 20

_BLOCK_BYTES = 4 << 20
_ENCODE_CALL_BYTES = 512


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, which defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def narrowest_id_type(tokenizer_path: str, end_id: int) -> str:
    """The smallest NumPy type that holds every id of a tokenizer, and ``end_id``."""
    highest = max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    return np.min_scalar_type(highest).newbyteorder("<").str


def with_token_ids(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_type: str = ID_TYPE
) -> DataFrame:
    """Add the ``ids`` of each whole text, followed by ``end_id``, as ``id_type``. A null text counts as empty.

    No special tokens are added, and their strings in a text are ordinary text. Only the submitting machine needs
    the file.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _BroadcastTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def encode(texts: pa.Array) -> Columns:
        ids, offsets = vocabulary.value.encoder.encode(texts.fill_null(""))
        ended = np.insert(ids.astype(id_type, copy=False), offsets[1:], end_id)
        return {"ids": to_binary(ended, offsets + np.arange(len(offsets)))}

    return with_struct_fields(
        docs,
        make_block_udf(docs.sparkSession, encode, "ids binary", _BLOCK_BYTES)("text"),
    )


class _TextEncoder:
    """Hands every text to the library."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and their offsets."""
        ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            [len(part) for part in ids]
        )


class _WordEncoder(_TextEncoder):
    """For byte-level BPE, where no token crosses the start of a word: hands each word to the library only once."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.id_type = np.min_scalar_type(len(self.token_bytes))
        self.words = self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, text_offsets = from_binary(texts)
        word_offsets = _word_offsets(codes, text_offsets)
        words = to_binary(codes, word_offsets).cast(pa.binary()).dictionary_encode()
        ids, id_offsets = from_binary(
            self._ids_of(words.dictionary).take(words.indices), self.id_type
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            # Frequent words were met early.
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.words) // 2],
            )
        wanted_at = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[wanted_at[wanted_at >= 0]] = np.flatnonzero(wanted_at >= 0)
        new = words.filter(places < 0)
        places[places < 0] = len(self.words) + np.arange(len(new))
        self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays(
            [self.ids, self._new_ids(new)]
        )
        return self.ids.take(places)

    def _new_ids(self, words: pa.Array) -> pa.Array:
        """Words that start with a space are encoded many to a call, and told apart by the sizes of their tokens."""
        codes, offsets = from_binary(words)
        starts_call = ~_is_leading_space(codes)[offsets]
        starts_call[
            [some.start for some in slices_within(np.diff(offsets), _ENCODE_CALL_BYTES)]
        ] = True
        starts_call[:-1] |= np.diff(offsets) == 1
        ids, _ = super().encode(
            to_binary(codes, offsets[starts_call]).cast(pa.large_string())
        )
        id_offsets = np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        return to_binary(ids.astype(self.id_type), id_offsets).cast(pa.binary())


@dataclass(frozen=True)
class _BroadcastTokenizer:
    """The content of a tokenizer file. As a broadcast value, its encoder lasts from task to task of one job."""

    definition: str

    @cached_property
    def encoder(self) -> _TextEncoder:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return (
            _WordEncoder
            if _is_plain_byte_level(json.loads(self.definition))
            else _TextEncoder
        )(self.definition)


def _is_plain_byte_level(settings: dict) -> bool:
    splitter = settings["pre_tokenizer"] or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and settings["normalizer"] is None
        and all(token["special"] for token in settings["added_tokens"])
    )


def _is_leading_space(codes: np.ndarray) -> np.ndarray:
    """For each position and the end, whether a space is there that something other than white space follows."""
    marks = np.zeros(len(codes) + 1, bool)
    marks[:-2] = (codes[:-1] == ord(" ")) & ~_is_whitespace_lead_byte(codes[1:])
    return marks


def _is_whitespace_lead_byte(codes: np.ndarray) -> np.ndarray:
    """Whether each byte is the first of any white space in UTF-8."""
    return (codes <= ord(" ")) | (codes == 0xC2) | ((codes >= 0xE1) & (codes <= 0xE3))


def _word_offsets(codes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Cuts that the byte-level split pattern makes in any context.

    They lie before a word's space, around a lone line feed, and between a letter and a comma or full stop.
    """
    cuts = _is_leading_space(codes)
    cuts[1:-1] |= ((codes[1:] == ord(",")) | (codes[1:] == ord("."))) & (
        (codes[:-1] | 0x20) - ord("a") < 26
    )
    feeds = np.flatnonzero(codes[1:-1] == ord("\n")) + 1
    lone = feeds[
        (codes[feeds - 1] > ord(" "))
        & (codes[feeds - 1] < 0x80)
        & ~_is_whitespace_lead_byte(codes[feeds + 1])
    ]
    cuts[np.concatenate([lone, lone + 1, text_offsets])] = True
    return np.flatnonzero(cuts)
