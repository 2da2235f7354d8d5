"""Fixtures for the corpus operators."""

import pytest

from scalehouse.llm import (
    bpe,
    exchange,
    jaccard_join,
    line_dedup,
    packing,
    repeats,
    substring_dedup,
    top_k,
)
from scalehouse.operators import joins


@pytest.fixture
def cramped(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower all size limits so small inputs exercise the large-corpus code paths: splitting, salting and no broadcast."""
    limits = {
        joins: {"MAX_BROADCAST_BYTES": 0},
        exchange: {"BUCKET_ROWS": 400, "MAX_FAN_OUT": 8},
        repeats: {"MAX_TABLE_KEYS": 20},
        jaccard_join: {"LIST_PART": 4, "LEADERS_TRIED": 1},
        line_dedup: {"LIST_PART": 8},
        substring_dedup: {"PART_BYTES": 600, "BUCKET_BYTES": 4000},
        bpe: {"BLOCK_BYTES": 3000},
        packing: {"SHARD_PIECES": 100},
        top_k: {"BAND_VECTORS": 64, "BLOCK_QUERIES": 8},
    }
    for module, overrides in limits.items():
        for name, value in overrides.items():
            monkeypatch.setattr(module, name, value)
