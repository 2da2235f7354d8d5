"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "ONE",
    "Two  words\n",
    "Élan vital – naïve “café” 東京　🙂 it's\x00here\x1f\x0bnow   x \ny",
    "a" * 70_000,
    "a" * 60 + " b",
    "to and fro " * 4000,
    "line\nline\n\nline \n<|endoftext|> we'll   see 12345\n  \n\tend.\nNext ",
]
# Extra input columns whose names collide with the operators' internal or output columns.
COLLIDING_COLUMNS = "bucket part key count size line start home row piece shard _salt _place ids toxicity kept secrets".split()


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 3000
) -> list[str]:
    """Generate synthetic words with a skewed distribution: a few are frequent and most are rare."""
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "bi", "du"]
    return [
        "".join(syllables[int(d)] for d in str(int(vocabulary ** rng.random())))
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), 40
        )
    return words


def generate_near_duplicate_texts(seed: int, families: int = 12) -> list[str | None]:
    """Generate a shuffled mix of exact duplicates, edited variants, edit chains, shared boilerplate and edge cases."""
    rng = random.Random(seed)
    boilerplate, texts = generate_words(rng, 14), []
    for family in range(families):
        words = [
            word + "\n" * (rng.random() < 0.08)
            for word in generate_words(rng, rng.choice([6, 12, 40, 120]))
        ]
        for _ in range(60 if family == 0 else rng.randrange(1, 9)):
            variant = apply_random_edits(rng, words, rng.randrange(4))
            texts.append(
                " ".join(variant + ["\n", *boilerplate] * (rng.random() < 0.3))
            )
            words = variant if family % 3 == 1 else words
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def assign_doc_ids(texts: Iterable[str | None]) -> list[Row]:
    """Pair texts with increasing ids that start negative and exceed the 32-bit range."""
    return [((index - 5) * 1_000_000_007, text) for index, text in enumerate(texts)]


def make_documents_df(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Build a documents DataFrame with three partitions and the extra ``COLLIDING_COLUMNS``."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )
    return docs.withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})


def with_duplicate_and_null_ids(rows: list[Row]) -> list[Row]:
    """Return the rows plus exact duplicates, empty and null texts under an existing id, and a copy with a null id."""
    longest_row = max(rows, key=lambda row: len(row[1] or ""))
    return [
        *rows,
        *rows[:5],
        (longest_row[0], ""),
        (longest_row[0], None),
        (None, longest_row[1]),
    ]


def collect_by_id(result: DataFrame) -> dict[int | None, dict]:
    """Collect rows keyed by ``doc_id``, asserting that the ids are unique."""
    rows = result.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_input_column(data_dir: str, table: str, column: str) -> dict:
    """Read one column of an input table, keyed by ``doc_id``."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))
