"""Corpus table schemas and the row conventions shared by all operators.

A documents table has ``doc_id`` and ``text`` columns. Operators that return documents pass other columns through,
except that an output column replaces an input column of the same name.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    octet_length,
    row_number,
    to_json,
)

from scalehouse.functions.evaluation import pushdown_barrier
from scalehouse.operators.joins import broadcast_if_small
from scalehouse.runtime import new_scratch_dir

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Rows can be large, so keep row groups small and check their size starting from the first row.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``CORPUS_TABLES`` from ``data_dir``."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory so that it survives executor loss."""
    path = new_scratch_dir(df.sparkSession)
    df.write.options(**WIDE_ROW_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Select the columns that operators use: ``doc_id``, cast to long, and ``text``."""
    return docs.select(col("doc_id").cast("long"), "text")


def has_id() -> Column:
    """Return a predicate for a non-null ``doc_id``, which is required to compare a row with others."""
    return col("doc_id").isNotNull()


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` for operators that compare documents.

    Keeps the row with the lexicographically greatest text for each id, and all rows with a null id. Texts are
    shuffled only if there are duplicate ids.
    """
    if (
        docs.filter(has_id())
        .groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        return docs
    row_number_col = _temp_column_name()
    window = Window.partitionBy("doc_id").orderBy(
        desc_nulls_last("text"), to_json(F.struct("*"))
    )
    deduplicated = (
        docs.filter(has_id())
        .withColumn(row_number_col, row_number().over(window))
        .filter(col(row_number_col) == 1)
    )
    return deduplicated.drop(row_number_col).union(docs.filter(~has_id()))


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column. The struct is evaluated once, regardless of downstream filters."""
    struct_col = _temp_column_name()
    with_struct = docs.withColumn(struct_col, pushdown_barrier(struct))
    return with_struct.withColumns(
        {
            field: col(struct_col)[field]
            for field in with_struct.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_derived_fields(
    docs: DataFrame,
    lookup: DataFrame,
    derive: Callable[[Column], Column] = lambda row: row,
) -> DataFrame:
    """Left-join ``lookup`` on ``doc_id`` and add the fields of ``derive(row)``, where ``row`` is null if unmatched."""
    struct_col = _temp_column_name()
    lookup_structs = broadcast_if_small(lookup).select(F.struct("*").alias(struct_col))
    joined = docs.join(
        lookup_structs, col("doc_id") == col(struct_col)["doc_id"], "left"
    )
    return with_struct_fields(joined, derive(col(struct_col))).drop(struct_col)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
