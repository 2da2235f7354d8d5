"""Join helpers that check table size before broadcasting and fall back to salting hot keys."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from scalehouse.runtime import reliable_checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_FIELD_BYTES = 8
_HOT_KEY_SHARE = 0.002
_SALT_BUCKETS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return one row with a row count column named after each table. Uses a union to avoid a cross join."""
    counts = union_all(
        rows.agg(count("*").alias(name)) for name, rows in tables.items()
    )
    return counts.agg(*(F.max(name).alias(name) for name in tables))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def semi_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with a matching key in ``other``, treating null keys as equal."""
    return join_null_safe(rows, other.select(*keys), keys, "left_semi")


def anti_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no matching key in ``other``, treating null keys as equal."""
    return join_null_safe(rows, other.select(*keys), keys, "left_anti")


def broadcast_if_small(table: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Checkpoint ``table`` and add a broadcast hint if it is small enough; otherwise joins shuffle it."""
    table = reliable_checkpoint(table)
    return broadcast(table) if is_broadcastable(table, max_bytes) else table


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_bytes: int | None = None,
) -> DataFrame:
    """Left- or inner-join ``rows`` to a ``lookup`` table that has one row per key.

    The lookup is checkpointed, then broadcast if it is small enough. Otherwise a shuffle join is used,
    with the hot keys of ``rows`` salted to reduce skew. Null keys never match.
    """
    lookup = reliable_checkpoint(lookup)
    if is_broadcastable(lookup, max_bytes):
        return rows.join(broadcast(lookup), list(keys), how)

    key_hash = xxhash64(*keys)
    hot_hashes = (
        rows.select(key_hash.alias("hash"))
        .freqItems(["hash"], _HOT_KEY_SHARE)
        .first()[0]
    )
    num_buckets = when(key_hash.isin(hot_hashes), _SALT_BUCKETS).otherwise(1)
    salted_rows = rows.withColumn(
        "_salt", pmod(F.hash(*rows.columns, spark_partition_id()), num_buckets)
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def is_broadcastable(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the estimated size fits the broadcast limit. Variable-width columns are measured as strings."""
    variable_width_columns = [
        name
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "struct", "array", "map"))
    ]
    size_exprs = (
        F.sum(octet_length(col(name).cast("string"))) for name in variable_width_columns
    )
    row_count, *text_bytes = table.agg(count("*"), *size_exprs).first()
    estimated_bytes = row_count * _FIELD_BYTES * (len(table.columns) + 1) + sum(
        size or 0 for size in text_bytes
    )
    return estimated_bytes <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes)
