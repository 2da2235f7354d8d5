"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``.

    Spark plans a rank-one filter as a group limit on both sides of the shuffle. Each map task therefore
    emits one row per key, however many duplicates a hot key has. Unused columns are still pruned from
    the scan, which aggregating a struct of the whole row would prevent.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` with nulls sorting lowest."""
    return keep_first(rows, keys, [desc_nulls_last(name) for name in order_by])
