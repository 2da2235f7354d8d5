"""Merge rows into tables by key, rewriting only the partitions in which an existing row changes."""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, struct

from scalehouse.operators.joins import (
    broadcast_if_small,
    semi_join_null_safe,
    is_broadcastable,
    join_null_safe,
    anti_join_null_safe,
    union_all,
)
from scalehouse.runtime import cached
from scalehouse.sources.table import SourceBatch, Table

Comparison = Callable[[Column, Column], Column]


class MergeChanges(NamedTuple):
    """The rows to insert into a table and the existing rows they replace, if any."""

    added: DataFrame
    replaced: DataFrame | None = None


def compute_merge_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    should_replace: Comparison,
) -> MergeChanges:
    """Compute the changes that merge ``source`` into ``target``. Source keys must be unique; null keys match.

    A row is replaced if ``should_replace(new, existing)`` is true for the structs of their ``compare_columns``.
    The target is not shuffled as long as the source keys are small enough to broadcast.
    """
    candidates = broadcast_if_small(
        source.select(*keys, struct(*compare_columns).alias("_new"))
    )
    matched = join_null_safe(target, candidates, keys, "inner")
    matched = broadcast_if_small(
        matched.withColumn(
            "_lost", should_replace(col("_new"), struct(*compare_columns))
        ).drop("_new")
    )
    replaced_count, retained_count = matched.agg(
        count_if("_lost"), count_if(~col("_lost"))
    ).first()
    added = (
        anti_join_null_safe(source, matched.filter("NOT _lost"), keys)
        if retained_count
        else source
    )
    return MergeChanges(
        added, matched.filter("_lost").drop("_lost") if replaced_count else None
    )


def upsert(
    table: Table,
    source: DataFrame,
    compare_columns: Sequence[str] | None = None,
    should_replace: Comparison = operator.ne,
) -> None:
    """Insert new keys and fully replace matched rows, by default if any column differs; see :func:`compute_merge_changes`.

    Merging the same rows again is a no-op. ``source`` is read several times, so cache it if it is expensive to compute.
    """
    table.recover()
    if not table.is_written():
        table.append(source)
        return
    added, replaced = compute_merge_changes(
        table.read(),
        source,
        table.keys,
        compare_columns or list(table.schema),
        should_replace,
    )
    if replaced is not None:
        delete_rows(table, replaced)
    if not added.isEmpty():
        table.append(added)


def delete_rows(table: Table, rows_to_delete: DataFrame) -> None:
    """Delete rows by key. ``rows_to_delete`` must include the keys and the columns that determine the partition.

    The remaining rows are not shuffled as long as those keys are small enough to broadcast.
    """
    keys = rows_to_delete.select(*table.keys)
    can_broadcast = is_broadcastable(keys)
    keys = broadcast(keys) if can_broadcast else keys
    table.edit(
        table.partitions_of(rows_to_delete),
        lambda existing: anti_join_null_safe(existing, keys, table.keys),
        grouped=can_broadcast,
    )


def replace_groups(
    table: Table,
    groups: DataFrame,
    recompute: Callable[[DataFrame], DataFrame],
    source_batch: SourceBatch | None = None,
) -> None:
    """Replace the existing rows that match ``groups`` on all its columns with the result of ``recompute`` on them.

    Those columns must determine a row's partition. Only the affected partitions are read and rewritten.
    """
    if table.has_applied(source_batch):
        return
    partitions = table.partitions_of(groups)
    existing = table.read(partitions=partitions)
    recomputed = recompute(
        semi_join_null_safe(existing, groups, groups.columns)
    ).select(*table.schema)
    table.rewrite(
        partitions,
        anti_join_null_safe(existing, groups, groups.columns).union(recomputed),
        source_batch,
    )


def merge_aggregates(
    table: Table,
    deltas: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    source_batch: SourceBatch | None = None,
    reset_keys: DataFrame | None = None,
) -> None:
    """Merge pre-aggregated ``deltas`` into the existing rows with the same keys, leaving other rows unchanged.

    ``combine`` receives the union of existing rows and deltas, and returns one row per key. Existing rows
    matching ``reset_keys`` are discarded instead of combined, so those keys are deleted unless they are in ``deltas``.
    """
    if table.has_applied(source_batch):
        return
    if not table.is_written():
        table.append(combine(deltas), source_batch)
        return

    def apply_deltas(existing: DataFrame) -> DataFrame:
        return combine(
            union_all(
                [
                    (
                        existing
                        if reset_keys is None
                        else anti_join_null_safe(existing, reset_keys, table.keys)
                    ),
                    deltas,
                ]
            )
        )

    with cached(deltas):
        affected_keys = union_all(
            rows.select(*table.keys)
            for rows in (deltas, reset_keys)
            if rows is not None
        )
        replace_groups(table, affected_keys, apply_deltas, source_batch)
