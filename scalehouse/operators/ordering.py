"""Skew-resistant window calculations: row numbers, lag/lead and running aggregates.

A standard window sends all rows of a key to one task. Here rows are range-partitioned on both the key and
the sort columns, so a hot key is split across balanced partitions. Each partition is processed independently,
and at most one summary row per partition carries the result across partition boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from scalehouse.operators.joins import join_null_safe
from scalehouse.runtime import reliable_checkpoint

_PARTITION_ID_COLUMN = "_slice"
_POSITION_COLUMN = "_position"


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows and add their partition ID and a position that is consecutive within each partition.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across readers and retries.
    """
    metadata_columns = {
        _PARTITION_ID_COLUMN: spark_partition_id(),
        _POSITION_COLUMN: monotonically_increasing_id(),
    }
    return reliable_checkpoint(rows.orderBy(*order_by).withColumns(metadata_columns))


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, starting at ``after + 1``."""
    partitioned = _range_partition(rows, order_by)
    partition_stats = sorted(
        partitioned.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.min(_POSITION_COLUMN), count("*"))
        .collect()
    )
    start_numbers = accumulate(
        (size for _, _, size in partition_stats), initial=after + 1
    )
    offsets = {
        index: number - position
        for (index, position, _), number in zip(partition_stats, start_numbers)
    }
    offset_array = array(
        *(lit(offsets.get(index, 0)) for index in range(max(offsets, default=0) + 1))
    )
    return partitioned.withColumn(
        output_column, col(_POSITION_COLUMN) + get(offset_array, _PARTITION_ID_COLUMN)
    ).drop(_PARTITION_ID_COLUMN, _POSITION_COLUMN)


@dataclass(frozen=True)
class Ordered:
    """Rows sorted within each key. Add columns with the ``with_`` methods, then call :meth:`result`."""

    rows: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "Ordered":
        """Sort and range-partition ``rows``. Avoid ties in ``order_by``, since tied rows stay in one partition."""
        return cls(_range_partition(rows, [*keys, *order_by]), tuple(keys))

    def result(self) -> DataFrame:
        """Return the rows with the added columns, dropping the internal ones."""
        return self.rows.drop(_PARTITION_ID_COLUMN, _POSITION_COLUMN)

    def with_previous(self, **values: Column) -> "Ordered":
        """Add each value from the previous row of the same key (lag), or null for the first row."""
        return self._with_neighbour(values, lag, max_by)

    def with_next(self, **values: Column) -> "Ordered":
        """Add each value from the next row of the same key (lead), or null for the last row."""
        return self._with_neighbour(values, lead, min_by)

    def with_running_sum(self, **values: Column) -> "Ordered":
        """Add the running sum of each value per key, including the current row."""
        return self._with_running(
            values,
            F.sum,
            lambda local, carried: zeroifnull(local) + zeroifnull(carried),
        )

    def with_running_max(self, **values: Column) -> "Ordered":
        """Add the running maximum of each value per key, including the current row."""
        return self._with_running(values, F.max, greatest)

    def with_running_min(self, **values: Column) -> "Ordered":
        """Add the running minimum of each value per key, including the current row."""
        return self._with_running(values, F.min, least)

    def with_earlier_max(self, **values: Column) -> "Ordered":
        """Add the running maximum of each value per key, excluding the current row."""
        return self._with_running(values, F.max, greatest, up_to=-1)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _PARTITION_ID_COLUMN).orderBy(
            _POSITION_COLUMN
        )

    def _over_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_PARTITION_ID_COLUMN)

    def _with_neighbour(
        self, values: dict[str, Column], offset_fn: Callable, boundary_fn: Callable
    ) -> "Ordered":
        # Wrap values in a struct to distinguish a null value from a missing adjacent row.
        wrapped = {name: struct(value.alias("value")) for name, value in values.items()}
        return self._scan(
            wrapped,
            within=lambda value: offset_fn(value).over(self._in_slice()),
            summarise=lambda value: boundary_fn(value, _POSITION_COLUMN),
            carry=lambda summary: offset_fn(summary).over(self._over_slices()),
            combine=lambda local, carried: coalesce(local, carried)["value"],
        )

    def _with_running(
        self,
        values: dict[str, Column],
        aggregate: Callable,
        combine: Callable,
        up_to: int = 0,
    ) -> "Ordered":
        running_window = self._in_slice().rowsBetween(Window.unboundedPreceding, up_to)
        preceding_partitions = self._over_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self._scan(
            values,
            within=lambda value: aggregate(value).over(running_window),
            summarise=aggregate,
            carry=lambda summary: aggregate(summary).over(preceding_partitions),
            combine=combine,
        )

    def _scan(
        self,
        values: dict[str, Column],
        within: Callable[[Column], Column],
        summarise: Callable[[Column], Column],
        carry: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Ordered":
        partition_keys = [*self.keys, _PARTITION_ID_COLUMN]
        carry_columns = {name: f"_carried_{name}" for name in values}
        # Only one key can span each partition boundary, so there are fewer carry rows than shuffle partitions.
        carry_rows = (
            self.rows.groupBy(*partition_keys)
            .agg(
                *(
                    summarise(value).alias(carry_columns[name])
                    for name, value in values.items()
                )
            )
            .withColumns({column: carry(column) for column in carry_columns.values()})
            .dropna(how="all", subset=list(carry_columns.values()))
        )
        rows = (
            join_null_safe(self.rows, broadcast(carry_rows), partition_keys, "left")
            .withColumns(
                {
                    name: combine(within(value), col(carry_columns[name]))
                    for name, value in values.items()
                }
            )
            .drop(*carry_columns.values())
        )
        return replace(self, rows=rows)
