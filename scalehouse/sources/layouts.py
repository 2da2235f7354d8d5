"""Table layouts with partitioning, sorting or schema evolution."""

from collections.abc import Collection, Sequence
from contextlib import nullcontext
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    trunc,
    when,
    xxhash64,
)

from scalehouse.functions.times import date_of
from scalehouse.runtime import configure_file_open_cost, use_small_splits
from scalehouse.schemas import SILVER, Schema
from scalehouse.sources.files import literal_path
from scalehouse.sources.small_files import can_write_small_files, write_small_files
from scalehouse.sources.table import SourceBatch, Table, partition_name

Period = Literal["day", "week", "month"]

_FILE_PREFIX_OPTION = "mapreduce.output.basename"


class DatePartitionedTable(Table):
    """A table partitioned by ``date_column``, the first day of the UTC ``period`` containing its ``time`` column.

    Time-ordered input already writes to few partitions per task. Unordered input needs ``rebalance``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = (),
        *,
        time: str,
        date_column: str,
        period: Period = "day",
        rebalance: bool = True,
    ):
        super().__init__(spark, path, schema, keys)
        self.time = time
        self.date_column = date_column
        self._period = period
        self.partition_by = {date_column: "date"}
        self.sort_by = (time,)
        self.rebalance = rebalance

    @property
    def period(self) -> Period:
        """The time granularity of the partitions."""
        return self._period

    def period_of(self, time: str, dtype: str) -> Column:
        """Truncate the ``time`` column, of type ``dtype``, to the first day of its period."""
        return (
            date_of(time, dtype)
            if self.period == "day"
            else trunc(date_of(time, dtype), self.period)
        )

    def periods_of(self, times_df: DataFrame) -> list[str]:
        """Return the partition names, for :meth:`read`, that cover the values in the single-column ``times_df``."""
        periods_df = times_df.select(
            self.period_of(*times_df.dtypes[0]).alias(self.date_column)
        ).distinct()
        return [
            name
            for (name,) in periods_df.select(
                partition_name([self.date_column])
            ).collect()
        ]

    def partition_values(self) -> dict[str, Column]:
        return {self.date_column: self.period_of(self.time, self.schema[self.time])}


class SilverTable(DatePartitionedTable):
    """The Silver table, partitioned by event-time period, site and status. High-volume sites get multiple files.

    Site ids are not validated, and empty, very long or non-ASCII ids are unsafe as directory names. Such sites share
    a fallback partition; ``site_id`` always keeps the original value. Files also store each row's ``load_no``.

    If ``period`` is unset, the first load selects weekly or monthly partitions; see :meth:`fit_period`. When monthly is
    selected this way, readings from an unset device clock are partitioned by ingest time to avoid extra partitions.
    """

    LOADS = "load"
    FEW_FOLDERS = 256
    ROWS_WORTH_A_FOLDER = 100_000
    LARGE_FILE_BYTES = 512 * 1024

    _CLOCK_SET_FROM = "2000-01-01"
    _PLAIN_ID = r"\A[A-Z][A-Z0-9_-]{0,63}\z"

    def __init__(self, spark: SparkSession, path: str, period: Period | None = None):
        layout = {
            "time": "event_ts",
            "date_column": "event_period",
            "period": period or "week",
        }
        super().__init__(spark, path, SILVER, ["event_id"], **layout)
        self.partition_by = {
            **self.partition_by,
            "site": "string",
            "device_status": "string",
        }
        self._may_choose, self._sparse_mark = period is None, f"{self._work}/sparse"

    @property
    def period(self) -> Period:
        return "month" if self.is_sparse() else self._period

    def is_sparse(self) -> bool:
        """Return whether the first load had so few rows per partition that per-file overhead dominates."""
        return self._storage.exists(self._sparse_mark)

    def fit_period(self, rows: DataFrame) -> None:
        """Permanently switch an empty table to monthly partitions if weekly ones would produce many small files.

        Each load writes a file for every combination of site, status and period in its ``rows``.
        """
        self.recover()
        if not self._may_choose or self.is_sparse() or self._storage.names(self.path):
            return
        partition_counts_df = (
            rows.withColumns(self.partition_values())
            .groupBy(*self.partition_by)
            .count()
        )
        num_partitions, total_rows = partition_counts_df.agg(
            count("*"), F.sum("count")
        ).first()
        if (
            num_partitions > self.FEW_FOLDERS
            and total_rows < num_partitions * self.ROWS_WORTH_A_FOLDER
        ):
            self._storage.write(self._sparse_mark, b"")

    @property
    def file_schema(self) -> Schema:
        return {**super().file_schema, "load_no": "int"}

    def periods_of(self, times_df: DataFrame) -> list[str]:
        partitions = super().periods_of(times_df)
        start_dates = (name.partition("=")[2] for name in partitions)
        all_dates_valid = all(
            date[0].isdigit() and date >= self._CLOCK_SET_FROM for date in start_dates
        )
        return partitions if all_dates_valid or not self.is_sparse() else [""]

    def partition_values(self) -> dict[str, Column]:
        site = col("site_id")
        period = self.period_of(self.time, "timestamp")
        if self.is_sparse():
            period = when(period >= self._CLOCK_SET_FROM, period).otherwise(
                self.period_of("ingest_ts", "timestamp")
            )
        return {
            self.date_column: period,
            "site": when(site.rlike(self._PLAIN_ID), site).otherwise("~other"),
        }

    def scan_evenly(self, partitions: Collection[str] = ("",)) -> DataFrame:
        """Scan a sparse table's large and small files separately, so Spark spreads the large ones across all cores.

        In a single scan, the many small files would determine the split size, and the busiest sites would all be
        packed into the first split.
        """
        df = self.scan(partitions)
        if not (self.is_sparse() and self._has_any(partitions)):
            return df
        is_large = col("_metadata.file_size") > self.LARGE_FILE_BYTES
        return df.filter(is_large).union(df.filter(~is_large))

    def read_loads(
        self, first_load: int, last_load: int, partitions: Collection[str]
    ) -> DataFrame:
        """Read loads ``first_load`` to ``last_load`` inclusive. Files with only earlier loads are pruned by name."""
        file_max_load = regexp_extract(
            "_metadata.file_name", r"^load(\d+)-", 1
        ).try_cast("int")
        df = self.scan(partitions)
        if self._has_any(partitions):
            df = df.filter(coalesce(file_max_load, lit(first_load)) >= first_load)
        return df.filter(col("load_no").between(first_load, last_load)).select(
            *self.schema
        )

    def _has_any(self, partitions: Collection[str]) -> bool:
        return any(self._storage.exists(f"{self.path}/{name}") for name in partitions)

    def _file_options(self, plan: dict) -> dict[str, str]:
        """Return writer options that prefix each file name with the highest load number it can contain, if known."""
        positions = (
            {**self.positions(), **plan["origins"]}
            if plan["mode"] == "dynamic"
            else plan["origins"]
        )
        return (
            {_FILE_PREFIX_OPTION: f"load{positions[self.LOADS]}"}
            if self.LOADS in positions
            else {}
        )

    def _write(
        self, rows: DataFrame, origins: Sequence[SourceBatch | None], **plan
    ) -> None:
        # Pre-grouped rows are written without a shuffle, so a large split would put the busiest sites in one task.
        with (
            use_small_splits(self.spark)
            if plan.get("grouped") and self.is_sparse()
            else nullcontext()
        ):
            super()._write(rows, origins, **plan)

    def _write_files(self, rows: DataFrame, path: str, plan: dict) -> None:
        if self.is_sparse() and can_write_small_files(self._storage, path):
            # Sort by a hash to distinguish partitions without string comparisons. As a column, it is computed once.
            hashed_df = rows.withColumn("_folder", xxhash64(*self.partition_by))
            sorted_df = hashed_df.sortWithinPartitions(
                "_folder", *self.partition_by, *self.sort_by
            ).drop("_folder")
            prefix = self._file_options(plan).get(_FILE_PREFIX_OPTION, "part")
            write_small_files(sorted_df, path, list(self.partition_by), prefix)
        else:
            super()._write_files(rows, path, plan)

    def _reader(self) -> DataFrameReader:
        if not self.is_sparse():
            return super()._reader()
        configure_file_open_cost(self.spark)
        return super()._reader().option("parquet.page.verify-checksum.enabled", "true")

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        # Co-locate all statuses of a site so that its directory is created once and committed as a whole.
        return rows.hint("rebalance", self.date_column, "site")


class CachedSilverTable(SilverTable):
    """A read-only Silver table backed by ``rows``, a full table scan that the caller has cached."""

    def __init__(self, table: SilverTable, rows: DataFrame):
        super().__init__(table.spark, table.path, table.period)
        self._rows = rows

    def scan(self, partitions: Collection[str] = ("",)) -> DataFrame:
        if "" in partitions:
            return self._rows
        partition_filter = lit(False)
        for depth in {name.count("/") + 1 for name in partitions}:
            partition_filter |= partition_name(list(self.partition_by)[:depth]).isin(
                *partitions
            )
        return self._rows.filter(partition_filter)

    def scan_evenly(self, partitions: Collection[str] = ("",)) -> DataFrame:
        return self.scan(partitions)

    def read_loads(
        self, first_load: int, last_load: int, partitions: Collection[str]
    ) -> DataFrame:
        # File names are not cached, so filtering on them would re-read the files.
        return self.read(col("load_no").between(first_load, last_load), partitions)


class EvolvingTable(Table):
    """A table with additive schema evolution: appends can add columns, and existing files are not rewritten.

    Column types cannot change. Other readers need Spark's ``mergeSchema`` option to see all columns.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        super().__init__(spark, path, schema)
        if self.is_written():
            self.schema = {
                **schema,
                **dict(
                    spark.read.parquet(literal_path(self.path), mergeSchema=True).dtypes
                ),
            }

    def append(
        self,
        rows: DataFrame,
        origin: SourceBatch | None = None,
        *extra_origins: SourceBatch,
    ) -> None:
        incoming_schema = dict(rows.dtypes)
        type_conflicts = sorted(
            name
            for name, dtype in incoming_schema.items()
            if self.schema.get(name, dtype) != dtype
        )
        if type_conflicts:
            raise ValueError(
                f"{self.path} can gain columns, but cannot change the type of {type_conflicts}."
            )
        missing_columns = {
            name: lit(None) for name in self.schema if name not in incoming_schema
        }
        self.schema = {**self.schema, **incoming_schema}
        super().append(rows.withColumns(missing_columns), origin, *extra_origins)
