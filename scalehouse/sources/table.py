"""Tables stored as plain Parquet folders that any reader can open, with writes that are safe to retry.

Every write first stages its rows in a work folder next to the table, then saves a manifest describing the commit.
Only then is the table modified: appended files are moved in, and replaced partitions are written with Spark's
overwrite modes. Both operations are idempotent, so the table's next writer can complete an interrupted commit.

Writes are refused if the folder holds files but was not created as this table, so a wrong path cannot destroy data.
A table supports one writer at a time. There is no snapshot isolation: readers may see a partial write, and a DataFrame
created before a partition was replaced must be recreated.
"""

import json
import math
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from scalehouse.runtime import configure_listing_parallelism, run_concurrently
from scalehouse.schemas import Schema, to_ddl
from scalehouse.sources.files import Storage, literal_path

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Small row groups let many tasks read the staged rows in parallel.
_TEMP_ROW_GROUP_BYTES = 16 * 1024 * 1024

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class SourceBatch(NamedTuple):
    """The batch of an upstream source that a write comes from."""

    source: str
    position: int


def partition_name(columns: Iterable[str]) -> Column:
    """Build each row's relative partition path from the given partition columns."""
    parts = (
        f"'{name}=' || coalesce(string(`{name}`), '{NULL_PARTITION_VALUE}')"
        for name in columns
    )
    return expr(" || '/' || ".join(parts) or "''")


class Table:
    """A Parquet table with a declared schema. ``keys`` form the primary key; append-only tables have none.

    A partition is named by its relative path, such as ``event_date=2024-01-09``, so partition values must be
    path-safe. An unpartitioned table has a single partition whose name is the empty string.
    """

    partition_by: Schema = {}
    sort_by: tuple[str, ...] = ()
    rebalance = False

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys)
        parent, separator, name = self.path.rpartition("/")
        self._work = f"{parent}{separator}_{name}"
        self._storage = Storage(spark, self.path)

    # Reading

    @property
    def file_schema(self) -> Schema:
        """The stored schema: the declared columns plus the partition columns."""
        return {**self.schema, **self.partition_by}

    def is_written(self) -> bool:
        """Return whether the table folder contains any data files."""
        return any(
            not name.startswith(("_", ".")) for name in self._storage.names(self.path)
        )

    def scan(self, partitions: Collection[str] = ("",)) -> DataFrame:
        """Read the whole table or the given partitions, with all columns of ``file_schema``.

        Other partitions are not listed. A missing table or partition reads as empty.
        """
        folders = [
            folder
            for name in partitions
            if self._storage.exists(folder := f"{self.path}/{name}")
        ]
        return (
            self._read_folders(self.path, folders)
            if folders
            else self._no_rows(self.file_schema)
        )

    def scan_evenly(self, partitions: Collection[str] = ("",)) -> DataFrame:
        """Like :meth:`scan`, with evenly sized tasks, for callers that do not need ``_metadata``; see ``layouts``."""
        return self.scan(partitions)

    def read(
        self, where: Column | None = None, partitions: Collection[str] = ("",)
    ) -> DataFrame:
        """Like :meth:`scan`, but return only the declared columns. ``where`` may reference any stored column."""
        rows = self.scan_evenly(partitions)
        return (rows if where is None else rows.filter(where)).select(*self.schema)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that ``rows`` belong to. Only the columns that determine the partition are required."""
        names_df = rows.withColumns(self.partition_values()).select(
            partition_name(self.partition_by)
        )
        return [
            name
            for (name,) in (
                names_df.distinct() if self.partition_by else names_df.limit(1)
            ).collect()
        ]

    def partition_values(self) -> dict[str, Column]:
        """Return the expressions that derive the partition columns; see ``layouts``."""
        return {}

    # Progress tracking

    def positions(self) -> dict[str, int]:
        """Return each source's last applied position, which is stored in the name of an empty marker file."""
        markers = (
            name.rpartition("=")
            for name in self._storage.names(f"{self._work}/progress")
        )
        return {source: int(position) for source, _, position in markers}

    def has_applied(self, origin: SourceBatch | None) -> bool:
        """Return whether ``origin`` was already applied. Runs recovery first, so only the writer may call it."""
        self.recover()
        return (
            origin is not None
            and self.positions().get(origin.source, -1) >= origin.position
        )

    def record(self, origin: SourceBatch | None) -> None:
        """Mark ``origin`` as applied. Writes do this automatically."""
        if origin is None:
            return
        marker_prefix = f"{self._work}/progress/{origin.source}="
        last_position = self.positions().get(origin.source)
        if last_position is None:
            self._storage.write(f"{marker_prefix}{origin.position}", b"")
        elif last_position != origin.position:
            self._storage.move(
                f"{marker_prefix}{last_position}", f"{marker_prefix}{origin.position}"
            )

    def recover(self) -> None:
        """Complete any interrupted commit. Its staging folder is left in place."""
        for name in self._storage.names(f"{self._work}/writes"):
            if self._storage.exists(f"{self._work}/writes/{name}/pending.json"):
                self._publish(f"{self._work}/writes/{name}")

    # Writing

    def create(self) -> None:
        """Create the table folder if it does not exist."""
        self._storage.make_folder(self.path)

    def append(
        self,
        rows: DataFrame,
        origin: SourceBatch | None = None,
        *extra_origins: SourceBatch,
    ) -> None:
        """Append rows unless ``origin`` was already applied. ``extra_origins`` are recorded in the same commit."""
        if not self.has_applied(origin):
            self._write(self._to_files(rows), [origin, *extra_origins], mode="append")

    def replace(self, rows: DataFrame, *origins: SourceBatch | None) -> None:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        self.recover()
        self._write(
            self._to_files(rows),
            origins,
            mode="static" if self.is_written() else "append",
        )

    def rewrite(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        origin: SourceBatch | None = None,
        grouped: bool = False,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, all of which must belong to those partitions.

        Set ``grouped`` to skip the shuffle when rows are already grouped by partition, as they are after a scan.
        """
        if not partitions:
            self.record(origin)
        elif not self.has_applied(origin):
            mode = "dynamic" if self.is_written() else "append"
            self._write(
                self._to_files(rows),
                [origin],
                mode=mode,
                partitions=list(partitions),
                grouped=grouped,
            )

    def edit(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        grouped: bool = False,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform``, which receives their rows with all stored columns."""
        if partitions:
            self.rewrite(partitions, transform(self.scan(partitions)), grouped=grouped)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions made up of small files into files of roughly ``target_bytes``."""
        self.recover()
        if not self.is_written():
            return
        name_col = partition_name(self.partition_by).alias("name")
        files = self.scan().select(
            name_col, "_metadata.file_path", "_metadata.file_size"
        )
        stats = (
            files.distinct()
            .groupBy("name")
            .agg(count("*").alias("files"), F.sum("file_size").alias("bytes"))
        )
        sizes = dict(
            stats.filter(f"files > 1 AND bytes / files < {target_bytes / 2}")
            .drop("files")
            .collect()
        )
        if sizes:
            num_ranges = (
                math.ceil(sum(sizes.values()) / target_bytes)
                if max(sizes.values()) > target_bytes
                else 0
            )
            self._write(
                self.scan(sizes),
                [],
                mode="dynamic",
                partitions=list(sizes),
                ranges=num_ranges,
            )

    # Staging and commit internals

    def _to_files(self, rows: DataFrame) -> DataFrame:
        derived_cols = self.partition_values()
        casts = (
            f"CAST(`{name}` AS {dtype})"
            for name, dtype in self.file_schema.items()
            if name not in derived_cols
        )
        return rows.selectExpr(*casts).withColumns(derived_cols)

    def _write(
        self, rows: DataFrame, origins: Sequence[SourceBatch | None], **manifest
    ) -> None:
        if not self._storage.exists(self._work) and self._storage.names(self.path):
            raise FileExistsError(
                f"{self.path} holds files that were not written as this table."
            )
        manifest["origins"] = dict(filter(None, origins))
        with self._storage.new_folder_in(
            f"{self._work}/writes", keep_if="pending.json"
        ) as staging_folder:
            if manifest["mode"] != "append":
                rows.write.option("parquet.block.size", _TEMP_ROW_GROUP_BYTES).parquet(
                    f"{staging_folder}/rows"
                )
            else:
                self._write_files(
                    self._rebalanced(rows) if self.rebalance else rows,
                    f"{staging_folder}/rows",
                    manifest,
                )
            self._storage.write(
                f"{staging_folder}/draft.json", json.dumps(manifest).encode()
            )
            self._storage.move(
                f"{staging_folder}/draft.json", f"{staging_folder}/pending.json"
            )
            self._publish(staging_folder)

    def _write_files(self, rows: DataFrame, path: str, manifest: dict) -> None:
        self._writer(rows).options(**self._file_options(manifest)).parquet(path)

    def _publish(self, staging_folder: str) -> None:
        manifest = json.loads(self._storage.read(f"{staging_folder}/pending.json"))
        if manifest["mode"] == "append":
            self._storage.move_contents(f"{staging_folder}/rows", self.path)
        else:
            self._overwrite(
                self._read_folders(
                    f"{staging_folder}/rows", [f"{staging_folder}/rows"]
                ),
                manifest,
            )
        for origin in manifest["origins"].items():
            self.record(SourceBatch(*origin))
        self._storage.move(
            f"{staging_folder}/pending.json", f"{staging_folder}/done.json"
        )

    def _overwrite(self, rows: DataFrame, manifest: dict) -> None:
        if "ranges" in manifest:
            output_df = self._in_whole_files(rows, manifest["ranges"])
        else:
            output_df = rows if manifest.get("grouped") else self._rebalanced(rows)
        writer = self._writer(output_df).options(
            partitionOverwriteMode=manifest["mode"], **self._file_options(manifest)
        )
        write = partial(writer.parquet, self.path, "overwrite")
        if manifest["mode"] == "static" or not self.partition_by:
            write()
            return
        # Dynamic partition overwrite skips partitions with no output rows, so clear those explicitly.
        _, written_partitions = run_concurrently(
            self.spark, write, lambda: self.partitions_of(rows)
        )
        empty_df = self._no_rows(self.file_schema).drop(*self.partition_by)
        stale_paths = (
            f"{self.path}/{name}"
            for name in set(manifest["partitions"]).difference(written_partitions)
        )
        run_concurrently(
            self.spark,
            *(
                partial(empty_df.write.parquet, path, "overwrite")
                for path in stale_paths
            ),
        )

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", *self.partition_by)

    def _in_whole_files(self, rows: DataFrame, num_ranges: int) -> DataFrame:
        """Repartition ``rows`` to write one file per table partition, or into ``num_ranges`` equal ranges if nonzero."""
        if not num_ranges:
            return rows.repartition(*self.partition_by or [1])
        # The hash allows range boundaries inside a partition that is too large for one file.
        return rows.repartitionByRange(
            num_ranges, *self.partition_by, *self.sort_by, F.hash(*rows.columns)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return rows.write.partitionBy(*self.partition_by)

    def _file_options(self, manifest: dict) -> dict[str, str]:
        """Return extra writer options for a single write; see ``layouts``."""
        return {}

    def _read_folders(self, base_path: str, folders: Sequence[str]) -> DataFrame:
        configure_listing_parallelism(self.spark)
        return (
            self._reader()
            .option("basePath", base_path)
            .parquet(*map(literal_path, folders))
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(to_ddl(self.file_schema))

    def _no_rows(self, schema: Schema) -> DataFrame:
        null_cols = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
        )
        return self.spark.range(0).limit(0).selectExpr(*null_cols)
