"""Table definitions for a lakehouse deployment under a single root directory."""

import copy
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from scalehouse import schemas
from scalehouse.runtime import cached, new_scratch_dir, splits_for_caching
from scalehouse.sources.layouts import (
    DatePartitionedTable,
    CachedSilverTable,
    Period,
    SilverTable,
)
from scalehouse.sources.table import Table


class Lakehouse:
    """Names, schemas, keys and file layouts of the Bronze, Silver and Gold tables under ``root``.

    ``period`` is the event-time partition granularity of Silver and the rollups. It must not change for an existing
    deployment. Use ``"day"`` if a site produces enough data to fill a file per day. The default is weekly, except that
    Silver uses monthly partitions if its first load has many sites with few rows each.
    """

    def __init__(self, spark: SparkSession, root: str, period: Period | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.period = period or "week"

        bronze_layout = {
            "time": "ingest_ts",
            "date_column": "ingest_date",
            "rebalance": False,
        }
        self.bronze = self.dated("bronze/readings", schemas.READING, **bronze_layout)
        self.dead_letters = self.table("bronze/dead_letters", schemas.DEAD_LETTER)
        self.replayed_letters = self.table(
            "bronze/replayed_letters", schemas.REPLAYED_DEAD_LETTER
        )

        self.silver = SilverTable(spark, f"{self.root}/silver/readings", period)
        self.silver_loads = self.table("silver/loads", schemas.SILVER_LOAD)
        self.displaced = self.table("silver/displaced", schemas.SUPERSEDED_READING)
        self.loads_at_hand: dict[int, DataFrame] = {}

        self.dim_site = self.table("gold/dim_site", schemas.DIM_SITE)
        self.dim_material = self.table("gold/dim_material", schemas.DIM_MATERIAL)
        self.dim_device = self.table(
            "gold/dim_device",
            schemas.DIM_DEVICE | schemas.DEVICE_LINEAGE,
            ["device_id"],
        )
        scd_layout = {
            "time": "valid_to",
            "date_column": "closed_in",
            "period": self.period,
        }
        self.device_snapshot = self.dated(
            "gold/device_snapshot", schemas.DEVICE_SNAPSHOT, ["scd_id"], **scd_layout
        )
        self.fact = self.dated(
            "gold/fact_weighments",
            schemas.FACT,
            ["event_id"],
            time="event_ts",
            date_column="event_date",
        )
        metadata_columns = schemas.REFRESH_TIMESTAMP | schemas.ROLLUP_LINEAGE
        self.throughput = self.series(
            "gold/agg_throughput_5m",
            schemas.THROUGHPUT | metadata_columns,
            ["site_id"],
            "window_start",
        )
        self.site_daily = self.series(
            "gold/agg_site_daily",
            schemas.SITE_DAILY | metadata_columns,
            ["site_id"],
            "event_date",
        )
        self.site_daily_detail = self.series(
            "gold/site_daily_detail",
            schemas.SITE_DAILY_DETAIL | schemas.ROLLUP_LINEAGE,
            ["site_id", "device_id", "material_code"],
            "event_date",
        )
        self.test_results = self.table(
            "gold/test_results", schemas.TEST_RESULT | schemas.TEST_TIMESTAMP
        )
        self.range_results = self.table(
            "gold/range_results", schemas.RANGE_RESULT | schemas.TEST_TIMESTAMP
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse for a single run in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_dir(spark))

    @contextmanager
    def reading_silver_once(self) -> Iterator["Lakehouse"]:
        """Yield a lakehouse for jobs that scan all of Silver repeatedly and do not write to it.

        A sparse Silver table is cached for the duration of the context, so its many small files are opened only once.
        """
        if not self.silver.is_sparse():
            yield self
            return
        with ExitStack() as stack:
            # Spark packs the largest files together, which would put the busiest sites in one split and skew each pass.
            with splits_for_caching(self.spark):
                silver_df = stack.enter_context(cached(self.silver.scan_evenly()))
                silver_df.count()
            lake = copy.copy(self)
            lake.silver = CachedSilverTable(self.silver, silver_df)
            yield lake

    def holding_load(self, load_no: int, cached_df: DataFrame) -> "Lakehouse":
        """Return a copy that serves load ``load_no`` from ``cached_df``, so downstream consumers avoid file reads."""
        lake = copy.copy(self)
        lake.loads_at_hand = {load_no: cached_df}
        return lake

    def table(
        self, name: str, schema: schemas.Schema, keys: Sequence[str] = ()
    ) -> Table:
        """Return an unpartitioned table under the root, such as ``live/alerts``."""
        return Table(self.spark, f"{self.root}/{name}", schema, keys)

    def dated(
        self, name: str, schema: schemas.Schema, keys: Sequence[str] = (), **layout
    ) -> DatePartitionedTable:
        """Return a date-partitioned table under the root."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/{name}", schema, keys, **layout
        )

    def series(
        self, name: str, schema: schemas.Schema, keys: Sequence[str], time_col: str
    ) -> DatePartitionedTable:
        """Return a time series table under the root, with one row per combination of ``keys`` and ``time_col``."""
        return self.dated(
            name,
            schema,
            [*keys, time_col],
            time=time_col,
            date_column="period",
            period=self.period,
        )

    def tables(self) -> dict[str, Table]:
        """Return the predefined tables, keyed by attribute name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"
