"""Publish the stored layers to the Spark catalog, so consumers can query them by name instead of by path."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when, zeroifnull

from scalehouse.functions.measures import total_weight
from scalehouse.operators.joins import union_all
from scalehouse.plans.bronze import get_accepted_readings, land
from scalehouse.plans.gold import refresh_gold
from scalehouse.plans.silver import upsert_silver
from scalehouse.plans.staging import staging_statement
from scalehouse.runtime import configure_listing_parallelism, run_concurrently, setting
from scalehouse.schemas import to_ddl
from scalehouse.sources.files import Storage
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.table import SourceBatch, Table

# Catalog table name -> lakehouse table name.
TABLE_NAMES = {
    "bronze.weigh_readings_raw": "bronze",
    "bronze.weigh_readings_reject": "dead_letters",
    "silver.weigh_readings_clean": "silver",
    "gold.dim_site": "dim_site",
    "gold.dim_material": "dim_material",
    "gold.dim_device": "dim_device",
    "gold.fact_weighments": "fact",
    "gold.agg_throughput_5m": "throughput",
    "gold.agg_site_daily": "site_daily",
    "gold.dim_device_snapshot": "device_snapshot",
}
STAGING_NAME = "silver.stg_weigh_readings"

_FOLDER_PROPERTY = "scalehouse.folder"


def publish_layers(lake: Lakehouse) -> None:
    """Register each layer's tables as external tables and staging as a view of Silver. No data is modified.

    Call this again after each load to sync new partitions to the catalog. With the default catalog, the entries
    last for the lifetime of the application; with a metastore, they are persistent.
    """
    for layer in dict.fromkeys(name.partition(".")[0] for name in TABLE_NAMES):
        lake.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
    for name, table_key in TABLE_NAMES.items():
        _register(name, lake.tables()[table_key])
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {STAGING_NAME} AS {staging_statement('silver.weigh_readings_clean')}"
    )


def load_and_publish(
    lake: Lakehouse, readings: DataFrame, load_no: int, run_time: datetime
) -> None:
    """Load a batch of readings into all layers and publish them. Loading is idempotent per ``load_no``."""
    origin = SourceBatch("batch-load", load_no)
    run_concurrently(
        lake.spark,
        lambda: land(lake, readings, origin),
        lambda: upsert_silver(lake, get_accepted_readings(readings), origin),
    )
    refresh_gold(lake, run_time)
    publish_layers(lake)


def measure_layers(spark: SparkSession) -> DataFrame:
    """Return the row count, distinct event count and total staged net weight of each published table and view."""
    configure_listing_parallelism(spark)

    def compute_metrics(name: str) -> DataFrame:
        df = spark.table(name)
        event_column = (
            "event_id"
            if "event_id" in df.columns
            else lit(None).cast("string").alias("event_id")
        )
        weight_column = next(
            iter({"net_weight_kg", "total_net_weight_kg"}.intersection(df.columns)),
            lit(None),
        )
        event_totals = df.groupBy(event_column).agg(
            count("*").alias("rows"), total_weight(weight_column).alias("weight")
        )
        return event_totals.agg(
            *(
                lit(part).alias(column)
                for column, part in zip(("layer", "table_name"), name.split("."))
            ),
            zeroifnull(F.sum("rows")).alias("row_count"),
            when(lit("event_id" in df.columns), count("event_id")).alias(
                "distinct_events"
            ),
            total_weight("weight").alias("total_net_weight_kg"),
        )

    return union_all(map(compute_metrics, [*TABLE_NAMES, STAGING_NAME]))


def _register(name: str, table: Table) -> None:
    spark = table.spark
    location = Storage(table.spark, table.path).absolute(table.path)
    if spark.catalog.tableExists(name):
        registered_location = dict(
            spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        ).get(_FOLDER_PROPERTY)
        if registered_location is None:
            raise ValueError(
                f"The catalog has a table {name} that is not a published layer."
            )
        if registered_location != location:
            # Dropping an external table removes only the catalog entry, not the data.
            spark.sql(f"DROP TABLE {name}")

    table.create()
    quoted_location = "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    # Disable __globPaths__ so Spark does not interpret the location as a glob pattern.
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.file_schema)}) USING parquet OPTIONS (__globPaths__ false) "
        f"{partition_clause} LOCATION {quoted_location} TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {quoted_location})"
    )
    if table.partition_by:
        # Skip partition statistics, which would take one task per partition on every call.
        with setting(spark, "spark.sql.hive.gatherFastStats", "false"):
            spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
