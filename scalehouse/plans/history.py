"""SCD Type 2 history of each scale's site and status."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, lead, lit

from scalehouse.domain import REFRESH_PERIOD_S
from scalehouse.functions.attributes import (
    calibration_state,
    device_attributes,
    surrogate_key,
)
from scalehouse.functions.times import period_start, seconds
from scalehouse.operators.asof import join_as_of
from scalehouse.operators.dedup import keep_last
from scalehouse.operators.scd2 import snapshot_changes
from scalehouse.plans.star import LOAD_ORDER
from scalehouse.runtime import reliable_checkpoint
from scalehouse.schemas import DEVICE_SNAPSHOT
from scalehouse.sources.layouts import DatePartitionedTable


def import_history(history: DatePartitionedTable, versions: DataFrame) -> None:
    """Overwrite the history table with device versions from an external source."""
    history.replace(versions.withColumns(device_attributes()))


def snapshot_devices(
    history: DatePartitionedTable,
    devices: DataFrame,
    run_time: datetime,
    correct: bool = False,
) -> None:
    """Merge the device dimension into the history table. Older partitions of closed versions are not rewritten.

    If ``correct`` is true, an open version that differs from the dimension because its source reading was replaced
    is superseded by a corrected version at ``run_time``.
    """
    history.recover()
    open_versions = history.read(isnull(history.date_column))
    tracked_columns = ["site_id", "device_status"] if correct else []
    changed = reliable_checkpoint(
        snapshot_changes(
            open_versions, devices, "device_id", run_time, correct=tracked_columns
        )
    )
    partitions = history.partitions_of(
        changed.union(changed.withColumn("valid_to", lit(None)))
    )
    unchanged = history.read(partitions=partitions).join(changed, "scd_id", "left_anti")
    history.rewrite(partitions, unchanged.unionByName(changed))


def backfill_history(staging: DataFrame, period_s: int = REFRESH_PERIOD_S) -> DataFrame:
    """Reconstruct the history that end-of-period snapshots would have produced, including ``snapshot_ts``.

    Instead of replaying the snapshots, this takes each device's latest reading per period. That reduces the data to
    one row per device and period (at most 96 a day by default, regardless of volume) before windowing by device.
    """
    readings = staging.withColumn(
        "snapshot_ts", period_start("silver_ts", period_s) + seconds(period_s)
    )
    device_window = Window.partitionBy("device_id").orderBy("snapshot_ts")
    return (
        keep_last(readings, ["device_id", "snapshot_ts"], LOAD_ORDER)
        .withColumns(
            {
                "scd_id": surrogate_key(
                    col("device_id"), col("silver_ts"), col("snapshot_ts")
                ),
                "valid_from": col("silver_ts"),
                "valid_to": lead("silver_ts").over(device_window),
                **device_attributes(),
            }
        )
        .select(*DEVICE_SNAPSHOT, "snapshot_ts")
    )


def with_device_version(
    readings: DataFrame, history: DataFrame, time_column: str = "event_ts"
) -> DataFrame:
    """As-of join each reading to the device version valid at ``time_column``. Unmatched readings get nulls."""
    joined = join_as_of(
        readings,
        history,
        key="device_id",
        time=time_column,
        row_id="event_id",
        version_id="scd_id",
        attributes=["site_id", "device_status"],
    )
    return joined.select(
        *readings.columns,
        "version.scd_id",
        col("version.site_id").alias("version_site_id"),
        col("version.device_status").alias("version_status"),
        calibration_state(col("version.device_status")).alias("calibration_state"),
    )
