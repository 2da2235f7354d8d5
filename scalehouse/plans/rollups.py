"""The five-minute and daily rollups, built in full or updated incrementally.

Both use partial aggregates: counts, sums and maxima that can be merged without rescanning the readings.
Distinct counts cannot be merged, so the daily rollup also stores detail rows per device and material, and
computes its distinct counts from those. A refresh therefore reads only new readings, however late they arrive.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    isnotnull,
    lit,
    to_date,
)

from scalehouse import schemas
from scalehouse.domain import THROUGHPUT_WINDOW_S
from scalehouse.functions.measures import is_fault, mean_weight, total_weight
from scalehouse.functions.times import (
    instant_literal,
    period_start,
    seconds,
    utc_literal,
)
from scalehouse.operators.joins import (
    broadcast_if_small,
    semi_join_null_safe,
    anti_join_null_safe,
    union_all,
)
from scalehouse.operators.merge import merge_aggregates, replace_groups
from scalehouse.plans.staging import StagedChanges, changes_after_high_water
from scalehouse.runtime import reliable_checkpoint
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.table import Table

# The staging columns that the rollups read.
INPUT_COLUMNS = (
    "site_id",
    "device_id",
    "material_code",
    "net_weight_kg",
    "device_status",
    "event_ts",
    "is_late",
    "ingest_ts",
    "silver_ts",
)

_SITE_DAY_KEYS = ("site_id", "event_date")

# The function that merges each column across partial aggregates of the same group.
_MERGE_AGGREGATES = {
    "reading_count": F.sum,
    "total_net_weight_kg": total_weight,
    "max_net_weight_kg": F.max,
    "fault_count": F.sum,
    "late_count": F.sum,
    "max_ingest_ts": F.max,
    "max_silver_ts": F.max,
    "first_run": F.min,
    "last_run": F.max,
}


@dataclass(frozen=True)
class _Grain:
    """The grain of a rollup: its grouping columns and an event-time ``bucket``."""

    columns: tuple[str, ...]
    bucket: str
    bucket_of: Callable[[str], Column]

    @property
    def keys(self) -> tuple[str, ...]:
        return (*self.columns, self.bucket)

    def assign(self, readings: DataFrame) -> DataFrame:
        return readings.filter(isnotnull("event_ts")).withColumn(
            self.bucket, self.bucket_of("event_ts")
        )

    def tally(self, bucketed: DataFrame, run_no: int = 1) -> DataFrame:
        return bucketed.groupBy(*self.keys).agg(
            count("*").alias("reading_count"),
            total_weight().alias("total_net_weight_kg"),
            F.max("net_weight_kg").alias("max_net_weight_kg"),
            count_if(is_fault()).alias("fault_count"),
            count_if("is_late").alias("late_count"),
            F.max("ingest_ts").alias("max_ingest_ts"),
            F.max("silver_ts").alias("max_silver_ts"),
            lit(run_no).alias("first_run"),
            lit(run_no).alias("last_run"),
        )

    def combine(self, partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy(*self.keys).agg(*_merge_aggregate_exprs())


def _windows(width_s: int) -> _Grain:
    return _Grain(
        ("site_id",), "window_start", lambda ts_column: period_start(ts_column, width_s)
    )


_DAILY_DETAIL_GRAIN = _Grain(
    ("site_id", "device_id", "material_code"), "event_date", to_date
)


def _merge_aggregate_exprs() -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()]


def _mean_and_refresh_columns(run_time: datetime | None) -> dict[str, Column]:
    return {
        "avg_net_weight_kg": mean_weight(
            col("total_net_weight_kg"), col("reading_count")
        ),
        "refreshed_at": instant_literal(run_time) if run_time else current_timestamp(),
    }


def _finalise_throughput(
    aggregates: DataFrame, run_time: datetime | None, width_s: int = THROUGHPUT_WINDOW_S
) -> DataFrame:
    return aggregates.withColumns(
        {
            "window_end": col("window_start") + seconds(width_s),
            **_mean_and_refresh_columns(run_time),
        }
    )


def _finalise_site_daily(detail: DataFrame, run_time: datetime) -> DataFrame:
    return (
        detail.groupBy(*_SITE_DAY_KEYS)
        .agg(
            *_merge_aggregate_exprs(),
            count_distinct("device_id").alias("active_devices"),
            count_distinct("material_code").alias("distinct_materials"),
        )
        .withColumns(_mean_and_refresh_columns(run_time))
        .withColumnsRenamed(
            {
                "reading_count": "total_readings",
                "fault_count": "fault_readings",
                "late_count": "late_readings",
            }
        )
    )


def throughput(
    staging: DataFrame, run_time: datetime | None, width_s: int = THROUGHPUT_WINDOW_S
) -> DataFrame:
    """Aggregate readings, net weight, faults and late arrivals per site and clock-aligned event-time window."""
    grain = _windows(width_s)
    windows = _finalise_throughput(
        grain.tally(grain.assign(staging)), run_time, width_s
    )
    return windows.select(*schemas.THROUGHPUT, *schemas.REFRESH_TIMESTAMP)


def site_daily(staging: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate net weight, distinct devices and materials, faults and late arrivals per site and event date."""
    daily = _finalise_site_daily(
        _DAILY_DETAIL_GRAIN.tally(_DAILY_DETAIL_GRAIN.assign(staging)), run_time
    )
    return daily.select(*schemas.SITE_DAILY, *schemas.REFRESH_TIMESTAMP)


def update_throughput(
    table: Table, changes: StagedChanges, run_no: int, run_time: datetime | None = None
) -> None:
    """Aggregate new readings by event-time window and merge them into the stored aggregates."""
    grain = _windows(THROUGHPUT_WINDOW_S)
    deltas, stale_keys = _compute_deltas(table, grain, changes, run_no)
    if changes.complete:
        table.replace(_finalise_throughput(deltas, run_time), changes.origin)
    else:
        merge_aggregates(
            table,
            deltas,
            lambda df: _finalise_throughput(grain.combine(df), run_time),
            changes.origin,
            stale_keys,
        )


def update_site_daily(
    lake: Lakehouse, changes: StagedChanges, run_no: int, run_time: datetime
) -> None:
    """Merge new readings into the detail table by day, device and material, and recompute the affected days.

    The detail table is written last, so a run that fails earlier is retried from the same state with the same result.
    """
    daily = lake.site_daily
    detail = lake.site_daily_detail
    deltas, stale_keys = _compute_deltas(detail, _DAILY_DETAIL_GRAIN, changes, run_no)
    deltas = reliable_checkpoint(deltas)
    if changes.complete:
        daily.replace(_finalise_site_daily(deltas, run_time))
        detail.replace(deltas, changes.origin)
        return

    affected_days = union_all(
        df.select(*_SITE_DAY_KEYS) for df in (deltas, stale_keys) if df is not None
    )

    def merge_detail_and_update_daily(existing: DataFrame) -> DataFrame:
        retained = (
            existing
            if stale_keys is None
            else anti_join_null_safe(existing, stale_keys, _DAILY_DETAIL_GRAIN.keys)
        )
        merged = reliable_checkpoint(
            _DAILY_DETAIL_GRAIN.combine(retained.unionByName(deltas))
        )
        replace_groups(
            daily, affected_days, lambda _: _finalise_site_daily(merged, run_time)
        )
        return merged

    replace_groups(detail, affected_days, merge_detail_and_update_daily, changes.origin)


def refresh_throughput(
    lake: Lakehouse, staging: DataFrame, run_no: int, run_time: datetime
) -> None:
    """Refresh the five-minute rollup from its own high-water mark."""
    changes = changes_after_high_water(staging, lake.throughput, "max_silver_ts")
    update_throughput(lake.throughput, changes, run_no, run_time)


def refresh_site_daily(
    lake: Lakehouse, staging: DataFrame, run_no: int, run_time: datetime
) -> None:
    """Refresh the daily rollup from the high-water mark of its detail table."""
    changes = changes_after_high_water(staging, lake.site_daily_detail, "max_silver_ts")
    update_site_daily(lake, changes, run_no, run_time)


def _compute_deltas(
    table: Table, grain: _Grain, changes: StagedChanges, run_no: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the partial aggregates to merge and the keys, if any, whose stored aggregates must be discarded."""
    deltas = grain.tally(grain.assign(changes.added), run_no)
    if changes.mark is not None:
        deltas = deltas.unionByName(
            _missed_deltas_at_high_water(table, grain, changes, run_no)
        )
    if changes.displaced is None:
        return deltas, None

    # A maximum cannot be retracted, so recompute the few groups that had a reading deleted.
    stale_keys = broadcast_if_small(
        grain.assign(changes.displaced).select(*grain.keys).distinct()
    )
    remaining = semi_join_null_safe(
        grain.assign(changes.staged_on(stale_keys.select(grain.bucket))),
        stale_keys,
        grain.keys,
    )
    return (
        anti_join_null_safe(deltas, stale_keys, grain.keys).unionByName(
            grain.tally(remaining, run_no)
        ),
        stale_keys,
    )


def _missed_deltas_at_high_water(
    table: Table, grain: _Grain, changes: StagedChanges, run_no: int
) -> DataFrame:
    """Return deltas for readings missed at the high-water mark: recompute their groups and subtract the stored sums."""
    silver_ts = col("silver_ts")
    high_water_mark = utc_literal(changes.mark)
    readings = grain.assign(
        changes.staged_on(None).filter(silver_ts <= high_water_mark)
    )
    boundary_keys = broadcast_if_small(
        readings.filter(silver_ts == high_water_mark).select(*grain.keys).distinct()
    )
    recomputed = grain.tally(
        semi_join_null_safe(readings, boundary_keys, grain.keys), run_no
    )
    retractions = semi_join_null_safe(table.read(), boundary_keys, grain.keys).select(
        *grain.keys, *_negated_sums()
    )
    return grain.combine(union_all([recomputed, retractions])).filter(
        "reading_count > 0"
    )


def _negated_sums() -> list[Column]:
    return [
        (-col(name)).alias(name)
        for name, agg_fn in _MERGE_AGGREGATES.items()
        if agg_fn in (F.sum, total_weight)
    ]
