"""The star schema: site, material and device dimensions around the fact table of weighings."""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from scalehouse import schemas
from scalehouse.functions import attributes
from scalehouse.functions.times import instant_literal, utc_literal
from scalehouse.operators.dedup import keep_last
from scalehouse.operators.joins import (
    broadcast_if_small,
    semi_join_null_safe,
    join_lookup,
)
from scalehouse.operators.keys import generate_surrogate_keys
from scalehouse.operators.merge import merge_aggregates, delete_rows, upsert
from scalehouse.plans.staging import StagedChanges, changes_after_high_water
from scalehouse.runtime import reliable_checkpoint, run_concurrently
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.table import Table

# Sort order for picking a device's latest reading. A whole batch may share one load time, hence the tie-breakers.
LOAD_ORDER = ("silver_ts", "event_ts", "event_id")


def site_rows(
    staging: DataFrame, run_time: datetime, given: DataFrame | None = None
) -> DataFrame:
    """Build dimension rows for the sites in ``staging`` that have no surrogate key in ``given`` yet."""
    site_id = col("site_id")
    return generate_surrogate_keys(staging, "site_id", "site_sk", given).withColumns(
        {
            "site_name": attributes.site_name(site_id),
            "region": attributes.site_region(site_id),
            "updated_at": instant_literal(run_time),
        }
    )


def material_rows(
    staging: DataFrame, run_time: datetime, given: DataFrame | None = None
) -> DataFrame:
    """Build dimension rows for the materials in ``staging`` that have no surrogate key in ``given`` yet."""
    return generate_surrogate_keys(
        staging, "material_code", "material_sk", given
    ).withColumns(
        {
            "material_category": attributes.material_category(col("material_code")),
            "updated_at": instant_literal(run_time),
        }
    )


def build_device_rows(staging: DataFrame, lineage: bool = False) -> DataFrame:
    """Build one row per device from its latest reading. ``lineage`` adds columns that identify that reading."""
    columns = (
        schemas.DIM_DEVICE | schemas.DEVICE_LINEAGE if lineage else schemas.DIM_DEVICE
    )
    return (
        keep_last(staging, ["device_id"], LOAD_ORDER)
        .withColumnsRenamed(
            {
                "silver_ts": "updated_at",
                "event_ts": "last_event_ts",
                "event_id": "last_event_id",
            }
        )
        .withColumns(
            {
                "device_sk": attributes.surrogate_key(col("device_id")),
                "is_current": lit(True),
            }
        )
        .withColumns(attributes.device_attributes())
        .select(*columns)
    )


def status_last_seen(staging: DataFrame) -> DataFrame:
    """Return the latest load time per device, site and status."""
    grain = ("device_id", "site_id", "device_status")
    return (
        staging.groupBy(*grain)
        .agg(F.max("silver_ts").alias("updated_at"))
        .withColumns(attributes.device_attributes())
        .select(*grain, *schemas.DEVICE_ATTRIBUTES, "updated_at")
    )


def build_fact_rows(
    staging: DataFrame, sites: DataFrame, materials: DataFrame, run_time: datetime
) -> DataFrame:
    """Build exactly one fact row per staged row. A null site or material gets a null key.

    The device key is a hash of the id, which avoids a join with the largest and most skewed dimension.
    """
    joined = join_lookup(staging, sites.select(*schemas.SITE_KEYS), ["site_id"])
    joined = join_lookup(
        joined, materials.select(*schemas.MATERIAL_KEYS), ["material_code"]
    )
    return joined.withColumns(
        {
            "device_sk": attributes.surrogate_key(col("device_id")),
            "gold_loaded_at": instant_literal(run_time),
        }
    ).select(*schemas.FACT)


@dataclass(frozen=True)
class Star:
    """The fact table with the two dimensions that reports join it to."""

    fact: DataFrame
    sites: DataFrame
    materials: DataFrame

    @classmethod
    def derive(
        cls,
        staging: DataFrame,
        run_time: datetime,
        members_from: DataFrame | None = None,
    ) -> "Star":
        """Build the star schema from ``staging`` without writing its tables.

        One scan finds the members of both dimensions. A report that exposes no surrogate keys can take the members
        from ``members_from``, any superset of staging that is cheaper to read, such as the raw readings.
        """
        source = staging if members_from is None else members_from
        members = reliable_checkpoint(
            source.select("site_id", "material_code").distinct()
        )
        sites, materials = run_concurrently(
            staging.sparkSession,
            lambda: site_rows(members, run_time),
            lambda: material_rows(members, run_time),
        )
        return cls(
            build_fact_rows(staging, sites, materials, run_time), sites, materials
        )

    @classmethod
    def stored(cls, lake: Lakehouse, predicate: Column | None = None) -> "Star":
        """Read the stored star schema, filtering the fact table by ``predicate``."""
        return cls(
            lake.fact.read(predicate), lake.dim_site.read(), lake.dim_material.read()
        )


def update_dimension(
    table: Table,
    build_rows: Callable[[DataFrame, datetime, DataFrame | None], DataFrame],
    changes: StagedChanges,
    run_time: datetime,
    reset_keys: bool = False,
) -> None:
    """Insert new members into the site or material dimension; ``reset_keys`` rebuilds it with keys starting at 1."""
    table.recover()
    if reset_keys or not table.is_written():
        table.replace(build_rows(changes.added, run_time, None), changes.origin)
        return
    new_members = build_rows(changes.added, run_time, table.read())
    if new_members.isEmpty():
        table.record(changes.origin)
    else:
        table.append(new_members, changes.origin)


def update_devices(table: Table, changes: StagedChanges) -> None:
    """Update the device dimension, modifying only the devices that appear in ``changes``."""
    if changes.complete:
        table.replace(build_device_rows(changes.added, lineage=True), changes.origin)
        return

    candidates, stale_keys = changes.added, None
    if changes.displaced is not None:
        superseded_ids = changes.displaced.select(
            col("event_id").alias("last_event_id")
        )
        affected_devices = broadcast_if_small(
            table.read()
            .join(superseded_ids, "last_event_id", "left_semi")
            .select("device_id")
        )
        if not affected_devices.isEmpty():
            stale_keys = affected_devices
            candidates = candidates.unionByName(
                get_recent_device_readings(affected_devices, changes)
            )

    def keep_latest_per_device(devices: DataFrame) -> DataFrame:
        return keep_last(
            devices, ["device_id"], ["updated_at", *schemas.DEVICE_LINEAGE]
        )

    merge_aggregates(
        table,
        build_device_rows(candidates, lineage=True),
        keep_latest_per_device,
        changes.origin,
        stale_keys,
    )


def get_recent_device_readings(devices: DataFrame, changes: StagedChanges) -> DataFrame:
    """Return staged readings that include the latest for each of ``devices``, which had a reading superseded.

    The rows remaining in the affected periods give a lower bound on each device's latest load time, so Parquet
    statistics can skip older data. A full scan of Silver is needed only if a device has no rows left in those periods.
    """

    def filter_to_devices(df: DataFrame) -> DataFrame:
        return semi_join_null_safe(df, devices, ["device_id"])

    candidates = filter_to_devices(
        changes.staged_on(
            filter_to_devices(changes.displaced).select("event_ts")
        ).unionByName(changes.added)
    )
    latest_per_device = candidates.groupBy("device_id").agg(
        F.max("silver_ts").alias("latest")
    )
    matched_count, since = latest_per_device.agg(count("*"), F.min("latest")).first()
    return filter_to_devices(
        changes.staged_since(since)
        if matched_count == devices.count()
        else changes.staged_on(None)
    )


def update_fact(lake: Lakehouse, changes: StagedChanges, run_time: datetime) -> None:
    """Merge Silver changes into the fact table on ``event_id``. Both dimensions must be updated first.

    Silver has already matched the keys: an added event is new unless it is also in ``changes.displaced``. The
    fact table is therefore read only for dates with rows to delete.
    """
    fact_rows = build_fact_rows(
        changes.added, lake.dim_site.read(), lake.dim_material.read(), run_time
    )
    if changes.complete:
        lake.fact.replace(fact_rows, changes.origin)
    elif not lake.fact.has_applied(changes.origin):
        if changes.displaced is not None:
            delete_rows(lake.fact, broadcast_if_small(changes.displaced))
        lake.fact.append(fact_rows, changes.origin)


def load_fact(lake: Lakehouse, staging: DataFrame, run_time: datetime) -> None:
    """Load externally staged rows into the fact table and its dimensions, from the fact table's high-water mark.

    Rows already in the fact table keep their load time, so reruns and retries are idempotent.
    """
    high_water_mark = changes_after_high_water(staging, lake.fact, "silver_ts").mark
    changes = StagedChanges(
        staging
        if high_water_mark is None
        else staging.filter(col("silver_ts") >= utc_literal(high_water_mark))
    )
    devices = build_device_rows(changes.added, lineage=True)
    run_concurrently(
        lake.spark,
        lambda: update_dimension(lake.dim_site, site_rows, changes, run_time),
        lambda: update_dimension(lake.dim_material, material_rows, changes, run_time),
        lambda: upsert(
            lake.dim_device,
            devices,
            ["updated_at", *schemas.DEVICE_LINEAGE],
            operator.gt,
        ),
    )
    fact_rows = build_fact_rows(
        changes.added, lake.dim_site.read(), lake.dim_material.read(), run_time
    )
    upsert(lake.fact, fact_rows, ["silver_ts"], operator.gt)
