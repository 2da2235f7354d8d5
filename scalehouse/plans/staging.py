"""Staging: the Silver rows that pass the quality gate, cast to reporting types. Every Gold model reads it."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scalehouse.functions.rules import QUALITY_GATE
from scalehouse.functions.times import instant_literal, utc_literal, utc_time
from scalehouse.operators.dedup import keep_last
from scalehouse.operators.merge import upsert
from scalehouse.plans.bronze import get_accepted_readings
from scalehouse.plans.silver import (
    ARRIVAL_ORDER,
    flag_readings,
    get_last_load_no,
    get_last_rebuild_no,
)
from scalehouse.runtime import cached
from scalehouse.schemas import STAGING, WEIGHT
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.table import SourceBatch, Table

STAGING_VIEW = "staging_view"
SILVER_SOURCE = "silver"

# Staging is defined in SQL so that it can be registered as a catalog view.
_CONVERSIONS = {
    WEIGHT: f"try_cast({{}} AS {WEIGHT})",
    "timestamp_ntz": "timestampadd(MICROSECOND, unix_micros({}), TIMESTAMP_NTZ '1970-01-01')",
}
_STAGED_COLUMNS = [
    f"{_CONVERSIONS.get(dtype, '{}').format(name.removesuffix('_kg'))} AS {name}"
    for name, dtype in STAGING.items()
]


def apply_quality_gate(silver: DataFrame) -> DataFrame:
    """Return the Silver rows that pass both quality flags. Late rows and rows with a null event time are kept."""
    return silver.filter(QUALITY_GATE)


def stage(silver: DataFrame) -> DataFrame:
    """Apply the quality gate, then convert weights to decimals and timestamps to ``timestamp_ntz`` in UTC."""
    return apply_quality_gate(silver).selectExpr(*_STAGED_COLUMNS)


def staging_statement(silver_name: str) -> str:
    """Return the SQL equivalent of :func:`stage` for the named Silver table."""
    return (
        f"SELECT {', '.join(_STAGED_COLUMNS)} FROM {silver_name} WHERE {QUALITY_GATE}"
    )


def publish_staging(silver: DataFrame, view_name: str = STAGING_VIEW) -> DataFrame:
    """Register staging as a temporary view over ``silver``, and return the view."""
    stage(silver).createOrReplaceTempView(view_name)
    return silver.sparkSession.table(view_name)


def stage_corrections(readings: DataFrame) -> DataFrame:
    """Stage re-sent readings, keeping the latest valid record of each event."""
    return stage(
        flag_readings(
            keep_last(get_accepted_readings(readings), ["event_id"], ARRIVAL_ORDER)
        )
    )


def apply_corrections(target: Table, readings: DataFrame) -> None:
    """Upsert corrected readings into a materialised staging table. A correction replaces the whole row."""
    with cached(stage_corrections(readings)) as updates:
        upsert(target, updates)


@dataclass(frozen=True)
class StagedChanges:
    """Staging changes that have not yet been applied to a downstream table.

    ``added`` holds the new staged rows; if ``complete``, it holds all of staging and the table is fully refreshed.
    ``displaced`` identifies rows deleted from Silver because an earlier duplicate superseded them. The affected
    aggregates are recomputed from ``staged_on(dates)`` or ``staged_since(since)``. The former returns at least the
    staged rows for the event dates in the single-column ``dates``, or all rows for None; the latter returns those
    loaded at or after ``since``. ``origin`` is the source position to commit.

    ``mark`` is set if ``added`` holds the rows after a high-water mark. Some rows at the mark may then be new too.
    """

    added: DataFrame
    complete: bool = False
    displaced: DataFrame | None = None
    staged_on: Callable[[DataFrame | None], DataFrame] | None = None
    origin: SourceBatch | None = None
    mark: datetime | None = None
    staged_since: Callable[[datetime], DataFrame] | None = None


def read_silver_changes(
    lake: Lakehouse, after: int | None, up_to: int | None = None
) -> StagedChanges:
    """Return the Silver changes since load number ``after``. At most the files added by later loads are read."""
    silver, load_no = lake.silver, col("load_no")
    origin = SourceBatch(
        SILVER_SOURCE, get_last_load_no(lake) if up_to is None else up_to
    )

    def read_staged_for_dates(dates: DataFrame | None) -> DataFrame:
        is_loaded = load_no <= origin.position
        return stage(
            silver.read(is_loaded)
            if dates is None
            else silver.read(is_loaded, silver.periods_of(dates))
        )

    def read_staged_since(since: datetime) -> DataFrame:
        return stage(
            silver.read(
                (load_no <= origin.position)
                & (col("silver_ts") >= instant_literal(since))
            )
        )

    added = (
        lake.loads_at_hand.get(origin.position)
        if origin.position == (after or 0) + 1
        else None
    )
    if not after or after < get_last_rebuild_no(lake):
        return StagedChanges(
            read_staged_for_dates(None) if added is None else stage(added),
            complete=True,
            origin=origin,
        )
    if added is None:
        is_new = load_no.between(after + 1, origin.position)
        periods = silver.periods_of(
            lake.silver_loads.read(is_new).select("event_period")
        )
        added = silver.read_loads(after + 1, origin.position, periods)
    superseded = lake.displaced.read(
        (load_no <= after) & col("displaced_by").between(after + 1, origin.position)
    )
    superseded = superseded.drop("load_no", "displaced_by").withColumn(
        "event_ts", utc_time("event_ts")
    )
    superseded = None if superseded.isEmpty() else superseded
    return StagedChanges(
        stage(added),
        False,
        superseded,
        read_staged_for_dates,
        origin,
        staged_since=read_staged_since,
    )


def changes_after_high_water(
    staging: DataFrame, target: Table, high_water_column: str
) -> StagedChanges:
    """Return the staged rows loaded after the maximum ``high_water_column`` in ``target``, or all if it is empty.

    Intended for externally staged rows. Assumes that no row becomes visible after one with a later ``silver_ts``.
    """
    target.recover()
    high_water_mark = (
        target.read().agg(F.max(high_water_column)).first()[0]
        if target.is_written()
        else None
    )
    if high_water_mark is None:
        return StagedChanges(staging, complete=True)
    return StagedChanges(
        staging.filter(col("silver_ts") > utc_literal(high_water_mark)),
        staged_on=lambda _: staging,
        mark=high_water_mark,
    )
