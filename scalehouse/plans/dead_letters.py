"""Repair dead letters and replay them into Bronze and Silver. The dead-letter table is not modified."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    translate,
    trim,
    when,
)

from scalehouse.domain import SHIFTS
from scalehouse.functions.attributes import shift_of
from scalehouse.functions.rules import reject_reason
from scalehouse.functions.times import parse_event_time, utc_time
from scalehouse.operators.joins import broadcast_if_small, join_lookup
from scalehouse.plans.silver import ARRIVAL_ORDER, upsert_silver
from scalehouse.runtime import cached, run_concurrently
from scalehouse.schemas import LOG_POSITION, READING, REJECTED_READING
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.table import SourceBatch

_REPLAY_SOURCE = "dead-letter-replay"


def code_repairs() -> dict[str, Column]:
    """Return expressions that trim and uppercase status and shift, deriving unknown shifts from the event time."""

    def normalise_code(column: str) -> Column:
        return translate(trim(column), string.ascii_lowercase, string.ascii_uppercase)

    shift = normalise_code("shift")
    event_time = utc_time(parse_event_time(col("event_ts")))
    derived_shift = when(event_time.isNotNull(), shift_of(event_time))
    return {
        "device_status": normalise_code("device_status"),
        "shift": coalesce(when(shift.isin(*SHIFTS), shift), derived_shift, shift),
    }


def replay_dead_letters(
    lake: Lakehouse, repairs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Repair unprocessed dead letters, load those that are now valid, and return all replay outcomes.

    ``repairs`` maps column names to replacement expressions and defaults to :func:`code_repairs`. Outcomes are
    written first and the layers are loaded from them, so an interrupted replay is completed by the next one.
    """
    outcome_table = lake.replayed_letters
    outcome_table.recover()
    last_replay_no = outcome_table.positions().get(_REPLAY_SOURCE, 0)
    if last_replay_no:
        _load_replayed_readings(lake, last_replay_no)

    pending = (
        lake.dead_letters.read()
        .select(*REJECTED_READING)
        .join(outcome_table.read(), list(ARRIVAL_ORDER), "left_anti")
    )
    repaired = pending.distinct().withColumns(
        code_repairs() if repairs is None else dict(repairs)
    )
    with cached(
        repaired.withColumn("remaining_reason", reject_reason())
    ) as revalidated:
        if revalidated.isEmpty():
            return outcome_table.read()
        outcomes = _with_outcome(revalidated, lake.silver.read()).withColumn(
            "replay_no", lit(last_replay_no + 1)
        )
        outcome_table.append(outcomes, SourceBatch(_REPLAY_SOURCE, last_replay_no + 1))
    _load_replayed_readings(lake, last_replay_no + 1)
    return outcome_table.read()


def _with_outcome(repaired: DataFrame, silver: DataFrame) -> DataFrame:
    """Add the ``outcome`` of upserting each repaired reading into Silver, which keeps each event's earliest arrival."""
    arrival = struct(*ARRIVAL_ORDER)
    earliest = (
        repaired.filter(isnull("remaining_reason"))
        .groupBy("event_id")
        .agg(F.min(arrival).alias("best"))
    )
    earliest = broadcast_if_small(earliest)
    existing = silver.select("event_id", arrival.alias("stored")).join(
        earliest, "event_id", "left_semi"
    )
    is_earliest = struct(*LOG_POSITION) == least("best", "stored").dropFields(
        "ingest_ts"
    )
    outcome = (
        when(isnotnull("remaining_reason"), "STILL_REJECTED")
        .when(~is_earliest, "DUPLICATE")
        .when(isnotnull("stored"), "REPLACED")
        .otherwise("INSERTED")
    )
    return join_lookup(
        join_lookup(repaired, earliest, ["event_id"]), existing, ["event_id"]
    ).withColumn("outcome", outcome)


def _load_replayed_readings(lake: Lakehouse, replay_no: int) -> None:
    origin = SourceBatch(_REPLAY_SOURCE, replay_no)
    is_valid = isnull("remaining_reason")
    valid = lake.replayed_letters.read(
        (col("replay_no") == replay_no) & is_valid
    ).select(*READING)
    run_concurrently(
        lake.spark,
        lambda: lake.bronze.append(valid, origin),
        lambda: upsert_silver(lake, valid, origin),
    )
