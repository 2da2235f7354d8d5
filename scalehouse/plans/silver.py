"""Silver: the earliest accepted record of each event, with a parsed timestamp and quality flags."""

import operator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from scalehouse.functions.rules import arrived_late, gross_in_range, net_matches
from scalehouse.functions.times import instant_literal, parse_event_time
from scalehouse.operators.dedup import keep_first
from scalehouse.operators.merge import compute_merge_changes, delete_rows
from scalehouse.plans.bronze import (
    get_accepted_readings,
    quarantine,
    get_rejected_readings,
)
from scalehouse.runtime import cached, run_concurrently
from scalehouse.schemas import SILVER
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.table import SourceBatch

# The Kafka partition and offset break ties, so deduplication never depends on how the input is partitioned.
ARRIVAL_ORDER = ("ingest_ts", "kafka_partition", "kafka_offset")

# The columns needed to locate a stored row in its partition and identify the aggregates it contributed to.
_LOCATOR_COLUMNS = (
    "event_id",
    "device_id",
    "site_id",
    "material_code",
    "device_status",
    "event_ts",
    "load_no",
)
_LOAD_SOURCE = "load"
_REBUILD_SOURCE = "rebuild"


def flag_readings(readings: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Parse the event time and add the quality flags and ``silver_ts``. No row is dropped.

    ``silver_ts`` is ``loaded_at`` if given. By default it is one second after ingestion, which makes a
    replay of the log reproduce Silver exactly.
    """
    default_silver_ts = timestamp_micros(unix_micros("ingest_ts") + 1_000_000)
    flags = {
        "dq_gross_ok": gross_in_range(),
        "dq_net_matches": net_matches(),
        "is_late": arrived_late(),
        "silver_ts": instant_literal(loaded_at) if loaded_at else default_silver_ts,
    }
    return (
        readings.withColumn("event_ts", parse_event_time(col("event_ts")))
        .withColumns(flags)
        .select(*SILVER)
    )


def flag_and_deduplicate(
    accepted: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add quality flags to validated readings and keep the earliest record of each event.

    Flagging runs first so that the timestamp is parsed once and the shuffle carries it instead of the raw string.
    """
    return keep_first(flag_readings(accepted, loaded_at), ["event_id"], ARRIVAL_ORDER)


def clean_readings(readings: DataFrame) -> DataFrame:
    """Convert raw readings to Silver rows. Validation runs first, so an invalid duplicate never masks a valid record."""
    return flag_and_deduplicate(get_accepted_readings(readings))


def get_last_load_no(lake: Lakehouse) -> int:
    """Return the number of the latest completed Silver load, or 0 if there is none."""
    return lake.silver.positions().get(_LOAD_SOURCE, 0)


def get_last_rebuild_no(lake: Lakehouse) -> int:
    """Return the load number of the latest full rebuild of Silver, or 0 if there is none."""
    return lake.silver.positions().get(_REBUILD_SOURCE, 0)


def build_silver(
    lake: Lakehouse, df: DataFrame, spread_like: DataFrame | None = None
) -> None:
    """Overwrite Silver with ``df``. Downstream tables then do a full refresh; the stream needs new state.

    A new table sizes its partitions from ``df``, or from ``spread_like``, a superset that is cheaper to read.
    """
    lake.silver.fit_period(df if spread_like is None else spread_like)
    load_no = get_last_load_no(lake) + 1
    lake.silver.replace(
        df.withColumn("load_no", lit(load_no)),
        SourceBatch(_REBUILD_SOURCE, load_no),
        SourceBatch(_LOAD_SOURCE, load_no),
    )


def build_from_readings(lake: Lakehouse, readings: DataFrame) -> None:
    """Overwrite Silver with the cleaned ``readings``, deduplicating only once."""
    build_silver(
        lake,
        clean_readings(readings),
        spread_like=flag_readings(get_accepted_readings(readings)),
    )


def upsert_silver(
    lake: Lakehouse, accepted: DataFrame, origin: SourceBatch | None = None
) -> None:
    """Merge a batch of validated readings into Silver, keeping the earliest record of each event.

    Duplicates are detected without a time limit, using one scan of Silver's key columns.
    """
    if not lake.silver.has_applied(origin):
        with cached(flag_and_deduplicate(accepted)) as updates:
            merge_into_silver(
                lake,
                updates,
                origin,
                lake.silver.scan() if lake.silver.is_written() else None,
            )


def merge_into_silver(
    lake: Lakehouse,
    updates: DataFrame,
    origin: SourceBatch | None,
    rivals: DataFrame | None,
) -> DataFrame:
    """Merge deduplicated rows into Silver. ``rivals`` holds the existing rows, if any, that may share their event ids.

    An earlier record replaces the stored one, regardless of its period, site or status. On an exact tie the stored
    row is kept. Change records for downstream tables are written first, and the append that commits the load is last.
    Returns the rows that were added.
    """
    lake.silver.fit_period(updates)
    added, superseded = updates, None
    if rivals is not None:
        existing = rivals.select(*_LOCATOR_COLUMNS, *ARRIVAL_ORDER)
        added, superseded = compute_merge_changes(
            existing, updates, ["event_id"], ARRIVAL_ORDER, operator.lt
        )

    load_no = get_last_load_no(lake) + 1
    origin = origin or SourceBatch("batch", load_no)
    periods = updates.select(
        lake.silver.partition_values()["event_period"].alias("event_period")
    ).distinct()
    load_metadata = {"load_no": lit(load_no), "source": lit(origin.source)}
    lake.silver_loads.append(periods.coalesce(1).withColumns(load_metadata))
    if superseded is not None:
        lake.displaced.append(
            superseded.withColumn("displaced_by", lit(load_no)).hint("rebalance")
        )
        delete_rows(lake.silver, superseded)
    lake.silver.append(
        added.withColumn("load_no", lit(load_no)),
        origin,
        SourceBatch(_LOAD_SOURCE, load_no),
    )
    return added


def read_from_other_sources(lake: Lakehouse, source: str) -> DataFrame | None:
    """Return the Silver rows that did not come from ``source``, or None if there are none."""
    if lake.silver.positions().keys() <= {source, _LOAD_SOURCE}:
        return None
    other_loads = lake.silver_loads.read(col("source") != source)
    rebuild_no = get_last_rebuild_no(lake)
    load_numbers = [
        load_no for (load_no,) in other_loads.select("load_no").distinct().collect()
    ]
    df = (
        lake.silver.scan()
        if rebuild_no
        else lake.silver.scan(
            lake.silver.periods_of(other_loads.select("event_period"))
        )
    )
    return df.filter(col("load_no").isin(rebuild_no, *load_numbers))


def apply_catch_up(lake: Lakehouse, readings: DataFrame, batch_no: int) -> None:
    """Upsert a batch that bypassed the log, such as a standby gateway's, and quarantine its rejects.

    Batches are numbered by the caller, in any order. Reapplying a batch number is a no-op.
    """
    origin = SourceBatch(f"catch-up-{batch_no:d}", 0)
    run_concurrently(
        lake.spark,
        lambda: quarantine(lake.dead_letters, get_rejected_readings(readings), origin),
        lambda: upsert_silver(lake, get_accepted_readings(readings), origin),
    )
