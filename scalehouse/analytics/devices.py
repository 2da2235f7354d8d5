"""Per-scale reports: load, faults, availability, ingestion gaps and tare drift."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    regr_slope,
    sequence,
    unix_micros,
    when,
)

from scalehouse import domain
from scalehouse.functions.attributes import device_capacity
from scalehouse.functions.measures import is_fault, ratio, total_weight
from scalehouse.functions.rules import gross_in_range, over_capacity
from scalehouse.functions.times import (
    DAY_S,
    HOUR_S,
    elapsed_seconds,
    epoch_seconds,
    instant_literal,
    period_start,
)
from scalehouse.operators.dedup import keep_last
from scalehouse.operators.ordering import Ordered

_MICROS = 1_000_000
_STATUS_SECONDS = {"OK": "ok_s", "CALIB_WARN": "warn_s", "FAULT": "fault_s"}


def order_by_event_time(staging: DataFrame, *columns: str) -> Ordered:
    """Order each scale's readings by event time, dropping null timestamps and selecting the keys plus ``columns``."""
    readings = staging.filter(isnotnull("event_ts")).select(
        "device_id", "event_ts", "event_id", *columns
    )
    return Ordered.of(readings, ["device_id"], ["event_ts", "event_id"])


def flag_weight_anomalies(
    readings: DataFrame,
    min_kg: float = domain.MIN_GROSS_KG,
    max_kg: float = domain.MAX_GROSS_KG,
) -> DataFrame:
    """Flag valid readings that are outside the plausible range or above their scale's capacity."""
    return (
        readings.withColumn("max_capacity_kg", device_capacity(col("device_id")))
        .withColumn("out_of_range", ~gross_in_range(min_kg, max_kg))
        .withColumn("over_capacity", over_capacity(col("max_capacity_kg")))
        .withColumn("is_anomaly", col("out_of_range") | col("over_capacity"))
    )


def device_load(silver: DataFrame, hours: int = 1) -> DataFrame:
    """Aggregate reading counts, anomaly counts, load and utilisation per scale and window of ``hours`` hours.

    Load and utilisation include only plausible gross weights.
    """
    valid_load = when(col("dq_gross_ok"), col("gross_weight"))
    return (
        flag_weight_anomalies(silver)
        .groupBy(
            "device_id", period_start("event_ts", hours * HOUR_S).alias("hour_start")
        )
        .agg(
            count("*").alias("reading_count"),
            count_if("is_anomaly").alias("anomaly_count"),
            avg(valid_load).alias("avg_load_kg"),
            F.max(valid_load).alias("max_load_kg"),
            ratio(avg(valid_load), F.max("max_capacity_kg")).alias("utilisation"),
        )
    )


def fault_episodes(staging: DataFrame) -> DataFrame:
    """Group each scale's consecutive fault readings into episodes, with total weight and time to recovery.

    Uses gaps and islands: faults in the same episode share the same running count of non-fault readings.
    """
    faults = (
        order_by_event_time(staging, "device_status", "net_weight_kg")
        .with_running_sum(spell=(~is_fault()).cast("int"))
        .with_next(recovered_at=when(~is_fault(), col("event_ts")))
        .result()
        .filter(is_fault())
    )
    episodes = faults.groupBy("device_id", "spell").agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("last_fault_at"),
        F.max("recovered_at").alias("recovered_at"),
        count("*").alias("reading_count"),
        total_weight().alias("total_net_weight_kg"),
    )
    started_at = col("started_at")
    recovered_at = col("recovered_at")
    return (
        Ordered.of(episodes, ["device_id"], ["spell"])
        .with_running_sum(episode_no=lit(1))
        .with_previous(last_recovery=recovered_at)
        .result()
        .select(
            "device_id",
            "episode_no",
            started_at,
            "last_fault_at",
            recovered_at,
            "reading_count",
            "total_net_weight_kg",
            elapsed_seconds(started_at, recovered_at).alias("repair_s"),
            elapsed_seconds(col("last_recovery"), started_at).alias("since_previous_s"),
        )
    )


def availability(
    staging: DataFrame, ttl_s: int = domain.MAX_FRESHNESS_LAG_S
) -> DataFrame:
    """Compute seconds in each status per scale and day. A status lasts until the next reading, up to ``ttl_s``.

    A reading whose status may last past midnight is replicated to the next day. The window can then be
    partitioned by scale and day, with at most one row per second in each partition.
    """
    event_s = col("second")
    day_start_s = col("day") * DAY_S
    next_event_s = lead(event_s).over(
        Window.partitionBy("device_id", "day").orderBy(event_s)
    )
    duration_s = least(next_event_s, event_s + ttl_s, day_start_s + DAY_S) - greatest(
        event_s, day_start_s
    )
    status_durations = [
        F.sum(when(col("device_status") == status, col("held")).otherwise(0)).alias(
            name
        )
        for status, name in _STATUS_SECONDS.items()
    ]
    return (
        keep_last(
            staging.filter(isnotnull("event_ts")),
            ["device_id", "event_ts"],
            ["event_id"],
        )
        .select("device_id", "device_status", epoch_seconds("event_ts").alias("second"))
        .withColumn(
            "day",
            explode(sequence(floor(event_s / DAY_S), floor((event_s + ttl_s) / DAY_S))),
        )
        .withColumn("held", duration_s)
        .filter("held > 0")
        .groupBy("device_id", "day")
        .agg(*status_durations)
        .select(
            "device_id",
            date_from_unix_date(col("day").cast("int")).alias("status_date"),
            *_STATUS_SECONDS.values(),
            expr("(ok_s + warn_s) / (ok_s + warn_s + fault_s)").alias("availability"),
        )
    )


def silence_gaps(
    readings: DataFrame, as_of: datetime, threshold_s: int = domain.MAX_FRESHNESS_LAG_S
) -> DataFrame:
    """Find each scale's ingestion gaps longer than ``threshold_s``. Ongoing gaps are measured up to ``as_of``.

    Such a gap cannot fit within one period of that length, so only each period's first and last arrival are
    needed. This bounds each window partition by the time range rather than by the number of readings.
    """
    periods = (
        readings.filter(isnotnull("device_id"))
        .groupBy("device_id", period_start("ingest_ts", threshold_s).alias("period"))
        .agg(
            F.min("ingest_ts").alias("first_arrival"),
            F.max("ingest_ts").alias("silent_from"),
        )
    )
    next_arrival = lead("first_arrival").over(
        Window.partitionBy("device_id").orderBy("period")
    )
    gap_micros = unix_micros(
        coalesce("silent_until", instant_literal(as_of))
    ) - unix_micros("silent_from")
    return (
        periods.withColumn("silent_until", next_arrival)
        .filter(gap_micros > threshold_s * _MICROS)
        .select(
            "device_id",
            "silent_from",
            "silent_until",
            floor(gap_micros / _MICROS).alias("silence_s"),
        )
    )


def tare_drift(staging: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each scale's tare. Excludes late readings, whose timestamps may be wrong."""
    tare, time = col("tare"), col("time")
    slope = when(F.max(time) > F.min(time), regr_slope(tare, time))
    latest_offset_s = (
        F.max(time) - F.sum(time.cast("decimal(12,0)")) / count("*")
    ).cast("double")
    return (
        staging.filter(~col("is_late"))
        .withColumns(
            {
                "tare": col("tare_weight_kg").cast("double"),
                "time": epoch_seconds("event_ts"),
            }
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("reading_count"),
            avg(tare).alias("mean_tare_kg"),
            (slope * DAY_S).alias("slope_kg_per_day"),
            (avg(tare) + slope * latest_offset_s).alias("latest_fitted_kg"),
        )
    )
