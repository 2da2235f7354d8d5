"""Approximate aggregates using mergeable sketches, whose size is independent of a group's row count."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    struct,
    trunc,
    unix_millis,
    xxhash64,
)

from scalehouse.functions.times import utc_date
from scalehouse.operators.merge import merge_aggregates
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.table import SourceBatch, Table

DAILY_SKETCH = {"ingest_date": "date", "records": "bigint", "event_ids": "binary"}

# 2^16 registers give a standard error of 0.4% and use at most 64 KiB per day.
_HLL_PRECISION = 16
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Keeps the error of frequent-item counts below 0.05% of the total row count.
_MAX_TRACKED_ITEMS = 10_000


def _quantiles(
    column: Column | str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one aliased column per quantile, all computed from a single sketch."""
    estimates = percentile_approx(
        column, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def weight_quantiles(staging: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate p50, p90 and p99 of net weight per site and material."""
    return staging.groupBy("site_id", "material_code").agg(
        count("*").alias("reading_count"),
        F.min("net_weight_kg").alias("min_kg"),
        F.max("net_weight_kg").alias("max_kg"),
        *_quantiles("net_weight_kg", {"p50_kg": 0.5, "p90_kg": 0.9, "p99_kg": 0.99}),
    )


def ingest_lag_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag between event time and ingest time per device, in milliseconds."""
    return (
        silver.filter(isnotnull("event_ts"))
        .withColumn("lag_ms", unix_millis("ingest_ts") - unix_millis("event_ts"))
        .groupBy("device_id")
        .agg(
            count("*").alias("reading_count"),
            count_if("is_late").alias("late_count"),
            F.max("lag_ms").alias("max_lag_ms"),
            *_quantiles(
                "lag_ms", {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99}
            ),
        )
    )


def daily_sketch_table(lake: Lakehouse) -> Table:
    """Return the table that stores a record count and a HyperLogLog sketch of event ids per ingest date."""
    return lake.table("gold/daily_event_sketches", DAILY_SKETCH, ["ingest_date"])


def upsert_daily_sketches(
    table: Table, readings: DataFrame, source_batch: SourceBatch | None = None
) -> None:
    """Aggregate a batch of readings into daily counts and sketches, and merge them into ``table``."""
    # HLL sketches skip empty strings, which are valid ids, so hash the ids first.
    daily_sketches = (
        readings.filter(isnotnull("event_id"))
        .groupBy(utc_date("ingest_ts").alias("ingest_date"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(xxhash64("event_id"), _HLL_PRECISION).alias("event_ids"),
        )
    )
    merge_aggregates(
        table,
        daily_sketches,
        lambda df: df.groupBy("ingest_date").agg(*_sketch_merge_aggs()),
        source_batch,
    )


def distinct_events(daily_sketches: DataFrame) -> DataFrame:
    """Count records and estimate distinct events per ``DAY``, per ``WEEK`` (starting Monday) and over ``ALL`` days."""
    day = col("ingest_date")
    starts = {"DAY": day, "WEEK": trunc(day, "week"), "ALL": lit(None).cast("date")}
    periods = array(
        *(
            struct(lit(grain).alias("grain"), start.alias("start"))
            for grain, start in starts.items()
        )
    )
    return (
        daily_sketches.select("*", inline(periods))
        .groupBy("grain", "start")
        .agg(F.min(day).alias("first_day"), *_sketch_merge_aggs())
        .select(
            "grain",
            coalesce("start", "first_day").alias("period_start"),
            "records",
            least(hll_sketch_estimate("event_ids"), "records").alias("distinct_events"),
        )
    )


def _sketch_merge_aggs() -> list[Column]:
    return [
        F.sum("records").alias("records"),
        hll_union_agg("event_ids").alias("event_ids"),
    ]


def busiest_devices(
    readings: DataFrame, min_share: float = 0.02, error_margin: float = 0.001
) -> DataFrame:
    """Find devices that send at least ``min_share`` of all records, in one pass with a frequent-items sketch.

    ``error_margin`` allows for the sketch's error: there are no false negatives, but devices just below
    ``min_share`` may be included.
    """
    threshold = min_share - error_margin
    top_k = call_function(
        "approx_top_k",
        "device_id",
        lit(math.ceil(1 / threshold)),
        lit(_MAX_TRACKED_ITEMS),
    )
    return (
        readings.filter(isnotnull("device_id"))
        .agg(top_k.alias("leaders"), count("*").alias("total_records"))
        .select(
            inline("leaders").alias("device_id", "estimated_records"), "total_records"
        )
        .filter(col("estimated_records") >= threshold * col("total_records"))
    )
