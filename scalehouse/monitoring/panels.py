"""Dashboard panel queries. ``sites=None`` selects all sites and an empty sequence selects none."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from scalehouse.functions.attributes import calibration_state, severity
from scalehouse.functions.measures import is_fault, mean_weight, rate, total_weight
from scalehouse.functions.times import elapsed_seconds, utc_literal
from scalehouse.operators.joins import join_lookup, row_counts
from scalehouse.operators.ordering import Ordered, number_rows
from scalehouse.plans.star import Star
from scalehouse.schemas import MATERIAL_KEYS, SITE_KEYS

Sites = Sequence[str] | None

RECENT_WINDOWS = 288
RECENT_READINGS = 500


def filter_by_sites(rows: DataFrame, sites: Sites) -> DataFrame:
    """Filter ``rows`` to the selected sites."""
    return rows if sites is None else rows.filter(col("site_id").isin(*sites))


def filter_facts_by_sites(star: Star, sites: Sites) -> DataFrame:
    """Return fact rows for the selected sites with ``site_id`` added. Rows without a site are always excluded."""
    return join_lookup(
        star.fact,
        filter_by_sites(star.sites, sites).select(*SITE_KEYS),
        ["site_sk"],
        "inner",
    )


def kpi_summary(
    star: Star, sites: Sites, as_of: datetime, daily_detail: DataFrame | None = None
) -> DataFrame:
    """Return one row of KPIs: volume, weight, faults, late arrivals and seconds since the last ingestion.

    ``daily_detail`` holds detail rows from the daily rollup. If provided, ``star`` must exclude the readings they cover.
    """
    metrics = filter_facts_by_sites(star, sites).select(
        lit(1).alias("reading_count"),
        col("net_weight_kg").alias("total_net_weight_kg"),
        is_fault().cast("int").alias("fault_count"),
        col("is_late").cast("int").alias("late_count"),
        col("ingest_ts").alias("max_ingest_ts"),
    )
    if daily_detail is not None:
        metrics = metrics.union(
            filter_by_sites(daily_detail, sites)
            .filter(isnotnull("site_id"))
            .select(*metrics.columns)
        )
    total_readings = zeroifnull(F.sum("reading_count"))
    total_net_kg = total_weight("total_net_weight_kg")
    return metrics.agg(
        total_readings.alias("total_readings"),
        total_net_kg.alias("total_net_kg"),
        mean_weight(total_net_kg, total_readings).alias("avg_net_kg"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("fault_count", "late_count")
        ),
        elapsed_seconds(F.max("max_ingest_ts"), utc_literal(as_of)).alias(
            "freshness_lag_s"
        ),
    )


def recent_days_predicate(
    daily_detail: DataFrame, sites: Sites, limit: int = RECENT_READINGS
) -> Column:
    """Build an ``event_date`` predicate covering the latest ``limit`` readings, using daily rollup counts."""
    filtered = filter_by_sites(daily_detail, sites).dropna(
        subset=["site_id", "material_code"]
    )
    daily_counts = (
        filtered.groupBy(unix_date("event_date").alias("day"))
        .sum("reading_count")
        .orderBy(desc("day"))
        .take(limit)
    )
    running_totals = accumulate(count for _, count in daily_counts)
    predicates = (
        unix_date("event_date") >= day
        for (day, _), total in zip(daily_counts, running_totals)
        if total >= limit
    )
    return next(predicates, lit(True))


def recent_throughput(
    throughput: DataFrame, sites: Sites, limit: int = RECENT_WINDOWS
) -> DataFrame:
    """Return the latest ``limit`` rows of the five-minute rollup across all selected sites combined."""
    rows = filter_by_sites(throughput, sites).select(
        "window_start", "site_id", "reading_count"
    )
    return _rank_top_n(rows, [desc("window_start"), asc("site_id")], limit)


def throughput_pivot(throughput: DataFrame, sites: Sequence[str]) -> DataFrame:
    """Pivot recent throughput to one row per window and one lower-case column per site, filling nulls with 0."""
    pivoted = (
        throughput.groupBy("window_start")
        .pivot("site_id", list(sites))
        .sum("reading_count")
    )
    return pivoted.fillna(0).toDF("window_start", *(site.lower() for site in sites))


def site_totals_for_day(site_daily: DataFrame, sites: Sites, day: date) -> DataFrame:
    """Return net weight per selected site on ``day``, ranked in descending order."""
    totals = filter_by_sites(site_daily, sites).filter(col("event_date") == day)
    totals = totals.select("site_id", col("total_net_weight_kg").alias("total_kg"))
    return _with_row_rank(totals, [desc("total_kg"), asc("site_id")])


def recent_readings(
    star: Star, sites: Sites, limit: int = RECENT_READINGS
) -> DataFrame:
    """Return net weight and material for the latest ``limit`` readings at the selected sites."""
    rows = join_lookup(
        filter_facts_by_sites(star, sites),
        star.materials.select(*MATERIAL_KEYS),
        ["material_sk"],
        "inner",
    )
    rows = rows.select(
        "event_id", "event_ts", "site_id", "material_code", "net_weight_kg"
    )
    return _rank_top_n(rows, [desc_nulls_last("event_ts"), asc("event_id")], limit)


def device_board(devices: DataFrame, sites: Sites) -> DataFrame:
    """Return current devices at the selected sites, ranked by site and device ID, with a severity from 0 to 2."""
    board = (
        filter_by_sites(devices, sites)
        .filter("is_current")
        .select(
            "device_id",
            "site_id",
            "device_status",
            "calibration_state",
            "max_capacity_kg",
            "updated_at",
            severity(col("device_status")).alias("severity"),
        )
    )
    return _with_row_rank(board, ["site_id", "device_id"])


def device_list(devices: DataFrame) -> DataFrame:
    """Return all IDs in the device dimension, ranked in ascending order for the device selector."""
    return _with_row_rank(devices.select("device_id"), ["device_id"])


def device_history(history: DataFrame, device_id: str | None = None) -> DataFrame:
    """Return the SCD2 versions of one or all devices, ranked newest first and labelled current or historical."""
    if device_id is not None:
        history = history.filter(col("device_id") == device_id)
    versions = history.select(
        "scd_id", "device_id", "device_status", "valid_from", "valid_to"
    )
    newest_first = Ordered.of(
        versions, ["device_id"], [desc("valid_from"), desc("scd_id")]
    )
    ranked = newest_first.with_running_sum(version_rank=lit(1)).result()
    return ranked.select(
        "scd_id",
        "device_id",
        "version_rank",
        "device_status",
        calibration_state(col("device_status")).alias("calibration_state"),
        "valid_from",
        "valid_to",
        when(isnull("valid_to"), "CURRENT")
        .otherwise("HISTORICAL")
        .alias("record_type"),
    )


def reject_summary(bronze: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Return the accepted and rejected record counts and the percentage rejected."""
    rejected_count = col("bronze_reject")
    counts = row_counts(bronze_ok=bronze, bronze_reject=dead_letters)
    return counts.withColumn(
        "reject_pct", rate(rejected_count * 100, rejected_count + col("bronze_ok"))
    )


def _rank_top_n(rows: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Rank the top rows. Each task applies the limit first, and the window sees at most ``limit`` rows."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return (
        rows.orderBy(*order_by)
        .limit(limit)
        .select(rank.alias("row_rank"), *rows.columns)
    )


def _with_row_rank(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return number_rows(rows, order_by, "row_rank").select("row_rank", *rows.columns)
