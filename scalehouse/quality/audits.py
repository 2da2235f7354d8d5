"""The hourly audit: reject rate, null rate, freshness and the gap between Silver and Gold.

Each audit returns one row of ``check_name``, ``check_value``, ``threshold`` and ``passed``. It fails only when
the value is strictly above the threshold. Pass a report to ``require_passed`` to fail a run on a breach.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from scalehouse import domain
from scalehouse.functions.measures import rate
from scalehouse.functions.rules import passes_quality_gate
from scalehouse.functions.times import (
    HOUR_S,
    elapsed_seconds,
    instant_literal,
    utc_time,
)
from scalehouse.operators.joins import row_counts, union_all
from scalehouse.operators.ordering import Ordered
from scalehouse.runtime import reliable_checkpoint
from scalehouse.sources.lakehouse import Lakehouse

_COUNT_COLUMNS = ("received", "rejected", "silver_rows", "fact_rows")


def audit_reject_rate(
    bronze: DataFrame,
    dead_letters: DataFrame,
    threshold: float = domain.MAX_REJECT_RATE,
) -> DataFrame:
    """Check the fraction of all records that were rejected, retries included."""
    reject_rate = rate(col("rejected"), col("accepted") + col("rejected"))
    return _evaluate_threshold(
        row_counts(accepted=bronze, rejected=dead_letters),
        "reject_rate",
        reject_rate,
        threshold,
    )


def audit_null_rate(
    silver: DataFrame, column: str = "event_id", threshold: float = domain.MAX_NULL_RATE
) -> DataFrame:
    """Check the fraction of Silver rows in which ``column`` is null."""
    return _evaluate_threshold(
        silver, "null_rate", rate(count_if(isnull(column)), count("*")), threshold
    )


def audit_freshness(
    silver: DataFrame, as_of: datetime, threshold_s: int = domain.MAX_FRESHNESS_LAG_S
) -> DataFrame:
    """Check the lag in seconds between Silver's latest ``ingest_ts`` and ``as_of``."""
    return _evaluate_threshold(
        silver,
        "freshness",
        _lag_seconds(F.max("ingest_ts"), instant_literal(as_of)),
        threshold_s,
    )


def audit_gold_gap(
    silver: DataFrame, fact: DataFrame, threshold: float = domain.MAX_GOLD_GAP
) -> DataFrame:
    """Check the fraction of Silver rows missing from the fact table, whether they failed the quality gate or await loading."""
    return _evaluate_threshold(
        row_counts(silver_rows=silver, fact_rows=fact),
        "gold_gap",
        _gold_gap_rate(),
        threshold,
    )


def audit_report(
    bronze: DataFrame,
    dead_letters: DataFrame,
    silver: DataFrame,
    fact: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return the results of all four audits at their default thresholds, whether they pass or fail."""
    return union_all(
        [
            audit_reject_rate(bronze, dead_letters),
            audit_null_rate(silver),
            audit_freshness(silver, as_of),
            audit_gold_gap(silver, fact),
        ]
    )


def audit_lakehouse(lake: Lakehouse, as_of: datetime) -> DataFrame:
    """Return the audit report for the stored lakehouse tables."""
    return audit_report(
        lake.bronze.read(),
        lake.dead_letters.read(),
        lake.silver.read(),
        lake.fact.read(),
        as_of,
    )


def audit_history(classified: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconstruct the audit results at every full hour from the first record to the last, including hours with no data.

    Each layer is aggregated to hourly counts once. The audits are computed from running totals of those counts.
    """
    audit_hour = (floor(unix_seconds("ingest_ts") / HOUR_S) + 1).alias("hour")
    ingest_counts = classified.groupBy(audit_hour).agg(
        count("*").alias("received"), count("reject_reason").alias("rejected")
    )
    silver_counts = silver.groupBy(audit_hour).agg(
        count("*").alias("silver_rows"),
        count_if(passes_quality_gate()).alias("fact_rows"),
        F.max("ingest_ts").alias("newest"),
    )
    active_hours = reliable_checkpoint(union_all([ingest_counts, silver_counts]))
    start, end = active_hours.agg(
        zeroifnull(F.min("hour")), zeroifnull(F.max("hour") + 1)
    ).first()
    hourly_counts = (
        union_all([active_hours, silver.sparkSession.range(start, end).toDF("hour")])
        .groupBy("hour")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("newest").alias("newest"),
        )
    )
    running_totals = (
        Ordered.of(hourly_counts, [], ["hour"])
        .with_running_sum(**{name: col(name) for name in _COUNT_COLUMNS})
        .with_running_max(newest=col("newest"))
        .result()
    )
    audit_time = timestamp_seconds(col("hour") * HOUR_S)
    audits = running_totals.select(
        audit_time.alias("audit_ts"),
        *_COUNT_COLUMNS,
        rate(col("rejected"), col("received")).alias("reject_rate"),
        _gold_gap_rate().alias("gold_gap"),
        _lag_seconds(col("newest"), audit_time).alias("freshness_lag_s"),
    )
    return audits.withColumn(
        "passed",
        (col("reject_rate") <= domain.MAX_REJECT_RATE)
        & (col("gold_gap") <= domain.MAX_GOLD_GAP)
        & (col("freshness_lag_s") <= domain.MAX_FRESHNESS_LAG_S),
    )


def _gold_gap_rate() -> Column:
    return rate(col("silver_rows") - col("fact_rows"), col("silver_rows"))


def _lag_seconds(latest_ts: Column, as_of: Column) -> Column:
    return coalesce(
        elapsed_seconds(utc_time(latest_ts), utc_time(as_of)), lit(domain.NO_DATA_LAG_S)
    )


def _evaluate_threshold(
    df: DataFrame, check_name: str, metric: Column, threshold: float
) -> DataFrame:
    result = df.select(
        lit(check_name).alias("check_name"),
        metric.cast("double").alias("check_value"),
        lit(float(threshold)).alias("threshold"),
    )
    return result.withColumn("passed", col("check_value") <= col("threshold"))
