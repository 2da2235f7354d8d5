"""Reconciliation reports: ingest counts, offset gaps, dead letters and record counts across layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_union,
    col,
    count_distinct,
    count_if,
    explode,
    isnull,
    json_object_keys,
    lit,
    struct,
    when,
    zeroifnull,
)

from scalehouse.domain import MAX_REJECT_RATE
from scalehouse.functions.evaluation import pushdown_barrier
from scalehouse.functions.measures import rate
from scalehouse.functions.rules import passes_quality_gate
from scalehouse.functions.times import utc_date
from scalehouse.operators.joins import broadcast_if_small, join_lookup, union_all
from scalehouse.operators.ordering import Ordered
from scalehouse.runtime import reliable_checkpoint
from scalehouse.schemas import LOG_POSITION, PAYLOAD


def ingest_mix(classified: DataFrame) -> DataFrame:
    """Return one row with the counts of fresh, duplicate and corrupt records in a decoded, classified log."""
    accepted_id = when(isnull("reject_reason"), col("event_id"))
    return classified.select(accepted_id.alias("accepted_id"), "is_object").agg(
        F.count("*").alias("total_records"),
        count_distinct("accepted_id").alias("fresh_records"),
        (F.count("accepted_id") - count_distinct("accepted_id")).alias(
            "duplicate_records"
        ),
        count_if(isnull("accepted_id")).alias("corrupt_records"),
        count_if(~col("is_object")).alias("undecodable_records"),
    )


def detect_payload_drift(log: DataFrame) -> DataFrame:
    """Report top-level payload fields that are ``UNDECLARED`` or ``MISSING`` relative to the twelve-field schema.

    Decoding silently ignores both kinds of schema drift, so this check is what surfaces firmware changes.
    """
    actual_fields = col("members")
    expected_fields = lit(list(PAYLOAD))
    drifted_fields = array_except(
        array_union(actual_fields, expected_fields),
        array_intersect(actual_fields, expected_fields),
    )
    return (
        log.select(
            "ingest_ts",
            pushdown_barrier(json_object_keys(col("msg_value").cast("string"))).alias(
                "members"
            ),
        )
        .select("ingest_ts", explode(drifted_fields).alias("member"))
        .groupBy(
            "member",
            when(col("member").isin(*PAYLOAD), "MISSING")
            .otherwise("UNDECLARED")
            .alias("drift"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
    )


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Return the missing offset ranges within each Kafka partition, with the ingest times of the adjacent records."""
    offset = col("kafka_offset")
    next_offset = col("next_offset")
    positions = log.select(*LOG_POSITION, "ingest_ts").distinct()
    return (
        Ordered.of(positions, ["kafka_partition"], ["kafka_offset"])
        .with_next(next_offset=offset, after_ingest_ts=col("ingest_ts"))
        .result()
        .filter(next_offset - 1 > offset)
        .select(
            "kafka_partition",
            (offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - 1 - offset).alias("missing_count"),
            col("ingest_ts").alias("before_ingest_ts"),
            "after_ingest_ts",
        )
    )


def reconcile_layers(classified: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the records rejected, dropped as duplicates, excluded by the quality gate or loaded, per site and ingest date.

    Each layer is aggregated separately and duplicates are derived by subtraction, which avoids ranking rows.
    """
    group_keys = ("site_id", utc_date("ingest_ts").alias("ingest_date"))
    ingest_counts = classified.groupBy(*group_keys).agg(
        F.count("*").alias("received"), F.count("reject_reason").alias("rejected")
    )
    silver_counts = silver.groupBy(*group_keys).agg(
        F.count("*").alias("kept"), count_if(passes_quality_gate()).alias("loaded")
    )
    return (
        union_all([ingest_counts, silver_counts])
        .groupBy("site_id", "ingest_date")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("received", "rejected", "kept", "loaded")
            )
        )
        .selectExpr(
            "site_id",
            "ingest_date",
            "received",
            "rejected",
            "received - rejected - kept AS duplicates",
            "kept - loaded AS gated",
            "loaded",
        )
    )


def reject_hotspots(
    classified: DataFrame, threshold: float = MAX_REJECT_RATE
) -> DataFrame:
    """Return the reject rate and most frequent reason for each device and ingest date with at least one reject."""
    reason = col("reject_reason")
    count = col("count")
    reason_counts = classified.groupBy(
        "device_id", utc_date("ingest_ts").alias("ingest_date"), reason
    ).count()
    daily_counts = reason_counts.groupBy("device_id", "ingest_date").agg(
        F.sum(count).alias("received"),
        F.sum(when(reason.isNotNull(), count)).alias("rejected"),
        F.min(when(reason.isNotNull(), struct(-count, reason, count))).alias("top"),
    )
    reject_rate = rate(col("rejected"), col("received"))
    return daily_counts.filter("rejected > 0").select(
        "device_id",
        "ingest_date",
        "received",
        "rejected",
        reject_rate.alias("reject_rate"),
        (reject_rate > threshold).alias("breached"),
        col("top.reject_reason").alias("top_reason"),
        col("top.count").alias("top_reason_count"),
    )


def trace_dead_letters(dead_letters: DataFrame, accepted: DataFrame) -> DataFrame:
    """Classify each rejected log record by whether a valid record of its event arrived before it, after it, or never."""
    columns = (
        *LOG_POSITION,
        "event_id",
        "reject_reason",
        col("ingest_ts").alias("rejected_at"),
    )
    rejected = reliable_checkpoint(dead_letters.select(*columns).distinct())
    valid_matches = accepted.join(
        broadcast_if_small(rejected.select("event_id").distinct()),
        "event_id",
        "left_semi",
    )
    first_valid = valid_matches.groupBy("event_id").agg(
        F.min("ingest_ts").alias("accepted_at")
    )
    outcome = (
        when(isnull("event_id"), "NO_ID")
        .when(isnull("accepted_at"), "LOST")
        .when(col("accepted_at") <= col("rejected_at"), "ALREADY_ACCEPTED")
        .otherwise("RECOVERED")
    )
    return join_lookup(rejected, first_valid, ["event_id"]).select(
        *rejected.columns, "accepted_at", outcome.alias("outcome")
    )
