"""Detailed data quality checks on incoming readings and stored tables, reporting violations as well as counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from scalehouse import domain
from scalehouse.functions.attributes import shift_of
from scalehouse.functions.measures import rate
from scalehouse.functions.rules import gross_in_range
from scalehouse.functions.times import utc_time
from scalehouse.operators.checks import (
    find_rule_violations,
    find_orphans,
    find_duplicate_values,
)
from scalehouse.operators.joins import join_lookup, union_all
from scalehouse.operators.ordering import Ordered
from scalehouse.schemas import LOG_POSITION, PAYLOAD


def find_duplicate_events(readings: DataFrame) -> DataFrame:
    """Return duplicate event ids, with counts of their log ``deliveries`` and distinct payload ``variants``.

    One variant means harmless retries; more mean conflicting payloads. A first pass over the ids alone
    keeps the payloads of unique events, the vast majority, out of the shuffles.
    """
    duplicate_ids = find_duplicate_values(readings, "event_id")
    deliveries = (
        join_lookup(readings, duplicate_ids.select("event_id"), ["event_id"], "inner")
        .groupBy(*PAYLOAD, *LOG_POSITION, "ingest_ts")
        .agg(count("*").alias("occurrences"))
    )
    variants = deliveries.groupBy(*PAYLOAD).agg(
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("deliveries"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )
    return variants.groupBy("event_id").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("variants"),
        F.min("first_ingest_ts").alias("first_ingest_ts"),
        F.max("last_ingest_ts").alias("last_ingest_ts"),
    )


def null_rates(
    df: DataFrame, columns: Sequence[str], threshold: float = domain.MAX_NULL_RATE
) -> DataFrame:
    """Compute the null count and rate for each of ``columns`` in one scan. A rate above ``threshold`` fails."""
    null_rate = rate(col("null_count"), col("row_count"))
    return (
        df.agg(
            count("*").alias("row_count"),
            *(count_if(isnull(name)).alias(name) for name in columns)
        )
        .unpivot("row_count", list(columns), "column_name", "null_count")
        .select("column_name", "row_count", "null_count")
        .withColumns({"null_rate": null_rate, "passed": null_rate <= threshold})
    )


def weight_rules(
    low: float = domain.MIN_GROSS_KG, high: float = domain.MAX_GROSS_KG
) -> dict[str, Column]:
    """Return the validation rules for a reading's weights, keyed by rule name."""
    return {
        "gross_at_least_tare": col("gross_weight") >= col("tare_weight"),
        "gross_in_range": gross_in_range(low, high),
    }


def find_invalid_records(readings: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per log record and violated rule, with the record's weights."""
    columns = (*LOG_POSITION, "rule_name", "event_id", "gross_weight", "tare_weight")
    return (
        find_rule_violations(readings, rules)
        .select(*columns)
        .dropDuplicates([*LOG_POSITION, "rule_name"])
    )


def find_missing_parents(
    staging: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return staged foreign key values missing from their parent table. ``parents`` maps each column to that table.

    All columns are counted in one scan, so only distinct values reach the join.
    """
    join_keys = ["column_name", "missing_value"]
    child_values = (
        staging.unpivot("silver_ts", list(parents), *join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("row_count"), F.min("silver_ts").alias("first_silver_ts"))
    )
    parent_values = union_all(
        table.select(lit(column), column).toDF(*join_keys)
        for column, table in parents.items()
    )
    return find_orphans(child_values, parent_values, join_keys)


def find_interval_violations(history: DataFrame) -> DataFrame:
    """Return device versions whose validity intervals are ``EMPTY``, ``OVERLAP`` an earlier one, or follow a ``GAP``.

    Each ``valid_from`` is compared with the maximum ``valid_to`` of all earlier versions, so when one long version
    spans several short ones, each of them is reported as an overlap.
    """
    versions = history.select("scd_id", "device_id", "valid_from", "valid_to")
    is_empty = expr("(valid_to <= valid_from) IS TRUE")
    end = struct(isnull("valid_to").alias("never"), col("valid_to").alias("at"))
    start = col("valid_from")
    max_prior_end = col("reach.at")
    violations = (
        Ordered.of(versions.filter(~is_empty), ["device_id"], ["valid_from", "scd_id"])
        .with_earlier_max(reach=end)
        .result()
        .withColumn(
            "problem",
            when(col("reach.never") | (start < max_prior_end), "OVERLAP").when(
                start > max_prior_end, "GAP"
            ),
        )
        .filter(isnotnull("problem"))
        .drop("reach")
    )
    return (
        versions.filter(is_empty)
        .withColumn("problem", lit("EMPTY"))
        .unionByName(violations)
    )


def find_shift_mismatches(silver: DataFrame) -> DataFrame:
    """Return readings whose reported shift differs from the shift expected at their event time."""
    return (
        silver.select("event_id", "device_id", "site_id", "event_ts", "shift")
        .withColumn("expected_shift", shift_of(utc_time("event_ts")))
        .filter(col("shift") != col("expected_shift"))
    )
