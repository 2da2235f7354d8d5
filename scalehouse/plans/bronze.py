"""Bronze ingestion: store valid readings and route invalid ones to the dead-letter table with a reject reason."""

from collections.abc import Mapping
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    isnotnull,
    lit,
    when,
)

from scalehouse.functions.rules import reject_reason
from scalehouse.functions.times import utc_date
from scalehouse.runtime import cached, run_concurrently
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.table import SourceBatch, Table

Rules = Mapping[str, Column]


def classify_readings(readings: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Add ``reject_reason``, which is null for valid readings."""
    return readings.withColumn("reject_reason", reject_reason(rules))


def get_accepted_readings(readings: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return the readings that pass all validation rules, unchanged. Retries are not deduplicated."""
    return readings.filter(reject_reason(rules).isNull())


def get_rejected_readings(
    readings: DataFrame, rules: Rules | None = None, keep_undecided: bool = True
) -> DataFrame:
    """Return the invalid readings, each labelled with the first rule it fails.

    If ``keep_undecided`` is false, readings rejected only for a missing value (``OTHER``) are excluded.
    """
    rejected = classify_readings(readings, rules).filter(isnotnull("reject_reason"))
    return (
        rejected if keep_undecided else rejected.filter(col("reject_reason") != "OTHER")
    )


def quarantine(
    dead_letter_table: Table, rejected: DataFrame, origin: SourceBatch | None = None
) -> None:
    """Append rejected readings to the dead-letter table, with their raw payload if they came from the log."""
    if "raw_payload" not in rejected.columns:
        rejected = rejected.withColumn("raw_payload", lit(None))
    dead_letter_table.append(rejected, origin)


def land(
    lake: Lakehouse,
    readings: DataFrame,
    origin: SourceBatch | None = None,
    cache: bool = True,
) -> None:
    """Validate each reading and append it to Bronze or to the dead-letter table.

    Each table records ``origin`` independently, so a retry after a failure between the two writes only performs
    the missing write. Disable ``cache`` when the readings come directly from a stored table: rescanning is cheaper.
    """
    is_rejected = isnotnull("reject_reason")
    classified = classify_readings(readings)
    if "raw_payload" in readings.columns:
        classified = classified.withColumn(
            "raw_payload", when(is_rejected, col("raw_payload"))
        )
    with cached(classified) if cache else nullcontext():
        run_concurrently(
            lake.spark,
            lambda: lake.bronze.append(classified.filter(~is_rejected), origin),
            lambda: quarantine(
                lake.dead_letters, classified.filter(is_rejected), origin
            ),
        )


def count_files_per_day(bronze: DataFrame) -> DataFrame:
    """Count the data files per ingest date in a stored Bronze table, as ``files``."""
    row_files = bronze.select(
        utc_date("ingest_ts").alias("ingest_date"), input_file_name().alias("file")
    )
    return row_files.groupBy("ingest_date").agg(count_distinct("file").alias("files"))


def summarise_by_ingest_date(bronze: DataFrame) -> DataFrame:
    """Return the row count, distinct event count and ingest time range for each ingest date."""
    return bronze.groupBy(utc_date("ingest_ts").alias("ingest_date")).agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_events"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )
