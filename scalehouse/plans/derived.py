"""Layers derived directly from a data directory as lazy plans, so each query benefits from column pruning."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scalehouse.functions.times import utc_literal
from scalehouse.period import RUN_TIME
from scalehouse.plans.silver import clean_readings
from scalehouse.plans.staging import stage
from scalehouse.plans.star import Star
from scalehouse.runtime import use_small_splits
from scalehouse.sources.files import materialise_as_parquet
from scalehouse.sources.inputs import read_readings


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive Silver rows from the readings in ``data_dir``."""
    return clean_readings(read_readings(spark, data_dir))


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive staging rows from the readings in ``data_dir``."""
    return stage(read_silver(spark, data_dir))


def read_report_star(spark: SparkSession, data_dir: str) -> Star:
    """Derive a star schema for reports that expose no surrogate keys. Only the fact table incurs deduplication."""
    return Star.derive(
        read_staging(spark, data_dir),
        RUN_TIME,
        members_from=read_readings(spark, data_dir),
    )


def iter_staged_runs(
    staged: DataFrame, earlier_runs: Sequence[datetime], run_time: datetime
) -> Iterator[tuple[int, datetime, DataFrame]]:
    """Yield the run number, run time and visible staged rows for each run. The last run includes all rows.

    Staging is materialised first, so deduplication runs once and each run's filter is pushed down to the scan.
    """
    with use_small_splits(staged.sparkSession):
        materialised = materialise_as_parquet(staged)
    for run_no, cutoff in enumerate(earlier_runs, start=1):
        yield run_no, cutoff, materialised.filter(
            col("silver_ts") < utc_literal(cutoff)
        )
    yield len(earlier_runs) + 1, run_time, materialised
