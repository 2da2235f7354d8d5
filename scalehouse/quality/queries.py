"""Entry points for data quality tests, audits and reconciliation reports over a data directory."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from scalehouse.domain import MAX_NULL_RATE
from scalehouse.operators.checks import require_passed, find_unaccepted_values
from scalehouse.operators.joins import union_all
from scalehouse.period import EARLIER_RUNS, RUN_TIME
from scalehouse.plans.bronze import (
    get_accepted_readings,
    classify_readings,
    land,
    get_rejected_readings,
)
from scalehouse.plans.derived import read_silver, read_staging, iter_staged_runs
from scalehouse.plans.gold import derive_models, read_gold_tables
from scalehouse.plans.silver import build_from_readings, build_silver
from scalehouse.plans.staging import stage
from scalehouse.plans.star import Star, load_fact
from scalehouse.quality import accounting, audits, inspections, suite
from scalehouse.runtime import reliable_checkpoint, run_concurrently
from scalehouse.schemas import PAYLOAD
from scalehouse.sources.files import materialise_as_parquet
from scalehouse.sources.inputs import read_input, read_readings
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.log import decode


def data_test_suite(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the 30 declared tests on staging and the Gold models. If ``strict``, raise on any failure."""
    models = derive_models(
        materialise_as_parquet(read_staging(spark, data_dir)), RUN_TIME
    )
    return _enforce_if_strict(suite.run_data_tests(models), strict)


def quality_audit_report(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME, strict: bool = False
) -> DataFrame:
    """Write the layers and run the four hourly audits on them. If ``strict``, raise on any threshold breach."""
    lake = Lakehouse.scratch(spark)

    def build_silver_and_fact() -> None:
        silver_df = materialise_as_parquet(read_silver(spark, data_dir))
        run_concurrently(
            spark,
            lambda: build_silver(lake, silver_df),
            lambda: lake.fact.replace(Star.derive(stage(silver_df), as_of).fact),
        )

    run_concurrently(
        spark,
        lambda: land(lake, read_readings(spark, data_dir), cache=False),
        build_silver_and_fact,
    )
    return _enforce_if_strict(audits.audit_lakehouse(lake, as_of), strict)


def range_relationship_tests(
    spark: SparkSession,
    data_dir: str,
    ranges: suite.Ranges = suite.RANGES,
    relationships: suite.Relationships = suite.RELATIONSHIPS,
    strict: bool = False,
) -> DataFrame:
    """Test weight ranges in the Silver and fact tables, and fact foreign keys against current and stale dimensions.

    The fact table is loaded in three runs. ``dimension_run`` is the run after which the dimensions were read.
    """
    lake = Lakehouse.scratch(spark)
    dimensions = ("dim_site", "dim_material", "dim_device")
    build_from_readings(lake, read_readings(spark, data_dir))
    for run_no, run_time, staged_df in iter_staged_runs(
        stage(lake.silver.read()), EARLIER_RUNS, RUN_TIME
    ):
        load_fact(lake, staged_df, run_time)
        if run_no == 1:
            stale_dims = {
                name: reliable_checkpoint(lake.tables()[name].read())
                for name in dimensions
            }

    models = {suite.SILVER_MODEL: lake.silver.read(), **read_gold_tables(lake)}
    runs = {
        None: (models, ranges, {}),
        run_no: (models, {}, relationships),
        1: (models | stale_dims, {}, relationships),
    }
    report_df = union_all(
        suite.run_range_and_relationship_tests(tables, *tests).withColumn(
            "dimension_run", lit(run).cast("int")
        )
        for run, (tables, *tests) in runs.items()
        if any(tests)
    )
    columns = (
        "model",
        "column_name",
        "test",
        "dimension_run",
        "checked_rows",
        "failures",
        "passed",
    )
    return _enforce_if_strict(report_df.select(*columns), strict)


def hourly_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the audit for every historical hour to show when a threshold was breached."""
    return audits.audit_history(
        classify_readings(read_readings(spark, data_dir)), read_silver(spark, data_dir)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate event ids in the incoming readings, distinguishing retries from conflicting duplicates."""
    return inspections.find_duplicate_events(read_readings(spark, data_dir))


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = tuple(PAYLOAD),
    limit: float = MAX_NULL_RATE,
) -> DataFrame:
    """Check the null rate of each given column in the incoming readings against ``limit``."""
    return inspections.null_rates(read_readings(spark, data_dir), columns, limit)


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    accepted: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """List codes in the incoming readings that are not accepted values. Checks site, status and shift by default."""
    return find_unaccepted_values(
        read_readings(spark, data_dir), accepted or suite.ACCEPTED_CODES
    )


def check_weight_rules(
    spark: SparkSession, data_dir: str, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """List incoming records that fail a validation rule. Uses ``inspections.weight_rules`` by default."""
    return inspections.find_invalid_records(
        read_readings(spark, data_dir), rules or inspections.weight_rules()
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged site, material and device keys that are missing from the stored parent tables."""
    table_by_key = {
        "site_id": "site_keys",
        "material_code": "material_keys",
        "device_id": "device_versions",
    }
    parents = {
        column: read_input(spark, data_dir, table)
        for column, table in table_by_key.items()
    }
    return inspections.find_missing_parents(read_staging(spark, data_dir), parents)


def check_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty intervals, overlaps and gaps in the stored device history."""
    return inspections.find_interval_violations(
        read_input(spark, data_dir, "device_versions")
    )


def shift_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings whose reported shift does not match their event time."""
    return inspections.find_shift_mismatches(read_silver(spark, data_dir))


def ingest_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the breakdown of new, duplicate and corrupt records in the raw log."""
    return accounting.ingest_mix(
        classify_readings(decode(read_input(spark, data_dir, "weigh_log")))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unexpected and missing JSON fields in log records, and when each schema deviation was first seen."""
    return accounting.detect_payload_drift(read_input(spark, data_dir, "weigh_log"))


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from each partition of the raw log."""
    return accounting.find_offset_gaps(read_input(spark, data_dir, "weigh_log"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile received record counts across layers, per site and day."""
    return accounting.reconcile_layers(
        classify_readings(read_readings(spark, data_dir)), read_silver(spark, data_dir)
    )


def reject_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected readings per device and day, with the most common reject reason."""
    return accounting.reject_hotspots(classify_readings(read_readings(spark, data_dir)))


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected readings have a valid copy in the log or the re-sent readings, and which are lost."""
    readings_df = read_readings(spark, data_dir)
    all_readings_df = readings_df.unionByName(
        read_input(spark, data_dir, "resent_readings")
    )
    return accounting.trace_dead_letters(
        get_rejected_readings(readings_df), get_accepted_readings(all_readings_df)
    )


def _enforce_if_strict(report_df: DataFrame, strict: bool) -> DataFrame:
    if strict:
        report_df = reliable_checkpoint(report_df)
        require_passed(report_df)
    return report_df
