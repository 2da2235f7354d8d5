"""Predefined queries that run the batch jobs against a data directory.

Each function takes a session and a directory of input tables (see ``sources.inputs``) and returns a DataFrame.
Jobs that write tables use their own scratch lakehouse under ``spark.checkpoint.dir``.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from scalehouse import schemas
from scalehouse.domain import REFRESH_PERIOD_S, SHIFTS
from scalehouse.functions.times import period_start, seconds
from scalehouse.operators.joins import broadcast_if_small, join_lookup, union_all
from scalehouse.operators.keys import extend_keys
from scalehouse.period import EARLIER_RUNS, RUN_TIME
from scalehouse.plans import (
    bronze,
    dead_letters,
    gold,
    history,
    publishing,
    rollups,
    silver,
    staging,
    star,
)
from scalehouse.plans.derived import read_silver, read_staging, iter_staged_runs
from scalehouse.runtime import reliable_checkpoint, run_concurrently, new_scratch_dir
from scalehouse.sources import log
from scalehouse.sources.files import materialise_as_parquet
from scalehouse.sources.inputs import read_input, read_readings
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.layouts import EvolvingTable
from scalehouse.sources.replay import split_at_timestamps
from scalehouse.sources.table import Table


def _write_and_read(table: Table, rows: DataFrame) -> DataFrame:
    table.replace(rows)
    return table.read()


def _create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    silver.build_from_readings(lake, read_readings(spark, data_dir))
    return lake


# Event log


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw log into typed readings. Malformed payloads have null fields and ``is_object`` set to false."""
    return log.decode(read_input(spark, data_dir, "weigh_log")).drop("raw_payload")


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings to a log directory, and return each record's raw text and decoded fields."""
    log_dir = f"{new_scratch_dir(spark)}/log"
    log.publish_to_folder(read_readings(spark, data_dir), log_dir)
    return log.decode(log.read_log_folder(spark, log_dir), keep=["msg_key"]).select(
        "kafka_partition",
        "kafka_offset",
        col("msg_key").cast("string"),
        col("raw_payload").cast("string").alias("msg_value"),
        *schemas.PAYLOAD,
    )


# Bronze


def bronze_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid readings to Bronze, duplicates included, and return the table."""
    table = Lakehouse.scratch(spark).bronze
    table.append(bronze.get_accepted_readings(read_readings(spark, data_dir)))
    return table.read()


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the invalid readings to the dead-letter table with their reject reasons, and return the table."""
    table = Lakehouse.scratch(spark).dead_letters
    bronze.quarantine(
        table, bronze.get_rejected_readings(read_readings(spark, data_dir))
    )
    return table.read().select(*schemas.REJECTED_READING)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one batch per shift, compact Bronze, and return daily statistics with file counts before and after."""
    table = Lakehouse.scratch(spark).bronze
    accepted = bronze.get_accepted_readings(read_readings(spark, data_dir))
    for shift in SHIFTS:
        table.append(accepted.filter(col("shift") == shift))
    counts_before = reliable_checkpoint(
        bronze.count_files_per_day(table.read())
    ).withColumnRenamed("files", "files_before")
    table.compact()
    compacted = table.read()
    counts_after = bronze.count_files_per_day(compacted).withColumnRenamed(
        "files", "files_after"
    )
    return (
        bronze.summarise_by_ingest_date(compacted)
        .join(counts_before, "ingest_date")
        .join(counts_after, "ingest_date")
    )


def union_evolving_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append readings with the original and evolved schemas to one table, and read it with the merged schema."""
    table = EvolvingTable(
        spark,
        f"{new_scratch_dir(spark)}/readings",
        {"schema_version": "int", **schemas.READING},
    )
    for version, name in enumerate(("weigh_readings", "upgraded_readings"), start=1):
        table.append(
            read_input(spark, data_dir, name).withColumn("schema_version", lit(version))
        )
    return table.read()


# Silver and staging


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver in one batch, partitioned by site and status, and return the table."""
    return _create_lake_with_silver(spark, data_dir).silver.read()


def silver_upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the re-sent readings into Silver, and return the table with each event's upsert outcome."""
    lake = _create_lake_with_silver(spark, data_dir)
    previous_load_no = silver.get_last_load_no(lake)
    silver.apply_catch_up(
        lake, read_input(spark, data_dir, "resent_readings"), batch_no=1
    )

    upserted = join_lookup(
        lake.silver.scan(),
        lake.displaced.read().select("event_id", "displaced_by"),
        ["event_id"],
    )
    change_type = when(isnull("displaced_by"), "INSERTED").otherwise("REPLACED")
    outcome = when(col("load_no") > previous_load_no, change_type).otherwise("KEPT")
    return upserted.select(*schemas.SILVER, outcome.alias("outcome"))


def dead_letter_replay(
    spark: SparkSession, data_dir: str, repairs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Repair the codes in stored dead letters, replay them into Bronze and Silver, and return the outcomes."""
    lake = Lakehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: bronze.land(lake, read_readings(spark, data_dir), cache=False),
        lambda: silver.build_from_readings(lake, read_readings(spark, data_dir)),
    )
    return dead_letters.replay_dead_letters(lake, repairs).select(
        *schemas.LOG_POSITION,
        "event_id",
        "reject_reason",
        "device_status",
        "shift",
        "remaining_reason",
        "outcome",
    )


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed view of the Silver rows that pass both quality flags, and return it."""
    return staging.publish_staging(read_silver(spark, data_dir))


def merge_corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge re-sent readings into a staging table as corrections, and return it with each event's merge outcome."""
    partition_options = {"time": "event_ts", "date_column": "event_date"}
    target = Lakehouse.scratch(spark).dated(
        "silver/corrected_readings", schemas.STAGING, ["event_id"], **partition_options
    )
    existing_ids = _write_and_read(target, read_staging(spark, data_dir)).select(
        "event_id"
    )
    resent = read_input(spark, data_dir, "resent_readings")
    corrected_ids = broadcast_if_small(
        staging.stage_corrections(resent).select("event_id")
    )
    matched_ids = broadcast_if_small(
        existing_ids.join(corrected_ids, "event_id", "left_semi")
    )
    staging.apply_corrections(target, resent)

    merged = target.read()
    for flag_column, ids in {
        "is_corrected": corrected_ids,
        "was_known": matched_ids,
    }.items():
        merged = merged.join(ids.withColumn(flag_column, lit(True)), "event_id", "left")
    outcome = (
        when(col("was_known"), "UPDATED")
        .when(col("is_corrected"), "INSERTED")
        .otherwise("KEPT")
    )
    return merged.select(*schemas.STAGING, outcome.alias("outcome"))


# Star schema and rollups


def dim_site(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the site dimension: sequential surrogate keys, names and regions."""
    return _write_and_read(
        Lakehouse.scratch(spark).dim_site,
        star.site_rows(read_staging(spark, data_dir), run_time),
    )


def dim_material(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the material dimension: sequential surrogate keys and categories."""
    rows = star.material_rows(read_staging(spark, data_dir), run_time)
    return _write_and_read(Lakehouse.scratch(spark).dim_material, rows)


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the device dimension: each scale's current site, status, capacity and calibration state."""
    table = Lakehouse.scratch(spark).dim_device
    star.update_devices(
        table, staging.StagedChanges(read_staging(spark, data_dir), complete=True)
    )
    return table.read().select(*schemas.DIM_DEVICE)


def device_status_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last-seen timestamp for each combination of scale, site and status."""
    return star.status_last_seen(read_staging(spark, data_dir))


def dimension_keys_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to new sites and materials, preserving the keys from earlier runs."""
    lake = Lakehouse.scratch(spark)
    members = reliable_checkpoint(
        read_staging(spark, data_dir).select("site_id", "material_code").distinct()
    )

    def assign_keys(dimension: str, schema: schemas.Schema) -> DataFrame:
        table = lake.table(f"gold/{dimension}_keys", schema)
        existing_keys = read_input(spark, data_dir, f"{dimension}_keys")
        table.replace(existing_keys)
        extend_keys(table, members)
        key_groups = {False: existing_keys, True: table.read().subtract(existing_keys)}
        keys = union_all(
            rows.withColumn("is_new", lit(is_new))
            for is_new, rows in key_groups.items()
        )
        return keys.select(lit(dimension), "*").toDF(
            "dimension", "surrogate_key", "member", "is_new"
        )

    return union_all(
        run_concurrently(
            spark,
            lambda: assign_keys("site", schemas.SITE_KEYS),
            lambda: assign_keys("material", schemas.MATERIAL_KEYS),
        )
    )


def fact_weighments(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the fact table: one row per validated weighing, with foreign keys to device, material and site."""
    staged = materialise_as_parquet(read_staging(spark, data_dir))
    return _write_and_read(
        Lakehouse.scratch(spark).fact, star.Star.derive(staged, run_time).fact
    )


def agg_site_daily(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the daily rollup: total weight, scale count and fault count per site."""
    lake = Lakehouse.scratch(spark)
    rollups.refresh_site_daily(lake, read_staging(spark, data_dir), 1, run_time)
    return lake.site_daily.read().drop(*schemas.ROLLUP_LINEAGE)


def agg_throughput_5m(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the five-minute rollup: readings, net weight, faults and late arrivals per site."""
    lake = Lakehouse.scratch(spark)
    rollups.refresh_throughput(lake, read_staging(spark, data_dir), 1, run_time)
    return lake.throughput.read().drop(*schemas.ROLLUP_LINEAGE)


# Incremental maintenance


def fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = EARLIER_RUNS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the fact table incrementally from its high-water mark, with stable surrogate keys, and return it."""
    lake = Lakehouse.scratch(spark)
    for _, batch_time, visible_rows in iter_staged_runs(
        read_staging(spark, data_dir), earlier_runs, run_time
    ):
        star.load_fact(lake, visible_rows, batch_time)
    return lake.fact.read()


def daily_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = EARLIER_RUNS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the daily rollup incrementally, applying late readings to their event date, and return it."""
    lake = Lakehouse.scratch(spark)
    staged = read_staging(spark, data_dir).select(*rollups.INPUT_COLUMNS)
    for run_no, batch_time, visible_rows in iter_staged_runs(
        staged, earlier_runs, run_time
    ):
        rollups.refresh_site_daily(lake, visible_rows, run_no, batch_time)
    return lake.site_daily.read().drop(*schemas.REFRESH_TIMESTAMP)


def throughput_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = EARLIER_RUNS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the five-minute rollup incrementally, applying late readings to their event window, and return it."""
    lake = Lakehouse.scratch(spark)
    staged = read_staging(spark, data_dir).select(*rollups.INPUT_COLUMNS)
    for run_no, batch_time, visible_rows in iter_staged_runs(
        staged, earlier_runs, run_time
    ):
        rollups.refresh_throughput(lake, visible_rows, run_no, batch_time)
    return lake.throughput.read().drop(*schemas.REFRESH_TIMESTAMP)


# Device history


def device_snapshot_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the current devices into the history table, and return it with each version's merge outcome."""
    table = Lakehouse.scratch(spark).device_snapshot
    versions = read_input(spark, data_dir, "device_versions")
    history.import_history(table, versions)
    history.snapshot_devices(
        table,
        reliable_checkpoint(star.build_device_rows(read_staging(spark, data_dir))),
        run_time,
    )

    merged = table.read()
    previous_state = versions.selectExpr(
        "scd_id", "scd_id AS stored_scd_id", "valid_to IS NULL AS was_open"
    )
    active_devices = (
        merged.filter("valid_to IS NULL")
        .selectExpr("device_id", "true AS in_service")
        .distinct()
    )
    outcome = (
        when(isnull("stored_scd_id"), "OPENED")
        .when(~col("was_open") | isnull("valid_to"), "KEPT")
        .when(col("in_service"), "SUPERSEDED")
        .otherwise("RETIRED")
    )
    return join_lookup(
        merged.join(previous_state, "scd_id", "left"), active_devices, ["device_id"]
    ).select(
        "device_id",
        "stored_scd_id",
        "site_id",
        "device_status",
        *schemas.DEVICE_ATTRIBUTES,
        "valid_from",
        "valid_to",
        outcome.alias("outcome"),
    )


def device_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history that 15-minute snapshots would have produced, and return the table."""
    table = Lakehouse.scratch(spark).device_snapshot
    return _write_and_read(
        table, history.backfill_history(read_staging(spark, data_dir))
    ).select(
        "device_id",
        "valid_from",
        "valid_to",
        (
            period_start("valid_from", REFRESH_PERIOD_S) + seconds(REFRESH_PERIOD_S)
        ).alias("snapshot_ts"),
        "site_id",
        "device_status",
        *schemas.DEVICE_ATTRIBUTES,
    )


def join_device_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each weighing to the stored device version that was valid at its event time."""
    weighings = read_staging(spark, data_dir).select(
        "event_id", "device_id", "event_ts", "net_weight_kg"
    )
    return history.with_device_version(
        weighings, read_input(spark, data_dir, "device_versions")
    )


# End-to-end Gold jobs


def gold_full_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build and test the full Gold layer from the Silver table, and return summary metrics per model."""
    lake = _create_lake_with_silver(spark, data_dir)
    test_results = gold.build_gold(lake, run_time)
    return gold.describe_models(gold.read_stored_models(lake), test_results)


def gold_scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = EARLIER_RUNS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh Gold after each incremental Silver load, and return summary metrics per run and table."""
    lake = Lakehouse.scratch(spark)
    batches = split_at_timestamps(
        materialise_as_parquet(read_silver(spark, data_dir)), "silver_ts", earlier_runs
    )
    reports = []
    for run_no, (batch, batch_time) in enumerate(
        zip(batches, [*earlier_runs, run_time]), start=1
    ):
        silver.merge_into_silver(lake, batch, origin=None, rivals=None)
        test_results = gold.refresh_gold(lake, batch_time).filter(
            col("model") != staging.STAGING_VIEW
        )
        tables = gold.read_gold_tables(lake) | {
            "device_snapshot": lake.device_snapshot.read()
        }
        reports.append(
            reliable_checkpoint(gold.describe_models(tables, test_results)).withColumn(
                "run_no", lit(run_no)
            )
        )
    return union_all(reports).select(
        "run_no", "model", "row_count", "total_net_weight_kg", "failed_tests"
    )


def gold_catch_up_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh Gold with re-sent readings, some replacing already aggregated ones, and return the daily rollup."""
    lake = _create_lake_with_silver(spark, data_dir)
    gold.refresh_gold(lake, run_time - timedelta(seconds=REFRESH_PERIOD_S))
    silver.apply_catch_up(
        lake, read_input(spark, data_dir, "resent_readings"), batch_no=1
    )
    gold.refresh_gold(lake, run_time)
    return lake.site_daily.read().select(*schemas.SITE_DAILY)


def publish_named_layers(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = EARLIER_RUNS[-1:],
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load and publish all layers in batches, and return catalog table metrics from a new session after each load."""
    lake, reports = Lakehouse.scratch(spark), []
    batches = split_at_timestamps(read_readings(spark, data_dir), "ingest_ts", cuts)
    for load_no, (readings, batch_time) in enumerate(
        zip(batches, [*cuts, run_time]), start=1
    ):
        publishing.load_and_publish(lake, readings, load_no, batch_time)
        metrics = publishing.measure_layers(spark.newSession()).select(
            lit(load_no).alias("load_no"), "*"
        )
        reports.append(spark.createDataFrame(metrics.toArrow()))
    return union_all(reports)
