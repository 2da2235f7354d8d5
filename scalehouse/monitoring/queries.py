"""Run dashboard panel queries against a data directory. Each query derives only the layers it needs."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from scalehouse.monitoring import dashboard, panels
from scalehouse.monitoring.panels import RECENT_READINGS, RECENT_WINDOWS, Sites
from scalehouse.period import REPORT_DAY, REPORT_SITES, RUN_TIME
from scalehouse.plans import bronze, gold, history, rollups
from scalehouse.plans.derived import read_report_star, read_staging
from scalehouse.plans.staging import StagedChanges
from scalehouse.plans.star import build_device_rows
from scalehouse.runtime import cached, run_concurrently
from scalehouse.sources.inputs import read_input, read_readings
from scalehouse.sources.lakehouse import Lakehouse


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    sites: Sites = REPORT_SITES,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return fact table KPIs for the selected sites."""
    return panels.kpi_summary(read_report_star(spark, data_dir), sites, as_of)


def recent_throughput(
    spark: SparkSession,
    data_dir: str,
    sites: Sites = REPORT_SITES,
    limit: int = RECENT_WINDOWS,
) -> DataFrame:
    """Return the latest five-minute throughput rows across the selected sites."""
    return panels.recent_throughput(
        rollups.throughput(read_staging(spark, data_dir), RUN_TIME), sites, limit
    )


def throughput_pivot(
    spark: SparkSession,
    data_dir: str,
    sites: Sequence[str] = REPORT_SITES,
    limit: int = RECENT_WINDOWS,
) -> DataFrame:
    """Pivot recent throughput to one column per site for charting."""
    return panels.throughput_pivot(
        recent_throughput(spark, data_dir, sites, limit), sites
    )


def site_totals_for_day(
    spark: SparkSession,
    data_dir: str,
    sites: Sites = REPORT_SITES,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Return net weight per selected site on ``day``, largest first."""
    return panels.site_totals_for_day(
        rollups.site_daily(read_staging(spark, data_dir), RUN_TIME), sites, day
    )


def recent_readings(
    spark: SparkSession,
    data_dir: str,
    sites: Sites = REPORT_SITES,
    limit: int = RECENT_READINGS,
) -> DataFrame:
    """Return the latest readings at the selected sites from the star schema."""
    return panels.recent_readings(read_report_star(spark, data_dir), sites, limit)


def device_board(
    spark: SparkSession, data_dir: str, sites: Sites = REPORT_SITES
) -> DataFrame:
    """Return the status of each device currently at the selected sites."""
    return panels.device_board(build_device_rows(read_staging(spark, data_dir)), sites)


def device_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all known devices, ranked by ID."""
    return panels.device_list(build_device_rows(read_staging(spark, data_dir)))


def device_history(
    spark: SparkSession, data_dir: str, device_id: str | None = None
) -> DataFrame:
    """Return the SCD2 versions of one or all devices, newest first."""
    return panels.device_history(
        read_input(spark, data_dir, "device_versions"), device_id
    )


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted and rejected record counts."""
    readings = read_readings(spark, data_dir)
    return panels.reject_summary(
        bronze.get_accepted_readings(readings), bronze.get_rejected_readings(readings)
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    sites: Sites = REPORT_SITES,
    day: date = REPORT_DAY,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Write the layers, refresh all eight panels from them, and return each panel's row count and control total."""
    lake = Lakehouse.scratch(spark)
    with cached(read_staging(spark, data_dir)) as staged:
        run_concurrently(
            spark,
            lambda: bronze.land(lake, read_readings(spark, data_dir)),
            lambda: gold.build_models(
                lake, StagedChanges(staged, complete=True), as_of
            ),
            lambda: history.import_history(
                lake.device_snapshot, read_input(spark, data_dir, "device_versions")
            ),
        )
    return dashboard.describe_panels(
        dashboard.refresh_dashboard(lake, sites, day, as_of)
    )
