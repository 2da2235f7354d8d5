"""Predefined reports, estimates and models over a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scalehouse import period
from scalehouse.analytics import (
    anomalies,
    calibration,
    devices,
    models,
    production,
    sketches,
)
from scalehouse.plans import rollups
from scalehouse.plans.derived import read_report_star, read_silver, read_staging
from scalehouse.plans.silver import clean_readings
from scalehouse.plans.staging import stage
from scalehouse.sources.inputs import read_input, read_readings
from scalehouse.sources.lakehouse import Lakehouse

# Production


def tonnage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up net weight by region, site and material category, with subtotals and a grand total."""
    return production.tonnage_rollup(read_report_star(spark, data_dir))


def weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of net weight per material."""
    return production.weight_histogram(read_staging(spark, data_dir))


def operator_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's totals per site and shift, ranked within the shift."""
    return production.operator_shift_report(read_staging(spark, data_dir))


def throughput_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly throughput per site, with running totals and day-over-day change."""
    return production.throughput_trend(read_staging(spark, data_dir))


def peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three five-minute windows by weight per site and day."""
    return production.peak_windows(
        rollups.throughput(read_staging(spark, data_dir), period.RUN_TIME)
    )


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows that late-arriving readings changed after they were first published."""
    return production.late_restatements(read_staging(spark, data_dir))


# Devices


def flag_weight_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each event whose gross weight is out of range or above its device's capacity."""
    return devices.flag_weight_anomalies(
        read_silver(spark, data_dir).select("event_id", "device_id", "gross_weight")
    )


def agg_device_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings, load, capacity utilisation and anomalies per device and hour."""
    return devices.device_load(read_silver(spark, data_dir))


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's episodes of consecutive faulty readings, with the time to recovery."""
    return devices.fault_episodes(read_staging(spark, data_dir))


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each device spent healthy, due for calibration or faulty, per day."""
    return devices.availability(read_staging(spark, data_dir))


def device_silence_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = period.RUN_TIME
) -> DataFrame:
    """Find ingestion gaps longer than ten minutes for each device."""
    return devices.silence_gaps(read_readings(spark, data_dir), as_of)


def tare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's tare weight trend, to detect drift before calibration is due."""
    return devices.tare_drift(read_staging(spark, data_dir))


# Approximate aggregates


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 net weight per site and material."""
    return sketches.weight_quantiles(read_staging(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingest lag quantiles per device, to help evaluate the lateness threshold."""
    return sketches.ingest_lag_quantiles(read_silver(spark, data_dir))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches and use them to estimate distinct events per day, per week and overall."""
    table = sketches.daily_sketch_table(Lakehouse.scratch(spark))
    sketches.upsert_daily_sketches(table, read_readings(spark, data_dir))
    return sketches.distinct_events(table.read())


def approx_busiest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices that send about 2% or more of all records, using bounded memory."""
    return sketches.busiest_devices(read_readings(spark, data_dir))


# Calibration and models


def weight_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control limits for net weight per device and material, excluding outliers."""
    return calibration.control_limits(read_staging(spark, data_dir))


def load_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's loads into light, medium and heavy classes."""
    return calibration.load_classes(read_staging(spark, data_dir))


def scale_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scale's measurement bias relative to the fleet."""
    return calibration.scale_bias(read_staging(spark, data_dir))


def fault_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = period.FAULT_MODEL_CUTOFF
) -> DataFrame:
    """Predict the probability that a device's next reading is faulty, training before ``cutoff`` and scoring after."""
    return models.fault_risk(read_staging(spark, data_dir), cutoff)


def throughput_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = period.FORECAST_TRAINING_START,
    cutoff: datetime = period.FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast each site's hourly reading count for the week after ``cutoff``, alongside the actuals."""
    return models.throughput_forecast(read_staging(spark, data_dir), start, cutoff)


def device_health_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices by fault, warning and lateness behaviour for maintenance planning."""
    return models.health_clusters(read_staging(spark, data_dir))


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading against its device's baseline load, tare, materials and operating hours."""
    return anomalies.anomaly_scores(read_staging(spark, data_dir))


def anomaly_inspection_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score inspected and regular readings together, and evaluate the anomaly flags against inspection results."""
    readings = read_readings(spark, data_dir).unionByName(
        read_input(spark, data_dir, "inspected_readings")
    )
    scores = anomalies.anomaly_scores(stage(clean_readings(readings)))
    return anomalies.evaluate_against_inspections(
        scores, read_input(spark, data_dir, "inspections")
    )
