"""Readers for input tables, each stored in the data directory as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from scalehouse import schemas

INPUT_TABLES = {
    "weigh_log": schemas.LOG_RECORD,
    "weigh_readings": schemas.READING,
    "resent_readings": schemas.READING,
    "inspected_readings": schemas.READING,
    "inspections": schemas.INSPECTION,
    "upgraded_readings": schemas.UPGRADED_READING,
    "device_versions": schemas.DEVICE_VERSION,
    "site_keys": schemas.SITE_KEYS,
    "material_keys": schemas.MATERIAL_KEYS,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema, without schema inference."""
    return spark.read.schema(schemas.to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded readings as delivered, before any validation."""
    return read_input(spark, data_dir, "weigh_readings")
