"""Read and write the event log: records keyed by device, each with one reading as its UTF-8 JSON value.

The log is a Kafka topic, or a Parquet folder with the columns of ``schemas.LOG_RECORD``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
)

from scalehouse.functions.evaluation import pushdown_barrier
from scalehouse.schemas import LOG_METADATA, LOG_RECORD, PAYLOAD, to_ddl

# The topic that the scales publish to.
DEFAULT_TOPIC = "weigh.readings.raw"

# Micro-batch size limits: bytes for a folder source, records for a Kafka topic.
MAX_BATCH_BYTES = 4 * 1024**3
MAX_BATCH_RECORDS = 50_000_000

_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "ingest_ts",
}
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_flawed",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the log schema. ``ingest_ts`` is the record timestamp, not processing time."""
    return records.withColumnsRenamed(_KAFKA_COLUMNS).select(*LOG_RECORD)


def kafka_options(
    servers: str, topic: str, options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return options to read a topic from its earliest offset with a rate limit. ``options`` override the defaults."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return {
        **defaults,
        "maxOffsetsPerTrigger": str(MAX_BATCH_RECORDS),
        **(options or {}),
    }


def folder_options(options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Return the file source ``options``, adding a default micro-batch size limit if none is set."""
    options = dict(options or {})
    limit_keys = {"maxfilespertrigger", "maxbytespertrigger"}.intersection(
        map(str.lower, options)
    )
    return (
        options
        if limit_keys
        else {"maxBytesPerTrigger": str(MAX_BATCH_BYTES), **options}
    )


def stream_kafka_log(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Kafka topic; see :func:`kafka_options`. Requires Spark's Kafka connector on the classpath."""
    return from_kafka_columns(
        spark.readStream.format("kafka")
        .options(**kafka_options(servers, topic, options))
        .load()
    )


def stream_log_folder(
    spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream a log folder from its first file. A backlog is split across multiple micro-batches."""
    return (
        spark.readStream.schema(to_ddl(LOG_RECORD))
        .options(**folder_options(options))
        .parquet(folder)
    )


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records currently in a log folder as a batch DataFrame."""
    return spark.read.schema(to_ddl(LOG_RECORD)).parquet(folder)


def decode(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each record into a typed reading with its log metadata, ``is_object`` and ``raw_payload``.

    Malformed payloads never fail the job. Missing fields and non-numeric weights become null, and all twelve
    fields are null if the payload is not a JSON object. ``keep`` lists extra ``log`` columns to pass through.
    """
    parsed = from_json(
        col("msg_value").cast("string"),
        to_ddl({**PAYLOAD, "_flawed": "string"}),
        _STRICT_JSON_OPTIONS,
    )
    # The parser also flags a record as corrupt on a field type mismatch, so recheck the few flagged records.
    is_well_formed = expr(
        "json_object_keys(parsed._flawed) IS NOT NULL AND try_parse_json(parsed._flawed) IS NOT NULL"
    )
    is_object = isnotnull("parsed") & (isnull("parsed._flawed") | is_well_formed)
    return (
        log.withColumn("parsed", pushdown_barrier(parsed))
        .withColumn("reading", pushdown_barrier(when(is_object, col("parsed"))))
        .select(
            *(f"reading.{name}" for name in PAYLOAD),
            *LOG_METADATA,
            isnotnull("reading").alias("is_object"),
            col("msg_value").alias("raw_payload"),
            *keep,
        )
    )


def encode(readings: DataFrame) -> DataFrame:
    """Serialise each reading as a log record. JSON has no NaN or infinity, so such weights are written as null."""
    fields = (
        (
            when(F.abs(name) < float("inf"), col(name)).alias(name)
            if dtype == "double"
            else col(name)
        )
        for name, dtype in PAYLOAD.items()
    )
    return readings.select(
        col("device_id").cast("binary").alias("msg_key"),
        to_json(struct(*fields), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
        *LOG_METADATA,
    )


def publish_to_folder(readings: DataFrame, folder: str) -> None:
    """Append readings to a log folder, for replay or backfill."""
    encode(readings).write.mode("append").parquet(folder)


def publish_to_kafka(
    readings: DataFrame,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Publish readings to a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    defaults = {"kafka.bootstrap.servers": servers, "topic": topic}
    records = encode(readings).selectExpr("msg_key AS key", "msg_value AS value")
    records.write.format("kafka").options(**defaults | dict(options or {})).save()
