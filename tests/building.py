"""Helpers for building small test inputs. All readings, ids and payloads in the tests are synthetic."""

import itertools
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from scalehouse import Lakehouse, schemas
from scalehouse.plans.silver import clean_readings
from scalehouse.plans.staging import stage
from scalehouse.sources.inputs import INPUT_TABLES
from scalehouse.sources.table import Table

_ARROW_TYPES = {
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
_offsets = itertools.count()


def utc(text: str) -> datetime:
    """Parse a naive UTC datetime. The date defaults to 2024-01-01 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-01 {text}")


def reading(
    event_id: str | None = "e1",
    at: str | datetime = "10:07:23",
    kg: float = 1000.25,
    delay_s: float = 1,
    **changes,
) -> dict:
    """Build a valid reading with net weight ``kg`` and a unique offset, ingested ``delay_s`` after event time ``at``."""
    event_time = utc(at) if isinstance(at, str) else at
    return {
        "event_id": event_id,
        "device_id": "SCL-SITE_A-01",
        "site_id": "SITE_A",
        "material_code": "STEEL_COIL",
        "gross_weight": kg + 200.25,
        "tare_weight": 200.25,
        "net_weight": kg,
        "unit_of_measure": "kg",
        "device_status": "OK",
        "operator_id": "OP-100",
        "shift": "DAY",
        "event_ts": f"{event_time.isoformat()}+00:00",
        "kafka_partition": 0,
        "kafka_offset": next(_offsets),
        "ingest_ts": event_time + timedelta(seconds=delay_s),
    } | changes


def log_record(payload: str | bytes | None) -> dict:
    """Build a log record with a unique Kafka offset."""
    value = payload.encode() if isinstance(payload, str) else payload
    return {
        "msg_value": value,
        "kafka_partition": 0,
        "kafka_offset": next(_offsets),
        "ingest_ts": utc("10:07:24"),
    }


def make_arrow_table(
    rows: Iterable[Mapping | tuple], schema: schemas.Schema
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]),
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping | tuple],
    schema: schemas.Schema = schemas.READING,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.to_ddl(schema))


def make_staged_df(spark: SparkSession, readings: Iterable[Mapping]) -> DataFrame:
    return stage(clean_readings(make_df(spark, readings)))


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def list_data_files(table: Table, partition_glob: str = ".") -> set[Path]:
    """List a table's data files, optionally only in matching partitions. Every write uses new file names."""
    return set(Path(table.path).glob(f"{partition_glob}/**/*.parquet"))


def list_lake_files(lake: Lakehouse) -> dict[str, set[Path]]:
    """List data files by table, excluding the test result tables, which are rewritten on every run."""
    return {
        name: list_data_files(table)
        for name, table in lake.tables().items()
        if not name.endswith("_results")
    }


@contextmanager
def unreadable(files: set[Path]) -> Iterator[None]:
    """Corrupt ``files`` for the duration of the block, so a job succeeds only if it skips them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in files:
        file.write_bytes(b"not parquet")
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)


def fail_before_write(monkeypatch: pytest.MonkeyPatch, table: Table) -> None:
    """Simulate a job failure by raising ``InterruptedError`` before any write to ``table``."""

    def raise_interrupted(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(table, "_write", raise_interrupted)
