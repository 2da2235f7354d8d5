"""Schemas for all input and stored tables, as ordered ``name -> Spark type`` mappings."""

from collections.abc import Mapping

Schema = Mapping[str, str]

WEIGHT = "decimal(12,3)"
TOTAL_WEIGHT = "decimal(38,3)"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


# Inputs

PAYLOAD = {
    "event_id": "string",
    "device_id": "string",
    "site_id": "string",
    "material_code": "string",
    "gross_weight": "double",
    "tare_weight": "double",
    "net_weight": "double",
    "unit_of_measure": "string",
    "device_status": "string",
    "operator_id": "string",
    "shift": "string",
    "event_ts": "string",
}
LOG_METADATA = {
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "ingest_ts": "timestamp",
}
LOG_POSITION = ("kafka_partition", "kafka_offset")
LOG_RECORD = {"msg_key": "binary", "msg_value": "binary", **LOG_METADATA}
READING = {**PAYLOAD, **LOG_METADATA}
UPGRADED_READING = {
    **READING,
    "firmware_version": "string",
    "deck_temp_c": "double",
    "diagnostic_note": "string",
}
INSPECTION = {
    "inspection_id": "bigint",
    "event_id": "string",
    "finding": "string",
    "inspected_at": "timestamp",
}
SITE_KEYS = {"site_sk": "bigint", "site_id": "string"}
MATERIAL_KEYS = {"material_sk": "bigint", "material_code": "string"}
DEVICE_VERSION = {
    "scd_id": "string",
    "device_id": "string",
    "site_id": "string",
    "device_status": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}

# Bronze and Silver

REJECTED_READING = {**READING, "reject_reason": "string"}
DEAD_LETTER = {**REJECTED_READING, "raw_payload": "binary"}
REPLAYED_DEAD_LETTER = {
    **REJECTED_READING,
    "remaining_reason": "string",
    "outcome": "string",
    "replay_no": "int",
}
SILVER = {
    **READING,
    "event_ts": "timestamp",
    "dq_gross_ok": "boolean",
    "dq_net_matches": "boolean",
    "is_late": "boolean",
    "silver_ts": "timestamp",
}
# Load tracking: the Silver periods each load added rows to, and the location of the records it superseded.
SILVER_LOAD = {"load_no": "int", "source": "string", "event_period": "date"}
SUPERSEDED_READING = {
    **{
        name: SILVER[name]
        for name in ("event_id", "device_id", "site_id", "material_code", "event_ts")
    },
    "load_no": "int",
    "displaced_by": "int",
}
STAGING = {
    "event_id": "string",
    "device_id": "string",
    "site_id": "string",
    "material_code": "string",
    "gross_weight_kg": WEIGHT,
    "tare_weight_kg": WEIGHT,
    "net_weight_kg": WEIGHT,
    "unit_of_measure": "string",
    "device_status": "string",
    "operator_id": "string",
    "shift": "string",
    "event_ts": "timestamp_ntz",
    "ingest_ts": "timestamp_ntz",
    "dq_gross_ok": "boolean",
    "dq_net_matches": "boolean",
    "is_late": "boolean",
    "silver_ts": "timestamp_ntz",
}

# Gold

DIM_SITE = {
    **SITE_KEYS,
    "site_name": "string",
    "region": "string",
    "updated_at": "timestamp",
}
DIM_MATERIAL = {
    **MATERIAL_KEYS,
    "material_category": "string",
    "updated_at": "timestamp",
}
DEVICE_ATTRIBUTES = {"max_capacity_kg": "int", "calibration_state": "string"}
DIM_DEVICE = {
    "device_sk": "string",
    "device_id": "string",
    "site_id": "string",
    "device_status": "string",
    **DEVICE_ATTRIBUTES,
    "updated_at": "timestamp_ntz",
    "is_current": "boolean",
}
DEVICE_SNAPSHOT = {**DEVICE_VERSION, **DEVICE_ATTRIBUTES}
FACT = {
    "event_id": "string",
    "device_sk": "string",
    "material_sk": "bigint",
    "site_sk": "bigint",
    "gross_weight_kg": WEIGHT,
    "tare_weight_kg": WEIGHT,
    "net_weight_kg": WEIGHT,
    "unit_of_measure": "string",
    "device_status": "string",
    "operator_id": "string",
    "shift": "string",
    "is_late": "boolean",
    "event_ts": "timestamp_ntz",
    "ingest_ts": "timestamp_ntz",
    "silver_ts": "timestamp_ntz",
    "gold_loaded_at": "timestamp",
}
THROUGHPUT = {
    "site_id": "string",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "reading_count": "bigint",
    "total_net_weight_kg": TOTAL_WEIGHT,
    "avg_net_weight_kg": WEIGHT,
    "fault_count": "bigint",
    "late_count": "bigint",
}
SITE_DAILY = {
    "site_id": "string",
    "event_date": "date",
    "total_readings": "bigint",
    "total_net_weight_kg": TOTAL_WEIGHT,
    "avg_net_weight_kg": WEIGHT,
    "max_net_weight_kg": WEIGHT,
    "active_devices": "bigint",
    "distinct_materials": "bigint",
    "fault_readings": "bigint",
    "late_readings": "bigint",
}
SITE_DAILY_DETAIL = {
    "site_id": "string",
    "event_date": "date",
    "device_id": "string",
    "material_code": "string",
    "reading_count": "bigint",
    "total_net_weight_kg": TOTAL_WEIGHT,
    "max_net_weight_kg": WEIGHT,
    "fault_count": "bigint",
    "late_count": "bigint",
    "max_ingest_ts": "timestamp_ntz",
}
REFRESH_TIMESTAMP = {"refreshed_at": "timestamp"}

# Metadata columns stored alongside the published Gold columns to support incremental refreshes.
ROLLUP_LINEAGE = {
    "max_silver_ts": "timestamp_ntz",
    "first_run": "int",
    "last_run": "int",
}
DEVICE_LINEAGE = {"last_event_ts": "timestamp_ntz", "last_event_id": "string"}

TEST_RESULT = {
    "model": "string",
    "column_name": "string",
    "test": "string",
    "failures": "bigint",
    "passed": "boolean",
}
RANGE_RESULT = {**TEST_RESULT, "checked_rows": "bigint"}
TEST_TIMESTAMP = {"tested_at": "timestamp"}
