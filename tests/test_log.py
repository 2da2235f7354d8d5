"""Tests for decoding and publishing log records. Payloads are synthetic, and many are deliberately malformed."""

import json
import math

import pytest

from scalehouse.plans.queries import publish_readings
from scalehouse.schemas import LOG_POSITION, LOG_RECORD, PAYLOAD
from scalehouse.sources.inputs import read_readings
from scalehouse.sources.log import (
    decode,
    folder_options,
    from_kafka_columns,
    kafka_options,
)
from tests.building import make_df, log_record, utc
from tests.comparing import assert_rows_equal, collect_records, rows


def decoded(spark, payload):
    (row,) = collect_records(decode(make_df(spark, [log_record(payload)], LOG_RECORD)))
    return row["is_object"], {
        name: row[name] for name in PAYLOAD if row[name] is not None
    }


@pytest.mark.parametrize(
    "payload",
    [
        None,
        "",
        " \n",
        "null",
        "17",
        '"ping"',
        "ST,GS,+08083.13,kg\r\n",
        b"\xff\xfd{}",
        '[{"event_id": "e1"}]',
        '{"event_id": "e1", "shift": "DA',
        '{"event_id": "e1", "gross_weight": 12',
        '{"event_id": "e1", "gross_weight": "heavy", ',
        '{"event_id": "e1", "more": {"a": 1}',
        '{"event_id": "e1", "site_id": "raw\nline break"}',
    ],
)
def test_malformed_or_non_object_payload_decodes_to_nulls(spark, payload):
    assert decoded(spark, payload) == (False, {})


@pytest.mark.parametrize(
    ("payload", "fields"),
    [
        ("{}", {}),
        ('{"SHIFT": "DAY", "more": {"shift": "NIGHT"}}', {}),
        (
            ' {"tare_weight": 1e2,\n"gross_weight": 7} ',
            {"gross_weight": 7.0, "tare_weight": 100.0},
        ),
        (
            '{"gross_weight": "12.5", "tare_weight": "NaN", "net_weight": "", "shift": "DAY"}',
            {"shift": "DAY"},
        ),
        (
            '{"gross_weight": {"shift": "x"}, "tare_weight": [1], "net_weight": true, "site_id": "A"}',
            {"site_id": "A"},
        ),
        (
            '{"operator_id": 142, "site_id": " K\\u00f6ln\\n"}',
            {"site_id": " Köln\n", "operator_id": "142"},
        ),
        ('{"_flawed": "a member like any other", "shift": "DAY"}', {"shift": "DAY"}),
    ],
)
def test_invalid_field_does_not_affect_other_fields(spark, payload, fields):
    assert decoded(spark, payload) == (True, fields)


def test_kafka_records_are_converted_to_log_records(spark):
    schema = {
        "key": "binary",
        "value": "binary",
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
    }
    source = make_df(
        spark,
        [(b"k", b"{}", "t", 2, 2**33, utc("10:00:00"))],
        schema | {"timestamp": "timestamp"},
    )
    assert from_kafka_columns(source).dtypes == list(LOG_RECORD.items())
    assert rows(from_kafka_columns(source)) == [
        (b"k", b"{}", 2, 2**33, utc("10:00:00"))
    ]


def test_published_readings_round_trip(spark, awkward_dir):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    published = publish_readings(spark, awkward_dir).toArrow()
    originals = rows(read_readings(spark, awkward_dir), *LOG_POSITION, *PAYLOAD)
    assert_rows_equal(
        rows(published, *LOG_POSITION, *PAYLOAD),
        [tuple(map(nullify_non_finite, row)) for row in originals],
    )
    for record in collect_records(published):
        assert record["msg_key"] == record["device_id"]
        assert json.loads(record["msg_value"]) == {
            name: record[name] for name in PAYLOAD
        }


def test_default_micro_batch_limits_apply_unless_overridden():
    assert kafka_options("broker:9092", "readings", {"kafka.client.id": "scales"}) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50000000",
        "kafka.client.id": "scales",
    }
    assert (
        kafka_options("broker:9092", "readings", {"maxOffsetsPerTrigger": "5"})[
            "maxOffsetsPerTrigger"
        ]
        == "5"
    )
    assert list(folder_options()) == ["maxBytesPerTrigger"]
    assert folder_options({"maxFilesPerTrigger": "5"}) == {"maxFilesPerTrigger": "5"}
