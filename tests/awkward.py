"""Generate a small synthetic dataset dense in edge cases: ties, boundary values, unusual strings and bad timestamps."""

import json
import math
import random
from datetime import datetime, timedelta

from scalehouse.schemas import LOG_METADATA, PAYLOAD
from tests.building import reading, utc

SITES = ["SITE_A"] * 6 + [
    "SITE_B",
    "SITE_C",
    "007",
    "site_a",
    "",
    None,
    "Köln/工場",
    "__HIVE_DEFAULT_PARTITION__",
]
DEVICES = ["SCL-SITE_A-01"] * 5 + [
    "SCL-SITE_A-02",
    "SCL-SITE_B-3",
    "SCL-SITE_B- 02 ",
    "SCL-SITE_C-xx",
    "X",
    "",
]
MATERIALS = ["STEEL_COIL"] * 4 + [
    "COPPER_WIRE",
    "ALUMINUM_BILLET",
    "",
    None,
    "Ａ",
    "\U0001f9f1",
    'A"b\\\n',
]
STATUSES = ["OK", "OK", "OK", "CALIB_WARN", "FAULT", "FAULT"]

# Event times cluster just before midnight boundaries, including those where the predefined queries split their input.
BASE_EVENT_TIMES = [
    utc(f"2024-01-{day:02} 23:50:00") for day in (9, 10, 15, 20, 29, 30)
] + [utc("2024-01-30 05:55:00")]
EVENT_TIME_OFFSETS_S = [0, 0, 1, 299, 300, 301, 598, 599, 600, 601, 900, 1200, 1501]
INGEST_DELAYS_S = [0, 1, 1, 1, 1.5, 30, 300, 300.001, 600, 5 * 86400, -3600]
RETRY_DELAYS_S = [0, 0.001, 29.999, 30, 60, 7 * 86400, -1, -6 * 86400]

INVALID_FIELD_OVERRIDES = [
    {"event_id": None},
    {"event_id": ""},
    {"device_id": None},
    {"gross_weight": None},
    {"tare_weight": None},
    {"net_weight": None},
    {"gross_weight": -1.0},
    {"gross_weight": 100.0},
    {"gross_weight": math.nan},
    {"tare_weight": math.nan},
    {"gross_weight": math.inf, "tare_weight": math.inf},
    {"gross_weight": 9.9e37, "net_weight": 9.9e37},
    {"gross_weight": 0.5, "tare_weight": -0.0, "net_weight": 0.5},
    {"gross_weight": 5.0, "tare_weight": 5.0, "net_weight": -0.005},
    {"gross_weight": 5.0, "tare_weight": 5.0, "net_weight": 0.0},
    {"gross_weight": 1.5005, "tare_weight": 1.0, "net_weight": 0.5005},
    {"gross_weight": 15000.0, "tare_weight": 0.0, "net_weight": 15000.0},
    {"device_status": "ok"},
    {"device_status": None},
    {"shift": " DAY"},
    {"operator_id": None},
    {"event_ts": None},
    {"event_ts": "RTC NOT SET"},
    {"event_ts": "2024-02-30T08:15:00Z"},
    {"event_ts": "1970-01-01T00:00:07+02:00"},
    {"event_ts": "1969-12-31 23:58:01.5"},
    {"event_ts": "2024-01-10T18:50:00.123456789-05:00"},
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"17",
    b"[]",
    b'"ping"',
    b"{}",
    b'{"event_id": "cut',
    b"\xff\xfe\x00",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = generate_edge_case_readings(rng, 500)
    resent = [
        _make_retry(rng, row) for row in rng.sample(readings, 60)
    ] + generate_edge_case_readings(rng, 20, "r")
    ties_by_offset = {
        row["kafka_offset"]: row | {"operator_id": "OP-199"}
        for row in rng.sample(readings, 10)
    }
    extra_fields = {
        "firmware_version": "4.10.1",
        "deck_temp_c": math.nan,
        "diagnostic_note": "line one\nline twö",
    }
    return {
        "weigh_readings": readings,
        "weigh_log": _make_log_records(rng, generate_edge_case_readings(rng, 250)),
        "resent_readings": resent + list(ties_by_offset.values()),
        "upgraded_readings": [
            row | extra_fields for row in generate_edge_case_readings(rng, 10, "u")
        ],
        "device_versions": [_random_device_version(rng, index) for index in range(120)],
        "site_keys": [
            {"site_sk": 2, "site_id": "SITE_B"},
            {"site_sk": 7, "site_id": "CLOSED"},
        ],
        "material_keys": [
            {"material_sk": 1, "material_code": None},
            {"material_sk": 4, "material_code": ""},
        ],
    }


def generate_edge_case_readings(
    rng: random.Random, num_events: int, prefix: str = "e"
) -> list[dict]:
    """Generate readings for ``num_events`` events: valid and invalid rows, retries that may differ, and exact duplicates."""
    originals = [
        _random_reading(rng, f"{prefix}{index}") for index in range(num_events)
    ]
    deliveries = originals + [
        _make_retry(rng, row) for row in rng.choices(originals, k=num_events // 3)
    ]
    deliveries = [
        row | rng.choice(INVALID_FIELD_OVERRIDES) if rng.random() < 0.25 else row
        for row in deliveries
    ]
    deliveries += rng.choices(deliveries, k=num_events // 20)
    rng.shuffle(deliveries)
    return deliveries


def _random_event_time(rng: random.Random) -> datetime:
    return rng.choice(BASE_EVENT_TIMES) + timedelta(
        seconds=rng.choice(EVENT_TIME_OFFSETS_S)
    )


def _random_reading(rng: random.Random, event_id: str | None) -> dict:
    return reading(
        event_id,
        _random_event_time(rng),
        kg=rng.choice([250.0, 1000.25, 5200.5, round(rng.uniform(1, 3000), 2)]),
        delay_s=rng.choice(INGEST_DELAYS_S),
        device_id=rng.choice(DEVICES),
        site_id=rng.choice(SITES),
        material_code=rng.choice(MATERIALS),
        device_status=rng.choice(STATUSES),
        operator_id=rng.choice(["OP-100", "OP-101", "OP-102"]),
        shift=rng.choice(["NIGHT", "NIGHT", "DAY"]),
        kafka_partition=rng.randrange(3),
    )


def _make_retry(rng: random.Random, original: dict) -> dict:
    variant = _random_reading(rng, original["event_id"])
    changed_fields = rng.sample(
        ["site_id", "device_id", "device_status", "event_ts", "material_code"],
        rng.randrange(3),
    )
    ingest_ts = original["ingest_ts"] + timedelta(seconds=rng.choice(RETRY_DELAYS_S))
    return (
        original
        | {name: variant[name] for name in (*changed_fields, *LOG_METADATA)}
        | {"ingest_ts": ingest_ts}
    )


def _make_log_records(rng: random.Random, readings: list[dict]) -> list[dict]:
    payloads = {row["kafka_offset"]: _serialize_payload(rng, row) for row in readings}
    return [
        {"msg_value": payloads[row["kafka_offset"]]}
        | {name: row[name] for name in LOG_METADATA}
        for row in readings
    ]


def _serialize_payload(rng: random.Random, row: dict) -> bytes | None:
    if rng.random() < 0.06:
        return rng.choice(MALFORMED_PAYLOADS)
    non_finite_fields = {
        name
        for name in PAYLOAD
        if isinstance(row[name], float) and not math.isfinite(row[name])
    }
    payload = {
        name: "NaN" if name in non_finite_fields else row[name] for name in PAYLOAD
    }
    if rng.random() < 0.15:
        payload |= rng.choice(
            [
                {"operator_id": 142},
                {"net_weight": "1.5"},
                {"SHIFT": "x", "more": {"site_id": "N"}},
            ]
        )
    return json.dumps(payload, ensure_ascii=rng.random() < 0.5).encode()


def _random_device_version(rng: random.Random, index: int) -> dict:
    valid_from = _random_event_time(rng) + timedelta(
        milliseconds=rng.choice([0, 0, 500])
    )
    durations_s = [0, -5, 1, 1, 2, 299, 300, 300, 600, 86400]
    return {
        "scd_id": f"v{index}",
        "device_id": rng.choice([*DEVICES[:-2], "SCL-RETIRED-01"]),
        "site_id": rng.choice(SITES),
        "device_status": rng.choice([*STATUSES, "SCRAPPED"]),
        "valid_from": valid_from,
        "valid_to": (
            None
            if rng.random() < 0.1
            else valid_from + timedelta(seconds=rng.choice(durations_s))
        ),
    }
