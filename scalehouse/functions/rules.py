"""Row-level rules for readings: validation, data quality flags and weight anomalies."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, unix_micros, when

from scalehouse import domain

QUALITY_GATE = "dq_gross_ok AND dq_net_matches"


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def validity_rules() -> dict[str, Column]:
    """Map each reject reason to the condition that triggers it, in order of precedence.

    ``OTHER`` catches readings for which a missing value makes the earlier conditions evaluate to null, so every
    reading is either accepted or rejected.
    """
    return {
        "NULL_KEY_FIELD": expr("event_id IS NULL OR device_id IS NULL"),
        "NEGATIVE_WEIGHT": least("gross_weight", "tare_weight") < 0,
        "GROSS_LT_TARE": col("gross_weight") < col("tare_weight"),
        "UNKNOWN_STATUS": ~col("device_status").isin(*domain.STATUSES),
        "UNKNOWN_SHIFT": ~col("shift").isin(*domain.SHIFTS),
        "OTHER": expr(
            "gross_weight IS NULL OR tare_weight IS NULL OR device_status IS NULL OR shift IS NULL"
        ),
    }


def reject_reason(rules: Mapping[str, Column] | None = None) -> Column:
    """Return a reading's reject reason, or null if it is valid. Pass ``rules`` to override the defaults."""
    return first_match(rules or validity_rules())


def gross_in_range(
    min_kg: float = domain.MIN_GROSS_KG, max_kg: float = domain.MAX_GROSS_KG
) -> Column:
    """Return whether the gross weight is within the inclusive bounds. NaN is out of range."""
    return col("gross_weight").between(min_kg, max_kg)


def net_matches(tolerance: float = domain.NET_TOLERANCE_KG) -> Column:
    """Return whether the reported net weight is within ``tolerance`` of gross minus tare, using the raw doubles."""
    expected = col("gross_weight") - col("tare_weight")
    return F.abs(col("net_weight") - expected) < tolerance


def passes_quality_gate() -> Column:
    """Return whether a Silver row is eligible for Gold. Late arrival or a null event time does not exclude it."""
    return expr(QUALITY_GATE)


def arrived_late(threshold_s: int = domain.LATE_AFTER_S) -> Column:
    """Return whether a reading reached the log more than ``threshold_s`` seconds after its parsed event time."""
    return unix_micros("ingest_ts") - unix_micros("event_ts") > threshold_s * 1_000_000


def over_capacity(capacity_kg: Column) -> Column:
    """Return whether the gross weight exceeds a known capacity."""
    return (capacity_kg > 0) & (col("gross_weight") > capacity_kg)


def weight_anomaly(
    capacity_kg: Column,
    min_kg: float = domain.MIN_GROSS_KG,
    max_kg: float = domain.MAX_GROSS_KG,
) -> Column:
    """Return the anomaly type for the gross weight, or null if there is no anomaly."""
    gross = col("gross_weight")
    return first_match(
        {
            "BELOW_RANGE": gross < min_kg,
            "ABOVE_RANGE": gross > max_kg,
            "OVER_CAPACITY": over_capacity(capacity_kg),
        }
    )
