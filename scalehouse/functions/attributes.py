"""Descriptive attributes derived from a site, material, device, status or timestamp."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    md5,
    split_part,
    try_element_at,
    when,
)

from scalehouse import domain

_NULL_KEY_PART = "\x00"


def translate(code: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up ``code`` in a small constant mapping, returning ``default`` for unmapped or null codes."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(lookup_map, code), lit(default))


def surrogate_key(*parts: Column) -> Column:
    """Return the MD5 hash of the parts joined by hyphens. Nulls hash differently from empty strings."""
    return md5(
        concat_ws(
            "-", *(coalesce(part.cast("string"), lit(_NULL_KEY_PART)) for part in parts)
        )
    )


def site_name(site_id: Column) -> Column:
    """Return the site name, falling back to the site id."""
    return translate(
        site_id, {site: name for site, (name, _) in domain.SITES.items()}, site_id
    )


def site_region(site_id: Column) -> Column:
    """Return the site's region."""
    return translate(
        site_id,
        {site: region for site, (_, region) in domain.SITES.items()},
        domain.UNKNOWN,
    )


def material_category(material_code: Column) -> Column:
    """Return the material's reporting category."""
    return translate(material_code, domain.MATERIAL_CATEGORIES, domain.UNKNOWN)


def device_capacity(device_id: Column) -> Column:
    """Return the rated capacity in kilograms for the scale number in the device id, or 0 if unknown."""
    scale_number = split_part(device_id, lit("-"), lit(3)).try_cast("int")
    return translate(scale_number, domain.CAPACITY_KG, 0)


def calibration_state(device_status: Column) -> Column:
    """Map a device status to its calibration state, or null if the status is unknown."""
    return translate(device_status, domain.CALIBRATION_STATES)


def severity(device_status: Column) -> Column:
    """Map a device status to a severity level from 0 to 2."""
    return translate(device_status, domain.SEVERITIES, 0)


def device_attributes() -> dict[str, Column]:
    """Return capacity and calibration state for ``withColumns``. Requires ``device_id`` and ``device_status``."""
    return {
        "max_capacity_kg": device_capacity(col("device_id")),
        "calibration_state": calibration_state(col("device_status")),
    }


def shift_of(utc: Column) -> Column:
    """Return the shift for a UTC time, or null if the time is null."""
    hour = F.hour(utc)
    start_hours = domain.SHIFT_START_HOURS
    return (
        when((hour < start_hours["DAY"]) | (hour >= start_hours["NIGHT"]), "NIGHT")
        .when(hour >= start_hours["EVENING"], "EVENING")
        .when(hour >= start_hours["DAY"], "DAY")
    )
