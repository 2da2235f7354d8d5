"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from scalehouse.schemas import TOTAL_WEIGHT, WEIGHT


def is_fault() -> Column:
    """Return whether the reading's device status is ``FAULT``."""
    return col("device_status") == "FAULT"


def total_weight(weight: Column | str = "net_weight_kg") -> Column:
    """Return the exact sum of a weight column."""
    return F.sum(weight).cast(TOTAL_WEIGHT)


def mean_weight(total: Column, count: Column) -> Column:
    """Return ``total / count``, rounded half up to the nearest gram.

    ``avg`` rounds to seven decimal places first, causing double-rounding errors on near-ties in large groups.
    Casting the dividend to precision 22 gives the quotient 19 decimal places.
    """
    return try_divide(total.cast("decimal(22,3)"), count).cast(WEIGHT)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rate(numerator: Column, denominator: Column) -> Column:
    """Like :func:`ratio`, but return 0 instead of null."""
    return coalesce(ratio(numerator, denominator), lit(0.0))
