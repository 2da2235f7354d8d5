"""Slowly changing dimension (SCD) Type 2 history, with versions valid over ``[valid_from, valid_to)``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from scalehouse.functions.attributes import surrogate_key
from scalehouse.functions.times import utc_literal
from scalehouse.operators.joins import join_lookup


def snapshot_changes(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    run_time: datetime,
    close_missing: bool = True,
    correct: Sequence[str] = (),
) -> DataFrame:
    """Return the versions opened or closed by ``snapshot``, with the columns of ``history``.

    ``snapshot`` has one row per key, with the history's attributes and an ``updated_at`` timestamp. A key gets
    a new version if it has no open version, or was updated after all its open versions began; those then close
    at the update time. With ``close_missing``, open versions of keys missing from ``snapshot`` close at
    ``run_time``. Only open versions are read, so the cost does not grow with the length of the history.

    A key that was not updated, but differs from its latest open version in a column listed in ``correct``,
    also gets a new version, effective from ``run_time``.
    """
    run_ts = utc_literal(run_time)
    open_versions = history.filter(isnull("valid_to"))
    attributes = struct(col(key), *correct)
    latest_open = F.max(struct("valid_from", attributes.alias("attributes"))).alias(
        "open"
    )
    is_update = expr(
        "updated_at IS NULL OR open IS NULL OR updated_at > open.valid_from"
    )
    changes = (
        snapshot.join(
            open_versions.groupBy(key).agg(latest_open),
            key,
            "full" if close_missing else "left",
        )
        .filter(is_update | (attributes != col("open.attributes")))
        .withColumn(
            "scd_id", surrogate_key(*map(col, [key, "updated_at", *correct]), run_ts)
        )
        .withColumn(
            "updated_at",
            when(is_update, col("updated_at")).otherwise(
                greatest("open.valid_from", run_ts)
            ),
        )
    )

    new_versions = changes.filter(isnotnull("updated_at")).withColumns(
        {"valid_from": col("updated_at"), "valid_to": lit(None).cast("timestamp_ntz")}
    )
    end_times = changes.select(key, coalesce("updated_at", run_ts).alias("valid_to"))
    closed_versions = join_lookup(
        open_versions.drop("valid_to"), end_times, [key], "inner"
    )
    return new_versions.select(*history.columns).unionByName(closed_versions)
