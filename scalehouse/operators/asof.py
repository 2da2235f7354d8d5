"""As-of join against validity intervals that may overlap or leave gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
)

from scalehouse.operators.joins import join_null_safe, join_lookup, union_all
from scalehouse.operators.ordering import Ordered, number_rows
from scalehouse.runtime import reliable_checkpoint


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    time: str,
    row_id: str,
    version_id: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Add a ``version`` struct with the version valid for each row's ``key`` at its ``time``, or null if none is.

    A version is valid over ``[valid_from, valid_to)``, and is open-ended if ``valid_to`` is null.
    Overlaps resolve to the latest ``valid_from``, with ties broken by the highest ``version_id``.

    A range join would pair every row of a key with every version of it. Instead, versions are resolved at
    interval boundaries, sorted together with the rows, and forward-filled. ``row_id`` is a tiebreaker that
    lets rows with the same key and time be distributed across tasks.
    """
    change_points = _resolve_versions_at_boundaries(
        versions, key, [version_id, *attributes]
    ).select(key, col("moment").alias(time), struct("moment", "version").alias("_turn"))
    return (
        Ordered.of(
            union_all([rows, change_points]), [key], [time, isnull("_turn"), row_id]
        )
        .with_running_max(_last_turn=col("_turn"))
        .result()
        .filter(isnull("_turn"))
        .select(*rows.columns, "_last_turn.version")
    )


def _resolve_versions_at_boundaries(
    versions: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the version in effect at each interval boundary (start or end) for each key."""
    intervals = versions.filter(isnotnull(key)).filter(
        "valid_to IS NULL OR valid_to > valid_from"
    )
    intervals = intervals.select(
        key, "valid_from", "valid_to", struct("valid_from", *columns).alias("version")
    )

    # At its own start, a version has the latest valid_from, so only end-only boundaries need a search.
    starts = intervals.select(key, col("valid_from").alias("moment"), "version")
    ends = intervals.select(key, col("valid_to").alias("moment"))
    boundaries = number_rows(
        union_all([starts, ends])
        .groupBy(key, "moment")
        .agg(F.max("version").alias("version")),
        [key, asc_nulls_last("moment")],
        "place",
    )

    def select_positions(bound_column: str, position_column: str) -> DataFrame:
        return boundaries.select(
            key, col("moment").alias(bound_column), col("place").alias(position_column)
        )

    ranges = join_null_safe(
        intervals, select_positions("valid_from", "start"), [key, "valid_from"], "inner"
    )
    ranges = join_null_safe(
        ranges, select_positions("valid_to", "high"), [key, "valid_to"], "inner"
    )
    ranges = ranges.select((col("start") + 1).alias("low"), "high", "version")

    finite_boundaries = boundaries.filter("moment IS NOT NULL")
    resolved_ends = _find_max_covering_version(
        finite_boundaries.filter("version IS NULL").drop("version"), ranges
    )
    return finite_boundaries.filter("version IS NOT NULL").unionByName(resolved_ends)


def _find_max_covering_version(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each point, find the maximum ``version`` among the ranges with ``low <= place < high``.

    As in a segment tree, each range is decomposed into aligned power-of-two blocks, at most two per level,
    and each point lies in exactly one block per level. The search becomes an equi-join whose size grows
    with the logarithm of the longest range, regardless of how many ranges overlap.
    """
    # At each level a range is a run of whole blocks. Keep only edge blocks whose sibling is outside the range,
    # because sibling pairs are covered by their parent block at the next level.
    unpaired_blocks = expr(
        "array(if((low & 1) = 1, low, NULL), if((high & 1) = 1, high - 1, NULL))"
    )
    blocks = reliable_checkpoint(
        ranges.filter("low < high")
        .withColumn("level", expr("explode(sequence(0, length(bin(high - low)) - 1))"))
        .selectExpr(
            "level",
            "version",
            "shiftright(low - 1, level) + 1 AS low",
            "shiftright(high, level) AS high",
        )
        .filter("low < high")
        .withColumn("block", explode(unpaired_blocks))
        .filter("block IS NOT NULL")
        .groupBy("level", "block")
        .agg(F.max("version").alias("version"))
    )
    max_level = blocks.agg(F.max("level")).first()[0] or 0
    probes = points.withColumn("level", explode(sequence(lit(0), lit(max_level))))
    matches = join_lookup(
        probes.withColumn("block", expr("shiftright(place, level)")),
        blocks,
        ["level", "block"],
    )
    return matches.groupBy(*points.columns).agg(F.max("version").alias("version"))
