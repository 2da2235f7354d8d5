"""Data quality checks: list the violations of one check, or count failures for many in a single pass."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scalehouse.operators.joins import union_all
from scalehouse.schemas import TEST_RESULT


class QualityError(Exception):
    """Raised by :func:`require_passed` when a data quality check or audit has failed."""


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column`` with their ``row_count``."""
    counts = (
        rows.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")


def has_duplicate_hashes(tables: Sequence[DataFrame], column: str) -> bool:
    """Return whether any one table has duplicate hashes of ``column``. False rules out duplicates within each table.

    Long random IDs do not compress, so their hashes are much cheaper to shuffle and count.
    """
    hashes = (
        rows.filter(isnotnull(column)).select(xxhash64(column).alias("hash"))
        for rows in tables
    )
    return union_all(find_duplicate_values(rows, "hash") for rows in hashes).count() > 0


def find_null_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return rows.filter(isnull(column))


def find_unaccepted_values(
    rows: DataFrame, accepted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each ``bad_value`` not in ``accepted``, with its ``column_name`` and ``row_count``. Nulls pass."""
    invalid_values = [
        when(~col(name).isin(*values), col(name)).alias(name)
        for name, values in accepted.items()
    ]
    return (
        rows.select(*invalid_values)
        .unpivot([], list(accepted), "column_name", "bad_value")
        .filter(isnotnull("bad_value"))
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def find_rule_violations(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per rule it violates, with the ``rule_name``. A rule that evaluates to null passes."""
    violated_rules = array(
        *(when(~condition, name) for name, condition in rules.items())
    )
    return rows.withColumn("rule_name", explode(violated_rules)).filter(
        isnotnull("rule_name")
    )


def find_orphans(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``children`` with no matching key in ``parents``. Null keys pass."""
    parent_keys = parents.select(*keys).distinct()
    return children.dropna(subset=list(keys)).join(parent_keys, list(keys), "left_anti")


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check on a model's column. ``suspect`` is the predicate that selects candidate failures."""

    model: str
    column_name: str
    test: str
    suspect: Column


def unique(model: str, column: str) -> Check:
    """Build a check that counts one failure per duplicated non-null value."""
    return Check(model, column, "unique", isnotnull(column))


def not_null(model: str, column: str) -> Check:
    """Build a check that counts one failure per row where ``column`` is null."""
    return Check(model, column, "not_null", isnull(column))


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that counts one failure per distinct non-null value not in ``values``."""
    return Check(model, column, "accepted_values", ~col(column).isin(*values))


def accepted_range(model: str, column: str, low: float, high: float) -> Check:
    """Build a check that counts one failure per row with a value below ``low`` or above ``high``."""
    return Check(model, column, "accepted_range", ~col(column).between(low, high))


def expression(model: str, column: str, condition: Column) -> Check:
    """Build a check that counts one failure per row where ``condition`` is false."""
    return Check(model, column, "expression", ~condition)


def run_checks(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    only: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check with its number of ``failures``. A failing check never stops the others.

    Each model is scanned once, and the candidate failures of all checks share one partially aggregated shuffle.
    ``only`` optionally maps a column to its candidate duplicates; its uniqueness checks skip all other values.
    """

    def get_input_key(check: Check) -> tuple[str, str]:
        return check.model, (
            check.column_name
            if check.test == "unique" and check.column_name in (only or {})
            else ""
        )

    checks = sorted(checks, key=get_input_key)
    inputs = [
        (
            (
                models[model].join(only[column], column, "left_semi")
                if column
                else models[model]
            ),
            list(model_checks),
        )
        for (model, column), model_checks in groupby(checks, get_input_key)
    ]
    candidate_counts = (
        union_all(_select_candidate_failures(inputs))
        .groupBy("check_no", "evidence")
        .agg(count("*").alias("n"))
        .groupBy("check_no")
        .agg(
            F.sum("n").alias("rows"),
            count("*").alias("values"),
            count_if(col("n") > 1).alias("repeats"),
        )
    )
    failures = zeroifnull(
        expr(
            "CASE test WHEN 'unique' THEN repeats WHEN 'accepted_values' THEN `values` ELSE `rows` END"
        )
    )
    return (
        _checks_to_df(candidate_counts.sparkSession, checks)
        .join(candidate_counts, "check_no", "left")
        .withColumns({"failures": failures, "passed": failures == 0})
        .select(*TEST_RESULT)
    )


def range_results(
    model: str, rows: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Count the checked and out-of-range values of each column in a single scan."""
    out_of_range = {
        name: accepted_range(model, name, *bounds).suspect
        for name, bounds in ranges.items()
    }
    counts = [
        struct(lit(name), count(name), count_if(out_of_range[name])) for name in ranges
    ]
    return _results(
        rows.agg(array(*counts).alias("counts")).select(inline("counts")),
        model,
        "accepted_range",
    )


def run_relationship_checks(
    model: str, rows: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """For each foreign key, count the rows with a non-null key and those with no match in the parent table.

    Rows are aggregated by key first, so only distinct keys are compared with the parent tables.
    """

    def count_references(key: str, parent: DataFrame) -> DataFrame:
        child_keys = rows.filter(isnotnull(key)).select(key, lit(1).alias("rows"))
        grouped = union_all(
            [child_keys, parent.select(key, lit(True).alias("listed"))]
        ).groupBy(key)
        key_counts = grouped.agg(
            count("rows").alias("rows"), count("listed").alias("listed")
        )
        return key_counts.agg(
            lit(key),
            zeroifnull(F.sum("rows")),
            expr("zeroifnull(sum(if(listed = 0, rows, 0)))"),
        )

    return union_all(
        _results(count_references(key, parent), model, "relationships")
        for key, parent in parents.items()
    )


def require_passed(report: DataFrame) -> None:
    """Raise :class:`QualityError` if any row of a test or audit report has ``passed`` false."""
    failed = report.filter(~col("passed")).drop("passed").collect()
    if failed:
        lines = (
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in failed
        )
        raise QualityError("Failed checks:\n" + "\n".join(sorted(lines)))


def _results(counts: DataFrame, model: str, test: str) -> DataFrame:
    renamed = counts.toDF("column_name", "checked_rows", "failures")
    return renamed.withColumns(
        {"model": lit(model), "test": lit(test), "passed": col("failures") == 0}
    )


def _checks_to_df(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, so that checks with no candidate failures are still reported."""
    entries = [
        {"model": check.model, "column_name": check.column_name, "test": check.test}
        for check in checks
    ]
    parsed = from_json(
        lit(json.dumps(entries)),
        "array<struct<model string, column_name string, test string>>",
    )
    numbered = spark.range(1, numPartitions=1).select(
        posexplode(parsed).alias("check_no", "entry")
    )
    return numbered.select("check_no", "entry.*")


def _select_candidate_failures(
    inputs: Sequence[tuple[DataFrame, Sequence[Check]]],
) -> Iterator[DataFrame]:
    """Yield one DataFrame per input with the global check index and grouping key of each candidate failure."""
    check_offset = 0
    for rows, model_checks in inputs:
        group_keys = [_failure_group_key(check) for check in model_checks]
        candidates = rows.select(posexplode(array(*group_keys))).filter(
            "col IS NOT NULL"
        )
        yield candidates.select(
            (col("pos") + check_offset).alias("check_no"), col("col").alias("evidence")
        )
        check_offset += len(group_keys)


def _failure_group_key(check: Check) -> Column:
    """Return a candidate failure's grouping key: its value, or a constant for checks that only count rows."""
    group_by_value = check.test in ("unique", "accepted_values")
    return when(
        check.suspect,
        col(check.column_name).cast("string") if group_by_value else lit(""),
    )
