"""Compare results as multisets of rows, with timestamps normalized to UTC and a tolerance for doubles only."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame

from scalehouse.plain_sql import statement
from scalehouse.sources.inputs import INPUT_TABLES
from scalehouse.sources.table import Table


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries. Timestamps become naive UTC datetimes, regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return sort_rows(
        tuple(row[name] for name in columns or row) for row in collect_records(result)
    )


def read_rows_from_folder(table: Table) -> list[tuple]:
    """Read rows directly from the table's Hive-partitioned directory, as an external reader would."""
    return rows(ds.dataset(table.path, partitioning="hive").to_table(), *table.schema)


def sort_rows(tuples: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls last. Doubles are compared last so that rounding errors do not change the order."""

    def sort_key(row: Sequence) -> tuple:
        exact_keys = [
            (
                (2, 0)
                if value is None
                else (1, 0) if isinstance(value, float) else (0, value)
            )
            for value in row
        ]
        float_keys = [
            (1, 0) if math.isnan(value) else (0, value)
            for value in row
            if isinstance(value, float)
        ]
        return exact_keys, float_keys

    return sorted(map(tuple, tuples), key=sort_key)


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual_counts = Counter(map(tuple, actual))
    expected_counts = Counter(map(tuple, expected))
    unexpected = sort_rows((actual_counts - expected_counts).elements())
    missing = sort_rows((expected_counts - actual_counts).elements())
    assert len(unexpected) == len(
        missing
    ), f"{actual_counts.total()} rows, not {expected_counts.total()}: {unexpected[:2]} for {missing[:2]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row}\n!= {expected_row}"


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns in the same order, and the same rows in any order."""
    assert actual.schema.names == expected.schema.names
    assert_rows_equal(
        *(
            [tuple(row.values()) for row in collect_records(result)]
            for result in (actual, expected)
        )
    )


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement(name)).to_arrow_table()


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
