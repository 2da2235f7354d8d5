"""Sequential surrogate keys that never change once assigned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from scalehouse.operators.joins import anti_join_null_safe
from scalehouse.operators.ordering import number_rows
from scalehouse.sources.table import Table


def generate_surrogate_keys(
    rows: DataFrame,
    natural_key: str,
    surrogate_key: str,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Generate surrogate keys for the ``natural_key`` values in ``rows`` that are not in ``existing_keys``.

    Numbering continues from the highest existing key, in code point order with nulls last. Gaps in the
    existing keys are not reused, because old fact rows may still reference them.
    """
    members = rows.select(natural_key).distinct()
    max_key = None
    if existing_keys is not None:
        members = anti_join_null_safe(members, existing_keys, [natural_key])
        max_key = existing_keys.agg(F.max(surrogate_key)).first()[0]
    return number_rows(
        members, [asc_nulls_last(natural_key)], surrogate_key, after=max_key or 0
    ).select(surrogate_key, natural_key)


def extend_keys(table: Table, rows: DataFrame) -> None:
    """Append new natural keys from ``rows`` to a ``(surrogate_key, natural_key)`` mapping table."""
    surrogate_key, natural_key = table.schema
    new_keys = generate_surrogate_keys(rows, natural_key, surrogate_key, table.read())
    if not new_keys.isEmpty():
        table.append(new_keys)
