"""Data quality tests that run on every Gold build and refresh."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from scalehouse import domain
from scalehouse.operators import checks
from scalehouse.operators.checks import (
    Check,
    accepted_values,
    expression,
    not_null,
    unique,
)
from scalehouse.operators.joins import is_broadcastable, union_all
from scalehouse.schemas import RANGE_RESULT

Ranges = Mapping[str, Mapping[str, tuple[float, float]]]
Relationships = Mapping[str, Mapping[str, str]]

SILVER_MODEL = "silver_build"

# Columns that must be both unique and non-null.
_UNIQUE_COLUMNS = {
    "staging_view": ("event_id",),
    "fact_weighments": ("event_id",),
    "dim_device": ("device_sk", "device_id"),
    "dim_material": ("material_sk", "material_code"),
    "dim_site": ("site_sk", "site_id"),
}

# Additional columns that must be non-null.
_NOT_NULL_COLUMNS = {
    "staging_view": ("device_id", "site_id", "gross_weight_kg", "net_weight_kg"),
    "fact_weighments": ("device_sk", "material_sk", "site_sk", "net_weight_kg"),
    "agg_throughput_5m": ("reading_count",),
    "agg_site_daily": ("total_net_weight_kg",),
}

# Accepted values for the code columns of a staged reading.
ACCEPTED_CODES = {
    "site_id": tuple(domain.SITES),
    "device_status": domain.STATUSES,
    "shift": domain.SHIFTS,
}

_WEIGHT_RANGES = {
    "gross_weight": (domain.MIN_GROSS_KG, domain.MAX_GROSS_KG),
    "tare_weight": (0, domain.MAX_GROSS_KG),
    "net_weight": (0, domain.MAX_GROSS_KG),
}

# Model -> column -> (min, max) plausible values.
RANGES = {
    SILVER_MODEL: _WEIGHT_RANGES,
    "fact_weighments": {
        f"{name}_kg": bounds for name, bounds in _WEIGHT_RANGES.items()
    },
}

# Model -> foreign key column -> referenced parent model.
RELATIONSHIPS = {
    "fact_weighments": {
        "device_sk": "dim_device",
        "material_sk": "dim_material",
        "site_sk": "dim_site",
    }
}


def declared_checks() -> list[Check]:
    """Return the 30 checks on the staging, dimension, fact and rollup models."""
    unique_columns = [
        (model, column)
        for model, columns in _UNIQUE_COLUMNS.items()
        for column in columns
    ]
    required_columns = [
        (model, column)
        for model, columns in _NOT_NULL_COLUMNS.items()
        for column in columns
    ]
    return [
        *(unique(model, column) for model, column in unique_columns),
        *(
            not_null(model, column)
            for model, column in unique_columns + required_columns
        ),
        *(
            accepted_values("staging_view", column, codes)
            for column, codes in ACCEPTED_CODES.items()
        ),
        expression(
            "staging_view",
            "gross_weight_kg",
            col("gross_weight_kg") >= col("tare_weight_kg"),
        ),
    ]


def get_uniqueness_test_scope(
    models: Mapping[str, DataFrame], new_df: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return a ``scope`` for :func:`run_data_tests` so uniqueness tests avoid shuffling all event ids where possible.

    ``new_df`` must contain every row added since uniqueness was last verified. Its ids are the scope if they can be
    broadcast. Otherwise, no ids are tested when there are no duplicate hashes, and all ids are tested when there are.
    """
    if new_df is not None and is_broadcastable(new_ids_df := new_df.select("event_id")):
        return {"event_id": broadcast(new_ids_df)}
    dfs = [
        models[model]
        for model, columns in _UNIQUE_COLUMNS.items()
        if "event_id" in columns
    ]
    return (
        {}
        if checks.has_duplicate_hashes(dfs, "event_id")
        else {"event_id": dfs[0].select("event_id").limit(0)}
    )


def run_data_tests(
    models: Mapping[str, DataFrame], scope: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Run all declared tests; see ``run_checks``. Pass the result to ``require_passed`` to raise on failures."""
    return checks.run_checks(models, declared_checks(), scope)


def run_range_and_relationship_tests(
    models: Mapping[str, DataFrame],
    ranges: Ranges = RANGES,
    relationships: Relationships = RELATIONSHIPS,
) -> DataFrame:
    """Return checked and failed row counts for each range and relationship test. Nulls never fail."""
    results = [
        checks.range_results(model, models[model], column_ranges)
        for model, column_ranges in ranges.items()
    ]
    for model, foreign_keys in relationships.items():
        parents = {key: models[parent] for key, parent in foreign_keys.items()}
        results.append(checks.run_relationship_checks(model, models[model], parents))
    return union_all(results).select(*RANGE_RESULT)
