"""Full build and incremental refresh of Gold. Both jobs end by running the data tests and storing the results."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from scalehouse import schemas
from scalehouse.functions.measures import total_weight
from scalehouse.functions.times import instant_literal
from scalehouse.operators.joins import union_all
from scalehouse.plans import rollups, star
from scalehouse.plans.history import snapshot_devices
from scalehouse.plans.silver import get_last_load_no
from scalehouse.plans.staging import (
    SILVER_SOURCE,
    STAGING_VIEW,
    StagedChanges,
    read_silver_changes,
    stage,
)
from scalehouse.quality.suite import (
    SILVER_MODEL,
    run_data_tests,
    run_range_and_relationship_tests,
    get_uniqueness_test_scope,
)
from scalehouse.runtime import cached, run_concurrently
from scalehouse.sources.lakehouse import Lakehouse
from scalehouse.sources.table import SourceBatch, Table

_UNIQUENESS_CHECKPOINT = "unique-events"


def build_gold(lake: Lakehouse, run_time: datetime) -> DataFrame:
    """Rebuild the dimensions, fact table and rollups from the full Silver table, and return the test results.

    Any previous build is overwritten and surrogate keys are reassigned. The device history is preserved because it
    cannot be recomputed. :func:`refresh_gold` can continue from the result, but an interrupted build
    must be rerun.
    """
    load_no = get_last_load_no(lake)
    with lake.reading_silver_once() as lake:
        build_models(lake, read_silver_changes(lake, None, load_no), run_time)
        return check_gold(lake, run_time)


def build_models(lake: Lakehouse, full_load: StagedChanges, run_time: datetime) -> None:
    """Overwrite the dimensions, fact table and rollups from a complete set of staged rows."""
    _update_models(
        lake, dict.fromkeys(_downstream_tables(lake), full_load), run_time, rebuild=True
    )


def refresh_gold(lake: Lakehouse, run_time: datetime) -> DataFrame:
    """Apply new Silver changes to the history, dimensions, fact table and rollups, and return the test results.

    Each table commits its last applied Silver load number together with its rows, so an interrupted run
    is completed by the next one and model updates are idempotent.
    """
    load_no = get_last_load_no(lake)
    stale_positions = {
        table: table.positions().get(SILVER_SOURCE)
        for table in _downstream_tables(lake)
        if not table.has_applied(SourceBatch(SILVER_SOURCE, load_no))
    }
    with ExitStack() as stack:
        lake = stack.enter_context(lake.reading_silver_once())
        change_feeds = {
            position: read_silver_changes(lake, position, load_no)
            for position in set(stale_positions.values())
        }
        for changes in change_feeds.values():
            if not changes.complete:
                stack.enter_context(cached(changes.added))
        _update_models(
            lake,
            {
                table: change_feeds[position]
                for table, position in stale_positions.items()
            },
            run_time,
        )

        untested = change_feeds.get(
            lake.test_results.positions().get(_UNIQUENESS_CHECKPOINT, 0)
        )
        return check_gold(
            lake,
            run_time,
            None if untested is None or untested.complete else untested.added,
        )


def check_gold(
    lake: Lakehouse, run_time: datetime, new_rows: DataFrame | None = None
) -> DataFrame:
    """Run the data, range and relationship tests, store all results, and return the data test results.

    If given, ``new_rows`` must contain all rows added since event IDs last passed the uniqueness test. Only those IDs
    can be duplicated, so a small load shuffles neither staging nor the fact table, and the results hold for all rows.
    """
    silver = lake.silver.read()
    models = {
        SILVER_MODEL: silver,
        STAGING_VIEW: stage(silver),
        **read_gold_tables(lake),
    }

    def write_results(table: Table, results: DataFrame) -> None:
        table.replace(results.withColumn("tested_at", instant_literal(run_time)))

    run_concurrently(
        lake.spark,
        lambda: write_results(
            lake.test_results,
            run_data_tests(models, get_uniqueness_test_scope(models, new_rows)),
        ),
        lambda: write_results(
            lake.range_results, run_range_and_relationship_tests(models)
        ),
    )
    results = lake.test_results.read().select(*schemas.TEST_RESULT)
    has_unique_ids = results.filter(
        "test = 'unique' AND column_name = 'event_id' AND NOT passed"
    ).isEmpty()
    lake.test_results.record(
        SourceBatch(
            _UNIQUENESS_CHECKPOINT,
            lake.fact.positions().get(SILVER_SOURCE, 0) if has_unique_ids else 0,
        )
    )
    return results


def read_stored_models(lake: Lakehouse) -> dict[str, DataFrame]:
    """Return the staging view of the Silver table and the six Gold tables, keyed by name."""
    return {STAGING_VIEW: stage(lake.silver.read()), **read_gold_tables(lake)}


def read_gold_tables(lake: Lakehouse) -> dict[str, DataFrame]:
    """Return the six Gold tables with their published columns, keyed by name."""
    return {
        "dim_site": lake.dim_site.read(),
        "dim_material": lake.dim_material.read(),
        "dim_device": lake.dim_device.read().drop(*schemas.DEVICE_LINEAGE),
        "fact_weighments": lake.fact.read(),
        "agg_throughput_5m": lake.throughput.read().drop(*schemas.ROLLUP_LINEAGE),
        "agg_site_daily": lake.site_daily.read().drop(*schemas.ROLLUP_LINEAGE),
    }


def derive_models(staging: DataFrame, run_time: datetime) -> dict[str, DataFrame]:
    """Compute the models from ``staging`` without writing them, so a batch can be tested before it is loaded."""
    star_schema = star.Star.derive(staging, run_time)
    return {
        STAGING_VIEW: staging,
        "dim_site": star_schema.sites,
        "dim_material": star_schema.materials,
        "dim_device": star.build_device_rows(staging),
        "fact_weighments": star_schema.fact,
        "agg_throughput_5m": rollups.throughput(staging, run_time),
        "agg_site_daily": rollups.site_daily(staging, run_time),
    }


def describe_models(
    models: Mapping[str, DataFrame], test_results: DataFrame
) -> DataFrame:
    """Return the row count, total net weight, test count and failed test count for each model."""

    def compute_metrics(name: str, df: DataFrame) -> DataFrame:
        weight_columns = [
            column
            for column in ("net_weight_kg", "total_net_weight_kg")
            if column in df.columns
        ]
        totals = (
            total_weight(column).alias("total_net_weight_kg")
            for column in weight_columns
        )
        return df.agg(lit(name).alias("model"), count("*").alias("row_count"), *totals)

    metrics = [compute_metrics(name, df) for name, df in models.items()]
    return (
        union_all([*metrics, test_results.select("model", "passed")])
        .groupBy("model")
        .agg(
            F.max("row_count").alias("row_count"),
            F.max("total_net_weight_kg").alias("total_net_weight_kg"),
            count("passed").alias("tests"),
            count_if(~col("passed")).alias("failed_tests"),
        )
    )


def _downstream_tables(lake: Lakehouse) -> list[Table]:
    """Return the tables that are loaded directly from staging."""
    return [
        lake.dim_site,
        lake.dim_material,
        lake.dim_device,
        lake.fact,
        lake.throughput,
        lake.site_daily_detail,
    ]


def _update_models(
    lake: Lakehouse,
    pending_changes: Mapping[Table, StagedChanges],
    run_time: datetime,
    rebuild: bool = False,
) -> None:
    """Apply each table's pending changes, running four independent job chains concurrently."""
    run_no = get_last_load_no(lake)

    def apply_pending(table: Table, update_fn: Callable[[StagedChanges], None]) -> None:
        if table in pending_changes:
            update_fn(pending_changes[table])

    def update_dimension(table: Table, build_rows: Callable) -> None:
        apply_pending(
            table,
            lambda changes: star.update_dimension(
                table, build_rows, changes, run_time, rebuild
            ),
        )

    def update_dimensions_then_fact() -> None:
        run_concurrently(
            lake.spark,
            lambda: update_dimension(lake.dim_site, star.site_rows),
            lambda: update_dimension(lake.dim_material, star.material_rows),
        )
        apply_pending(
            lake.fact, lambda changes: star.update_fact(lake, changes, run_time)
        )

    def update_devices_then_history() -> None:
        apply_pending(
            lake.dim_device,
            lambda changes: star.update_devices(lake.dim_device, changes),
        )
        if not rebuild:
            snapshot_devices(
                lake.device_snapshot, lake.dim_device.read(), run_time, correct=True
            )

    def update_throughput(changes: StagedChanges) -> None:
        rollups.update_throughput(lake.throughput, changes, run_no, run_time)

    def update_site_daily(changes: StagedChanges) -> None:
        rollups.update_site_daily(lake, changes, run_no, run_time)

    run_concurrently(
        lake.spark,
        update_dimensions_then_fact,
        update_devices_then_history,
        lambda: apply_pending(lake.throughput, update_throughput),
        lambda: apply_pending(lake.site_daily_detail, update_site_daily),
    )
