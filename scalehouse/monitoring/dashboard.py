"""Refresh all dashboard panels from the stored layers for use by a front end."""

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull, lit

from scalehouse.functions.measures import total_weight
from scalehouse.monitoring import panels
from scalehouse.operators.joins import union_all
from scalehouse.plans.star import Star
from scalehouse.runtime import run_concurrently
from scalehouse.sources.lakehouse import Lakehouse

# Column summed for each panel's control total, which consumers use to check completeness.
CONTROL_COLUMNS = {
    "kpi_summary": "total_net_kg",
    "recent_throughput": "reading_count",
    "site_totals_for_day": "total_kg",
    "recent_readings": "net_weight_kg",
    "device_board": "max_capacity_kg",
    "reject_summary": "bronze_reject",
}


def refresh_dashboard(
    lake: Lakehouse,
    sites: panels.Sites,
    day: date,
    as_of: datetime,
    device_id: str | None = None,
) -> dict[str, DataFrame]:
    """Write each panel to its own table under ``dashboard/`` and return the written data by panel name.

    Panels run concurrently, and an empty or failed panel does not prevent the others from being written.
    Fact table reads are limited to the latest days and to rows with no event time, which the rollups exclude.
    """
    devices = lake.dim_device.read()
    daily_detail = lake.site_daily_detail.read()
    queries = {
        "kpi_summary": lambda: panels.kpi_summary(
            Star.stored(lake, isnull("event_date")), sites, as_of, daily_detail
        ),
        "recent_throughput": lambda: panels.recent_throughput(
            lake.throughput.read(), sites
        ),
        "site_totals_for_day": lambda: panels.site_totals_for_day(
            lake.site_daily.read(), sites, day
        ),
        "recent_readings": lambda: panels.recent_readings(
            Star.stored(lake, panels.recent_days_predicate(daily_detail, sites)), sites
        ),
        "device_board": lambda: panels.device_board(devices, sites),
        "device_list": lambda: panels.device_list(devices),
        "device_history": lambda: panels.device_history(
            lake.device_snapshot.read(), device_id
        ),
        "reject_summary": lambda: panels.reject_summary(
            lake.bronze.read(), lake.dead_letters.read()
        ),
    }

    def write_panel(name: str, query: Callable[[], DataFrame]) -> DataFrame:
        df = query()
        table = lake.table(f"dashboard/{name}", dict(df.dtypes))
        table.replace(df)
        return table.read()

    panel_dfs = run_concurrently(
        lake.spark,
        *(partial(write_panel, name, query) for name, query in queries.items()),
    )
    return dict(zip(queries, panel_dfs))


def describe_panels(panel_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each panel's row count and, where defined, its control total."""

    def summarise_panel(name: str, df: DataFrame) -> DataFrame:
        control_total = total_weight(CONTROL_COLUMNS.get(name, lit(None)))
        return df.agg(
            lit(name).alias("panel"),
            count("*").alias("row_count"),
            control_total.alias("control_total"),
        )

    return union_all(summarise_panel(name, df) for name, df in panel_dfs.items())
