"""Site production reports: tonnage, distributions, shifts, trends, peaks and restatements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping_id,
    isnotnull,
    map_from_entries,
    rank,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    to_date,
    try_element_at,
    when,
    zeroifnull,
)

from scalehouse import domain
from scalehouse.functions.measures import is_fault, ratio, total_weight
from scalehouse.functions.times import (
    HOUR_S,
    period_number,
    period_start,
    seconds,
    utc_time,
)
from scalehouse.operators.joins import join_lookup
from scalehouse.plans.star import Star
from scalehouse.runtime import reliable_checkpoint

_HOURS_PER_DAY = 24
_TONNAGE_LEVELS = ("region", "site_id", "material_category")


def tonnage_rollup(star: Star) -> DataFrame:
    """Roll up net weight by region, site and material category, with subtotals and each group's share of its parent.

    The fact table is pre-aggregated by site, material and device, so the dimension joins and the rollup's
    fourfold row expansion run on the aggregated rows.
    """
    totals = star.fact.groupBy("site_sk", "material_sk", "device_sk").agg(
        count("*").alias("readings"), total_weight().alias("weight")
    )
    totals = join_lookup(
        totals, star.sites.select("site_sk", "region", "site_id"), ["site_sk"], "inner"
    )
    totals = join_lookup(
        totals,
        star.materials.select("material_sk", "material_category"),
        ["material_sk"],
        "inner",
    )
    rollup = reliable_checkpoint(
        totals.rollup(*_TONNAGE_LEVELS).agg(
            (len(_TONNAGE_LEVELS) - bit_count(grouping_id())).alias("depth"),
            F.sum("readings").alias("reading_count"),
            total_weight("weight").alias("total_net_weight_kg"),
            count_distinct("device_sk").alias("active_devices"),
        )
    )

    def build_join_key(depth: Column) -> Column:
        return when(depth >= 0, F.slice(array(*_TONNAGE_LEVELS), 1, depth)).alias(
            "parent"
        )

    parents = rollup.filter(col("depth") < len(_TONNAGE_LEVELS)).select(
        build_join_key(col("depth")), col("total_net_weight_kg").alias("parent_kg")
    )
    return (
        rollup.select("*", build_join_key(col("depth") - 1))
        .join(parents, "parent", "left")
        .select(
            "depth",
            *_TONNAGE_LEVELS,
            "reading_count",
            "total_net_weight_kg",
            "active_devices",
            ratio(col("total_net_weight_kg"), col("parent_kg")).alias(
                "share_of_parent"
            ),
        )
    )


def weight_histogram(staging: DataFrame, bin_kg: int = 250) -> DataFrame:
    """Count readings per material and net weight bin, with relative and cumulative frequencies.

    The quality gate bounds the weights, so each material has at most a few dozen bins.
    """
    bin_start = (floor(floor("net_weight_kg").cast("bigint") / bin_kg) * bin_kg).cast(
        "int"
    )
    bins = staging.groupBy("material_code", bin_start.alias("bin_start_kg")).agg(
        count("*").alias("reading_count")
    )
    material_window = Window.partitionBy("material_code")
    total = F.sum("reading_count").over(material_window)
    running_total = F.sum("reading_count").over(material_window.orderBy("bin_start_kg"))
    return bins.withColumns(
        {
            "share": col("reading_count") / total,
            "cumulative_share": running_total / total,
        }
    )


def operator_shift_report(staging: DataFrame) -> DataFrame:
    """Rank operators by total net weight per site and shift. Night shifts are assigned to their start date."""
    day_start_offset = seconds(domain.SHIFT_START_HOURS["DAY"] * HOUR_S)
    shift_keys = ("site_id", "shift_date", "shift")
    rank_window = Window.partitionBy(*shift_keys).orderBy(desc("total_net_weight_kg"))
    return (
        staging.filter(isnotnull("event_ts"))
        .withColumn("shift_date", to_date(col("event_ts") - day_start_offset))
        .groupBy(*shift_keys, "operator_id")
        .agg(
            count("*").alias("reading_count"),
            count_if(is_fault()).alias("fault_count"),
            total_weight().alias("total_net_weight_kg"),
        )
        .withColumn("weight_rank", rank().over(rank_window).cast("bigint"))
    )


def throughput_trend(staging: DataFrame) -> DataFrame:
    """Return zero-filled hourly totals for each site's active days, with day-to-date weight and day-over-day change.

    The window functions run on hourly aggregates, so each site has 24 rows per day regardless of volume.
    """
    hour, day = col("hour"), col("day")
    hourly_totals = (
        staging.filter(isnotnull("event_ts"))
        .groupBy("site_id", period_number("event_ts", HOUR_S).alias("hour"))
        .agg(
            struct(count("*").alias("readings"), total_weight().alias("weight")).alias(
                "totals"
            )
        )
    )
    all_hours = (
        hourly_totals.groupBy("site_id", floor(hour / _HOURS_PER_DAY).alias("day"))
        .agg(map_from_entries(collect_list(struct(hour, "totals"))).alias("by_hour"))
        .withColumn(
            "hour",
            explode(sequence(day * _HOURS_PER_DAY, (day + 1) * _HOURS_PER_DAY - 1)),
        )
        .select("site_id", day, hour, try_element_at("by_hour", hour).alias("totals"))
    )

    reading_count = zeroifnull("totals.readings")
    weight = zeroifnull("totals.weight")
    site_window = Window.partitionBy("site_id").orderBy(hour)
    previous_day_count = F.sum(reading_count).over(
        site_window.rangeBetween(-_HOURS_PER_DAY, -_HOURS_PER_DAY)
    )
    return all_hours.select(
        "site_id",
        utc_time(timestamp_seconds(hour * HOUR_S)).alias("hour_start"),
        reading_count.alias("reading_count"),
        weight.alias("total_net_weight_kg"),
        F.sum(weight)
        .over(Window.partitionBy("site_id", day).orderBy(hour))
        .alias("day_to_date_kg"),
        F.sum(reading_count)
        .over(site_window.rangeBetween(1 - _HOURS_PER_DAY, 0))
        .alias("readings_24h"),
        (reading_count - zeroifnull(previous_day_count)).alias("change_from_yesterday"),
    )


def peak_windows(throughput: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` five-minute windows by weight per site and day, with their share of the daily total.

    Each site has at most 288 windows per day.
    """
    weight = col("total_net_weight_kg")
    day_window = Window.partitionBy("site_id", "event_date")
    ranked = throughput.withColumn("event_date", to_date("window_start")).select(
        "site_id",
        "event_date",
        row_number()
        .over(day_window.orderBy(weight.desc(), "window_start"))
        .alias("peak_rank"),
        "window_start",
        "reading_count",
        weight,
        ratio(weight, F.sum(weight).over(day_window)).alias("share_of_day"),
    )
    return ranked.filter(col("peak_rank") <= top_n)


def late_restatements(
    staging: DataFrame, period_s: int = domain.REFRESH_PERIOD_S
) -> DataFrame:
    """Return the five-minute windows restated by late-arriving data, with their first published and final totals."""
    window_s = domain.THROUGHPUT_WINDOW_S
    refresh_totals = (
        staging.withColumn("window_start", period_start("event_ts", window_s))
        .withColumn("seen_at", period_start("silver_ts", period_s) + seconds(period_s))
        .groupBy("site_id", "window_start", "seen_at")
        .agg(count("*").alias("readings"), total_weight().alias("weight"))
    )
    last_second = col("window_start") + seconds(window_s - 1)
    is_on_time = col("seen_at") <= col("published_at")
    return (
        refresh_totals.withColumn(
            "published_at", period_start(last_second, period_s) + seconds(period_s)
        )
        .groupBy("site_id", "window_start", "published_at")
        .agg(
            F.sum(when(is_on_time, col("readings")).otherwise(0)).alias(
                "published_count"
            ),
            total_weight(when(is_on_time, col("weight")).otherwise(0)).alias(
                "published_kg"
            ),
            F.sum("readings").alias("final_count"),
            total_weight("weight").alias("final_kg"),
            count_if(~is_on_time).alias("restatements"),
            F.max("seen_at").alias("settled_at"),
        )
        .filter("restatements > 0")
    )
