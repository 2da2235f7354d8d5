"""Planning models: fault risk, throughput forecasting and device health clustering."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_diff,
    explode,
    get,
    isnotnull,
    lit,
    sequence,
    stddev_pop,
    when,
    zeroifnull,
)

from scalehouse.analytics.devices import order_by_event_time
from scalehouse.functions.measures import is_fault, rate
from scalehouse.functions.times import HOUR_S, period_start, seconds, utc_literal
from scalehouse.operators.joins import join_lookup
from scalehouse.runtime import reliable_checkpoint, run_concurrently

# Grouping keys from coarsest to finest; each level refines the previous level's estimate.
_RISK_LEVELS = (
    ("device_status",),
    ("device_status", "previous_status"),
    ("device_status", "previous_status", "device_id"),
)

_HEALTH_SHARES = ("fault_share", "warn_share", "late_share")


def fault_risk(
    staging: DataFrame, cutoff: datetime, prior_weight: float = 30.0
) -> DataFrame:
    """For each reading at or after ``cutoff``, predict the probability that its scale's next reading is a fault.

    The model is a second-order Markov chain over statuses, trained on transitions completed before the
    cutoff. Each level is shrunk toward the coarser one with a pseudo-count of ``prior_weight``, so scales
    with little history stay close to the fleet estimate. Training is a single aggregation.
    """
    examples = reliable_checkpoint(
        order_by_event_time(staging, "device_status")
        .with_previous(previous_status=col("device_status"))
        .with_next(next_ts=col("event_ts"), next_is_fault=is_fault())
        .result()
        .filter(isnotnull("next_ts"))
        .fillna({"previous_status": "NONE"})
    )
    transitions = reliable_checkpoint(
        examples.filter(col("next_ts") < utc_literal(cutoff))
        .groupBy(*_RISK_LEVELS[-1])
        .agg(F.count("*").alias("examples"), count_if("next_is_fault").alias("faults"))
    )
    fleet_fault_rate = transitions.agg(
        rate(F.sum("faults"), F.sum("examples"))
    ).first()[0]

    scored = examples.filter(col("event_ts") >= utc_literal(cutoff)).withColumn(
        "risk", lit(fleet_fault_rate)
    )
    smoothed_risk = (zeroifnull("faults") + prior_weight * col("risk")) / (
        zeroifnull("examples") + prior_weight
    )
    for keys in _RISK_LEVELS:
        counts = transitions.groupBy(*keys).agg(
            F.sum("examples").alias("examples"), F.sum("faults").alias("faults")
        )
        scored = (
            join_lookup(scored, counts, keys)
            .withColumn("risk", smoothed_risk)
            .drop("examples", "faults")
        )
    return scored.select(
        "event_id",
        "device_id",
        "event_ts",
        "next_is_fault",
        col("risk").alias("fault_probability"),
    )


def throughput_forecast(
    staging: DataFrame, start: datetime, cutoff: datetime, days: int = 7
) -> DataFrame:
    """Return forecast and actual hourly reading counts per site for ``days`` days from ``cutoff``.

    The forecast multiplies the site's level by fleet-wide day-of-week and hour-of-day factors, all fitted
    between ``start`` and ``cutoff`` (both UTC midnights). Readings arrive in bursts, so a single site's
    history is too noisy to estimate its own weekly seasonality. A site's level uses only the days since its
    first reading, with a minimum of one week.
    """
    hour = col("hour_start")
    readings = col("readings")
    forecast_start = utc_literal(cutoff)
    end = utc_literal(cutoff + timedelta(days=days))
    hourly = reliable_checkpoint(
        staging.filter(
            isnotnull("site_id")
            & (col("event_ts") >= utc_literal(start))
            & (col("event_ts") < end)
        )
        .groupBy("site_id", period_start("event_ts", HOUR_S).alias("hour_start"))
        .agg(F.count("*").alias("readings"))
    )
    training = hourly.filter(hour < forecast_start)

    weekdays = [
        (start + timedelta(days=day)).weekday() for day in range((cutoff - start).days)
    ]
    weekday_means, hour_shares = _fit_seasonality(training, weekdays)
    # Expected fleet volume from each training day to the cutoff, used as the denominator of a site's level.
    latest_start = max(len(weekdays) - 7, 0)
    volume_since = [
        sum(weekday_means[w] for w in weekdays[min(day, latest_start) :])
        for day in range(len(weekdays))
    ]
    first_day = date_diff(F.min(hour), utc_literal(start))
    levels = training.groupBy("site_id").agg(
        (F.sum(readings) / _lookup_by_index(volume_since, first_day)).alias("level")
    )

    forecast = (
        col("level")
        * _lookup_by_index(weekday_means, F.weekday(hour))
        * _lookup_by_index(hour_shares, F.hour(hour))
    )
    return (
        levels.withColumn(
            "hour_start",
            explode(sequence(forecast_start, end - seconds(HOUR_S), seconds(HOUR_S))),
        )
        .join(hourly, ["site_id", "hour_start"], "left")
        .select(
            "site_id",
            hour,
            zeroifnull(readings).alias("actual_readings"),
            forecast.alias("forecast_readings"),
        )
    )


def _fit_seasonality(
    hourly: DataFrame, weekdays: list[int]
) -> tuple[list[float], list[float]]:
    """Return the fleet's mean reading count per day of the week and each hour's share of daily readings."""
    by_weekday, by_hour = [0] * 7, [0] * 24
    hour_of_week_counts = hourly.groupBy(
        F.weekday("hour_start"), F.hour("hour_start")
    ).sum("readings")
    for weekday, hour, count in hour_of_week_counts.collect():
        by_weekday[weekday] += count
        by_hour[hour] += count
    total = max(sum(by_hour), 1)
    means = [
        by_weekday[w] / weekdays.count(w) if w in weekdays else total / len(weekdays)
        for w in range(7)
    ]
    return means, [count / total for count in by_hour]


def _lookup_by_index(values: list[float], index: Column) -> Column:
    return get(lit(values), index)


def health_clusters(
    staging: DataFrame, num_clusters: int = 3, min_readings: int = 20, num_runs: int = 3
) -> DataFrame:
    """Cluster scales using k-means on their standardised shares of fault, warning and late readings.

    K-means can converge to a poor local optimum, so it runs with ``num_runs`` different seeds and the model
    with the lowest training cost is used. Clusters are numbered from 1 in ascending order of fault share.
    """
    profiles = reliable_checkpoint(
        staging.groupBy("device_id")
        .agg(
            F.count("*").alias("reading_count"),
            (count_if(is_fault()) / F.count("*")).alias("fault_share"),
            (count_if(col("device_status") == "CALIB_WARN") / F.count("*")).alias(
                "warn_share"
            ),
            (count_if("is_late") / F.count("*")).alias("late_share"),
        )
        .filter(col("reading_count") >= min_readings)
    )
    stddevs = profiles.agg(
        *(when(F.max(s) > F.min(s), stddev_pop(s)) for s in _HEALTH_SHARES)
    ).first()
    scaled_features = [
        col(share) / stddev for share, stddev in zip(_HEALTH_SHARES, stddevs) if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_id", lit(1))

    points = profiles.withColumn("features", array_to_vector(array(*scaled_features)))
    fit_tasks = (
        partial(KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3).fit, points)
        for seed in range(num_runs)
    )
    model = min(
        run_concurrently(staging.sparkSession, *fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    return model.transform(points).select(
        *profiles.columns,
        _lookup_by_index(cluster_ids, col("prediction")).alias("cluster_id")
    )
