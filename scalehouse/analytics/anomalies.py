"""Anomaly scoring against per-scale baselines, to detect outliers that pass the fixed weight limits.

Each reading is scored on four signals. Every score is a negative log-likelihood ratio relative to a
typical reading, so the scores can be summed:

* ``LOAD``: net weight compared with the baseline for the scale and material. Partial loads widen that range
  down to zero, so light loads are also compared with the lower tail of the distribution;
* ``TARE``: tare compared with the scale's baseline for the same week, since tares drift;
* ``MATERIAL``: how rare the material is on this scale;
* ``TIMING``: how rarely the scale is active at that hour and on that day type (weekday or weekend).

Weight baselines use quantiles, which are robust to the anomalies themselves.
"""

import math
from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expm1,
    expr,
    greatest,
    hour,
    isnotnull,
    lit,
    ln,
    log1p,
    map_from_arrays,
    map_values,
    nullifzero,
    percentile,
    rint,
    trunc,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from scalehouse.functions.attributes import device_capacity
from scalehouse.functions.rules import first_match
from scalehouse.operators.dedup import keep_last
from scalehouse.operators.joins import join_lookup
from scalehouse.runtime import reliable_checkpoint

# Score above which each signal flags a reading: a weight five standard deviations from its baseline, a material with
# 1/40 the frequency of the scale's most common one, or a time of the week with 1/15 of the scale's peak traffic.
ANOMALY_THRESHOLDS = {
    "LOAD": 12.5,
    "TARE": 12.5,
    "MATERIAL": math.log(40),
    "TIMING": math.log(15),
}
# Minimum number of readings required for a baseline.
MIN_HISTORY = 20
# Scales with fewer readings than this fall back to the fleet's lower-tail quantiles.
MIN_TAIL_HISTORY = 500
# Pseudo-count for the fleet-wide timing prior. Readings arrive in bursts, so per-scale hourly counts are sparse.
PRIOR_READINGS = 5_000

# Interdecile range of a normal distribution, in standard deviations.
_DECILE_RANGE_SIGMAS = 2.563
# Relative and absolute floors on the standard deviation, for scales that always report the same weight.
_MIN_RELATIVE_SPREAD = 0.01
_MIN_SPREAD_KG = 0.1
# Quantiles are computed over logarithmic buckets 0.2% wide. This keeps each group under 5000 distinct values and,
# unlike a quantile sketch, gives results that do not depend on partitioning.
_LOG_STEP = 0.002
# The lower tail of the loads is modelled as a log-normal distribution fitted to these two quantiles.
_TAIL_QUANTILES = [0.02, 0.1]


def anomaly_scores(
    staging: DataFrame, thresholds: Mapping[str, float] = ANOMALY_THRESHOLDS
) -> DataFrame:
    """Return each staged reading's four scores, their sum, and the signal that is highest relative to its threshold.

    A reading is unusual if any signal exceeds its threshold. ``missed_by_limits`` marks unusual readings that are
    within their scale's capacity; readings outside the plausible range are already excluded from staging.
    """
    readings = reliable_checkpoint(
        staging.select(
            "event_id",
            "device_id",
            "event_ts",
            "material_code",
            col("net_weight_kg").cast("double").alias("load"),
            col("tare_weight_kg").cast("double").alias("tare"),
            (
                col("gross_weight_kg") > nullifzero(device_capacity(col("device_id")))
            ).alias("over_capacity"),
        )
    ).withColumns(
        {
            "week": trunc("event_ts", "week"),
            "hour": hour("event_ts"),
            "weekend": weekday("event_ts") >= 5,
        }
    )

    material_keys = ["device_id", "material_code"]
    scored = join_lookup(
        readings,
        _robust_weight_stats(readings, material_keys, load="material_load"),
        material_keys,
    )
    scored = scored.withColumn(
        "fill", _log_bucket("load") - _log_bucket("material_load_high")
    )
    tail = percentile("fill", _TAIL_QUANTILES).alias("tail")
    device_tails = scored.groupBy("device_id").agg(
        when(count("fill") >= MIN_TAIL_HISTORY, tail).alias("tail")
    )
    fleet_tail = lit(scored.agg(tail).first()[0]).cast("array<double>")

    baselines = [
        (device_tails, ["device_id"]),
        (
            _robust_weight_stats(readings, ["device_id", "week"], tare="week_tare"),
            ["device_id", "week"],
        ),
        (
            _robust_weight_stats(
                readings, ["device_id"], load="device_load", tare="device_tare"
            ),
            ["device_id"],
        ),
        (_rarity_scores(readings, "material_code", "material_surprise"), material_keys),
        (
            _off_peak_scores(readings, "hour", dict.fromkeys(range(24), 1)),
            ["device_id", "hour"],
        ),
        (
            _off_peak_scores(readings, "weekend", {False: 5, True: 2}),
            ["device_id", "weekend"],
        ),
    ]
    for baseline, join_keys in baselines:
        scored = join_lookup(scored, baseline, join_keys)

    signal_scores = {
        "load_surprise": greatest(
            _weight_anomaly_score("load", "material_load", "device_load"),
            _underweight_score(coalesce("tail", fleet_tail)),
        ),
        "tare_surprise": _weight_anomaly_score("tare", "week_tare", "device_tare"),
        "material_surprise": zeroifnull("material_surprise"),
        "timing_surprise": zeroifnull(col("hour_idleness") + col("weekend_idleness")),
    }
    ratios = {
        signal: col(f"{signal.lower()}_surprise") / threshold
        for signal, threshold in thresholds.items()
    }
    total_score = sum(map(col, signal_scores))
    max_ratio = greatest(lit(0.0), *ratios.values())
    leading_conditions = {
        signal: ratio == nullifzero(max_ratio) for signal, ratio in ratios.items()
    }
    return scored.withColumns(signal_scores).select(
        "event_id",
        "device_id",
        "event_ts",
        *signal_scores,
        total_score.alias("anomaly_score"),
        first_match(leading_conditions).alias("leading_signal"),
        (max_ratio > 1).alias("is_unusual"),
        ((max_ratio > 1) & expr("over_capacity IS NOT TRUE")).alias("missed_by_limits"),
    )


def evaluate_against_inspections(
    scores: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Count the events flagged per inspection finding, and how many of those have a matching leading signal.

    ``flagged_share`` is the recall for a fault and the false positive rate for ``SOUND``. Only the latest
    inspection of each event is used. Unscored events are excluded.
    """
    latest_inspections = keep_last(inspections, ["event_id"], ["inspection_id"])
    flagged_count = count_if("is_unusual")
    return (
        scores.join(latest_inspections, "event_id")
        .groupBy("finding")
        .agg(
            count("*").alias("events"),
            flagged_count.alias("flagged"),
            count_if(expr("is_unusual AND leading_signal = finding")).alias(
                "flagged_as_found"
            ),
            (flagged_count / count("*")).alias("flagged_share"),
        )
    )


def _log_bucket(weight_col: str) -> Column:
    return rint(log1p(weight_col) / _LOG_STEP).cast("int")


def _robust_weight_stats(
    readings: DataFrame, keys: Sequence[str], **prefixes: str
) -> DataFrame:
    """Compute the median, 90th percentile and robust standard deviation for groups with enough history.

    ``prefixes`` maps each weight column to the prefix of its output columns.
    """
    agg_exprs = []
    for weight_col, prefix in prefixes.items():
        log_deciles = percentile(_log_bucket(weight_col), [0.1, 0.5, 0.9])
        deciles = [expm1(log_deciles[index] * _LOG_STEP) for index in range(3)]
        sigma = (deciles[2] - deciles[0]) / _DECILE_RANGE_SIGMAS
        min_sigma = greatest(deciles[1] * _MIN_RELATIVE_SPREAD, lit(_MIN_SPREAD_KG))
        stats = {
            "median": deciles[1],
            "high": deciles[2],
            "sigma": greatest(sigma, min_sigma),
        }
        agg_exprs += [stat.alias(f"{prefix}_{name}") for name, stat in stats.items()]
    group_stats = readings.groupBy(*keys).agg(count("*").alias("history"), *agg_exprs)
    return group_stats.filter(col("history") >= MIN_HISTORY).drop("history")


def _weight_anomaly_score(weight_col: str, *prefixes: str) -> Column:
    """Return half the squared z-score against the first available baseline in ``prefixes``, or 0 if there is none."""
    z_scores = (
        (col(weight_col) - col(f"{prefix}_median")) / col(f"{prefix}_sigma")
        for prefix in prefixes
    )
    return zeroifnull(F.pow(coalesce(*z_scores), 2) / 2)


def _underweight_score(tail: Column) -> Column:
    """Return half the squared z-score of ``fill`` if it is below both ``tail`` quantiles, otherwise null."""
    lower_z, upper_z = map(NormalDist().inv_cdf, _TAIL_QUANTILES)
    sigma = greatest(
        (tail[1] - tail[0]) / (upper_z - lower_z), lit(_MIN_RELATIVE_SPREAD / _LOG_STEP)
    )
    shortfall = tail[0] - col("fill")
    return when(shortfall > 0, F.pow(shortfall / sigma - lower_z, 2) / 2)


def _rarity_scores(readings: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Compute ``ln(count of the scale's most frequent value / count)`` per scale and value."""
    counts = (
        readings.filter(isnotnull(value_col)).groupBy("device_id", value_col).count()
    )
    max_counts = counts.groupBy("device_id").agg(F.max("count").alias("most"))
    return counts.join(max_counts, "device_id").select(
        "device_id", value_col, expr("ln(most / count)").alias(output_col)
    )


def _off_peak_scores(
    readings: DataFrame, slot_col: str, slot_lengths: Mapping[int, int]
) -> DataFrame:
    """Compute ``ln(peak rate / rate)`` per scale and time slot, with rates normalized by slot length."""
    counts = reliable_checkpoint(
        readings.filter(isnotnull(slot_col)).groupBy("device_id", slot_col).count()
    )
    fleet_counts = dict(counts.groupBy(slot_col).agg(F.sum("count")).collect())
    prior_weight = PRIOR_READINGS / max(sum(fleet_counts.values()), 1)

    def smoothed_rate(slot: int) -> Column:
        observed_count = F.sum(when(col(slot_col) == slot, col("count")).otherwise(0))
        return (
            observed_count + prior_weight * fleet_counts.get(slot, 0)
        ) / slot_lengths[slot]

    rates = map_from_arrays(
        lit(list(slot_lengths)), array(*map(smoothed_rate, slot_lengths))
    )
    return (
        counts.groupBy("device_id")
        .agg(rates.alias("rates"))
        .select(
            "device_id",
            array_max(map_values("rates")).alias("peak"),
            explode("rates").alias(slot_col, "rate"),
        )
        .select(
            "device_id",
            slot_col,
            ln(try_divide("peak", "rate")).alias(f"{slot_col}_idleness"),
        )
    )
