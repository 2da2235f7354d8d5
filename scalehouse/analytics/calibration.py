"""Iterative weight statistics: control limits, load classes and per-scale bias.

Readings are pre-aggregated once into sufficient statistics, so no iteration rescans them.
Each iteration joins and aggregates those statistics for all scales at once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    first,
    floor,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    log,
    rint,
    sqrt,
    struct,
    try_multiply,
    when,
    zeroifnull,
)

from scalehouse.functions.attributes import device_capacity
from scalehouse.operators.joins import join_lookup
from scalehouse.runtime import reliable_checkpoint

_GRAMS_PER_KG = 1000
_BAND_GRAMS = 100_000
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_MOMENTS = ("n", "sum", "squares")

# Initial centroids of the light, medium and heavy classes, as multiples of the scale's mean weight.
_INITIAL_CENTROIDS = (0.5, 1.0, 1.5)


def _weight_bands(staging: DataFrame, group_key: Column) -> DataFrame:
    """Bucket each group's net weights, in whole grams, into 100 kg bands.

    Each band stores its moments (count, sum and sum of squares) and the count of each distinct weight. The
    quality gate keeps weights below 15 tonnes, so a group has at most about 150 bands regardless of its row count.
    """
    grams = (col("net_weight_kg") * _GRAMS_PER_KG).cast("bigint").alias("grams")
    return reliable_checkpoint(
        staging.groupBy(group_key.alias("group"), grams)
        .agg(count("*").alias("readings"))
        .groupBy("group", floor(col("grams") / _BAND_GRAMS).alias("band"))
        .agg(
            F.min("grams").alias("lightest"),
            F.max("grams").alias("heaviest"),
            collect_list(struct("grams", "readings")).alias("weights"),
            *(F.sum(moment).alias(name) for name, moment in _weight_moments().items()),
        )
    )


def _weight_moments() -> dict[str, Column]:
    grams = col("grams")
    reading_count = col("readings").cast("decimal(18,0)")
    return {
        "n": col("readings"),
        "sum": reading_count * grams,
        "squares": reading_count * (grams * grams),
    }


def _make_band_splitter(
    classify: Callable[[Column], Column],
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that labels bands with a ``side``. Each label must cover one contiguous weight interval.

    Only the few bands that span a boundary are exploded into individual weights.
    """
    spans_boundary = classify(col("lightest")) != classify(col("heaviest"))
    exploded_weights = inline_outer(when(spans_boundary, col("weights")))
    columns = {
        name: coalesce(moment, name) for name, moment in _weight_moments().items()
    }
    columns["side"] = classify(coalesce("grams", "lightest"))
    return lambda bands: bands.select("*", exploded_weights).withColumns(columns)


def control_limits(
    staging: DataFrame, num_sigmas: int = 3, iterations: int = 10
) -> DataFrame:
    """Compute the mean and control limits of net weight per scale and material by iterative sigma clipping.

    Each iteration permanently drops weights more than ``num_sigmas`` standard deviations from the mean
    of the remaining weights. Once an iteration drops nothing, the result has converged.
    """
    bands = _weight_bands(staging, struct("device_id", "material_code"))
    split = _make_band_splitter(
        lambda grams: (grams >= col("low")).cast("int")
        + (grams > col("high")).cast("int")
    )
    moment_sums = [F.sum(name).alias(name) for name in _MOMENTS]
    passthrough = [first(name).alias(name) for name in ("low", "high", "reading_count")]
    dispersion = _dispersion()
    updated_limits = [
        greatest("low", _control_limit_whole_grams(-num_sigmas)).alias("low"),
        least("high", _control_limit_whole_grams(num_sigmas)).alias("high"),
    ]

    stats = bands.groupBy("group").agg(
        *moment_sums,
        F.min("lightest").alias("low"),
        F.max("heaviest").alias("high"),
        F.sum("n").alias("reading_count"),
    )
    for _ in range(iterations):
        limits = stats.withColumns(dispersion).select(
            "group", "reading_count", *updated_limits
        )
        stats = (
            split(bands.join(limits, "group"))
            .filter("side = 1")
            .groupBy("group")
            .agg(*moment_sums, *passthrough)
        )

    sigma_offsets = {"mean_kg": 0, "lower_kg": -num_sigmas, "upper_kg": num_sigmas}
    return stats.withColumns(dispersion).select(
        "group.*",
        "reading_count",
        col("n").alias("kept_count"),
        *(
            (_control_limit(offset) / _GRAMS_PER_KG).alias(name)
            for name, offset in sigma_offsets.items()
        ),
    )


def _dispersion() -> dict[str, Column]:
    """Return the population variance times n squared (exact, or null on overflow) and standard deviation times n."""

    def scaled_variance(data_type: str) -> Column:
        n, total, sum_of_squares = (col(name).cast(data_type) for name in _MOMENTS)
        return F.abs(try_multiply(n, sum_of_squares) - try_multiply(total, total))

    exact = scaled_variance(_INTEGER_DECIMAL_TYPE)
    return {
        "scaled_variance": exact,
        "scaled_deviation": sqrt(coalesce(exact, scaled_variance("double"))),
    }


def _control_limit(num_sigmas: int) -> Column:
    """Return the mean plus ``num_sigmas`` standard deviations, in grams."""
    return (col("sum").cast("double") + num_sigmas * col("scaled_deviation")) / col("n")


def _control_limit_whole_grams(num_sigmas: int) -> Column:
    """Round :func:`_control_limit` to whole grams: down for an upper limit, up for a lower limit.

    A weight can fall exactly on a limit, for example when nine of ten weights are equal. To avoid floating-point
    error, the nearest gram is checked in integer arithmetic, with both sides scaled by n and squared. On overflow,
    the check falls back to floating point.
    """
    sign = 1 if num_sigmas > 0 else -1
    limit = _control_limit(num_sigmas)
    rounded = rint(limit).cast("bigint")
    distance = sign * (col("n").cast(_INTEGER_DECIMAL_TYPE) * rounded - col("sum"))
    max_distance_sq = try_multiply("scaled_variance", lit(num_sigmas**2))
    exceeds_limit = coalesce(
        try_multiply(distance, F.abs(distance)) > max_distance_sq,
        sign * (rounded - limit) > 0,
    )
    return rounded - sign * exceeds_limit.cast("int")


def load_classes(staging: DataFrame, iterations: int = 10) -> DataFrame:
    """Cluster each scale's net weights into light, medium and heavy loads (classes 1 to 3) using k-means.

    Ties go to the lower class, and an empty class keeps its previous centroid.
    """
    classes = dict(enumerate(_INITIAL_CENTROIDS, start=1))

    def nearest_class(grams: Column) -> Column:
        distances = [F.abs(grams - col(f"centre_{class_id}")) for class_id in classes]
        return array_position(array(*distances), least(*distances))

    bands = _weight_bands(staging, col("device_id"))
    split = _make_band_splitter(nearest_class)
    total_grams = col("sum").cast("double")
    update_exprs = []
    class_structs = []
    for class_id in classes:
        is_member = col("side") == class_id
        centroid_col = f"centre_{class_id}"
        size_col = f"size_{class_id}"
        class_size = F.sum(when(is_member, col("n")))
        class_mean = F.sum(when(is_member, total_grams)) / class_size
        update_exprs += [
            class_size.alias(size_col),
            coalesce(class_mean, first(centroid_col)).alias(centroid_col),
        ]
        class_structs.append(
            struct(
                lit(class_id), zeroifnull(size_col), col(centroid_col) / _GRAMS_PER_KG
            )
        )

    mean = F.sum(total_grams) / F.sum("n")
    centroids = bands.groupBy("group").agg(
        *((mean * factor).alias(f"centre_{n}") for n, factor in classes.items())
    )
    for _ in range(iterations):
        centroids = (
            split(bands.join(centroids, "group")).groupBy("group").agg(*update_exprs)
        )
    return centroids.select("group", inline(array(*class_structs))).toDF(
        "device_id", "load_class", "reading_count", "centre_kg"
    )


def scale_bias(staging: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each scale's bias relative to the fleet, adjusted for capacity and material mix; 1 is typical.

    Decomposes ``log(load / capacity)`` into material and device effects by alternating least squares.
    Iterations run on a pre-aggregated count and sum per device and material.
    """
    capacity = col("capacity")
    pairs = reliable_checkpoint(
        staging.withColumn("capacity", device_capacity(col("device_id")))
        .filter(
            (col("net_weight_kg") > 0) & isnotnull("material_code") & (capacity != 0)
        )
        .groupBy("device_id", "material_code")
        .agg(
            count("*").alias("n"),
            F.sum(log(col("net_weight_kg").cast("double") / capacity)).alias("sum"),
        )
    )
    mean_residual = (F.sum(col("sum") - col("n") * col("effect")) / F.sum("n")).alias(
        "effect"
    )

    fitted = pairs.withColumn("effect", lit(0.0))
    for _ in range(iterations):
        # The material join key is skewed: a few materials cover most pairs. A device has at most one pair per material.
        by_material = join_lookup(
            pairs,
            fitted.groupBy("material_code").agg(mean_residual),
            ["material_code"],
            "inner",
        )
        fitted = pairs.join(
            by_material.groupBy("device_id").agg(mean_residual), "device_id"
        )
    return fitted.groupBy("device_id").agg(
        F.sum("n").alias("reading_count"), exp(first("effect")).alias("load_factor")
    )
