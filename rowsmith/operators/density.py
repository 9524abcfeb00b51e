"""Gaussian kernel density estimation (KDE), with one curve per class."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.names import column
from rowsmith.runtime.actions import collect_at_most, create_small_dataframe

MAX_CLASSES = 1000

# The grid extends this many bandwidths beyond each class's minimum and maximum.
_GRID_MARGIN = 3
# Beyond this many bandwidths the kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
# At this resolution, replacing values with their bin mean changes a curve by well under 1% of its peak.
_BINS_PER_BANDWIDTH = 64


def kernel_density(
    df: DataFrame,
    value_col: str,
    by: str,
    n_points: int = 200,
    approximate: bool = False,
) -> DataFrame:
    """Evaluate each class's density on a uniform grid, returning ``point_no``, ``x``, ``density``.

    The bandwidth follows Scott's rule, and curves are weighted by class proportion, so their areas
    sum to 1. Classes with fewer than two distinct values are omitted.

    Duplicate values are aggregated into counts before the kernel is evaluated. With
    ``approximate``, nearby values are also binned, which keeps the cost low at high cardinality.
    """
    non_null_df = df.select(
        column(by).alias("class"), column(value_col).cast("double").alias("v")
    ).dropna()
    curve_params_df = F.broadcast(_compute_curve_params(non_null_df, n_points))

    if approximate:
        bin_index = F.expr(f"floor((v - start) / bandwidth * {_BINS_PER_BANDWIDTH})")
        value_counts_df = (
            non_null_df.join(curve_params_df, "class")
            .groupBy("class", bin_index)
            .agg(F.avg("v").alias("v"), F.count("*").alias("mass"))
        )
    else:
        value_counts_df = non_null_df.groupBy("class", "v").agg(
            F.count("*").alias("mass")
        )

    grid_position = F.expr("(v - start) / step")
    kernel_radius = F.expr(f"{_KERNEL_CUTOFF} * bandwidth / step")
    points_in_radius = F.sequence(
        F.greatest(F.floor(grid_position - kernel_radius), F.lit(0)),
        F.least(F.ceil(grid_position + kernel_radius), F.lit(n_points - 1)),
    )
    x = F.expr("start + point_no * step")
    distance = (x - F.col("v")) / F.col("bandwidth")
    kernel_sums_df = (
        value_counts_df.join(curve_params_df, "class")
        .withColumn("point_no", F.explode(points_in_radius))
        .groupBy("class", "point_no")
        .agg(F.sum(F.col("mass") * F.exp(distance * distance * -0.5)).alias("height"))
    )
    # The kernel sums have at most MAX_CLASSES * n_points rows, so they are safe to broadcast.
    return (
        curve_params_df.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        .join(F.broadcast(kernel_sums_df), ["class", "point_no"], "left")
        .select(
            F.col("class").alias(by),
            "point_no",
            x.alias("x"),
            F.expr("coalesce(height, 0) * scale").alias("density"),
        )
    )


def _compute_curve_params(df: DataFrame, n_points: int) -> DataFrame:
    """Compute the bandwidth, grid and normalisation factor of each class's curve."""
    stats_df = df.groupBy("class").agg(
        F.count("*"), F.stddev_samp("v"), F.min("v"), F.max("v")
    )
    class_stats = collect_at_most(
        stats_df, MAX_CLASSES, "classes to draw a density for"
    )
    total_rows = sum(row[1] for row in class_stats)
    curve_params = []
    for class_label, n_rows, stddev, min_value, max_value in class_stats:
        if stddev and math.isfinite(stddev):
            bandwidth = stddev * n_rows**-0.2
            start = min_value - _GRID_MARGIN * bandwidth
            end = max_value + _GRID_MARGIN * bandwidth
            scale = 1 / (total_rows * bandwidth * math.sqrt(2 * math.pi))
            curve_params.append(
                (class_label, bandwidth, start, (end - start) / (n_points - 1), scale)
            )
    class_type = df.schema["class"].dataType.simpleString()
    schema = (
        f"class {class_type}, bandwidth double, start double, step double, scale double"
    )
    return create_small_dataframe(df.sparkSession, curve_params, schema)
