"""Monthly normals with outliers removed by iterative sigma clipping instead of fixed thresholds."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    greatest,
    lit,
    month,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from isotherm.functions.columns import bind_once
from isotherm.operators.series import has_city_and_time
from isotherm.operators.skew import salted_join
from isotherm.workspace import checkpoint

_GROUP_KEYS = ["city", "month_only"]
_RESULT_COLUMNS = [
    *_GROUP_KEYS,
    "kept",
    "removed",
    "rounds",
    "normal_temp",
    "low_temp",
    "high_temp",
]

# Prevents rounding error from removing a value that lies exactly on the threshold.
_TOLERANCE = 1e-6


def clipped_monthly_normals(
    observations: DataFrame, num_stddevs: float = 3.0, task_capacity: int = 50_000
) -> DataFrame:
    """Compute each city's normal for each month of the year, sigma clipping until convergence.

    Each iteration removes values more than ``num_stddevs`` standard deviations from the mean of the
    remaining values. Duplicates are pre-aggregated into counts. Groups with at most ``task_capacity``
    distinct values are clipped in an array column; larger groups use distributed passes.
    """
    if num_stddevs < 1:
        raise ValueError("Clipping at less than one deviation could remove every value")
    value_counts = checkpoint(
        observations.filter(has_city_and_time() & col("temp").isNotNull())
        .groupBy("city", month("timestamp").alias("month_only"), "temp")
        .agg(F.count("*").alias("copies"))
    )
    large_groups = (
        value_counts.groupBy(*_GROUP_KEYS)
        .agg(F.count("*").alias("size"), F.sum("copies").alias("readings"))
        .filter(col("size") > task_capacity)
        .drop("size")
    )
    if large_groups.isEmpty():
        return _clip_in_arrays(value_counts, num_stddevs)
    joined = salted_join(
        value_counts, checkpoint(large_groups), _GROUP_KEYS, ["temp"], "left"
    )
    is_large = col("readings").isNotNull()
    small_group_normals = _clip_in_arrays(joined.filter(~is_large), num_stddevs)
    return small_group_normals.union(
        _clip_distributed(joined.filter(is_large), num_stddevs)
    )


def _clip_threshold(
    sum_of_squares: Column, count: Column, num_stddevs: float
) -> Column:
    """Return the maximum allowed distance from the mean, given the sum of squared deviations."""
    return num_stddevs * sqrt(sum_of_squares / greatest(count - 1, lit(1))) + _TOLERANCE


def _clip_in_arrays(value_counts: DataFrame, num_stddevs: float) -> DataFrame:
    """Collect each group into an array and sigma clip it. The array size bounds the number of iterations."""

    def count_readings(group: Column) -> Column:
        return aggregate(group, lit(0).cast("long"), lambda acc, x: acc + x["copies"])

    def weighted_sum(group: Column, term_fn: Callable[[Column], Column]) -> Column:
        return aggregate(
            group, lit(0.0), lambda acc, x: acc + x["copies"] * term_fn(x["temp"])
        )

    def mean(group: Column) -> Column:
        return weighted_sum(group, lambda temp: temp) / count_readings(group)

    def remove_outliers(group: Column, group_mean: Column) -> Column:
        threshold = _clip_threshold(
            weighted_sum(group, lambda temp: F.pow(temp - group_mean, 2)),
            count_readings(group),
            num_stddevs,
        )
        return bind_once(
            threshold,
            lambda limit: F.filter(
                group, lambda x: F.abs(x["temp"] - group_mean) <= limit
            ),
        )

    def build_state(group: Column, iterations: Column) -> Column:
        return struct(group.alias("group"), iterations.alias("rounds"))

    def clip_once(state: Column, iteration: Column) -> Column:
        group = state["group"]
        next_state = bind_once(
            bind_once(
                mean(group), lambda group_mean: remove_outliers(group, group_mean)
            ),
            lambda remaining: build_state(
                remaining, state["rounds"] + (size(remaining) < size(group)).cast("int")
            ),
        )
        # Once an iteration removes nothing, ``rounds`` stops incrementing and all later iterations are skipped.
        return when(state["rounds"] == iteration, next_state).otherwise(state)

    all_values = col("everything")
    inliers = col("clipped.group")
    return (
        value_counts.groupBy(*_GROUP_KEYS)
        .agg(sort_array(collect_list(struct("temp", "copies"))).alias("everything"))
        .withColumn(
            "clipped",
            aggregate(
                sequence(lit(0), size(all_values)),
                build_state(all_values, lit(0)),
                clip_once,
            ),
        )
        .withColumns(
            {
                "kept": count_readings(inliers),
                "removed": count_readings(all_values) - count_readings(inliers),
                "rounds": col("clipped.rounds"),
                "normal_temp": mean(inliers),
                "low_temp": array_min(inliers["temp"]),
                "high_temp": array_max(inliers["temp"]),
            }
        )
        .select(_RESULT_COLUMNS)
    )


def _clip_distributed(value_counts: DataFrame, num_stddevs: float) -> DataFrame:
    """Clip all active groups once per pass. A group converges when its minimum and maximum are within the threshold."""
    frequency = col("copies")
    threshold = col("limit")

    def abs_deviation(col_name: str) -> Column:
        return F.abs(col(col_name) - col("normal_temp"))

    has_converged = (abs_deviation("low_temp") <= threshold) & (
        abs_deviation("high_temp") <= threshold
    )
    results = []
    while not value_counts.isEmpty():
        means = value_counts.groupBy(*_GROUP_KEYS).agg(
            F.sum(frequency).alias("kept"),
            (F.max("readings") - F.sum(frequency)).alias("removed"),
            (F.sum(frequency * col("temp")) / F.sum(frequency)).alias("normal_temp"),
            F.min("temp").alias("low_temp"),
            F.max("temp").alias("high_temp"),
        )
        group_stats = checkpoint(
            salted_join(value_counts, means, _GROUP_KEYS, ["temp"])
            .groupBy(*means.columns)
            .agg(
                _clip_threshold(
                    F.sum(frequency * F.pow(abs_deviation("temp"), 2)),
                    col("kept"),
                    num_stddevs,
                ).alias("limit")
            )
        )
        results.append(
            group_stats.filter(has_converged)
            .withColumn("rounds", lit(len(results)))
            .select(_RESULT_COLUMNS)
        )
        unconverged = salted_join(
            value_counts, group_stats.filter(~has_converged), _GROUP_KEYS, ["temp"]
        )
        value_counts = checkpoint(
            unconverged.filter(abs_deviation("temp") <= threshold).select(
                value_counts.columns
            ),
            replacing=value_counts,
        )
    return reduce(DataFrame.union, results)
