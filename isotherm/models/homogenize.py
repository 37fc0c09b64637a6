"""Detect and correct persistent level shifts in a city's series, such as those caused by a station relocation.

Nearby places have correlated weather, so their difference series is stable unless one of them has
a breakpoint. A shift relative to most of a place's neighbours is attributed to that place.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    hour,
    lag,
    least,
    lit,
    median,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from isotherm.functions.clock import to_calendar_date, month_start
from isotherm.operators.places import NEIGHBOURHOOD_KM, build_city_lookup
from isotherm.operators.proximity import nearest_places
from isotherm.operators.series import aggregate_by_city_period
from isotherm.workspace import checkpoint


@dataclass(frozen=True)
class ShiftTest:
    """Thresholds for detecting a level shift."""

    radius_km: float = NEIGHBOURHOOD_KM
    # The baseline is the median of this many nearest neighbours. At least two are needed to attribute a shift.
    baseline_places: int = 8
    least_baseline_places: int = 2
    # Minimum overlapping days required to compare two places in a month.
    least_shared_days: int = 3
    # Minimum months on each side of a breakpoint.
    least_months: int = 3
    least_degrees: float = 0.5
    # Minimum shift in standard errors. Set high because the best of many candidate months is tested.
    least_score: float = 6.0


def homogenize_series(
    observations: DataFrame, places: DataFrame, config: ShiftTest = ShiftTest()
) -> DataFrame:
    """Return each city's monthly ``raw_mean`` and its ``adjusted_mean``, aligned to the current station.

    ``shift`` is the size of a level shift detected at the start of that month, and ``adjustment`` is
    the sum of all later shifts. Cities with too few neighbours are returned unadjusted.

    A shift also leaves a weaker signal in the neighbours' difference series. Each iteration therefore
    accepts only the strongest new breakpoint per neighbourhood, corrects that city and rescores.
    The loop terminates because a month can be selected as a breakpoint only once per city.
    """
    daily_means = checkpoint(_adjusted_daily_means(observations))
    neighbours = checkpoint(_select_baseline_neighbours(daily_means, places, config))
    differences = checkpoint(_monthly_differences(daily_means, neighbours, config))

    shifts = differences.select("city", "month_start", lit(0.0).alias("shift")).limit(0)
    anomalies = None
    while True:
        anomalies = checkpoint(
            _baseline_anomalies(differences, shifts, config), replacing=anomalies
        )
        if anomalies.filter(col("score").isNotNull()).isEmpty():
            break
        shifts = shifts.union(
            checkpoint(
                _estimate_residual_shifts(
                    anomalies, _select_strongest_breaks(anomalies, neighbours)
                )
            )
        )

    later_months = (
        Window.partitionBy("city")
        .orderBy(desc("month_start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_means.withColumn("month_start", month_start("day"))
        .unionByName(shifts, allowMissingColumns=True)
        .groupBy("city", "month_start")
        .agg(
            count("day").alias("days_present"),
            avg("mean_temp").alias("raw_mean"),
            F.sum("shift").alias("shift"),
        )
        .withColumn("adjustment", coalesce(F.sum("shift").over(later_months), lit(0.0)))
        .withColumn("adjusted_mean", col("raw_mean") + col("adjustment"))
    )


def _adjusted_daily_means(observations: DataFrame) -> DataFrame:
    """Return ``mean_temp`` and the time-of-day adjusted ``level`` per city and ``day``.

    Without this adjustment, the difference between a noon reading and a neighbour's night reading
    would outweigh the effect of any station relocation.
    """
    temp = col("mean_temp")
    readings = col("readings")
    return (
        aggregate_by_city_period(
            observations,
            to_calendar_date("timestamp").alias("day"),
            floor(hour("timestamp") / 3).alias("hours"),
        )
        .repartition("city")
        .withColumn(
            "anomaly",
            temp - avg(temp).over(Window.partitionBy("city", month_start("day"))),
        )
        .withColumn(
            "level", temp - avg("anomaly").over(Window.partitionBy("city", "hours"))
        )
        .groupBy("city", "day")
        .agg(
            (F.sum(temp * readings) / F.sum(readings)).alias("mean_temp"),
            avg("level").alias("level"),
        )
    )


def _select_baseline_neighbours(
    daily_means: DataFrame, places: DataFrame, config: ShiftTest
) -> DataFrame:
    """Pair each ``city`` that has enough data with every ``neighbour`` in its baseline."""
    stations = (
        daily_means.groupBy("city")
        .count()
        .filter(col("count") >= 2 * config.least_months * config.least_shared_days)
        .drop("count")
        .join(build_city_lookup(places, "place_id", "latitude", "longitude"), "city")
    )
    nearest = nearest_places(
        stations, stations, config.radius_km, config.baseline_places + 1
    )
    return nearest.select("city", col("place.city").alias("neighbour")).filter(
        col("city") != col("neighbour")
    )


def _monthly_differences(
    daily_means: DataFrame, neighbours: DataFrame, config: ShiftTest
) -> DataFrame:
    """Compute the monthly median temperature difference (city minus neighbour) over overlapping days."""
    neighbour_levels = daily_means.select(
        col("city").alias("neighbour"), "day", col("level").alias("their_level")
    )
    return (
        daily_means.join(neighbours, "city")
        .join(neighbour_levels, ["neighbour", "day"])
        .groupBy("city", "neighbour", month_start("day").alias("month_start"))
        .agg(
            median(col("level") - col("their_level")).alias("difference"),
            count("*").alias("shared_days"),
        )
        .filter(col("shared_days") >= config.least_shared_days)
        .drop("shared_days")
    )


def _baseline_anomalies(
    differences: DataFrame, shifts: DataFrame, config: ShiftTest
) -> DataFrame:
    """Compute monthly anomalies from the baseline after correcting cities and neighbours for known ``shifts``.

    ``segment`` is the month of the city's last known breakpoint. A non-null ``score`` marks a new candidate.
    """
    month = col("month_start")
    shifts_by_city = shifts.groupBy("city").agg(
        collect_list(struct("month_start", "shift")).alias("own")
    )

    def sum_later_shifts(col_name: str) -> Column:
        later_shifts = F.filter(col_name, lambda x: x["month_start"] > month)
        return coalesce(
            aggregate(later_shifts, lit(0.0), lambda acc, x: acc + x["shift"]), lit(0.0)
        )

    segment = array_max(F.filter("own.month_start", lambda start: start <= month))
    mean_difference = avg("difference").over(Window.partitionBy("city", "neighbour"))
    anomalies = (
        differences.join(
            shifts_by_city.toDF("neighbour", "theirs"), "neighbour", "left"
        )
        .repartition("city")
        .join(shifts_by_city, "city", "left")
        .withColumn(
            "difference",
            col("difference") + sum_later_shifts("own") - sum_later_shifts("theirs"),
        )
        .withColumn("departure", col("difference") - mean_difference)
        .groupBy("city", "month_start", segment.alias("segment"))
        .agg(median("departure").alias("departure"), count("*").alias("compared"))
        .filter(col("compared") >= config.least_baseline_places)
    )
    return anomalies.withColumn("score", _break_score(config))


def _break_score(config: ShiftTest) -> Column:
    """Return the two-sample t statistic for splitting a segment just before this month, or null if not significant."""
    segment_window = Window.partitionBy("city", "segment").orderBy("month_start")
    frames = segment_window.rowsBetween(
        Window.unboundedPreceding, -1
    ), segment_window.rowsBetween(0, Window.unboundedFollowing)
    n_before, n_after = (count("departure").over(frame) for frame in frames)
    mean_before, mean_after = (avg("departure").over(frame) for frame in frames)
    var_before, var_after = (var_pop("departure").over(frame) for frame in frames)

    magnitude = F.abs(mean_after - mean_before)
    pooled_variance = try_divide(
        n_before * var_before + n_after * var_after, n_before + n_after - 2
    )
    score = magnitude / greatest(
        sqrt(pooled_variance * try_divide(n_before + n_after, n_before * n_after)),
        lit(1e-9),
    )
    has_enough_months = least(n_before, n_after) >= config.least_months
    return when(
        has_enough_months
        & (magnitude >= config.least_degrees)
        & (score >= config.least_score),
        score,
    )


def _select_strongest_breaks(anomalies: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return ``city`` and ``new_break`` for cities whose best breakpoint outscores those of all their neighbours."""
    city_best = (
        anomalies.filter(col("score").isNotNull())
        .groupBy("city")
        .agg(F.max(struct("score", "city", "month_start")).alias("best"))
    )
    neighbour_best = (
        neighbours.join(city_best.toDF("neighbour", "rival"), "neighbour")
        .groupBy("city")
        .agg(F.max("rival").alias("rival"))
    )
    return (
        city_best.join(neighbour_best, "city", "left")
        .filter(col("rival").isNull() | (col("best") > col("rival")))
        .select("city", col("best.month_start").alias("new_break"))
    )


def _estimate_residual_shifts(anomalies: DataFrame, breaks: DataFrame) -> DataFrame:
    """Estimate the residual ``shift`` at every breakpoint of the cities that have a new one.

    Existing shifts were estimated without the new breakpoint, so their residuals correct those estimates.
    """
    segment = greatest(
        "segment", when(col("month_start") >= col("new_break"), col("new_break"))
    )
    previous_level = lag("level").over(Window.partitionBy("city").orderBy("start"))
    return (
        anomalies.join(breaks, "city")
        .groupBy("city", segment.alias("start"))
        .agg(avg("departure").alias("level"))
        .select(
            "city",
            col("start").alias("month_start"),
            (col("level") - previous_level).alias("shift"),
        )
        .filter(col("shift").isNotNull())
    )
