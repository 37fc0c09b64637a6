"""Harmonic regression of each city's annual temperature cycle."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    cos,
    count,
    covar_pop,
    datediff,
    lit,
    month,
    sin,
    sqrt,
    try_divide,
)

from isotherm.operators.series import aggregate_by_city_day

# The phase angle is zero on this date and completes one cycle per year.
_ORIGIN_DATE = "2023-01-01"
_DAYS_PER_YEAR = 365.25


def _seasonal_angle(day: Column) -> Column:
    return 2 * math.pi * datediff(day, lit(_ORIGIN_DATE)) / _DAYS_PER_YEAR


def evaluate_seasonal_curve(day: Column) -> Column:
    """Return the normal temperature on ``day`` using the row's fitted coefficients."""
    return (
        col("base_temp")
        + col("sine") * sin(_seasonal_angle(day))
        + col("cosine") * cos(_seasonal_angle(day))
    )


def fit_seasonal_curves(observations: DataFrame, min_months: int = 9) -> DataFrame:
    """Fit ``base_temp + sine * sin(angle) + cosine * cos(angle)`` to each city's daily means.

    Least squares with two predictors has a closed-form solution in terms of covariances, so all cities
    are fitted at once by aggregation. A city needs data in at least ``min_months`` distinct months of the year.
    """
    city_window = Window.partitionBy("city")
    day = col("day")
    # y is the daily mean, s and c are the sine and cosine terms, and two-letter columns are their covariances.
    daily = (
        aggregate_by_city_day(observations)
        .withColumns(
            {
                "y": col("mean_temp"),
                "s": sin(_seasonal_angle(day)),
                "c": cos(_seasonal_angle(day)),
            }
        )
        .withColumns(
            {
                pair: covar_pop(*pair).over(city_window)
                for pair in ("ss", "cc", "sc", "sy", "cy")
            }
        )
        .withColumns({f"mean_{name}": avg(name).over(city_window) for name in "ysc"})
    )
    determinant = daily.ss * daily.cc - daily.sc * daily.sc
    return (
        daily.withColumn(
            "sine", try_divide(daily.sy * daily.cc - daily.cy * daily.sc, determinant)
        )
        .withColumn(
            "cosine", try_divide(daily.cy * daily.ss - daily.sy * daily.sc, determinant)
        )
        .withColumn(
            "base_temp",
            daily.mean_y - col("sine") * daily.mean_s - col("cosine") * daily.mean_c,
        )
        .groupBy("city")
        .agg(
            count("*").alias("days_present"),
            *[F.max(name).alias(name) for name in ("base_temp", "sine", "cosine")],
            sqrt(avg(F.pow(daily.y - evaluate_seasonal_curve(day), 2))).alias("rmse"),
            bit_count(bit_or(call_function("shiftleft", lit(1), month(day)))).alias(
                "months"
            ),
        )
        .filter(col("months") >= min_months)
        .drop("months")
    )
