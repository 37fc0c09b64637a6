"""Minimum covariance determinant (MCD) estimates for many groups at once, from built-in functions only.

The estimate is the mean and covariance of the most tightly packed part of a group, so outliers
cannot drag it towards themselves. It is found by concentration steps: take the points nearest to
the present estimate, estimate again from those, and repeat while the determinant falls.

A step is one aggregation of all points into narrow bands of distance. The nearest points are then
chosen among a group's few hundred bands, so no group is ever sorted or gathered in a task.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    transform,
    when,
)

from isotherm.operators.skew import salted_join
from isotherm.workspace import checkpoint

_BINS_PER_LOG_UNIT = 20
# A group has converged once a step lowers the logarithm of its determinant by less than this.
_TOLERANCE = 0.002


def fit_mcd(
    points: DataFrame, dimensions: int, support: float, min_points: int
) -> DataFrame:
    """``centre`` and ``precision`` (the inverse covariance, row by row) of each ``group`` of at least ``min_points``.

    ``vector`` holds the coordinates and ``support`` is the share of a group that the estimate rests
    on. The identity is added to every covariance, so that a coordinate which is constant in most
    of a group does not make it singular. Scale each coordinate so that a difference of 1 is negligible.

    Steps start from the medians. The determinant cannot fall below 1, so they always come to an end.
    """
    medians = array(
        *[
            percentile_approx(col("vector")[axis], 0.5, 1000)
            for axis in range(dimensions)
        ]
    )
    identity = lit(
        [
            float(row == column)
            for row in range(dimensions)
            for column in range(dimensions)
        ]
    )
    estimates = checkpoint(
        points.groupBy("group")
        .agg(count("*").alias("size"), medians.alias("centre"))
        .filter(col("size") >= min_points)
        .withColumns(
            {
                "precision": identity,
                "log_determinant": lit(math.inf),
                "improved": lit(True),
            }
        )
    )
    while not estimates.filter("improved").isEmpty():
        stepped = _run_concentration_step(
            points, estimates.filter("improved"), dimensions, support
        )
        estimates = checkpoint(
            stepped.unionByName(estimates.filter("not improved")), replacing=estimates
        )
    return estimates.select("group", "centre", "precision")


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """The squared Mahalanobis distance of the column ``vector`` under the columns ``centre`` and ``precision``."""
    terms = (
        f"{1 if row == column else 2} * precision[{row * dimensions + column}]"
        f" * (vector[{row}] - centre[{row}]) * (vector[{column}] - centre[{column}])"
        for row, column in combinations_with_replacement(range(dimensions), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_squared_quantile(probability: float, degrees: int) -> float:
    """The squared distance within which that share of normally distributed points lie."""
    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


def _chi_squared_cdf(limit: float, degrees: int) -> float:
    shapes = (degrees / 2 + term for term in range(int(limit) + 100))
    return sum(
        math.exp(shape * math.log(limit / 2) - limit / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, dimensions: int, support: float
) -> DataFrame:
    axes = range(dimensions)
    moments = {f"m{axis}": f"vector[{axis}]" for axis in axes}
    for row, column in combinations_with_replacement(axes, 2):
        moments[f"m{row}_{column}"] = f"vector[{row}] * vector[{column}]"
    estimate = ["group", "size", "log_determinant"]
    bands = (
        salted_join(points, estimates, ["group"], ["vector"])
        .groupBy(
            *estimate,
            floor(
                log1p(squared_mahalanobis_distance(dimensions)) * _BINS_PER_LOG_UNIT
            ).alias("band"),
        )
        .agg(
            count("*").alias("points"),
            *[expr(f"sum({term}) as {name}") for name, term in moments.items()],
        )
    )

    # The band in which the wanted number of points is reached counts in part, which also settles ties.
    wanted = col("size") * support
    nearer = F.sum("points").over(Window.partitionBy("group").orderBy("band")) - col(
        "points"
    )
    taken = least(greatest((wanted - nearer) / col("points"), lit(0.0)), lit(1.0))
    means = (
        bands.withColumn("weight", taken / wanted)
        .groupBy(*estimate)
        .agg(*[expr(f"sum(weight * {name}) as {name}") for name in moments])
    )

    # The central part of a normal distribution is narrower than the whole by this factor.
    widening = support / _chi_squared_cdf(
        chi_squared_quantile(support, dimensions), dimensions + 2
    )
    cells = (
        f"{widening}d * (m{min(row, column)}_{max(row, column)} - m{row} * m{column}) + {int(row == column)}"
        for row in axes
        for column in axes
    )
    inverted = _invert_matrix(expr(f"array({', '.join(cells)})"), dimensions)
    return means.withColumn("new", inverted).select(
        "group",
        "size",
        array(*[f"m{axis}" for axis in axes]).alias("centre"),
        col("new.cells").alias("precision"),
        "new.log_determinant",
        (col("new.log_determinant") < col("log_determinant") - _TOLERANCE).alias(
            "improved"
        ),
    )


def _invert_matrix(matrix: Column, dimensions: int) -> Column:
    """``cells`` of the inverse and ``log_determinant`` of a positive definite matrix, by Gauss-Jordan elimination."""

    def eliminate(state: Column, axis: Column) -> Column:
        def at(row: Column, column: Column) -> Column:
            return state["cells"][row * dimensions + column]

        def updated(cell: Column, index: Column) -> Column:
            row = (index / dimensions).cast("int")
            column = index % dimensions
            pivot = at(axis, axis)
            return (
                when((row == axis) & (column == axis), 1 / pivot)
                .when(row == axis, cell / pivot)
                .when(column == axis, -cell / pivot)
                .otherwise(cell - at(row, axis) * at(axis, column) / pivot)
            )

        return state_of(
            transform(state["cells"], updated),
            state["log_determinant"] + log(at(axis, axis)),
        )

    def state_of(cells: Column, log_determinant: Column) -> Column:
        return struct(cells.alias("cells"), log_determinant.alias("log_determinant"))

    return aggregate(
        lit(list(range(dimensions))), state_of(matrix, lit(0.0)), eliminate
    )
