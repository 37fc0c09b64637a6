"""A 3D Cartesian grid index for proximity searches on the globe.

Rows store their position as ``x``, ``y`` and ``z`` in kilometres. A cell is a struct of three integer
indices. A bounding box is a struct of the minimum and maximum coordinates of a set of points.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from isotherm.functions.clock import floor_div
from isotherm.functions.columns import sum_columns
from isotherm.functions.geo import to_cartesian

AXES = ("x", "y", "z")

# Subdivisions per axis when splitting a dense cell. A power of two keeps the division exact.
SPLIT_FACTOR = 4

# Cells this small are never split, because rounding error makes their points indistinguishable.
MIN_CELL_KM = 1e-7

# Added to every distance threshold so that rounding error never excludes a true match.
TOLERANCE_KM = 1e-9


def position() -> Column:
    """Return the row's latitude and longitude as a struct."""
    return struct("latitude", "longitude")


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z`` columns computed from latitude and longitude."""
    return df.withColumns(to_cartesian(col("latitude"), col("longitude")))


def _axis_struct(axis_fn: Callable[[str], Column]) -> Column:
    return struct(*[axis_fn(axis).alias(axis) for axis in AXES])


def grid_cell(cell_size_km: float) -> Column:
    """Return the grid cell containing the row's position."""
    return _axis_struct(lambda axis: floor(col(axis) / cell_size_km))


def parent_cell(cell: Column) -> Column:
    """Return the cell containing ``cell`` at the next coarser grid level."""
    return _axis_struct(lambda axis: floor_div(cell[axis], SPLIT_FACTOR))


def point_box() -> Column:
    """Return a zero-size bounding box at the row's position."""
    return struct(_axis_struct(col).alias("low"), _axis_struct(col).alias("high"))


def bounding_box() -> Column:
    """Return an aggregate expression for the minimum bounding box of a group."""
    return struct(_axis_struct(F.min).alias("low"), _axis_struct(F.max).alias("high"))


def explode_nearby_cells(
    df: DataFrame, output_col: str, box: Column, radius_km: float, cell_size_km: float
) -> DataFrame:
    """Explode each row by the cells that may contain a point within ``radius_km`` of ``box``, added as ``output_col``."""
    input_cols = df.columns
    for axis in AXES:
        first, last = (
            floor(bound / cell_size_km)
            for bound in (box["low"][axis] - radius_km, box["high"][axis] + radius_km)
        )
        df = df.withColumn(f"cell_{axis}", explode(sequence(first, last)))
    return df.select(
        *input_cols, _axis_struct(lambda axis: col(f"cell_{axis}")).alias(output_col)
    )


def _axis_gap(lower: Column, upper: Column, axis: str) -> Column:
    """Return the gap from the end of ``lower`` to the start of ``upper``; negative if they overlap or are reversed."""
    return upper["low"][axis] - lower["high"][axis]


def min_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return a lower bound on the Euclidean distance between a point in ``box_a`` and a point in ``box_b``."""
    gaps = [
        greatest(_axis_gap(box_a, box_b, axis), _axis_gap(box_b, box_a, axis), lit(0.0))
        for axis in AXES
    ]
    return sqrt(sum_columns(gap * gap for gap in gaps))


def max_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return an upper bound on the Euclidean distance between a point in ``box_a`` and a point in ``box_b``."""
    spans = [
        least(_axis_gap(box_a, box_b, axis), _axis_gap(box_b, box_a, axis))
        for axis in AXES
    ]
    return sqrt(sum_columns(span * span for span in spans))
