"""Single-linkage clustering of observation coordinates into sites.

Grid cells are small enough that all points in a cell are within the link distance of each other. A site
is then a connected component of cells, and points are compared only to decide whether two cells are linked.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from isotherm.functions.columns import sum_columns
from isotherm.functions.geo import (
    EARTH_RADIUS_KM,
    arc_to_chord_km,
    distance_km,
    is_valid_coordinate,
)
from isotherm.operators import grid
from isotherm.operators.components import connected_components
from isotherm.operators.skew import salted_join
from isotherm.workspace import checkpoint

_BITS_PER_AXIS = 21


def merge_nearby_sites(
    observations: DataFrame, link_km: float = 1.0, pair_capacity: int = 1024
) -> DataFrame:
    """Assign each distinct point to a site: the cluster of points reachable in hops of at most ``link_km``.

    A site is identified by its southernmost point, with ties going to the westernmost. Two cells are compared
    point by point only if that takes at most ``pair_capacity`` comparisons, and are subdivided otherwise.
    """
    cell_size_km = (arc_to_chord_km(link_km) - grid.TOLERANCE_KM) / math.sqrt(3)
    if cell_size_km * (2 ** (_BITS_PER_AXIS - 1) - 1) < EARTH_RADIUS_KM:
        raise ValueError(
            f"A link of {link_km} km is too short to number the cells it needs"
        )
    by_position = observations.filter(
        is_valid_coordinate(col("latitude"), col("longitude"))
    ).groupBy("latitude", "longitude")
    points = checkpoint(
        grid.with_cartesian_coordinates(
            by_position.agg(count("*").alias("readings"))
        ).withColumn("node", _encode_cell_id(grid.grid_cell(cell_size_km)))
    )

    components = connected_components(
        _find_cell_edges(points, cell_size_km, link_km, pair_capacity)
    )
    members = salted_join(
        points, components, ["node"], ["latitude", "longitude"], "left"
    ).select(
        "latitude", "longitude", "readings", coalesce("component", "node").alias("site")
    )
    members = checkpoint(members)
    representative = F.min(grid.position())
    sites = members.groupBy("site").agg(
        representative["latitude"].alias("site_latitude"),
        representative["longitude"].alias("site_longitude"),
        count("*").alias("site_points"),
        F.sum("readings").alias("site_readings"),
    )
    return salted_join(
        members.drop("readings"), sites, ["site"], ["latitude", "longitude"]
    ).drop("site")


def _encode_cell_id(cell: Column) -> Column:
    """Pack a cell's coordinates into a unique integer ID."""
    return sum_columns(
        cell[axis] * 2 ** (_BITS_PER_AXIS * index)
        for index, axis in enumerate(grid.AXES)
    )


def _summarize_cells(points: DataFrame, cell_size_km: float, alias: str) -> DataFrame:
    """Return one struct named ``alias`` per non-empty cell, with its point count, bounding box and a sample point."""
    summaries = points.groupBy("node", grid.grid_cell(cell_size_km).alias("cell")).agg(
        count("*").alias("points"),
        grid.bounding_box().alias("box"),
        F.min(grid.position()).alias("sample"),
    )
    return summaries.select(
        struct("*").alias(alias), grid.parent_cell(col("cell")).alias(f"{alias}_within")
    )


def _find_cell_edges(
    points: DataFrame, cell_size_km: float, link_km: float, pair_capacity: int
) -> DataFrame:
    """Return the edges (``node``, ``other``) between cells that have points at most ``link_km`` apart.

    The grid geometry bounds the number of neighbours per cell. Most candidate pairs are resolved
    immediately, because their bounding boxes are too far apart or their sample points are linked.
    Of the rest, small pairs are compared point by point, and dense ones are subdivided.
    """
    search_radius = arc_to_chord_km(link_km) + grid.TOLERANCE_KM
    left, right = col("one"), col("other")
    edge_cols = [left["node"].alias("node"), right["node"].alias("other")]
    pairs = (
        grid.explode_nearby_cells(
            _summarize_cells(points, cell_size_km, "one"),
            "other_within",
            left["box"],
            search_radius,
            cell_size_km * grid.SPLIT_FACTOR,
        )
        .hint("merge")
        .join(_summarize_cells(points, cell_size_km, "other"), "other_within")
        .filter(left["node"] < right["node"])
    )
    edges = []
    while True:
        samples_linked = (
            distance_km(left["sample"], right["sample"]) <= link_km
        ).alias("linked")
        candidates = pairs.filter(
            grid.min_box_distance(left["box"], right["box"]) <= search_radius
        )
        comparisons = left["points"].cast("double") * right["points"]
        is_small = (comparisons <= pair_capacity) | lit(cell_size_km < grid.MIN_CELL_KM)
        cell_cols = [
            left["cell"].alias("one_within"),
            right["cell"].alias("other_within"),
        ]
        classified = checkpoint(
            candidates.select(
                *edge_cols, *cell_cols, samples_linked, is_small.alias("small")
            )
        )

        sample_edges = classified.filter("linked").select("node", "other")
        unresolved = classified.filter(~col("linked"))
        pairwise_edges = _filter_linked_cell_pairs(
            unresolved.filter("small"), points, cell_size_km, link_km
        )
        edges.append(checkpoint(sample_edges.union(pairwise_edges).distinct()))
        dense_pairs = unresolved.filter(~col("small"))
        if dense_pairs.isEmpty():
            return reduce(DataFrame.union, edges)

        cell_size_km /= grid.SPLIT_FACTOR
        pairs = (
            dense_pairs.join(edges[-1], ["node", "other"], "left_anti")
            .select("one_within", "other_within")
            .join(_summarize_cells(points, cell_size_km, "one"), "one_within")
            .join(_summarize_cells(points, cell_size_km, "other"), "other_within")
        )


def _filter_linked_cell_pairs(
    cell_pairs: DataFrame, points: DataFrame, cell_size_km: float, link_km: float
) -> DataFrame:
    """Keep the cell pairs where any point in one cell is within ``link_km`` of a point in the other."""
    cell_points = points.select(grid.grid_cell(cell_size_km), grid.position())
    point_pairs = cell_pairs
    for cell_col, point_col in (
        ("one_within", "one_point"),
        ("other_within", "other_point"),
    ):
        point_pairs = salted_join(
            cell_points.toDF(cell_col, point_col), point_pairs, [cell_col], [point_col]
        )
    return point_pairs.filter(
        distance_km(col("one_point"), col("other_point")) <= link_km
    ).select("node", "other")
