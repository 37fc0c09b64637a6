"""Nearest-neighbour search from points to places.

Both inputs need ``latitude`` and ``longitude``, and places also need a ``place_id``. Each point
probes only the surrounding grid cells, so the spatial joins run as equi-joins.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, row_number, struct, when

from isotherm.functions.geo import arc_to_chord_km, distance_km
from isotherm.operators import grid
from isotherm.operators.skew import salted_join
from isotherm.workspace import checkpoint


def nearest_places(
    points: DataFrame,
    places: DataFrame,
    radius_km: float,
    k: int = 1,
    same: Sequence[str] = (),
    cell_capacity: int = 64,
) -> DataFrame:
    """Join each point to its ``k`` nearest places within ``radius_km``, breaking ties by smallest ``place_id``.

    Adds the ``place`` struct, ``distance_km`` and the ``nearness`` rank (1 is nearest). Points must
    be distinct rows. ``same`` lists additional join keys on which points and places must match.

    Cells with at most ``cell_capacity`` places are searched exhaustively. Denser cells are subdivided,
    and a cell is pruned once another is guaranteed to contain ``k`` closer places. The result is
    exact, and a dense cluster costs a few extra iterations instead of an all-pairs comparison.
    """
    search_radius_km = arc_to_chord_km(radius_km) + grid.TOLERANCE_KM
    point_cols = points.columns
    targets = checkpoint(_candidate_places(places, same, k))
    is_dense = col("place_count") > max(cell_capacity, k)

    def join_on_cell(probe_df: DataFrame, cell_df: DataFrame) -> DataFrame:
        return salted_join(probe_df, cell_df, [*same, "cell"], point_cols)

    def find_candidates(probe_df: DataFrame, size_km: float) -> DataFrame:
        cell_members = targets.select(
            *same, "place", grid.grid_cell(size_km).alias("cell")
        )
        return join_on_cell(probe_df, cell_members).select(*point_cols, "place")

    cell_size_km = 2 * search_radius_km
    probes = _explode_to_probe_cells(points, search_radius_km)
    candidates = []
    while (
        cell_size_km > grid.MIN_CELL_KM
        and not _summarize_cells(targets, same, cell_size_km).filter(is_dense).isEmpty()
    ):
        candidate_cells = checkpoint(
            _prune_candidate_cells(
                join_on_cell(probes, _summarize_cells(targets, same, cell_size_km)),
                point_cols,
                k,
                search_radius_km,
            )
        )
        candidates.append(
            find_candidates(candidate_cells.filter(~is_dense), cell_size_km)
        )
        cell_size_km /= grid.SPLIT_FACTOR
        child_cells = _summarize_cells(targets, same, cell_size_km).select(
            *same,
            grid.parent_cell(col("cell")).alias("cell"),
            col("cell").alias("part")
        )
        probes = join_on_cell(candidate_cells.filter(is_dense), child_cells).select(
            *point_cols, "point_box", col("part").alias("cell")
        )
    candidates.append(find_candidates(probes, cell_size_km))

    return (
        reduce(DataFrame.union, candidates)
        .withColumn("distance_km", distance_km(grid.position(), col("place")))
        .filter(col("distance_km") <= radius_km)
        .withColumn(
            "nearness",
            row_number().over(
                Window.partitionBy(point_cols).orderBy("distance_km", "place.place_id")
            ),
        )
        .filter(col("nearness") <= k)
    )


def with_nearby_groups(
    points: DataFrame, places: DataFrame, radius_km: float, group_col: str
) -> DataFrame:
    """Return one row per point and distinct ``group_col`` value among the places in nearby cells.

    Points are joined to cell summaries rather than individual places, so the result is a superset
    of the values found within ``radius_km``.
    """
    search_radius_km = arc_to_chord_km(radius_km) + grid.TOLERANCE_KM
    cell_summaries = _summarize_cells(
        grid.with_cartesian_coordinates(places), [group_col], 2 * search_radius_km
    )
    point_cells = salted_join(
        _explode_to_probe_cells(points, search_radius_km),
        cell_summaries,
        ["cell"],
        points.columns,
    )
    in_range = point_cells.filter(
        grid.min_box_distance(col("point_box"), col("box")) <= search_radius_km
    )
    return in_range.select(*points.columns, group_col).distinct()


def _candidate_places(places: DataFrame, same: Sequence[str], k: int) -> DataFrame:
    """Keep the first ``k`` places by id per position and ``same`` key, since no others can rank in the top ``k``."""
    rank = row_number().over(
        Window.partitionBy(*same, "latitude", "longitude").orderBy("place_id")
    )
    candidates = places.withColumn("rank", rank).filter(col("rank") <= k)
    place = struct(*[name for name in places.columns if name not in same])
    return grid.with_cartesian_coordinates(candidates).select(
        *same, place.alias("place"), *grid.AXES
    )


def _explode_to_probe_cells(points: DataFrame, search_radius_km: float) -> DataFrame:
    """Explode each point to one row per in-range cell of size ``2 * search_radius_km`` (typically eight)."""
    points_with_box = grid.with_cartesian_coordinates(points).select(
        *points.columns, grid.point_box().alias("point_box")
    )
    return grid.explode_nearby_cells(
        points_with_box,
        "cell",
        col("point_box"),
        search_radius_km,
        2 * search_radius_km,
    )


def _summarize_cells(
    targets: DataFrame, same: Sequence[str], cell_size_km: float
) -> DataFrame:
    grouped = targets.groupBy(*same, grid.grid_cell(cell_size_km).alias("cell"))
    return grouped.agg(
        count("*").alias("place_count"), grid.bounding_box().alias("box")
    )


def _prune_candidate_cells(
    point_cells: DataFrame, point_cols: Sequence[str], k: int, search_radius_km: float
) -> DataFrame:
    """Keep only the cells that could contain one of each point's ``k`` nearest places."""
    boxes = col("point_box"), col("box")
    kth_distance_bound = when(
        col("place_count") >= k, grid.max_box_distance(*boxes) + grid.TOLERANCE_KM
    )
    return (
        point_cells.filter(grid.min_box_distance(*boxes) <= search_radius_km)
        .withColumn(
            "limit",
            least(
                F.min(kth_distance_bound).over(Window.partitionBy(*point_cols)),
                lit(search_radius_km),
            ),
        )
        .filter(grid.min_box_distance(*boxes) <= col("limit"))
        .drop("box", "limit")
    )
