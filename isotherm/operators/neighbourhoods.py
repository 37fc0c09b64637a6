"""Compute the median over each place's neighbours within a radius, without shuffling pairs of places.

Each row is replicated to its own grid cell and the few cells in range, so shuffle size is linear in
the row count regardless of spatial density. Each cell and day group then contains all the rows
needed for the places located in that cell, called its *centres*.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    shiftright,
    size,
    sort_array,
    struct,
)

from isotherm.functions.columns import with_pushdown_barrier, sum_columns
from isotherm.functions.geo import arc_to_chord_km
from isotherm.operators import grid

_RESULT_SCHEMA = "place_id long, day date, mean_temp double, neighbours long, neighbour_median double"
_CENTRE_BATCH_SIZE = 32


def neighbour_medians(
    means: DataFrame, radius_km: float, cell_capacity: int = 128
) -> DataFrame:
    """Return each ``place_id``, ``day`` and ``mean_temp`` with that day's neighbour count and neighbour median.

    Cells with at most ``cell_capacity`` rows on a day use brute-force comparison. Denser cells
    subdivide their centres until most places are in range of either all or none of each batch.
    """
    chord_km = arc_to_chord_km(radius_km)
    replicated = replicate_to_nearby_cells(means, chord_km).withColumn(
        "values", count("*").over(Window.partitionBy("cell", "day"))
    )
    is_dense = col("values") > cell_capacity

    def compute_cell_medians(cell: pa.Table) -> pa.Table:
        return _subdivided_cell_medians(cell, chord_km)

    dense_medians = (
        replicated.filter(is_dense)
        .groupBy("cell", "day")
        .applyInArrow(compute_cell_medians, _RESULT_SCHEMA)
    )
    return _brute_force_medians(replicated.filter(~is_dense), chord_km).union(
        dense_medians
    )


def replicate_to_nearby_cells(means: DataFrame, chord_km: float) -> DataFrame:
    """Replicate each row to every occupied ``cell`` within ``chord_km`` (at most eight cells)."""
    cell_size_km = 2.5 * chord_km
    places = grid.with_cartesian_coordinates(
        means.select("place_id", "latitude", "longitude").distinct()
    )
    occupied_cells = places.select(
        grid.grid_cell(cell_size_km).alias("cell")
    ).distinct()
    nearby_cells = grid.explode_nearby_cells(
        places, "cell", grid.point_box(), chord_km + grid.TOLERANCE_KM, cell_size_km
    ).join(occupied_cells, "cell")
    cell_members = nearby_cells.select(
        "place_id",
        "cell",
        *grid.AXES,
        (grid.grid_cell(cell_size_km) == col("cell")).alias("is_centre")
    )
    return means.select("place_id", "day", "mean_temp").join(cell_members, "place_id")


def _brute_force_medians(replicated: DataFrame, chord_km: float) -> DataFrame:
    centre = col("centre")
    neighbour_temps = col("around")

    def is_neighbour(other: Column) -> Column:
        squared_distance = sum_columns(
            (other[axis] - centre[axis]) * (other[axis] - centre[axis])
            for axis in grid.AXES
        )
        return (other["place_id"] != centre["place_id"]) & (
            squared_distance <= chord_km**2
        )

    median = (
        sum_columns(
            get(neighbour_temps, shiftright(size(neighbour_temps) - offset, 1))
            for offset in (1, 0)
        )
        / 2
    )
    return (
        replicated.groupBy("cell", "day")
        .agg(
            sort_array(
                collect_list(struct("mean_temp", "place_id", "is_centre", *grid.AXES))
            ).alias("all")
        )
        .select(
            "day",
            "all",
            explode(F.filter("all", lambda place: place["is_centre"])).alias("centre"),
        )
        .withColumn(
            "around", with_pushdown_barrier(F.filter("all", is_neighbour)["mean_temp"])
        )
        .select(
            "centre.place_id",
            "day",
            "centre.mean_temp",
            size(neighbour_temps).cast("long"),
            median,
        )
        .toDF("place_id", "day", "mean_temp", "neighbours", "neighbour_median")
    )


def _subdivided_cell_medians(cell: pa.Table, chord_km: float) -> pa.Table:
    """Compute neighbour medians for a dense cell by subdividing its centres into batches.

    Places are indexed in ``mean_temp`` order. Each batch keeps only the candidates that can affect its medians.
    """
    cell = cell.sort_by("mean_temp")
    values = cell["mean_temp"].to_numpy()
    points = np.column_stack([cell[axis] for axis in grid.AXES])
    all_centres = np.flatnonzero(cell["is_centre"])
    neighbour_counts = np.zeros(len(cell), np.int64)
    medians = np.zeros(len(cell))

    stack = [(all_centres, np.arange(len(cell)), 0)] if len(all_centres) else []
    while stack:
        centres, candidates, trim_count = stack.pop()
        box_min = points[centres].min(axis=0)
        box_max = points[centres].max(axis=0)
        candidates, boundary_count, extra_trim_count = _prune_candidates(
            candidates, points[candidates], box_min, box_max, chord_km
        )
        trim_count += extra_trim_count
        if boundary_count and len(centres) > _CENTRE_BATCH_SIZE:
            sorted_centres = centres[
                points[centres, np.argmax(box_max - box_min)].argsort()
            ]
            stack.extend(
                (half, candidates, trim_count)
                for half in np.array_split(sorted_centres, 2)
            )
            continue
        ranks = (
            ((points[centres, None] - points[candidates]) ** 2).sum(axis=2)
            <= chord_km**2
        ).cumsum(axis=1)
        remaining_counts = ranks[:, -1] - 1
        median_indices = [
            _select_rank_excluding_centre(
                centres, candidates, ranks, (remaining_counts - offset) // 2
            )
            for offset in (1, 0)
        ]
        neighbour_counts[centres], medians[centres] = (
            remaining_counts + 2 * trim_count,
            values[median_indices].mean(axis=0),
        )

    result = cell.select(["place_id", "day", "mean_temp"]).append_column(
        "neighbours", pa.array(neighbour_counts)
    )
    return result.append_column(
        "neighbour_median", pa.array(medians, mask=neighbour_counts == 0)
    ).take(all_centres)


def _prune_candidates(
    candidates: np.ndarray,
    points: np.ndarray,
    box_min: np.ndarray,
    box_max: np.ndarray,
    chord_km: float,
) -> tuple[np.ndarray, int, int]:
    """Return a bounding box's remaining candidates, boundary candidate count and count trimmed from each end.

    Boundary candidates may be in range of only part of the box. Shared candidates are in range of all
    of it, so they are neighbours of every centre. Trimming equal numbers of the lowest and highest
    shared candidates preserves every median, provided the rest outnumber the boundary candidates.
    """
    min_distances = np.linalg.norm(points - points.clip(box_min, box_max), axis=1)
    max_distances = np.linalg.norm(
        np.maximum(points - box_min, box_max - points), axis=1
    )
    keep_mask = min_distances <= chord_km + grid.TOLERANCE_KM
    shared_indices = np.flatnonzero(max_distances < chord_km - grid.TOLERANCE_KM)
    boundary_count = keep_mask.sum() - len(shared_indices)
    trim_count = max(len(shared_indices) - boundary_count - 3, 0) // 2
    keep_mask[shared_indices[:trim_count]] = keep_mask[
        shared_indices[len(shared_indices) - trim_count :]
    ] = False
    return candidates[keep_mask], boundary_count, trim_count


def _select_rank_excluding_centre(
    centres: np.ndarray,
    candidates: np.ndarray,
    ranks: np.ndarray,
    target_ranks: np.ndarray,
) -> np.ndarray:
    """Return the index of each centre's neighbour at the zero-based target rank, excluding the centre itself."""
    at_rank, at_next_rank = (
        candidates[(ranks > target_ranks[:, None] + offset).argmax(axis=1)]
        for offset in (0, 1)
    )
    return np.where(at_rank < centres, at_rank, at_next_rank)
