"""Tests for proximity search and connected components against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from isotherm.operators.components import connected_components
from isotherm.operators.neighbourhoods import (
    neighbour_medians,
    replicate_to_nearby_cells,
)
from isotherm.operators.proximity import nearest_places
from isotherm.operators.sites import merge_nearby_sites
from isotherm.queries import geography
from isotherm.workspace import session_setting
from tests.builders import make_df, observation, place, read_rows
from tests.sql_comparison import assert_same_rows

CENTRES = [(45.0, 7.0), (-16.0, 179.99), (89.97, 0.0)]


def _haversine_distances(starts, ends) -> np.ndarray:
    start, end = (
        np.radians(np.array(points).reshape(-1, 2)) for points in (starts, ends)
    )
    haversines = np.sin((start[:, None] - end[None, :]) / 2) ** 2
    cos_lat_product = np.outer(np.cos(start[:, 0]), np.cos(end[:, 0]))
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(haversines[..., 0] + cos_lat_product * haversines[..., 1]).clip(
                0, 1
            )
        )
    )


def _random_points(
    rng: random.Random, count: int, degrees: float
) -> list[tuple[float, float]]:
    """Generate random points around a town, the antimeridian and the North Pole."""
    return [
        (
            min(latitude + rng.uniform(-degrees, degrees), 90.0),
            (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for latitude, longitude in CENTRES
        for spread in [180 if latitude > 89 else degrees] * count
    ]


def _connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in components.values()
        }.values()
    }


def _expected_sites(positions: list[tuple[float, float]]) -> list[tuple]:
    counts = Counter(positions)
    points = list(counts)
    edges = [
        (points[i], points[j])
        for i, j in np.argwhere(_haversine_distances(points, points) <= 1)
    ]
    summaries = {
        site: (*min(site), len(site), sum(map(counts.get, site)))
        for site in _connected_components(points, edges)
    }
    return [(*point, *summary) for site, summary in summaries.items() for point in site]


@pytest.mark.parametrize("count, cell_capacity", [(1, 1000), (1, 4), (3, 4)])
def test_nearest_places_are_exact_with_and_without_cell_splitting(
    spark, count, cell_capacity
):
    rng = random.Random(count)
    positions = (
        _random_points(rng, 60, 0.02) + _random_points(rng, 15, 0.3) + CENTRES * 10
    )
    rng.shuffle(positions)
    points = sorted(
        set(_random_points(rng, 50, 0.45) + _random_points(rng, 20, 0.02) + CENTRES)
    )
    distances = _haversine_distances(points, positions)
    expected = [
        (*point, rank, float(row[place_id]))
        for point, row in zip(points, distances)
        for rank, place_id in enumerate(np.argsort(row, kind="stable")[:count], start=1)
        if row[place_id] <= 25
    ]
    actual = nearest_places(
        make_df(
            spark,
            "latitude double, longitude double",
            [{"latitude": lat, "longitude": lon} for lat, lon in points],
        ),
        make_df(
            spark,
            "places",
            [place(i, "", *position) for i, position in enumerate(positions)],
        ),
        25.0,
        count,
        cell_capacity=cell_capacity,
    ).collect()
    assert_same_rows(
        [
            (row.latitude, row.longitude, row.nearness, row.distance_km)
            for row in actual
        ],
        expected,
    )
    town_place_ids = sorted(
        row.place.place_id for row in actual if row[:2] == CENTRES[0]
    )
    assert (
        town_place_ids
        == [i for i, position in enumerate(positions) if position == CENTRES[0]][:count]
    )


def _make_daily_means(spark, positions, values):
    rows = [
        place(i, "", *position, mean_temp=values[i])
        for i, position in enumerate(positions)
    ]
    means = make_df(
        spark,
        "place_id bigint, latitude double, longitude double, mean_temp double",
        rows,
    )
    return means.withColumn("day", lit("2023-01-10").cast("date"))


@pytest.mark.parametrize("cell_capacity", [10_000, 0])
def test_neighbour_medians_match_brute_force(spark, cell_capacity):
    rng = random.Random(6)
    positions = (
        _random_points(rng, 300, 0.02)
        + _random_points(rng, 400, 0.2)
        + _random_points(rng, 10, 3)
        + CENTRES * 3
    )
    values = np.array([round(rng.gauss(0, 5), 1) for _ in positions])
    is_neighbour = (_haversine_distances(positions, positions) <= 25) & ~np.eye(
        len(positions), dtype=bool
    )
    expected = [
        (i, row.sum(), np.median(values[row]) if row.any() else None)
        for i, row in enumerate(is_neighbour)
    ]
    medians = neighbour_medians(
        _make_daily_means(spark, positions, values), 25.0, cell_capacity
    )
    assert_same_rows(
        medians.select("place_id", "neighbours", "neighbour_median").collect(), expected
    )


@pytest.mark.parametrize("count", [1000, 2000])
def test_cell_replication_scales_linearly_for_uniform_points(spark, count):
    rng = random.Random(7)
    points_in_40km_square = [
        (45 + rng.uniform(0, 0.36), 7 + rng.uniform(0, 0.51)) for _ in range(count)
    ]
    assert (
        replicate_to_nearby_cells(
            _make_daily_means(spark, points_in_40km_square, [0.0] * count), 25.0
        ).count()
        <= 8 * count
    )


def test_finds_connected_components_across_small_arrow_batches(spark):
    rng = random.Random(1)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(1500)]
    chain = nodes[:600]
    star = nodes[600:1000]
    sparse = nodes[1000:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *[rng.sample(sparse, 2) for _ in range(300)],
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "200"):
        components_df = connected_components(
            make_df(
                spark,
                "node bigint, other bigint",
                [{"node": a, "other": b} for a, b in edges],
            )
        )
    nodes_by_component = defaultdict(list)
    for node, component in components_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, _connected_components({n for edge in edges for n in edge}, edges))
    )


def test_merge_nearby_sites_query_matches_brute_force(spark, data_dir):
    pairs = [
        (row["latitude"], row["longitude"])
        for row in read_rows(data_dir, "observations")
    ]
    positions = [
        pair
        for pair in pairs
        if None not in pair and abs(pair[0]) <= 90 and abs(pair[1]) <= 180
    ]
    assert_same_rows(
        geography.merge_nearby_sites(spark, data_dir).collect(),
        _expected_sites(positions),
    )


@pytest.mark.parametrize("pair_capacity", [10_000, 2])
def test_merges_sites_transitively_and_separates_adjacent_dense_clusters(
    spark, pair_capacity
):
    rng = random.Random(2)
    chain = [(0.0, (179.5 + 0.00899 * step + 180) % 360 - 180) for step in range(150)]
    just_outside_radius = [(1 + 0.009 * step, 0.0) for step in range(10)]
    clusters = [
        (20 + 0.0116 * cluster + rng.uniform(0, 0.003), rng.uniform(0, 0.003))
        for cluster in range(25)
        for _ in range(15)
    ]
    positions = (
        chain * 2 + just_outside_radius + clusters + _random_points(rng, 120, 0.05)
    )
    rows = [
        observation(latitude=latitude, longitude=longitude)
        for latitude, longitude in positions
    ]
    sites = merge_nearby_sites(
        make_df(spark, "observations", rows), pair_capacity=pair_capacity
    )
    assert_same_rows(sites.collect(), _expected_sites(positions))
