"""Tests comparing spatial search and simplification with brute force on uniform and highly skewed points."""

from collections import defaultdict

import numpy as np
import pytest

from herdline.functions.geometry import GEOMETRY_TYPE
from herdline.operators.spatial.containment import find_containing_shapes
from herdline.operators.spatial.medians import compute_geometric_medians
from herdline.operators.spatial.nearest import find_nearest_neighbours
from herdline.operators.spatial.simplify import simplify_geometries
from herdline.plans import boundaries, herds, inputs
from tests.builders import box, ring
from tests.support import assert_same_rows

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["awkward", "sf0.001", "sf0.01"], indirect=True
)


def pairwise_distances_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the haversine distance from each (lat, lon) point in ``a`` to each point in ``b``."""
    a, b = np.radians(a)[:, None], np.radians(b)[None]
    hav_lat, hav_lon = np.sin((a - b) / 2).transpose(2, 0, 1) ** 2
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(hav_lat + np.cos(a[..., 0]) * np.cos(b[..., 0]) * hav_lon).clip(
                0, 1
            )
        )
    )


def min_mean_distance(points: np.ndarray, weights: np.ndarray) -> float:
    """Estimate the minimum weighted mean distance by coarse-to-fine grid search, also trying the first 50 points."""
    grid_offsets = np.stack(
        np.meshgrid(*[np.linspace(-1, 1, 21)] * 2), axis=-1
    ).reshape(-1, 2)
    centre = points.mean(axis=0)
    width = np.ptp(points, axis=0).max()
    for _ in range(25):
        candidates = np.vstack([centre + grid_offsets * width, points[:50]])
        mean_distances = (
            pairwise_distances_km(candidates, points) @ weights / weights.sum()
        )
        centre = candidates[mean_distances.argmin()]
        width = width / 2
    return mean_distances.min()


def segment_distance(point: complex, start: complex, end: complex) -> float:
    fraction = (
        min(max(((point - start) / (end - start)).real, 0), 1) if start != end else 0
    )
    return abs(point - start - fraction * (end - start))


def douglas_peucker_count(line: list[complex], tolerance: float) -> int:
    distances = [segment_distance(point, line[0], line[-1]) for point in line]
    if max(distances) <= tolerance:
        return 2
    split = distances.index(max(distances))
    return (
        douglas_peucker_count(line[: split + 1], tolerance)
        + douglas_peucker_count(line[split:], tolerance)
        - 1
    )


def make_scattered_points() -> np.ndarray:
    rng = np.random.default_rng(3)
    return np.vstack(
        [
            rng.uniform((30, -120), (48, -75), (400, 2)),
            rng.normal((40, -100), 1e-5, (300, 2)),
            np.tile([(41.0, -99.0)], (300, 1)),
            np.tile([(35.0, -90.0)], (3, 1)),
            rng.uniform((89.9, -180), (90, 180), (20, 2)),
            rng.uniform((-1, 179.9), (1, 180), (20, 2)) * rng.choice([1, -1], (20, 1)),
            [(-60.0, 20.0)],
        ]
    )


@pytest.mark.parametrize(
    "points",
    [
        make_scattered_points(),
        make_scattered_points()[-4:],
        make_scattered_points()[:1],
    ],
    ids=len,
)
def test_nearest_neighbours_match_brute_force(spark, many_partitions, points):
    rows = [
        (point_id, float(lat), float(lon)) for point_id, (lat, lon) in enumerate(points)
    ]
    result_df = find_nearest_neighbours(
        spark.createDataFrame(rows, "key int, y double, x double"), "key", "y", "x", 5
    )
    expected = [
        (point_id, rank, neighbour_id, km)
        for point_id, distances in enumerate(
            pairwise_distances_km(points, points).tolist()
        )
        for rank, (km, neighbour_id) in enumerate(
            sorted((km, n) for n, km in enumerate(distances) if n != point_id)[:5], 1
        )
    ]
    assert_same_rows(result_df, expected)


def test_containing_shapes_match_brute_force(spark):
    rng = np.random.default_rng(4)
    corners = rng.uniform(-3, 3, (150, 2))
    sizes = 10 ** rng.uniform(-7, 0.5, (150, 1))
    boxes = [
        *np.hstack([corners, corners + sizes]).tolist(),
        *[[1.0, 1.0, 2.0, 2.0]] * 50,
        [-179, -80, 179, -2.5],
    ]
    points = [
        *rng.uniform(-4, 4, (300, 2)).tolist(),
        *(corners + sizes / 2).tolist(),
        *corners.tolist(),
    ]
    shapes_df = spark.createDataFrame(
        [(n, [[box(*b)]]) for n, b in enumerate(boxes)],
        f"n int, geometry {GEOMETRY_TYPE}",
    )
    matches = {
        (x, y): [
            n
            for n, (west, south, east, north) in enumerate(boxes)
            if west <= x <= east and south <= y <= north
        ]
        for x, y in points
    }
    result_df = find_containing_shapes(
        spark.createDataFrame(points * 2, "x double, y double"), shapes_df, "n"
    )
    assert_same_rows(
        result_df,
        [(*point, min(box_ids)) for point, box_ids in matches.items() if box_ids],
        tolerance=0,
    )


def assert_medians(result_df, groups: dict) -> None:
    rows = result_df.collect()
    assert sorted(row[0] for row in rows) == sorted(groups)
    for name, lat, lon, mean_km in rows:
        points = np.array(groups[name])[:, :2]
        weights = np.array(groups[name])[:, 2]
        recomputed_km = (
            pairwise_distances_km(np.array([(lat, lon)]), points)
            @ weights
            / weights.sum()
        ).item()
        assert mean_km == pytest.approx(recomputed_km, abs=1e-6)
        assert mean_km <= min_mean_distance(points, weights) * 1.0003 + 2e-4, name


def test_geometric_median_edge_cases(spark):
    rng = np.random.default_rng(5)

    def make_cluster(lat, lon, stddev, count, weight=1.0):
        return [
            (*point, weight)
            for point in rng.normal((lat, lon), stddev, (count, 2)).tolist()
        ]

    groups = {
        "single": [(40.0, -100.0, 5.0)],
        "pair": [(40.0, -100.0, 5.0), (45.0, -90.0, 5.0)],
        "nearly even pair": [(40.0, -100.0, 100.0), (45.0, -90.0, 101.0)],
        "line": [(40.0 + step**2, -100.0, 1.0) for step in range(5)],
        "mean on a point": [(0.0, 0.0, 0.1), (0.0, 1.0, 3.0), (0.0, -3.0, 1.0)],
        "dominant": [*make_cluster(40, -100, 3, 30), (30.0, -80.0, 1e6)],
        "two clusters": make_cluster(40, -100, 0.01, 200)
        + make_cluster(45, -80, 0.01, 200),
        "tilted clusters": make_cluster(40, -100, 0.05, 200)
        + make_cluster(45, -80, 0.05, 200, 1.002),
        "far outlier": make_cluster(40, -100, 0.001, 900) + [(60.0, -150.0, 1.0)],
        "wide": make_cluster(40, -100, 8, 2000),
    }
    rows = [(name, *point) for name, points in groups.items() for point in points] + [
        (None, 1.0, 1.0, 1.0)
    ]
    points_df = spark.createDataFrame(rows, "name string, y double, x double, w double")
    assert_medians(compute_geometric_medians(points_df, "name", "y", "x", "w"), groups)


@parametrize_datasets
def test_geometric_medians_by_state(spark, data_dir):
    groups = defaultdict(list)
    for herd in inputs.herds(spark, data_dir).dropna().collect():
        groups[herd.state_name].append(
            (herd.centroid_lat, herd.centroid_lon, herd.head)
        )
    assert_medians(herds.state_median_centres(spark, data_dir), groups)


@parametrize_datasets
def test_supply_hubs_are_weighted_centroids_of_nearest_counties(spark, data_dir):
    points = inputs.herds(spark, data_dir).toPandas()
    result = (
        herds.supply_hubs(spark, data_dir)
        .toPandas()
        .merge(points, on=["geoid", "head"])
    )
    hubs = result.groupby("hub")[["hub_lat", "hub_lon"]].first()
    assert len(result) == len(points) and list(hubs.index) == list(
        range(min(12, len(points)))
    )
    for _, members in result.groupby("hub"):
        centroid = np.average(
            members[["centroid_lat", "centroid_lon"]], axis=0, weights=members["head"]
        )
        assert np.allclose(members[["hub_lat", "hub_lon"]], centroid, rtol=1e-10)
    offsets = (
        result[["centroid_lat", "centroid_lon"]].to_numpy()[:, None] - hubs.to_numpy()
    )
    assert (
        np.average(
            np.linalg.norm(offsets, axis=2).argmin(axis=1) == result.hub,
            weights=result["head"],
        )
        >= 0.99
    )


def assert_simplified(result_df, shapes_df, tolerance: float) -> None:
    retained_vertices = defaultdict(dict)
    for *ring_key, vertex_no, x, y in result_df.collect():
        retained_vertices[tuple(ring_key)][vertex_no] = complex(x, y)
    rings = {
        (name, polygon_no, ring_no): [complex(*point) for point in points]
        for name, geometry in shapes_df.collect()
        for polygon_no, polygon in enumerate(geometry or [])
        for ring_no, points in enumerate(polygon)
    }
    assert retained_vertices.keys() == rings.keys()
    for key, points in rings.items():
        indices = sorted(retained_vertices[key])
        assert len(indices) >= 4 and indices[0] == 0 and indices[-1] == len(points) - 1
        assert all(retained_vertices[key][i] == points[i] for i in indices)
        for a, b in zip(indices, indices[1:]):
            assert all(
                segment_distance(point, points[a], points[b]) <= tolerance
                for point in points[a:b]
            )
    reference_count = sum(
        max(douglas_peucker_count(points, tolerance), 4) for points in rings.values()
    )
    assert sum(map(len, retained_vertices.values())) <= reference_count * 1.02


@parametrize_datasets
def test_simplifies_region_boundaries(spark, data_dir):
    regions_df = inputs.regions(spark, data_dir).select("caruid", "geometry")
    assert_simplified(
        boundaries.simplified_boundaries(spark, data_dir), regions_df, 250
    )


def test_simplifies_degenerate_rings(spark):
    circle = 100 * np.exp(2j * np.pi * np.arange(3000) / 3000)
    geometries = {
        "circle with a speck": [
            [ring(*zip(circle.real, circle.imag)), box(0, 0, 0.1, 0.1)]
        ],
        "one point": [[ring((5, 5), (5, 5), (5, 5), (5, 5))]],
        "there and back": [
            [ring((0, 0), (50, 0), (50, 0))],
            [ring((0, 0), (20, 0.1), (50, 0), (30, -0.1))],
        ],
        "spike past the end": [[ring((0, 0), (90, 0), (60, 0), (60, 60))]],
        "empty": [],
        "null": None,
    }
    shapes_df = spark.createDataFrame(
        list(geometries.items()), f"name string, geometry {GEOMETRY_TYPE}"
    ).coalesce(1)
    assert_simplified(simplify_geometries(shapes_df, 1.0), shapes_df, 1.0)
