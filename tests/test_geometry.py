"""Test areas, centroids, containment and projections against hand-computed and published values."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, inline, lit, struct

from herdline.functions.geometry import GEOMETRY_TYPE, polygon_contains
from herdline.functions.projections import (
    WGS84_CRS,
    Ellipsoid,
    Geographic,
    LambertConic,
    TransverseMercator,
    get_transform_steps,
)
from herdline.functions.sphere import haversine_km
from herdline.operators.spatial import boundaries
from tests.builders import box, ring
from tests.support import assert_same_rows

CLARKE_1866 = Ellipsoid(6378206.4, 1 - math.sqrt(1 - 0.00676866))
NO_AREA = (0.0, None, None)
SHAPES = {
    "square": ([[box(0, 0, 4, 4)]], (16.0, 2.0, 2.0)),
    "triangle": ([[ring((0, 0), (6, 0), (0, 3))]], (9.0, 2.0, 1.0)),
    "hole": ([[box(0, 0, 4, 4), box(1, 1, 2, 2)]], (15.0, 61 / 30, 61 / 30)),
    "two parts": ([[box(0, 0, 2, 2)], [box(10, 0, 11, 1)[::-1]]], (5.0, 2.9, 0.9)),
    "corner": (
        [[ring((0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4))]],
        (7.0, 19 / 14, 19 / 14),
    ),
    "tiny and far": (
        [[box(6e6, 3e6, 6e6 + 0.125, 3e6 + 0.125)]],
        (1 / 64, 6e6 + 0.0625, 3e6 + 0.0625),
    ),
    "line": ([[ring((-100.1, 40.1), (-100.2, 40.3), (-100.4, 40.7))]], NO_AREA),
    "all hole": ([[box(0.1, 0.1, 0.7, 0.3), box(0.1, 0.1, 0.7, 0.3)[::-1]]], NO_AREA),
    "no polygons": ([], NO_AREA),
    "no rings": ([[]], NO_AREA),
    "no vertices": ([[[]]], NO_AREA),
    "null": (None, NO_AREA),
}


def shapes(spark, geometries: dict):
    return spark.createDataFrame(
        list(geometries.items()), f"name string, geometry {GEOMETRY_TYPE}"
    )


def reproject_point(spark, point, source_crs, target_crs):
    points_df = spark.createDataFrame([point], "x double, y double")
    return tuple(boundaries.reproject_points(points_df, source_crs, target_crs).first())


@pytest.mark.parametrize("direction", [1, -1])
def test_areas_and_centroids(spark, direction):
    oriented_geometries = {
        name: geometry
        and [[points[::direction] for points in polygon] for polygon in geometry]
        for name, (geometry, _) in SHAPES.items()
    }
    centroids_df = boundaries.with_centroid(shapes(spark, oriented_geometries)).drop(
        "geometry"
    )
    assert_same_rows(
        centroids_df,
        [(name, *expected) for name, (_, expected) in SHAPES.items()],
        tolerance=1e-12,
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(st.floats(1, 100), min_size=3, max_size=12),
    st.integers(0, 11),
    st.floats(-1e6, 1e6),
)
def test_centroid_ignores_start_vertex_and_duplicates_and_follows_translation(
    spark, radii, start, shift
):
    angle = 2 * math.pi / len(radii)
    star = [
        (radius * math.cos(angle * n), radius * math.sin(angle * n))
        for n, radius in enumerate(radii)
    ]
    variants = {
        "plain": star,
        "rotated": star[start:] + star[:start],
        "repeated": [point for point in star for _ in range(2)],
        "moved": [(x + shift, y - shift) for x, y in star],
    }
    centroids_df = boundaries.with_centroid(
        shapes(spark, {name: [[ring(*points)]] for name, points in variants.items()})
    )
    actual = {row.name: row[2:] for row in centroids_df.collect()}
    area, x, y = actual["plain"]
    assert actual["rotated"] == pytest.approx((area, x, y), abs=1e-9)
    assert actual["repeated"] == pytest.approx((area, x, y), abs=1e-9)
    assert actual["moved"] == pytest.approx((area, x + shift, y - shift), abs=1e-6)


@pytest.mark.parametrize("direction", [1, -1])
def test_polygon_contains_includes_edges_and_excludes_holes(spark, direction):
    polygon = [
        ring((0, 0), (8, 0), (10, 4), (8, 8), (4, 6), (0, 8))[::direction],
        box(2, 2, 4, 4),
    ]
    inside = [
        (1, 1),
        (0, 0),
        (4, 0),
        (9, 2),
        (10, 4),
        (1, 4),
        (1, 6),
        (2, 3),
        (4, 4),
        (0, 8),
        (1, 2),
    ]
    outside = [
        (3, 3),
        (-1, 0),
        (9, 0),
        (-1, 4),
        (11, 4),
        (4, 7),
        (4, 8),
        (-1, 8),
        (0, 9),
        (0, -1),
        (-1, 6),
    ]
    points = inline(
        array(
            *(struct(lit(x).alias("x"), lit(y).alias("y")) for x, y in inside + outside)
        )
    )
    points_df = shapes(spark, {"any": [polygon]}).select(
        col("geometry")[0].alias("polygon"), points
    )
    assert_same_rows(
        points_df.filter(polygon_contains("polygon", col("x"), col("y"))).drop(
            "polygon"
        ),
        inside,
    )


def test_lambert_matches_snyder_worked_example(spark):
    lambert = LambertConic((33, 45), 23, -96, ellipsoid=CLARKE_1866)
    geographic = Geographic(CLARKE_1866)
    assert reproject_point(spark, (-75.0, 35.0), geographic, lambert) == pytest.approx(
        (1_894_410.9, 1_564_649.5), abs=0.1
    )
    assert reproject_point(
        spark, (1_894_410.9, 1_564_649.5), lambert, geographic
    ) == pytest.approx((-75, 35), abs=1e-6)


def test_transverse_mercator_matches_snyder_worked_example(spark):
    mercator = TransverseMercator(-75, 0.9996, ellipsoid=CLARKE_1866)
    geographic = Geographic(CLARKE_1866)
    assert reproject_point(spark, (-73.5, 40.5), geographic, mercator) == pytest.approx(
        (127_106.5, 4_484_124.4), abs=0.1
    )
    assert reproject_point(
        spark, (127_106.5, 4_484_124.4), mercator, geographic
    ) == pytest.approx((-73.5, 40.5), abs=1e-6)


def test_round_trip_through_every_crs_preserves_coordinates(spark):
    grid = [
        (f"{lon} {lat}", float(lon), float(lat))
        for lon in range(-130, -99, 5)
        for lat in range(40, 81, 5)
    ]
    points_df = spark.createDataFrame(grid, "name string, x double, y double")
    crs_codes = [
        WGS84_CRS,
        "EPSG:3400",
        "epsg:3347",
        "EPSG:3400",
        "EPSG:4269",
        WGS84_CRS,
    ]
    for source_crs, target_crs in zip(crs_codes, crs_codes[1:]):
        points_df = boundaries.reproject_points(points_df, source_crs, target_crs)
    assert_same_rows(points_df, grid, tolerance=1e-11)


def test_geometry_reprojection_matches_vertex_reprojection(spark):
    regions_df = shapes(
        spark,
        {
            "a": [[box(46e5, 20e5, 48e5, 22e5), box(47e5, 21e5, 471e4, 211e4)]],
            "b": None,
        },
    )
    vertices_df = boundaries.explode_vertices(
        boundaries.reproject(regions_df, "EPSG:3347", "EPSG:3400")
    )
    assert_same_rows(
        vertices_df,
        boundaries.reproject_points(
            boundaries.explode_vertices(regions_df), "EPSG:3347", "EPSG:3400"
        ),
    )


def test_centroid_is_computed_after_reprojection(spark):
    square_df = shapes(spark, {"square": [[box(46e5, 20e5, 48e5, 22e5)]]})
    after, before = (
        boundaries.locate(square_df, "EPSG:3347", crs).first()
        for crs in ("EPSG:3400", "EPSG:3347")
    )
    assert after[1:] == pytest.approx((52.601207, -114.775013), abs=1e-6)
    assert before.centroid_lat == pytest.approx(52.600366, abs=1e-6)


def test_unknown_crs_raises():
    with pytest.raises(ValueError, match="EPSG:3857"):
        get_transform_steps("EPSG:3857", WGS84_CRS)


def test_spherical_area_and_haversine_distance(spark):
    octant = boundaries.with_surface_area(
        shapes(spark, {"octant": [[box(0, 0, 90, 90)]]})
    ).first()
    assert octant.area_km2 == pytest.approx(math.pi * 6371**2 / 2)
    pairs_df = spark.createDataFrame(
        [(10.0, 20.0, -10.0, -160.0), (0.0, 179.5, 0.0, -179.5), (None, 0.0, 0.0, 0.0)]
    )
    distances = [
        row[0] for row in pairs_df.select(haversine_km(*pairs_df.columns)).collect()
    ]
    assert distances == [
        pytest.approx(math.pi * 6371),
        pytest.approx(math.pi * 6371 / 180),
        None,
    ]
