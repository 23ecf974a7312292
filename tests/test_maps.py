"""Test grids against brute-force polygon clipping, and exported GeoJSON against the format specification."""

import itertools
import json
import math
from collections import Counter

import pytest

from herdline import cli
from herdline.jobs import boundary_export
from herdline.plans import herds, inputs
from tests.builders import box, county, table, write_table
from tests.support import assert_same_rows


def area(points):
    return (
        abs(
            sum(
                (a[0] - b[0]) * (a[1] + b[1])
                for a, b in zip(points, points[1:] + points[:1])
            )
        )
        / 2
    )


def clip_polygon(points, axis, limit, side):
    clipped = []
    for a, b in zip(points, points[1:] + points[:1]):
        signed_dist_a, signed_dist_b = side * (a[axis] - limit), side * (
            b[axis] - limit
        )
        clipped += [a] * (signed_dist_a >= 0)
        if signed_dist_a * signed_dist_b < 0:
            clipped.append(
                tuple(
                    p + (q - p) * signed_dist_a / (signed_dist_a - signed_dist_b)
                    for p, q in zip(a, b)
                )
            )
    return clipped


def cell_areas(geometry):
    areas = Counter()
    for polygon in geometry:
        for ring_index, ring in enumerate(polygon):
            cell_ranges = (
                range(math.floor(4 * min(coords)), math.floor(4 * max(coords)) + 1)
                for coords in zip(*ring)
            )
            for column, row in itertools.product(*cell_ranges):
                points = [(4 * x - column, 4 * y - row) for x, y in ring]
                for edge in [(0, 0, 1), (0, 1, -1), (1, 0, 1), (1, 1, -1)]:
                    points = clip_polygon(points, *edge)
                areas[column, row] += area(points) * (-1 if ring_index else 1)
    return areas


@pytest.mark.parametrize("data_dir", ["sf0.01", "awkward"], indirect=True)
def test_cattle_grid_matches_brute_force_clipping(spark, data_dir):
    expected = Counter()
    for row in (
        inputs.herds(spark, data_dir)
        .join(inputs.counties(spark, data_dir), "geoid")
        .collect()
    ):
        areas = cell_areas(row.geometry)
        density = row["head"] / areas.total()
        expected.update(
            {cell: density * overlap_area for cell, overlap_area in areas.items()}
        )
    expected_rows = [
        (*cell, head_count)
        for cell, head_count in expected.items()
        if head_count >= 0.001
    ]
    assert_same_rows(herds.cattle_grid(spark, data_dir), expected_rows, tolerance=1e-6)


def test_exported_rings_follow_geojson_winding_order(spark, tmp_path):
    shell, hole = box(0, 0, 4, 4), box(1, 1, 2, 2)
    counties = [
        county("01001", [shell[::-1], hole], county_name='Doña "Ana"\n'),
        county("01003", county_name=None),
    ]
    write_table(tmp_path / "county_boundaries.parquet", "county_boundaries", counties)
    write_table(tmp_path / "region_boundaries.parquet", "region_boundaries", [])
    for _ in range(2):
        cli.main(["export-boundaries", str(tmp_path), str(tmp_path)])
    lines = sorted(
        line
        for part_file in tmp_path.glob("boundaries/part-*")
        for line in part_file.read_text().splitlines()
    )
    polygon_feature, empty_feature = map(json.loads, lines)
    assert polygon_feature["properties"] == {
        "layer": "county",
        "code": "01001",
        "name": 'Doña "Ana"\n',
    }
    assert [
        list(map(tuple, ring)) for ring in polygon_feature["geometry"]["coordinates"][0]
    ] == [shell, hole[::-1]]
    assert (
        empty_feature["geometry"] is None
        and empty_feature["properties"]["name"] is None
    )


@pytest.mark.parametrize(
    "crs, complaint", [("EPSG:3347", "in degrees"), ("EPSG:1", "unknown")]
)
def test_export_with_wrong_crs_raises_and_writes_nothing(
    spark, tmp_path, crs, complaint
):
    counties_df = table(
        spark, "county_boundaries", [county("01001", [box(0, 0, 1, 1)])]
    )
    with pytest.raises(ValueError, match=complaint):
        boundary_export.run(
            {"county": boundary_export.Layer(counties_df, "geoid", "county_name", crs)},
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())
