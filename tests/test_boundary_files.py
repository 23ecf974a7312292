"""Tests for reading boundaries from GeoJSON and Parquet."""

import json

import pytest

from herdline.jobs.boundary_updates import load_feature_files
from herdline.sources.boundary_files import read_boundaries
from herdline.sources.geojson import COUNTY_PROPERTIES
from tests.builders import box, county, feature, table
from tests.support import assert_same_rows

LAND = box(0, 0, 10, 10)[::-1]
LAKE = box(2, 2, 8, 8)
EXCLAVE = box(20, 0, 21, 1)[::-1]


def test_reads_mixed_formats_recursively_and_rejects_unsupported_files(spark, tmp_path):
    base_df = table(
        spark,
        "county_boundaries",
        [county("01001", [LAND]), county("02001", [LAND], statefp=None)],
    )
    base_df.write.partitionBy("statefp").parquet(f"{tmp_path}/base")
    (tmp_path / "a/b").mkdir(parents=True)
    (tmp_path / "a/b/deep.GeoJSON").write_text(
        f'{{"features": [{feature("03001", [LAND])["feature"]}]}}'
    )
    for i in range(25):
        (tmp_path / f"{i}.geojsonl").write_text(feature(str(i), [LAND])["feature"])
    expected = [
        ("01001", "01"),
        *((geoid, None) for geoid in ["02001", "03001", *map(str, range(25))]),
    ]
    assert_same_rows(
        read_boundaries(spark, str(tmp_path), COUNTY_PROPERTIES).select(
            "geoid", "statefp"
        ),
        expected,
    )

    (tmp_path / "a/more.shp").write_bytes(b"any")
    with pytest.raises(ValueError, match="more.shp is neither"):
        read_boundaries(spark, str(tmp_path), COUNTY_PROPERTIES)


def test_geojson_sequence_and_feature_collection_produce_same_rows(spark, tmp_path):
    texts = [
        feature("01001", [LAND, LAKE], statefp="01")["feature"],
        feature("01003", [LAND], [EXCLAVE])["feature"],
    ]
    (tmp_path / "map.geojsons").write_text(
        "".join(f"\x1e{text}\r\n\n" for text in texts)
    )
    (tmp_path / "map.geojson").write_text(
        json.dumps({"features": list(map(json.loads, texts))}, indent=1)
    )
    for path in tmp_path.iterdir():
        actual_df = read_boundaries(spark, str(path), COUNTY_PROPERTIES)
        assert_same_rows(
            actual_df,
            [
                ("01001", "01", None, [[LAND, LAKE]]),
                ("01003", None, None, [[LAND], [EXCLAVE]]),
            ],
        )


def test_invalid_features_raise_in_base_map_but_are_quarantined_in_revisions(
    spark, tmp_path, caplog
):
    # The invalid lines are synthetic test data.
    valid_line = feature("01001", [LAND])["feature"].replace("{", '{"id": 7, ', 1)
    errors_by_line = {
        valid_line[:40]: "malformed",
        valid_line.replace('"GEOID"', '"geoid"'): "no_key",
        valid_line.replace("Polygon", "LineString"): "no_polygon",
        valid_line.replace("Polygon", "MultiPolygon"): "bad_coordinates",
    }
    path = tmp_path / "map.geojsonl"
    path.write_text("\n".join([valid_line, *errors_by_line, valid_line]))
    with pytest.raises(ValueError, match="damaged feature"):
        read_boundaries(spark, str(path), COUNTY_PROPERTIES)

    valid_df = load_feature_files(spark, str(path), str(tmp_path))
    assert_same_rows(
        valid_df.select("feature_id", "geoid", "geometry"), [(7, "01001", [[LAND]])]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unusable_features").select(
            "feature", "problem"
        ),
        errors_by_line.items(),
    )
    assert "features set aside" in caplog.text
