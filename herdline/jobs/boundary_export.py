"""Export boundary layers as GeoJSON in WGS 84, regardless of each layer's source CRS."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct, to_json, transform, when

from herdline.functions import geometry
from herdline.functions.projections import WGS84_CRS, Crs
from herdline.jobs.reporting import reported_failure
from herdline.operators.spatial.boundaries import (
    reproject,
    validate_crs_units,
    with_centroid,
)
from herdline.settings import NATIONAL_CRS
from herdline.sources import geojson
from herdline.sources.sinks import write_lines

_PROPERTIES = ("layer", "code", "name")


class Layer(NamedTuple):
    """A DataFrame with a ``geometry`` column in ``crs``, plus the names of its code and name columns."""

    shapes: DataFrame
    code: str
    name: str
    crs: Crs


def build_standard_layers(
    regions: DataFrame, counties: DataFrame, regions_crs: Crs = NATIONAL_CRS
) -> dict[str, Layer]:
    """Build the farm region and county layers. County geometries are already in WGS 84."""
    return {
        "region": Layer(regions, "caruid", "carename", regions_crs),
        "county": Layer(counties, "geoid", "county_name", WGS84_CRS),
    }


@reported_failure("boundary export")
def run(layers: Mapping[str, Layer], output_dir: str) -> DataFrame:
    """Write one Feature per line to ``<output_dir>/boundaries`` and return the features read back from that path.

    Geometries are written as MultiPolygons with counterclockwise shells and clockwise holes, per the GeoJSON spec.
    Zero-area shapes get a null geometry. Nothing is written if a layer's CRS is unknown or does not match its
    coordinates.
    """
    for layer in layers.values():
        validate_crs_units(layer.shapes, layer.crs)
    features = reduce(
        DataFrame.union,
        (_to_geojson_lines(name, layer) for name, layer in layers.items()),
    )
    written_features = write_lines(features, f"{output_dir}/boundaries").toDF("feature")
    return geojson.parse_features(
        written_features, {name: name for name in _PROPERTIES}
    ).select(*_PROPERTIES, "geometry")


def _to_geojson_lines(layer_name: str, layer: Layer) -> DataFrame:
    shapes = layer.shapes.select(
        lit(layer_name), layer.code, layer.name, "geometry"
    ).toDF(*_PROPERTIES, "geometry")
    oriented = geometry.orient_rings("geometry")
    coordinates = geometry.map_rings(
        oriented, lambda ring: transform(ring, lambda point: array(point.x, point.y))
    )
    multipolygon = struct(
        lit("MultiPolygon").alias("type"), coordinates.alias("coordinates")
    )
    feature = struct(
        lit("Feature").alias("type"),
        struct(*_PROPERTIES).alias("properties"),
        when(col("area") > 0, multipolygon).alias("geometry"),
    )
    wgs84_shapes = reproject(with_centroid(shapes), layer.crs, WGS84_CRS)
    return wgs84_shapes.select(
        to_json(feature, {"ignoreNullFields": "false"}).alias("value")
    )
