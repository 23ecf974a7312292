"""Read and parse GeoJSON Polygon and MultiPolygon Features. Large datasets should have one Feature per line."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    raise_error,
    to_json,
    transform,
    try_variant_get,
    when,
)

from herdline.functions.geometry import map_rings, vertex, vertices
from herdline.runtime.hints import with_columns_evaluated_once
from herdline.sources.json_text import with_json_object

# Mappings from column name to GeoJSON property. The first entry is the key column.
COUNTY_PROPERTIES = {"geoid": "GEOID", "statefp": "STATEFP", "county_name": "NAME"}
REGION_PROPERTIES = {"caruid": "CARUID", "pruid": "PRUID", "carename": "CARENAME"}


def read_feature_lines(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """Read non-blank lines into a ``feature`` column, from a file or a directory's files matching glob ``names``."""
    lines_df = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=names
    )
    # RFC 8142 sequences put a record separator before every feature.
    features_df = lines_df.select(btrim("value", lit("\x1e\r ")).alias("feature"))
    return features_df.filter(col("feature") != "")


def read_feature_collections(
    spark: SparkSession, path: str, names: str = "*"
) -> DataFrame:
    """Read FeatureCollections into one ``feature`` per row. Files must be small, as one task loads each in full."""
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=names
    )
    parsed_df = with_json_object(
        files_df,
        "parsed",
        col("content").cast("string"),
        "struct<features:array<variant>>",
    )
    error = raise_error(concat("path", lit(" is no FeatureCollection")))
    exploded_df = parsed_df.select(
        explode(coalesce("parsed.features", error)).alias("item")
    )
    return exploded_df.select(to_json("item").alias("feature"))


def parse_features(
    features_df: DataFrame, properties: Mapping[str, str] = COUNTY_PROPERTIES
) -> DataFrame:
    """Parse the ``feature`` JSON into a string column per property and a ``geometry`` column.

    A Polygon becomes a single-polygon geometry. If the input has no ``feature_id`` column, it is taken from each
    feature's numeric ``feature_id`` or ``id`` member. ``problem`` is null for a valid feature, and otherwise
    ``malformed``, ``no_key``, ``no_polygon`` or ``bad_coordinates``.
    """
    property_fields = ",".join(f"`{name}`:string" for name in properties.values())
    schema = (
        f"struct<feature_id:bigint,id:bigint,properties:struct<{property_fields}>,"
        "geometry:struct<type:string,coordinates:variant>>"
    )
    columns = {
        column: col("parsed.properties")[name] for column, name in properties.items()
    }
    if "feature_id" not in features_df.columns:
        columns["feature_id"] = coalesce("parsed.feature_id", "parsed.id")

    has_valid_coordinates = forall(
        vertices("geometry"), lambda point: isnotnull(point.x + point.y)
    )
    problem = (
        when(isnull("parsed"), "malformed")
        .when(isnull(next(iter(properties))), "no_key")
        .when(isnull("geometry"), "no_polygon")
        .when(~coalesce(has_valid_coordinates, lit(False)), "bad_coordinates")
    )
    parsed_df = with_json_object(features_df, "parsed", "feature", schema).withColumns(
        columns
    )
    geometry_df = with_columns_evaluated_once(
        parsed_df, geometry=_build_geometry(col("parsed.geometry"))
    )
    return geometry_df.withColumn("problem", problem).drop("parsed")


def filter_valid_features(parsed_df: DataFrame) -> DataFrame:
    """Return the valid features, dropping their raw JSON."""
    return parsed_df.filter(isnull("problem")).drop("feature", "problem")


def unusable_features(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid features, keeping their raw JSON."""
    return parsed_df.filter(isnotnull("problem")).drop("geometry")


def _build_geometry(raw_geometry: Column) -> Column:
    def parse_coordinates(depth: int) -> Column:
        array_type = "array<" * depth + "double" + ">" * depth
        return coalesce(
            try_variant_get(raw_geometry.coordinates, "$", array_type), array()
        )

    polygons = when(raw_geometry.type == "Polygon", array(parse_coordinates(3))).when(
        raw_geometry.type == "MultiPolygon", parse_coordinates(4)
    )
    return map_rings(
        polygons,
        lambda ring: transform(ring, lambda xy: vertex(get(xy, 0), get(xy, 1))),
    )
