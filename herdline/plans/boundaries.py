"""Queries on farm region and county boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, lit, transform, zeroifnull

from herdline.functions.arrays import array_sum
from herdline.functions.geometry import num_vertices, ring_area
from herdline.functions.projections import WGS84_CRS
from herdline.jobs import boundary_export, boundary_updates, region_centroids
from herdline.operators.census.counties import (
    filter_contiguous_counties,
    select_county_boundaries,
)
from herdline.operators.spatial import boundaries
from herdline.operators.spatial.adjacency import shared_borders
from herdline.operators.spatial.revisions import check_feature_locations
from herdline.operators.spatial.simplify import simplify_geometries
from herdline.plans import inputs
from herdline.runtime.workspace import new_scratch_path
from herdline.settings import NATIONAL_CRS, PROVINCIAL_CRS
from herdline.sources.geojson import parse_features, filter_valid_features
from herdline.sources.sinks import write_csv
from herdline.sources.tables import read_table, table_path

MAP_TOLERANCE_M = 250.0


def region_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the centroid job and return the latitude and longitude of the province's regions, as written to CSV."""
    return region_centroids.run(
        spark,
        table_path(data_dir, "region_boundaries"),
        new_scratch_path(spark, "regions"),
    )


def filter_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes and names of the regions in the default province."""
    return boundaries.filter_by_province(inputs.regions(spark, data_dir)).select(
        "caruid", "carename"
    )


def reproject_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject every vertex of the province's regions from the national to the provincial CRS."""
    regions = boundaries.filter_by_province(inputs.regions(spark, data_dir)).select(
        "caruid", "geometry"
    )
    return boundaries.reproject_points(
        boundaries.explode_vertices(regions), NATIONAL_CRS, PROVINCIAL_CRS
    )


def points_to_latlon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject every vertex of the province's regions from the provincial CRS to WGS84 longitude and latitude."""
    points = boundaries.reproject_points(
        reproject_boundaries(spark, data_dir), PROVINCIAL_CRS, WGS84_CRS
    )
    return points.withColumnsRenamed({"x": "lon", "y": "lat"})


def polygon_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every region's area and centroid in the national CRS (metres), plus the centroid in degrees."""
    centroids = boundaries.with_centroid(inputs.regions(spark, data_dir)).drop(
        "carename", "geometry"
    )
    return boundaries.with_centroid_degrees(centroids, NATIONAL_CRS).withColumnRenamed(
        "area", "area_m2"
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the codes and names of all regions as CSV, and return the written rows."""
    return write_csv(
        inputs.regions(spark, data_dir).drop("geometry"),
        new_scratch_path(spark, "region-names"),
    )


def simplified_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify every region's geometry with a 250-metre tolerance and return the retained vertices."""
    return simplify_geometries(
        inputs.regions(spark, data_dir).select("caruid", "geometry"), MAP_TOLERANCE_M
    )


def boundary_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parts of every region and county, and flag centroids that are missing or outside the geometry."""

    def select_layer(name: str, df: DataFrame, code_col: str) -> DataFrame:
        return df.select(
            lit(name).alias("layer"), col(code_col).alias("code"), "geometry"
        )

    regions = select_layer("region", inputs.regions(spark, data_dir), "caruid")
    return boundaries.audit_geometries(
        regions.union(select_layer("county", inputs.counties(spark, data_dir), "geoid"))
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every county's key and state, with the size and bounding box of its geometry."""
    return boundaries.summarize_geometries(
        select_county_boundaries(inputs.counties(spark, data_dir))
    )


def exclude_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys, states and names of the counties in the contiguous states."""
    return filter_contiguous_counties(inputs.counties(spark, data_dir)).drop("geometry")


def county_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent counties and the length of their shared border in kilometres."""
    return shared_borders(inputs.counties(spark, data_dir), "geoid")


def feature_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each revised boundary is located in the county that its code references."""
    features = filter_valid_features(
        parse_features(read_table(spark, data_dir, "county_features"))
    )
    return check_feature_locations(features, inputs.counties(spark, data_dir))


def boundary_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the revised boundaries into the county table, and return the merge action for each county."""
    features = read_table(spark, data_dir, "county_features")
    merged = boundary_updates.run(
        inputs.counties(spark, data_dir), features, new_scratch_path(spark, "outlines")
    )
    vertex_count = num_vertices("geometry").alias("num_vertices")
    return merged.select(
        "geoid",
        "statefp",
        "action",
        "feature_id",
        vertex_count,
        "centroid_lat",
        "centroid_lon",
    )


def boundary_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export regions and counties as GeoJSON in degrees, and return each feature's size, bounds and signed area."""
    layers = boundary_export.build_standard_layers(
        inputs.regions(spark, data_dir), inputs.counties(spark, data_dir)
    )
    exported = boundary_export.run(layers, new_scratch_path(spark, "map"))
    signed_area = zeroifnull(array_sum(transform(flatten("geometry"), ring_area)))
    summary = boundaries.summarize_geometries(
        exported.withColumn("signed_area", signed_area)
    )
    return summary.select(
        *summary.drop("signed_area", "num_polygons", "num_rings").columns, "signed_area"
    )
