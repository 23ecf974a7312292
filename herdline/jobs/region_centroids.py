"""Compute the centroid of each farm region and write its latitude and longitude to CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from herdline.functions.projections import Crs
from herdline.jobs.reporting import log_schema, report, reported_failure
from herdline.operators.spatial.boundaries import (
    filter_by_province,
    locate,
    validate_crs_units,
)
from herdline.settings import NATIONAL_CRS, PROVINCE, PROVINCIAL_CRS
from herdline.sources.boundary_files import read_boundaries
from herdline.sources.geojson import REGION_PROPERTIES
from herdline.sources.sinks import write_csv


@reported_failure("region centroids")
def run(
    spark: SparkSession,
    boundaries_path: str,
    output_dir: str,
    province: str = PROVINCE,
    stored_in: Crs = NATIONAL_CRS,
    measured_in: Crs = PROVINCIAL_CRS,
) -> DataFrame:
    """Write the centroids of a province's regions to ``<output_dir>/region_centroids`` and return them.

    The region count, codes and names are written to ``<output_dir>/audits``. The job fails if the coordinates
    are not in the units of the source CRS ``stored_in``; GeoJSON is usually in ``EPSG:4326``.
    """
    boundaries_df = read_boundaries(spark, boundaries_path, REGION_PROPERTIES)
    log_schema("the boundary table", boundaries_df)
    regions_df = filter_by_province(boundaries_df, province)
    validate_crs_units(regions_df, stored_in)
    centroids_df = compute_region_centroids(regions_df, stored_in, measured_in)
    output_df = write_csv(centroids_df, f"{output_dir}/region_centroids")
    audits = {
        "regions_found": output_df.agg(count("*").alias("num_regions")),
        "regions": output_df.select("caruid", "carename"),
    }
    report(audits, f"{output_dir}/audits")
    return output_df


def compute_region_centroids(
    regions_df: DataFrame,
    stored_in: Crs = NATIONAL_CRS,
    measured_in: Crs = PROVINCIAL_CRS,
) -> DataFrame:
    """Return each region's code, name and centroid in degrees. The centroid is null if the region has no area."""
    return locate(
        regions_df.select("caruid", "carename", "geometry"), stored_in, measured_in
    )
