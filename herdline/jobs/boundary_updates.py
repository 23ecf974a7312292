"""Load revised county boundaries from GeoJSON and merge them into the boundary table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, when

from herdline.jobs.reporting import log, reported_failure
from herdline.operators.spatial.boundaries import with_centroid
from herdline.operators.spatial.revisions import merge_outlines
from herdline.runtime.workspace import checkpoint_table
from herdline.sources import geojson
from herdline.sources.sinks import write_parquet


@reported_failure("boundary merge")
def run(counties: DataFrame, features: DataFrame, output_dir: str) -> DataFrame:
    """Write the revised boundaries, with recomputed centroids, to ``<output_dir>/county_boundaries``.

    Returns the written table, which can be passed as ``counties`` to a later run with a different ``output_dir``.
    """
    merged = with_centroid(
        merge_outlines(counties, load_features(features, output_dir))
    )
    boundaries = merged.drop("area").withColumnsRenamed(
        {"centroid_y": "centroid_lat", "centroid_x": "centroid_lon"}
    )
    return write_parquet(boundaries, f"{output_dir}/county_boundaries")


def load_features(features: DataFrame, output_dir: str) -> DataFrame:
    """Parse the GeoJSON strings in the ``feature`` column once and return the valid features as a boundary table.

    Invalid features are quarantined in ``<output_dir>/unusable_features`` with their rejection reason, and their
    counts are logged.
    """
    raw_text_if_invalid = when(isnotnull("problem"), col("feature"))
    parsed = checkpoint_table(
        geojson.parse_features(features).withColumn("feature", raw_text_if_invalid)
    )
    invalid_features = write_parquet(
        geojson.unusable_features(parsed), f"{output_dir}/unusable_features"
    )
    problem_counts = dict(invalid_features.groupBy("problem").agg(count("*")).collect())
    if problem_counts:
        log.warning("features set aside: %s", problem_counts)
    return geojson.filter_valid_features(parsed)


def load_feature_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Read line-delimited GeoJSON files, deduplicate the lines and pass them to ``load_features``."""
    return load_features(geojson.read_feature_lines(spark, path).distinct(), output_dir)
