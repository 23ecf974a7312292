"""Validate the locations of revised county boundaries and upsert them into the boundary table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from herdline.operators.joins import salted_join
from herdline.operators.rows import latest_per_key, union_all
from herdline.operators.spatial.boundaries import with_centroid
from herdline.operators.spatial.containment import find_containing_shapes
from herdline.runtime.workspace import checkpoint_table


def check_feature_locations(features: DataFrame, counties: DataFrame) -> DataFrame:
    """Compare the declared county of each feature with positive area to the county containing its centroid."""
    centroids = checkpoint_table(
        with_centroid(features)
        .filter(col("area") > 0)
        .select("feature_id", "geoid", "centroid_x", "centroid_y")
        .toDF("feature_id", "claimed_geoid", "x", "y")
        .distinct()
    )
    containing_counties = find_containing_shapes(
        centroids, counties, "geoid"
    ).withColumnRenamed("geoid", "found_geoid")
    geoid_matches = col("found_geoid").eqNullSafe(col("claimed_geoid")).alias("agrees")
    return salted_join(centroids, containing_counties, ["x", "y"], "left").select(
        "feature_id", "claimed_geoid", "found_geoid", geoid_matches
    )


def merge_outlines(counties: DataFrame, features: DataFrame) -> DataFrame:
    """Upsert the latest feature for each ``geoid`` into the county boundary table.

    ``action`` is ``unchanged``, ``updated`` or ``inserted``. A null state or name in the latest feature falls
    back to the county's original value. The result stores those values in ``original``, along with the latest
    ``feature_id`` and ``issued_at``, so it can be passed back in as ``counties``. The merge is idempotent and
    independent of the order in which features are applied.
    """
    attributes = ("statefp", "county_name")
    if "original" not in counties.columns:
        counties = counties.withColumn("original", struct(*attributes))
    revisions = features.select(
        "geoid", *attributes, "geometry", "feature_id", "issued_at"
    )
    versions = union_all([counties, revisions]).select(*revisions.columns, "original")
    # An unrevised boundary is null in both ordering columns, so it sorts before every feature.
    merged = latest_per_key(
        versions, ["geoid"], ("issued_at", "feature_id"), original=F.max("original")
    )
    action = when(isnull("feature_id"), "unchanged").when(
        isnull("original"), "inserted"
    )
    filled_attributes = {
        name: coalesce(name, f"original.{name}") for name in attributes
    }
    return merged.withColumns(
        {**filled_attributes, "action": action.otherwise("updated")}
    )
