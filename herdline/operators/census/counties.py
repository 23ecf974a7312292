"""Join census figures with county boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, try_divide, when

from herdline.functions.text import published_number
from herdline.operators.census.figures import (
    REVISION_ORDER,
    Statistic,
    filter_by_statistic,
    with_geoid,
)
from herdline.operators.joins import fanout_join
from herdline.operators.rows import exclude_codes, latest_per_key
from herdline.operators.spatial.boundaries import with_centroid, with_surface_area
from herdline.runtime.workspace import materialize_with_row_ids
from herdline.settings import COUNTY_CATTLE_TOTAL, NON_CONTIGUOUS_STATE_FIPS

_FIGURE_COLUMNS = ("state_name", "state_ansi", "county_ansi", "value")


def filter_contiguous_counties(
    counties: DataFrame, excluded_states: Sequence[str] = NON_CONTIGUOUS_STATE_FIPS
) -> DataFrame:
    """Drop counties in ``excluded_states``. Counties with an unknown state are kept."""
    return exclude_codes(counties, "statefp", excluded_states)


def select_county_boundaries(counties: DataFrame) -> DataFrame:
    """Select the boundary columns included in the joined table."""
    return counties.select("geoid", "statefp", "geometry")


def join_inventory(
    boundaries: DataFrame, inventory: DataFrame, records_per_task: int = 20_000
) -> DataFrame:
    """Inner-join inventory records to their county's columns in ``boundaries`` on ``geoid``.

    Both sides grow with the data, so neither has a broadcast hint. The join can attach a large geometry to a narrow
    record, so tasks are sized by record count rather than input size. A county with more than ``records_per_task``
    records is split across tasks, even if the records are identical.
    """
    figures = materialize_with_row_ids(inventory.select("geoid", *_FIGURE_COLUMNS))
    return fanout_join(figures, boundaries, ["geoid"], records_per_task).select(
        *boundaries.columns, *_FIGURE_COLUMNS
    )


def audit_inventory_join(
    records: DataFrame,
    counties: DataFrame,
    statistic: Statistic = COUNTY_CATTLE_TOTAL,
    excluded_states: Sequence[str] = NON_CONTIGUOUS_STATE_FIPS,
) -> DataFrame:
    """Report whether an inner join would match, drop or duplicate each ``geoid`` found on either side."""
    figure_counts = (
        with_geoid(filter_by_statistic(records, statistic))
        .filter(isnotnull("geoid"))
        .groupBy("geoid")
        .agg(
            count("*").alias("num_figures"),
            count(published_number("value")).alias("num_numeric"),
        )
    )
    status = (
        when(isnull("has_boundary"), "no_boundary")
        .when(col("statefp").isin(*excluded_states), "outlying")
        .when(col("num_figures") == 0, "no_figure")
        .when(col("num_numeric") == 0, "not_numeric")
        .when(col("num_numeric") > 1, "multiplied")
        .otherwise("matched")
    )
    return (
        figure_counts.join(
            counties.withColumn("has_boundary", lit(True)), "geoid", "full"
        )
        .fillna(0, ["num_figures", "num_numeric"])
        .select("geoid", "num_figures", "num_numeric", status.alias("status"))
    )


def get_current_herds(
    records: DataFrame, statistic: Statistic = COUNTY_CATTLE_TOTAL
) -> DataFrame:
    """Return each county's latest ``head`` count, keeping only positive numeric values.

    There is no fallback to an earlier version if the latest one is suppressed.
    """
    versions = with_geoid(filter_by_statistic(records, statistic)).filter(
        isnotnull("geoid")
    )
    projected = versions.select("geoid", "state_name", "value", *REVISION_ORDER)
    return (
        latest_per_key(projected, ["geoid"], REVISION_ORDER)
        .select("geoid", "state_name", published_number("value").alias("head"))
        .filter(col("head") > 0)
    )


def compute_county_centroids(counties: DataFrame) -> DataFrame:
    """Compute ``centroid_lat`` and ``centroid_lon`` for each contiguous county with a positive area."""
    return _with_area_and_centroid(counties).select(
        "geoid",
        col("centroid_y").alias("centroid_lat"),
        col("centroid_x").alias("centroid_lon"),
    )


def compute_herd_locations(records: DataFrame, counties: DataFrame) -> DataFrame:
    """Join each contiguous county's current head count to its boundary centroid, in degrees."""
    return get_current_herds(records).join(compute_county_centroids(counties), "geoid")


def compute_herd_densities(records: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute the current head count, area and head per square kilometre for each contiguous county."""
    areas = with_surface_area(_with_area_and_centroid(counties)).select(
        "geoid", "area_km2"
    )
    density = try_divide("head", "area_km2").alias("head_per_km2")
    return (
        get_current_herds(records)
        .join(areas, "geoid")
        .select("geoid", "head", "area_km2", density)
    )


def _with_area_and_centroid(counties: DataFrame) -> DataFrame:
    return with_centroid(filter_contiguous_counties(counties)).filter(col("area") > 0)
