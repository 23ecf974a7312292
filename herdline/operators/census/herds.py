"""Spatial analysis of cattle counts: weighted centres, distances, belts and supply areas.

The ``herds`` input has the columns ``geoid``, ``state_name``, ``head``, ``centroid_lat`` and ``centroid_lon``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    degrees,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
)

from herdline.functions.arrays import array_sum
from herdline.functions.sphere import bearing, haversine_km, distance_to_km
from herdline.operators.clustering import weighted_kmeans
from herdline.operators.components import connected_components
from herdline.operators.joins import attach_table_as_array, with_group_aggregates
from herdline.operators.spatial.adjacency import build_adjacency_links
from herdline.runtime.workspace import checkpoint_table
from herdline.settings import PORT_OF_ENTRY, Location

# Shifts below this distance have no meaningful bearing.
_MIN_SHIFT_KM = 0.001


def state_centres(herds: DataFrame) -> DataFrame:
    """Compute the county count, total head and head-weighted mean position for each non-null state."""
    return _aggregate_by_state(
        herds,
        count("*").alias("num_counties"),
        F.sum("head").alias("total_head"),
        _head_weighted_mean("centroid_lat").alias("weighted_lat"),
        _head_weighted_mean("centroid_lon").alias("weighted_lon"),
    )


def compute_centre_shifts(
    changes: DataFrame, centroids: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Compute the distance and compass bearing of each state's centre shift between two head count columns.

    Only counties with a positive count in both columns are included, so a suppressed figure cannot shift the centre.
    """

    def compute_centre(head_column: str) -> list[Column]:
        return [
            _head_weighted_mean("centroid_lat", head_column),
            _head_weighted_mean("centroid_lon", head_column),
        ]

    endpoints = *compute_centre(start_column), *compute_centre(end_column)
    return (
        changes.filter((col(start_column) > 0) & (col(end_column) > 0))
        .join(centroids, "geoid")
        .groupBy(substring("geoid", 1, 2).alias("state_code"))
        .agg(
            count("*").alias("num_counties"),
            haversine_km(*endpoints).alias("shift_km"),
            pmod(degrees(bearing(*endpoints)), lit(360)).alias("bearing"),
        )
        .withColumn("bearing", when(col("shift_km") >= _MIN_SHIFT_KM, col("bearing")))
    )


def compute_port_distances(
    herds: DataFrame, port: Location = PORT_OF_ENTRY
) -> DataFrame:
    """Compute each state's distance to the port: from its centre, as a head-weighted mean, and as a county minimum."""
    return _aggregate_by_state(
        herds.withColumn("km", distance_to_km(port, "centroid_lat", "centroid_lon")),
        distance_to_km(
            port,
            _head_weighted_mean("centroid_lat"),
            _head_weighted_mean("centroid_lon"),
        ).alias("centre_km"),
        _head_weighted_mean("km").alias("mean_km"),
        F.min("km").alias("nearest_km"),
    )


def aggregate_by_distance_band(
    herds: DataFrame, port: Location = PORT_OF_ENTRY, band_km: int = 100
) -> DataFrame:
    """Compute the county count, total head and cumulative head for each non-empty distance band around the port."""
    band_start = (
        floor(distance_to_km(port, "centroid_lat", "centroid_lon") / band_km) * band_km
    )
    bands = herds.groupBy(band_start.cast("int").alias("band_start_km")).agg(
        count("*").alias("num_counties"), F.sum("head").alias("total_head")
    )
    # Great-circle distance is at most 20,016 km, so all bands fit in one small array.
    cumulative_head = array_sum(F.slice("bands.total_head", 1, col("position") + 1))
    return (
        bands.agg(sort_array(collect_list(struct(*bands.columns))).alias("bands"))
        .select("bands", posexplode("bands").alias("position", "band"))
        .select("band.*", cumulative_head.alias("cumulative_head"))
    )


def compute_route_distances(
    regions: DataFrame, centres: DataFrame, port: Location = PORT_OF_ENTRY
) -> DataFrame:
    """Compute the distance from every region centroid to every state centre, both via the port and direct."""
    origins = regions.filter(isnotnull("centroid_lat")).withColumn(
        "region_port_km", distance_to_km(port, "centroid_lat", "centroid_lon")
    )
    states = centres.select("state_name", "weighted_lat", "weighted_lon").withColumn(
        "port_state_km", distance_to_km(port, "weighted_lat", "weighted_lon")
    )
    route_km = col("region_port_km") + col("port_state_km")
    # Cap at the route distance, which floating-point error could exceed when the port lies on the direct path.
    direct_km = least(
        haversine_km("centroid_lat", "centroid_lon", "weighted_lat", "weighted_lon"),
        route_km,
    )
    return (
        attach_table_as_array(origins, checkpoint_table(states), "states")
        .select(*origins.columns, inline("states"))
        .withColumns({"route_km": route_km, "direct_km": direct_km})
        .select(
            "caruid",
            "state_name",
            "region_port_km",
            "port_state_km",
            "route_km",
            "direct_km",
        )
    )


def find_cattle_belts(
    herds: DataFrame, counties: DataFrame, min_head: float = 30_000
) -> DataFrame:
    """Assign each county with at least ``min_head`` to a belt, a connected component of adjacent qualifying counties.

    A belt's id is its smallest ``geoid``. A county with no qualifying neighbours forms its own belt.
    """
    qualifying = checkpoint_table(
        herds.filter(col("head") >= min_head).select("geoid", "head")
    )
    components = connected_components(
        build_adjacency_links(counties.join(qualifying, "geoid", "left_semi"), "geoid")
    )
    labelled = qualifying.join(components.toDF("geoid", "belt"), "geoid", "left")
    return with_group_aggregates(
        checkpoint_table(labelled.withColumn("belt", coalesce("belt", "geoid"))),
        ["belt"],
        F.min("geoid").alias("belt_id"),
        count("*").alias("belt_counties"),
        F.sum("head").alias("belt_head"),
    ).drop("belt", "head")


def cluster_supply_areas(herds: DataFrame, num_hubs: int = 12) -> DataFrame:
    """Cluster counties into ``num_hubs`` supply areas using head-weighted k-means on their centroids, in degrees."""
    points = herds.select(
        "geoid", "head", array("centroid_lat", "centroid_lon").alias("position")
    )
    return weighted_kmeans(points, "position", col("head"), num_hubs).select(
        "geoid",
        "head",
        col("cluster").alias("hub"),
        get("centre", 0).alias("hub_lat"),
        get("centre", 1).alias("hub_lon"),
    )


def _aggregate_by_state(herds: DataFrame, *aggregates: Column) -> DataFrame:
    return herds.filter(isnotnull("state_name")).groupBy("state_name").agg(*aggregates)


def _head_weighted_mean(column: str, head_column: str = "head") -> Column:
    """Return an aggregate expression for the mean of ``column`` weighted by head count."""
    return F.sum(col(column) * col(head_column)) / F.sum(head_column)
