"""Spatial queries on the partner country's cattle: distribution, and distances between herds and to the port."""

from pyspark.sql import DataFrame, SparkSession

from herdline.jobs import region_centroids
from herdline.operators.census import counties, herds
from herdline.operators.census.figures import compute_herd_changes
from herdline.operators.spatial.adjacency import detect_hot_spots
from herdline.operators.spatial.boundaries import filter_by_province
from herdline.operators.spatial.grid import allocate_to_grid
from herdline.operators.spatial.medians import compute_geometric_medians
from herdline.operators.spatial.nearest import find_nearest_neighbours
from herdline.plans import inputs


def county_herd_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cattle count and centroid of each county in the contiguous states."""
    return inputs.herds(spark, data_dir)


def county_cattle_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cattle per square kilometre for each county in the contiguous states."""
    return counties.compute_herd_densities(
        inputs.census(spark, data_dir), inputs.counties(spark, data_dir)
    )


def cattle_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate county cattle counts to a 0.25-degree grid, weighted by overlap area."""
    boundaries = counties.filter_contiguous_counties(inputs.counties(spark, data_dir))
    cells = allocate_to_grid(
        counties.get_current_herds(inputs.census(spark, data_dir)),
        boundaries,
        "geoid",
        "head",
        0.25,
    )
    return cells.filter("head >= 0.001")


def state_weighted_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total cattle count and cattle-weighted centroid of each contiguous state."""
    return herds.state_centres(inputs.herds(spark, data_dir))


def state_median_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's cattle-weighted geometric median, the point that minimizes total travel distance."""
    return compute_geometric_medians(
        inputs.herds(spark, data_dir),
        "state_name",
        "centroid_lat",
        "centroid_lon",
        "head",
    )


def state_centre_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each state's weighted centroid shift from 2017 to 2022, to check if one centroid suits all years."""
    changes = compute_herd_changes(inputs.census(spark, data_dir))
    centroids = counties.compute_county_centroids(inputs.counties(spark, data_dir))
    return herds.compute_centre_shifts(changes, centroids, "head_2017", "head_2022")


def state_port_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each state's cattle to the port of entry."""
    return herds.compute_port_distances(inputs.herds(spark, data_dir))


def port_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cattle counts by 100 km distance band from the port of entry, with cumulative totals."""
    return herds.aggregate_by_distance_band(inputs.herds(spark, data_dir))


def region_state_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute direct and via-port distances from each region of the province to each state's weighted centroid."""
    regions = region_centroids.compute_region_centroids(
        filter_by_province(inputs.regions(spark, data_dir))
    )
    return herds.compute_route_distances(
        regions, state_weighted_centroids(spark, data_dir)
    )


def nearest_herd_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's five nearest neighbours, considering only counties with cattle."""
    return find_nearest_neighbours(
        inputs.herds(spark, data_dir), "geoid", "centroid_lat", "centroid_lon", count=5
    )


def cattle_belts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of adjacent counties with at least 30,000 head each, ignoring state borders."""
    return herds.find_cattle_belts(
        inputs.herds(spark, data_dir), inputs.counties(spark, data_dir)
    )


def cattle_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag counties whose neighbourhood has a significantly high (hot spot) or low (cold spot) cattle density."""
    densities = county_cattle_density(spark, data_dir).select("geoid", "head_per_km2")
    return detect_hot_spots(
        densities, inputs.counties(spark, data_dir), "geoid", "head_per_km2"
    )


def supply_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counties with cattle into twelve supply areas with cattle-weighted centroids, ignoring state borders."""
    return herds.cluster_supply_areas(inputs.herds(spark, data_dir))
