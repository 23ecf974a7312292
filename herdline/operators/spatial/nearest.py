"""Exact k-nearest neighbours on the sphere, at any distance and for any degree of spatial skew.

1. Points with identical coordinates are grouped into one *site*.
2. Sites are sorted along a Z-order curve. Among a site's neighbours in that order, the distance to the k-th
   closest is an upper bound for its true k nearest, and is used as its *search radius*.
3. Each site searches that radius in a grid whose cells are about as wide: small cells where points are
   dense, large ones where they are sparse.

A site's search radius is at most the diagonal of the smallest Z-order square that contains k other sites. So
only a bounded number of sites search any one cell, and the candidate count is linear in the number of points.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    floor,
    get,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from herdline.functions.sphere import haversine_km, unit_vector
from herdline.operators.joins import salted_join
from herdline.runtime.workspace import checkpoint_table

_AXES = ("x", "y", "z")
_SITE_KEY = ["lat", "lon"]
_UNIT_SPHERE_DIAMETER = 2.0


def find_nearest_neighbours(
    points: DataFrame, key: str, lat: str, lon: str, count: int
) -> DataFrame:
    """Find the ``count`` nearest other points for each point's unique ``key``, breaking ties by smaller key.

    Returns ``key``, a 1-based ``neighbour_rank``, ``neighbour_<key>`` and ``distance_km``.
    """
    points = checkpoint_table(
        points.select(key, lat, lon).toDF("id", *_SITE_KEY).dropna()
    )
    # Keep count + 1 entries, because a site's nearest points include the query point itself.
    sites = checkpoint_table(
        _with_search_radius(_smallest_per_site(points, "id", count + 1, "ids"), count)
    )
    distance = haversine_km("lat", "lon", "other.lat", "other.lon")
    candidates = (
        _find_sites_within_radius(sites)
        .select(*_SITE_KEY, distance.alias("km"), explode("other.ids").alias("id"))
        .select(*_SITE_KEY, struct("km", "id").alias("candidate"))
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate.id != col("id")), 1, count
    )
    return (
        salted_join(
            points,
            _smallest_per_site(candidates, "candidate", count + 1, "nearest"),
            _SITE_KEY,
        )
        .select("id", posexplode(neighbours).alias("position", "neighbour"))
        .select("id", col("position") + 1, "neighbour.id", "neighbour.km")
        .toDF(key, "neighbour_rank", f"neighbour_{key}", "distance_km")
    )


def _smallest_per_site(
    df: DataFrame, value: str, count: int, output_column: str
) -> DataFrame:
    """Collect each site's ``count`` smallest values into a sorted array. Tasks drop the rest before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*_SITE_KEY).orderBy(value))
    return (
        df.withColumn("place", row_number)
        .filter(col("place") <= count)
        .groupBy(*_SITE_KEY)
        .agg(sort_array(collect_list(value)).alias(output_column))
    )


def _with_search_radius(sites: DataFrame, count: int) -> DataFrame:
    """Add each site's unit vector (``at``), search radius as a chord length (``reach``) and grid ``level``."""

    def spread_bits(coordinate: str) -> Column:
        # Parsing binary digits as base 4 interleaves them with zero bits, as needed for a Morton code.
        return conv(F.bin(floor((col(coordinate) + 360) * 2**21)), 4, 10).cast("bigint")

    position = struct(
        *(
            component.alias(axis)
            for axis, component in zip(_AXES, unit_vector(*_SITE_KEY))
        )
    )
    z_order_window = (
        Window.partitionBy("stretch")
        .orderBy("curve", *_SITE_KEY)
        .rowsBetween(-2 * count, 2 * count)
    )
    chord_lengths = sort_array(
        transform("close", lambda other: _chord_length(col("at"), other))
    )
    # Index 0 is the site's distance to itself. The margin ensures that sites exactly on the radius are included.
    radius = (
        coalesce(get(chord_lengths, count), lit(_UNIT_SPHERE_DIAMETER)) * (1 + 1e-9)
        + 1e-15
    )
    return (
        sites.withColumns(
            {"at": position, "curve": spread_bits("lat") * 2 + spread_bits("lon")}
        )
        .repartitionByRange("curve", *_SITE_KEY)
        .withColumn("stretch", spark_partition_id())
        .withColumn("close", collect_list("at").over(z_order_window))
        .select(*sites.columns, "at", radius.alias("reach"))
        .withColumn("level", ceil(log2("reach") / 2).cast("int"))
    )


def _find_sites_within_radius(sites: DataFrame) -> DataFrame:
    """Pair each site with every ``other`` site within its search radius, including itself."""

    def cell_index(coordinate: Column) -> Column:
        return floor(coordinate / F.pow(lit(4), "level"))

    # Safe to collect: chord lengths between 1e-15 and 2 span at most 26 levels.
    levels = [row.level for row in sites.select("level").distinct().collect()]
    position = col("at")
    radius = col("reach")
    other = col("other")
    grid_index = sites.select(
        struct(*_SITE_KEY, "ids", "at").alias("other"),
        explode(lit(levels).cast("array<int>")).alias("level"),
    ).withColumns({axis: cell_index(other.at[axis]) for axis in _AXES})

    probes = sites.drop("ids")
    for axis in _AXES:
        probes = probes.withColumn(
            axis,
            explode(
                sequence(
                    cell_index(position[axis] - radius),
                    cell_index(position[axis] + radius),
                )
            ),
        )
    return salted_join(grid_index, probes, ["level", *_AXES]).filter(
        _chord_length(position, other.at) <= radius
    )


def _chord_length(a: Column, b: Column) -> Column:
    dx, dy, dz = (a[axis] - b[axis] for axis in _AXES)
    return sqrt(dx * dx + dy * dy + dz * dz)
