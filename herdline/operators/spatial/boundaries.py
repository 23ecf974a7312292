"""Reproject, measure and validate tables with a ``geometry`` column. None of these operations shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    inline,
    isnull,
    posexplode,
    radians,
    sin,
    transform,
    when,
)

from herdline.functions import geometry
from herdline.functions.projections import (
    WGS84_CRS,
    Crs,
    Step,
    get_transform_steps,
    is_geographic_crs,
)
from herdline.functions.sphere import EARTH_RADIUS_KM
from herdline.runtime.hints import with_columns_evaluated_once
from herdline.settings import PROVINCE


def filter_by_province(regions: DataFrame, province: str = PROVINCE) -> DataFrame:
    """Return the regions whose province code exactly matches the given string."""
    return regions.filter(col("pruid") == province)


def explode_rings(shapes: DataFrame) -> DataFrame:
    """Return one row per ``ring``, with its 0-based ``polygon_no`` and ``ring_no``."""
    return (
        shapes.select("*", posexplode("geometry").alias("polygon_no", "polygon"))
        .select("*", posexplode("polygon").alias("ring_no", "ring"))
        .drop("geometry", "polygon")
    )


def explode_vertices(shapes: DataFrame) -> DataFrame:
    """Return one row per stored vertex, with ``x``, ``y`` and its 0-based polygon, ring and vertex indices."""
    points = explode_rings(shapes).select(
        "*", posexplode("ring").alias("vertex_no", "vertex")
    )
    return points.select("*", "vertex.*").drop("ring", "vertex")


def validate_crs_units(shapes: DataFrame, crs: Crs) -> None:
    """Raise ``ValueError`` if the coordinates are in degrees but ``crs`` uses metres, or vice versa.

    Coordinates are assumed to be degrees if every vertex is within longitude and latitude range, since no real
    projected dataset lies entirely within 360 m of its origin.
    """
    points = shapes.select(inline(geometry.vertices("geometry")))
    in_degrees = points.filter((F.abs("x") > 360) | (F.abs("y") > 90)).isEmpty()
    if in_degrees != is_geographic_crs(crs) and not points.isEmpty():
        detected_units = f"degrees, as in {WGS84_CRS}" if in_degrees else "map metres"
        raise ValueError(
            f"the boundaries are in {detected_units}, so they cannot be in {crs}; state their coordinate system"
        )


def reproject(shapes: DataFrame, source_crs: Crs, target_crs: Crs) -> DataFrame:
    """Reproject every vertex of the geometries to another CRS."""

    def apply_step(step: Step, ring: Column) -> Column:
        return transform(ring, lambda point: geometry.vertex(*step(point.x, point.y)))

    def reproject_ring(ring: Column) -> Column:
        for step in get_transform_steps(source_crs, target_crs):
            ring = apply_step(step, ring)
        return ring

    return shapes.withColumn("geometry", geometry.map_rings("geometry", reproject_ring))


def reproject_points(
    points: DataFrame, source_crs: Crs, target_crs: Crs, x: str = "x", y: str = "y"
) -> DataFrame:
    """Reproject a pair of coordinate columns to another CRS, overwriting both columns."""
    for step in get_transform_steps(source_crs, target_crs):
        points = points.withColumns(dict(zip((x, y), step(col(x), col(y)))))
    # Otherwise predicate pushdown would inline the whole chain of steps into a filter as one huge expression.
    reprojected = with_columns_evaluated_once(points, _x=col(x), _y=col(y))
    return reprojected.withColumns({x: col("_x"), y: col("_y")}).drop("_x", "_y")


def with_centroid(shapes: DataFrame) -> DataFrame:
    """Add the planar ``area``, ``centroid_x`` and ``centroid_y`` in the geometry's own CRS.

    A centroid may lie outside its shape. A null, empty or degenerate shape has area 0 and no centroid.
    """
    measures = inline(array(geometry.area_centroid("geometry")))
    return shapes.select("*", measures.alias("area", "centroid_x", "centroid_y"))


def with_centroid_degrees(centroids: DataFrame, crs: Crs) -> DataFrame:
    """Add ``centroid_lat`` and ``centroid_lon`` by reprojecting the planar centroid from ``crs``."""
    copied = centroids.withColumns(
        {"centroid_lat": col("centroid_y"), "centroid_lon": col("centroid_x")}
    )
    return reproject_points(copied, crs, WGS84_CRS, x="centroid_lon", y="centroid_lat")


def locate(shapes: DataFrame, source_crs: Crs, centroid_crs: Crs) -> DataFrame:
    """Replace the geometry with its centroid in degrees, computed after reprojecting to ``centroid_crs``.

    The order matters: no projection preserves both shape and area, so computing the centroid before
    reprojecting shifts it, by about 100 m for a region 200 km across.
    """
    centroids = with_centroid_degrees(
        with_centroid(reproject(shapes, source_crs, centroid_crs)), centroid_crs
    )
    return centroids.drop("geometry", "area", "centroid_x", "centroid_y")


def with_surface_area(shapes: DataFrame) -> DataFrame:
    """Add ``area_km2`` to shapes in degrees, using the spherical cylindrical equal-area projection."""

    def project_equal_area(point: Column) -> Column:
        return geometry.vertex(radians(point.x), sin(radians(point.y)))

    projected = geometry.map_rings(
        "geometry", lambda ring: transform(ring, project_equal_area)
    )
    return shapes.withColumn(
        "area_km2", geometry.area_centroid(projected).area * EARTH_RADIUS_KM**2
    )


def summarize_geometries(shapes: DataFrame) -> DataFrame:
    """Replace geometries in degrees with their polygon, ring and vertex counts and their bounding box."""
    bbox = inline(array(geometry.bounds(geometry.vertices("geometry"))))
    return shapes.select(
        *shapes.drop("geometry").columns,
        geometry.num_polygons("geometry").alias("num_polygons"),
        geometry.num_rings("geometry").alias("num_rings"),
        geometry.num_vertices("geometry").alias("num_vertices"),
        bbox.alias("min_lon", "min_lat", "max_lon", "max_lat"),
    )


def audit_geometries(shapes: DataFrame) -> DataFrame:
    """Replace the geometry with counts of its parts and a ``status`` indicating whether its centroid is usable.

    The status is ``null``, ``empty``, ``zero_area``, ``centroid_outside`` or ``ok``.
    """
    x, y = col("centroid_x"), col("centroid_y")
    status = (
        when(isnull("geometry"), "null")
        .when(geometry.num_vertices("geometry") == 0, "empty")
        .when(col("area") == 0, "zero_area")
        .when(
            exists(
                "geometry", lambda polygon: geometry.polygon_contains(polygon, x, y)
            ),
            "ok",
        )
        .otherwise("centroid_outside")
    )
    return with_centroid(shapes).select(
        *shapes.drop("geometry").columns,
        status.alias("status"),
        geometry.num_polygons("geometry").alias("num_polygons"),
        geometry.num_holes("geometry").alias("num_holes"),
        geometry.num_vertices("geometry").alias("num_vertices"),
        geometry.count_repeated_vertices("geometry").alias("repeated_vertices"),
    )
