"""Planar geometry on nested arrays.

A geometry is an array of polygons, a polygon is an array of closed rings (the shell, then any holes), and a ring
is an array of ``(x, y)`` vertices in either winding order. All functions operate on a single row, so they need
no shuffle and produce identical floating-point results regardless of partitioning.
"""

import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    named_struct,
    reverse,
    sequence,
    signum,
    size,
    struct,
    transform,
    when,
)

from herdline.functions.arrays import array_sum, let

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"

_RELATIVE_NOISE = sys.float_info.epsilon


def vertex(x: Column, y: Column) -> Column:
    """Build a vertex struct from its coordinates."""
    return struct(x.alias("x"), y.alias("y"))


def vertices(geometry: Column | str) -> Column:
    """Flatten a geometry into a single array of vertices."""
    return flatten(flatten(geometry))


def num_polygons(geometry: Column | str) -> Column:
    """Return the number of polygons, or 0 for null."""
    return _size(geometry)


def num_rings(geometry: Column | str) -> Column:
    """Return the number of rings (shells and holes), or 0 for null."""
    return _size(flatten(geometry))


def num_holes(geometry: Column | str) -> Column:
    """Return the number of holes, or 0 for null."""
    return _size(flatten(transform(geometry, _array_tail)))


def num_vertices(geometry: Column | str) -> Column:
    """Return the number of vertices, including closing and duplicate vertices, or 0 for null."""
    return coalesce(
        aggregate(flatten(geometry), lit(0), lambda acc, ring: acc + size(ring)), lit(0)
    )


def count_repeated_vertices(geometry: Column | str) -> Column:
    """Return the number of vertices equal to the previous vertex in their ring, or 0 for null."""

    def find_duplicates(ring: Column) -> Column:
        return F.filter(
            ring,
            lambda point, i: (point.x == get(ring, i - 1).x)
            & (point.y == get(ring, i - 1).y),
        )

    return _size(flatten(transform(flatten(geometry), find_duplicates)))


def bounds(points: Column) -> Column:
    """Return the bounding box ``(min_x, min_y, max_x, max_y)`` of a vertex array; all fields are null if empty."""
    xs, ys = points.x, points.y
    return struct(
        array_min(xs).alias("min_x"),
        array_min(ys).alias("min_y"),
        array_max(xs).alias("max_x"),
        array_max(ys).alias("max_y"),
    )


def map_rings(geometry: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every ring, preserving the nested structure."""
    return transform(geometry, lambda polygon: transform(polygon, func))


def area_centroid(geometry: Column | str) -> Column:
    """Return a struct with the ``area`` (shells minus holes) and the centroid coordinates ``x`` and ``y``.

    Degenerate geometries have area 0 and null coordinates. This includes slivers whose computed area
    is within the floating-point error of their coordinates.
    """

    def compute_ring_moments(polygon: Column) -> Column:
        return transform(
            polygon, lambda ring, index: _ring_moments(ring, _ring_sign(index))
        )

    def compute_centroid(total: Column) -> Column:
        area = when(total.area > total.noise, total.area)
        return _struct(
            area=coalesce(area, lit(0.0)), x=total.x / area, y=total.y / area
        )

    fields = ("area", "x", "y", "noise")
    return aggregate(
        array_compact(
            flatten(transform(coalesce(geometry, array()), compute_ring_moments))
        ),
        _zero_struct(*fields),
        lambda acc, moments: _struct(
            **{field: acc[field] + moments[field] for field in fields}
        ),
        compute_centroid,
    )


def polygon_contains(polygon: Column | str, x: Column, y: Column) -> Column:
    """Return whether a polygon contains a point. The boundary is included; hole interiors are excluded."""
    sides = transform(
        polygon, lambda ring, index: _point_in_ring(ring, x, y) * _ring_sign(index)
    )
    return coalesce(array_min(sides) >= 0, lit(False))


def ring_area(ring: Column) -> Column:
    """Return the signed area of a ring: positive if counterclockwise, negative if clockwise."""
    trapezoids = transform(
        _array_tail(ring),
        lambda b, i: (ring[i].x - b.x) * (ring[i].y + b.y - 2 * ring[0].y),
    )
    return array_sum(trapezoids) / 2


def orient_rings(geometry: Column | str) -> Column:
    """Normalize the winding order so that shells are counterclockwise and holes are clockwise."""

    def orient_ring(ring: Column, index: Column) -> Column:
        return when(ring_area(ring) * _ring_sign(index) < 0, reverse(ring)).otherwise(
            ring
        )

    return transform(geometry, lambda polygon: transform(polygon, orient_ring))


def _ring_moments(ring: Column, sign: Column) -> Column:
    """Return a ring's area and first moments (shoelace formula) multiplied by ``sign``, or null for an empty ring.

    The sums use offsets from the first vertex to avoid catastrophic cancellation in products of raw map
    coordinates. They operate on plain numeric arrays, which Spark iterates several times faster than structs.
    """
    x0, y0 = get(ring, 0).x, get(ring, 0).y

    def compute_from_offsets(xs: Column, ys: Column) -> Column:
        def compute_moment(offsets: Column, cross_products: Column) -> Column:
            return (
                array_sum(
                    transform(
                        cross_products,
                        lambda cross, i: (offsets[i] + offsets[i + 1]) * cross,
                    )
                )
                / 6
            )

        def build_moments(cross_products: Column, signed_area: Column) -> Column:
            factor = sign * signum(signed_area)
            extent = array_max(xs) - array_min(xs) + array_max(ys) - array_min(ys)
            return _struct(
                area=factor * signed_area,
                x=factor * (signed_area * x0 + compute_moment(xs, cross_products)),
                y=factor * (signed_area * y0 + compute_moment(ys, cross_products)),
                noise=(F.abs(x0) + F.abs(y0) + extent)
                * extent
                * size(ring)
                * _RELATIVE_NOISE,
            )

        edge_indices = sequence(lit(1), size(ring) - 1)
        return let(
            transform(edge_indices, lambda i: xs[i - 1] * ys[i] - xs[i] * ys[i - 1]),
            lambda cross_products: let(
                array_sum(cross_products) / 2,
                lambda signed_area: build_moments(cross_products, signed_area),
            ),
        )

    def to_offsets(values: Column, first: Column) -> Column:
        return let(
            first, lambda origin: transform(values, lambda value: value - origin)
        )

    moments = let(
        to_offsets(ring.x, x0),
        lambda xs: let(to_offsets(ring.y, y0), lambda ys: compute_from_offsets(xs, ys)),
    )
    return when(size(ring) > 1, moments)


def _point_in_ring(ring: Column, x: Column, y: Column) -> Column:
    """Return 1 if the point is inside the ring, 0 if it is on the boundary and -1 if it is outside.

    Uses ray casting: each edge crossed by an eastward ray from the point flips the sign.
    """

    def crossing_factor(b: Column, index: Column) -> Column:
        a = get(ring, index - 1)
        ax = a.x - x
        ay = a.y - y
        bx = b.x - x
        by = b.y - y
        cross = (b.y - a.y) * ax - (b.x - a.x) * ay
        return (
            when(ay * by > 0, 1)
            .when((cross == 0) & (ax * bx <= 0), 0)
            .when(((ay > 0) != (by > 0)) & ((cross > 0) == (by > ay)), -1)
            .otherwise(1)
        )

    return aggregate(
        transform(ring, crossing_factor), lit(-1), lambda acc, factor: acc * factor
    )


def _ring_sign(index: Column) -> Column:
    return when(index == 0, 1).otherwise(-1)


def _array_tail(items: Column) -> Column:
    return F.slice(items, 2, size(items))


def _size(items: Column | str) -> Column:
    return coalesce(array_size(items), lit(0))


def _struct(**fields: Column) -> Column:
    return named_struct(
        *(part for name, value in fields.items() for part in (lit(name), value))
    )


def _zero_struct(*names: str) -> Column:
    return _struct(**dict.fromkeys(names, lit(0.0)))
