"""Overlay shapes on a regular grid, weighted by their exact area in each cell.

No polygon clipping is needed. A ring's area in a cell is the sum of the signed areas between each of its edges
and the bottom of the cell, so edges are processed independently and then aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    signum,
    when,
)

from herdline.functions.geometry import ring_area
from herdline.operators.spatial.boundaries import explode_rings, with_centroid
from herdline.runtime.hints import with_columns_evaluated_once

# Area shares below this are floating-point error left over when edge contributions cancel out.
_EPSILON = 1e-12


def compute_cell_area_shares(
    shapes: DataFrame, key: str, cell_size: float
) -> DataFrame:
    """Compute the ``share`` of each shape's area that lies in each cell. Zero-area shapes produce no rows.

    Cell ``(cell_x, cell_y)`` has its origin at ``(cell_x * cell_size, cell_y * cell_size)``.
    """
    x1, y1, x2, y2 = map(col, ("x1", "y1", "x2", "y2"))
    rings = with_columns_evaluated_once(
        explode_rings(
            with_centroid(shapes)
            .filter(col("area") > 0)
            .select(key, "area", "geometry")
        ),
        weight=signum(ring_area(col("ring")))
        * when(col("ring_no") == 0, 1).otherwise(-1)
        / col("area"),
        first_row=floor(array_min("ring.y") / cell_size),
    )
    endpoints = col("start"), get("ring", col("position") + 1)
    edges = (
        rings.select("*", posexplode("ring").alias("position", "start"))
        .select(
            key,
            "weight",
            "first_row",
            *(point[axis] / cell_size for point in endpoints for axis in "xy")
        )
        .toDF(key, "weight", "first_row", "x1", "y1", "x2", "y2")
        .filter(x1 != x2)
    )
    cell_x, cell_y = col("cell_x"), col("cell_y")
    entry_x, exit_x = (least(greatest(x, cell_x), cell_x + 1) for x in (x1, x2))
    heights = (
        y1 + (y2 - y1) * (x - x1) / (x2 - x1) - cell_y for x in (entry_x, exit_x)
    )
    return (
        edges.withColumn("cell_x", explode(sequence(floor(x1), floor(x2))))
        .withColumn("cell_y", explode(sequence("first_row", floor(greatest(y1, y2)))))
        .groupBy(
            key, cell_x.cast("int").alias("cell_x"), cell_y.cast("int").alias("cell_y")
        )
        .agg(
            (
                F.sum(
                    (entry_x - exit_x) * _mean_clamped_height(*heights) * col("weight")
                )
                * cell_size**2
            ).alias("share")
        )
        .filter(F.abs("share") > _EPSILON)
    )


def allocate_to_grid(
    values: DataFrame, shapes: DataFrame, key: str, value: str, cell_size: float
) -> DataFrame:
    """Compute each cell's total ``value``, assuming each shape's value is uniformly distributed over its area."""
    cell_shares = compute_cell_area_shares(shapes, key, cell_size).join(
        values.select(key, value), key
    )
    return cell_shares.groupBy("cell_x", "cell_y").agg(
        F.sum(col(value) * col("share")).alias(value)
    )


def _mean_clamped_height(start_height: Column, end_height: Column) -> Column:
    """Return the mean of a height that is linearly interpolated between two values and clamped to [0, 1]."""
    low = least(start_height, end_height)
    high = greatest(start_height, end_height)
    top = lit(1.0)
    low_clamped, high_clamped = (
        least(greatest(height, lit(0.0)), top) for height in (low, high)
    )
    span_above = greatest(high, top) - greatest(low, top)
    integral = (high_clamped - low_clamped) * (
        high_clamped + low_clamped
    ) / 2 + span_above
    return when(high > low, integral / (high - low)).otherwise(low_clamped)
