"""Weighted geometric medians on the sphere, for groups of any size.

The standard iterative algorithm needs dozens of passes over the points. Instead, each pass aggregates a group's
points into a polar grid centred on its current estimate, with cells that widen with distance. This leaves a
bounded number of cells, whose median one task can compute quickly. Replacing points with their mean never
increases their total distance to any location, so the optimum over the cells is a lower bound on the true one.
A group converges once its estimate, evaluated against all its points, is within tolerance of that bound. This
typically takes two passes.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    degrees,
    floor,
    hypot,
    isnotnull,
    isnull,
    log1p,
)

from herdline.functions.sphere import (
    EARTH_RADIUS_KM,
    bearing,
    haversine_km,
    unit_vector,
)
from herdline.operators.rows import union_all
from herdline.runtime.hints import broadcast_if_small
from herdline.runtime.tasks import runs_in_tasks
from herdline.runtime.workspace import checkpoint_table, materialize_as_parquet

# Cells per radian of bearing and per unit of log distance. Gives at most 200,000 cells from 10 cm to 20,000 km.
_GRID_RESOLUTION = 40
_DISTANCE_EPSILON_KM = 1e-4
_MAX_ITERATIONS = 30
_ESTIMATE_SCHEMA = "median_lat double, median_lon double, mean_km double"


def compute_geometric_medians(
    points: DataFrame,
    key: str,
    lat: str,
    lon: str,
    weight: str,
    tolerance: float = 2e-4,
) -> DataFrame:
    """For each non-null ``key``, find the location that minimises the weighted mean distance to its points.

    Returns ``median_lat``, ``median_lon`` and their exact ``mean_km``, which is within the relative ``tolerance``
    or 10 cm of the optimum. Weights must be positive, and a group must span at most a continent.
    """
    points = checkpoint_table(
        points.select(key, lat, lon, weight)
        .toDF("key", "lat", "lon", "weight")
        .dropna()
    )
    x, y, z = vector_sum = [
        F.sum(component * col("weight")) for component in unit_vector("lat", "lon")
    ]
    mean_lat = degrees(atan2(z, hypot(x, y)))
    mean_lon = degrees(atan2(y, x))
    estimates = materialize_as_parquet(
        points.groupBy("key").agg(
            mean_lat.alias("median_lat"), mean_lon.alias("median_lon")
        )
    )

    schema = f"key {points.schema['key'].dataType.simpleString()}, {_ESTIMATE_SCHEMA}"
    converged = []
    for iteration in range(_MAX_ITERATIONS):
        # Damp later steps: the objective is nearly flat between two equal clusters, so full steps would oscillate.
        update_fn = _make_estimate_updater(
            tolerance, step=1.0 if iteration < 2 else 0.5
        )
        cells = _aggregate_polar_cells(
            points.join(broadcast_if_small(estimates), "key"), vector_sum
        )
        updated = materialize_as_parquet(
            cells.groupBy("key").applyInPandas(update_fn, schema)
        )
        converged.append(updated.where(isnotnull("mean_km")))
        estimates = updated.where(isnull("mean_km")).drop("mean_km")
        if estimates.isEmpty():
            return union_all(converged).withColumnRenamed("key", key)
    raise RuntimeError(f"the medians did not settle in {_MAX_ITERATIONS} passes")


def _aggregate_polar_cells(points: DataFrame, vector_sum: list[Column]) -> DataFrame:
    """Compute each non-empty cell's weight, weighted vector sum and weighted distance from the estimate."""
    endpoint_columns = ("median_lat", "median_lon", "lat", "lon")
    ring = floor(log1p(col("km") / _DISTANCE_EPSILON_KM) * _GRID_RESOLUTION).alias(
        "ring"
    )
    sector = floor(bearing(*endpoint_columns) * _GRID_RESOLUTION).alias("sector")
    return (
        points.withColumn("km", haversine_km(*endpoint_columns))
        .groupBy("key", "median_lat", "median_lon", ring, sector)
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(col("weight") * col("km")).alias("weight_km"),
            *(component.alias(axis) for axis, component in zip("xyz", vector_sum)),
        )
    )


def _make_estimate_updater(
    tolerance: float, step: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def update_group(cells: pd.DataFrame) -> pd.DataFrame:
        return _update_estimate(tolerance, step, cells)

    return update_group


@runs_in_tasks
def _update_estimate(
    tolerance: float, step: float, cells: pd.DataFrame
) -> pd.DataFrame:
    """Set ``mean_km`` if the group's estimate has converged; otherwise move the estimate towards the cells' median."""
    estimate = cells[["key", "median_lat", "median_lon"]].head(1)
    mean_km = cells.weight_km.sum() / cells.weight.sum()
    lat, lon = np.radians([estimate.median_lat.item(), estimate.median_lon.item()])
    up = np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    east = np.array([-np.sin(lon), np.cos(lon), 0.0])
    enu_basis = np.stack([east, np.cross(up, east), up])

    cell_vectors = cells[["x", "y", "z"]].to_numpy() @ enu_basis.T
    cell_vectors /= np.linalg.norm(cell_vectors, axis=1, keepdims=True)
    # By the triangle inequality, the median is within twice the mean distance of any estimate.
    radius = np.tan(min(2 * mean_km / EARTH_RADIUS_KM, 1.5))
    min_angle, offset = _minimise_mean_angle(
        cell_vectors, cells.weight.to_numpy() / cells.weight.sum(), radius
    )
    if mean_km <= min_angle * EARTH_RADIUS_KM * (1 + tolerance) + _DISTANCE_EPSILON_KM:
        return estimate.assign(mean_km=mean_km)
    x, y, z = np.append(offset * step, 1.0) @ enu_basis
    lat, lon = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    return estimate.assign(median_lat=lat, median_lon=lon, mean_km=np.nan)


def _minimise_mean_angle(
    vectors: np.ndarray, weights: np.ndarray, radius: float
) -> tuple[float, np.ndarray]:
    """Return the minimum weighted mean angle to unit vectors and its location in the plane z = 1, within ``radius``.

    Uses the ellipsoid method, which unlike Weiszfeld's algorithm does not stall when the optimum is an input point.
    """
    offset = np.zeros(2)
    axes = np.eye(2) * radius
    best = (np.inf, np.zeros(2))
    for _ in range(300):
        candidate = np.append(offset, 1.0) / np.sqrt(1 + offset @ offset)
        cosines = vectors @ candidate
        tangents = vectors - np.outer(cosines, candidate)
        sines = np.linalg.norm(tangents, axis=1)
        angle = weights @ np.arctan2(sines, cosines)
        if angle < best[0]:
            best = (angle, offset)
        descent_direction = ((weights / np.maximum(sines, 1e-15)) @ tangents)[:2] @ axes
        max_improvement = np.linalg.norm(descent_direction)
        if max_improvement <= angle * 1e-6 + 1e-13:
            break
        descent_direction /= max_improvement
        offset = offset + axes @ descent_direction / 3
        axes = axes * (2 / np.sqrt(3)) + np.outer(
            axes @ descent_direction, descent_direction
        ) * (2 / 3 - 2 / np.sqrt(3))
    return best
