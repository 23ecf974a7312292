"""Simplify polygon geometries with the Douglas-Peucker algorithm (1973)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from herdline.operators.spatial.boundaries import explode_rings, explode_vertices
from herdline.runtime.tasks import runs_in_tasks

_MIN_RING_VERTICES = 4


def simplify_geometries(shapes: DataFrame, tolerance: float) -> DataFrame:
    """Return the ``explode_vertices`` rows needed to approximate each geometry within ``tolerance``.

    ``tolerance`` is in the geometry's units. Each ring retains its first and last vertex and at least four in
    total. Rings are simplified independently, so the two sides of a shared border may retain different vertices.
    """
    rings = explode_rings(shapes).filter(size("ring") > 0)
    return rings.mapInArrow(
        partial(_simplify_ring_batches, tolerance), explode_vertices(shapes).schema
    )


@runs_in_tasks
def _simplify_ring_batches(
    tolerance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ring_lengths = batch["ring"].value_lengths().to_numpy()
        vertices = batch["ring"].flatten()
        points = vertices.field("x").to_numpy() + 1j * vertices.field("y").to_numpy()
        ring_ids = np.repeat(np.arange(len(ring_lengths)), ring_lengths)
        vertex_no = (
            np.arange(len(points)) - (np.cumsum(ring_lengths) - ring_lengths)[ring_ids]
        )
        is_endpoint = (vertex_no == 0) | (vertex_no == ring_lengths[ring_ids] - 1)
        keep_mask = _select_vertices(points, ring_ids, is_endpoint, tolerance)
        yield (
            batch.drop_columns("ring")
            .take(ring_ids[keep_mask])
            .append_column("vertex_no", pa.array(vertex_no[keep_mask], pa.int32()))
            .append_column("x", pa.array(points.real[keep_mask]))
            .append_column("y", pa.array(points.imag[keep_mask]))
        )


def _select_vertices(
    points: np.ndarray, ring_ids: np.ndarray, is_endpoint: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the complex-valued ``points`` to keep, splitting segments of all rings in each iteration."""
    keep_mask = is_endpoint.copy()
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        anchors = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(anchors, candidates)
        distance = _segment_distance(
            points[candidates],
            points[anchors[segment_ids - 1]],
            points[anchors[segment_ids]],
        )
        segment_max_distance = np.zeros(len(anchors))
        np.maximum.at(segment_max_distance, segment_ids, distance)
        exceeds_tolerance = segment_max_distance[segment_ids] > tolerance

        # If a ring is within tolerance but has too few vertices, split it again at its farthest point.
        candidate_ring_ids = ring_ids[candidates]
        has_too_few_vertices = (np.bincount(ring_ids[anchors]) < _MIN_RING_VERTICES)[
            candidate_ring_ids
        ]
        ring_max_distance = np.zeros(ring_ids[-1] + 1)
        np.maximum.at(ring_max_distance, candidate_ring_ids, distance)
        is_forced_split = (
            has_too_few_vertices
            & (distance == ring_max_distance[candidate_ring_ids])
            & (distance <= tolerance)
        )

        for split_mask, group_ids in (
            (
                exceeds_tolerance & (distance == segment_max_distance[segment_ids]),
                segment_ids,
            ),
            (is_forced_split, candidate_ring_ids),
        ):
            keep_mask[
                candidates[split_mask][
                    np.unique(group_ids[split_mask], return_index=True)[1]
                ]
            ] = True
        candidates = candidates[
            (exceeds_tolerance | has_too_few_vertices) & ~keep_mask[candidates]
        ]
    return keep_mask


def _segment_distance(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    direction, offset = end - start, point - start
    projection = np.divide(
        offset, direction, out=np.zeros_like(direction), where=direction != 0
    ).real.clip(0, 1)
    return np.abs(offset - projection * direction)
