"""Weighted k-means clustering with an explicit convergence check."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
)

from herdline.functions.arrays import squared_distance
from herdline.runtime.workspace import checkpoint_table

Centroids = list[list[float]]

_MAX_ITERATIONS = 200


def weighted_kmeans(
    df: DataFrame,
    features_column: str,
    weight: Column,
    clusters: int,
    max_misplaced: float = 0.005,
) -> DataFrame:
    """Cluster rows on the array column ``features_column``, adding each row's ``cluster`` and its ``centre``.

    Produces exactly ``clusters`` non-empty clusters unless there are fewer distinct points. Each centroid is the
    weighted mean of its rows, and at most a ``max_misplaced`` fraction of the weight is closer to another centroid.
    MLlib provides the initial centroids but guarantees none of this, so Lloyd iterations run until it holds.
    """
    df = checkpoint_table(df)
    weighted_points = df.groupBy(col(features_column).alias("point")).agg(
        F.sum(weight).alias("weight")
    )
    # MLlib's initialization depends on row order, so sort to make reruns deterministic.
    points = checkpoint_table(weighted_points.sortWithinPartitions("point"))
    sample_rows = points.take(clusters + 1)
    if len(sample_rows) <= clusters:
        centroids = means = sorted(row.point for row in sample_rows)
    else:
        kmeans = KMeans(k=clusters, weightCol="weight", maxIter=30, tol=1e-9, seed=1)
        model = kmeans.fit(
            points.select(array_to_vector(col("point")).alias("features"), "weight")
        )
        initial_centroids = sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )
        centroids, means = run_lloyd_iterations(
            points, initial_centroids, clusters, max_misplaced
        )
    assigned = df.withColumn(
        "cluster", _nearest_centroid(features_column, centroids).cluster
    )
    return assigned.withColumn("centre", get(_centroids_literal(means), "cluster"))


def run_lloyd_iterations(
    points: DataFrame, centroids: Centroids, clusters: int, max_misplaced: float
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm on the ``point`` and ``weight`` columns until convergence.

    Returns the centroids used for the final assignment and the weighted means of the resulting clusters.
    """
    weight = col("weight")
    mean_exprs = [
        F.sum(get("point", axis) * weight) / F.sum(weight)
        for axis in range(len(centroids[0]))
    ]
    for _ in range(_MAX_ITERATIONS):
        cluster_id = _nearest_centroid("point", centroids).cluster
        cluster_rows = (
            points.groupBy(cluster_id).agg(array(*mean_exprs).alias("mean")).collect()
        )
        means = [row.mean for row in sorted(cluster_rows)]
        nearest_mean = _nearest_centroid("point", means)
        if len(means) < clusters:
            farthest = points.orderBy(nearest_mean.distance.desc(), "point").take(
                clusters - len(means)
            )
            means += [row.point for row in farthest]
        else:
            misplaced_ratio = F.sum(
                when(nearest_mean.cluster != cluster_id, weight).otherwise(0)
            ) / F.sum(weight)
            if points.agg(misplaced_ratio).first()[0] <= max_misplaced:
                return centroids, means
        centroids = means
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _nearest_centroid(point_column: str, centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index as ``cluster``."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        return struct(
            squared_distance(point_column, centroid).alias("distance"),
            index.alias("cluster"),
        )

    return array_min(transform(_centroids_literal(centroids), build_candidate))


def _centroids_literal(centroids: Centroids) -> Column:
    return from_json(lit(json.dumps(centroids)), "array<array<double>>")
