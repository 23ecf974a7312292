"""Polygon adjacency and hot spot analysis.

Adjacent shapes have identical vertices along their shared border, so they are found by matching equal edges,
with no pairwise geometry comparison. Shapes that touch only at a point share no edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from herdline.functions.sphere import haversine_km
from herdline.operators.joins import salted_join, with_group_aggregates
from herdline.runtime.hints import broadcast_if_small, materialize_for_join
from herdline.runtime.workspace import checkpoint_table, materialize_as_parquet

_EDGE = ["x1", "y1", "x2", "y2"]


def extract_edges(shapes: DataFrame, key: str) -> DataFrame:
    """Return each ring edge of non-zero length as the shape's ``key`` and two endpoints, smaller endpoint first."""
    start, end = col("start"), col("end")
    low = least(start, end)
    high = greatest(start, end)
    return (
        shapes.select(key, explode(flatten("geometry")).alias("ring"))
        .select(key, "ring", posexplode("ring").alias("position", "start"))
        .withColumn("end", get("ring", col("position") + 1))
        .filter(start != end)
        .select(key, low.x, low.y, high.x, high.y)
        .toDF(key, *_EDGE)
    )


def shared_borders(shapes: DataFrame, key: str) -> DataFrame:
    """Return each pair of adjacent shapes, smaller key first, with its ``shared_edges`` and ``border_km``.

    An edge normally belongs to at most two shapes, which a single aggregation pairs up. Only overlapping
    geometries produce edges with more shapes. Those edges are self-joined, since every pair on them is adjacent.
    """
    pairs, overlapping_edges = _find_shared_edges(shapes, key)
    if overlapping_edges is not None:
        join_sides = overlapping_edges.toDF("a", *_EDGE), overlapping_edges.toDF(
            "b", *_EDGE
        )
        parallelism = shapes.sparkSession.sparkContext.defaultParallelism
        joined = salted_join(*join_sides, _EDGE, rows_per_task=500, tasks=parallelism)
        pairs = pairs.unionByName(joined.filter(col("a") < col("b")))
    return pairs.groupBy(col("a").alias(f"{key}_a"), col("b").alias(f"{key}_b")).agg(
        count("*").alias("shared_edges"),
        F.sum(haversine_km("y1", "x1", "y2", "x2")).alias("border_km"),
    )


def build_adjacency_links(shapes: DataFrame, key: str) -> DataFrame:
    """Build links ``(a, b)`` that yield the same connected components as the shared borders.

    Each shape is linked only to the shape with the smallest key on each edge, so there are never more links
    than edges, even with many duplicate geometries.
    """
    links, overlapping_edges = _find_shared_edges(shapes, key)
    if overlapping_edges is not None:
        links = links.unionByName(
            with_group_aggregates(
                overlapping_edges.toDF("b", *_EDGE), _EDGE, F.min("b").alias("a")
            )
        )
    return links.select("a", "b").distinct()


def detect_hot_spots(
    values: DataFrame, shapes: DataFrame, key: str, value: str, threshold: float = 1.96
) -> DataFrame:
    """Add the Gi* statistic of Ord and Getis (1995) to a table with one ``value`` per shape.

    ``z_score`` is the number of standard errors by which the mean over a shape and its ``num_neighbours``
    neighbours exceeds the global mean. ``kind`` is ``hot`` or ``cold`` beyond ``threshold``, and null otherwise.
    Neighbours are ``shapes`` that share an edge, and count only if they have a value; each must have a geometry.

    Shapes with identical geometries are all mutual neighbours. They are aggregated into one group with a count
    and a sum, which avoids generating their pairs.
    """
    geometry_hash = struct(
        xxhash64("geometry").alias("high"), F.hash("geometry").alias("low")
    ).alias("outline")
    values = materialize_as_parquet(
        values.select(key, value).join(shapes.select(key, geometry_hash), key)
    )
    geometry_groups = materialize_as_parquet(
        values.groupBy("outline").agg(
            F.min(key).alias(key),
            count("*").alias("height"),
            F.sum(value).alias("total"),
        )
    )
    borders = shared_borders(
        shapes.join(broadcast_if_small(geometry_groups), key, "left_semi"), key
    )
    pairs = borders.select(f"{key}_a", f"{key}_b").toDF("a", "b")
    symmetric_pairs = inline(
        array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
    )
    local_stats = (
        pairs.select(symmetric_pairs)
        .union(geometry_groups.select(key, key))
        .join(geometry_groups.select(col(key).alias("b"), "height", "total"), "b")
        .groupBy(col("a").alias(key))
        .agg(
            (F.sum("height") - 1).alias("num_neighbours"),
            F.sum("total").alias("local_total"),
        )
        .join(geometry_groups.select(key, "outline"), key)
        .drop(key)
    )
    moments = struct(
        count("*").alias("shapes"),
        avg(value).alias("mean"),
        stddev_pop(value).alias("spread"),
    )
    global_stats = col("overall")
    local_count = col("num_neighbours") + 1
    z_score = col("z_score")
    deviation = col("local_total") - global_stats.mean * local_count
    std_error = global_stats.spread * sqrt(
        try_divide(
            local_count * (global_stats.shapes - local_count), global_stats.shapes - 1
        )
    )
    return (
        values.join(materialize_for_join(local_stats), "outline")
        .withColumn("overall", values.agg(moments).scalar())
        .select(
            key,
            value,
            "num_neighbours",
            try_divide(deviation, std_error).alias("z_score"),
        )
        .withColumn(
            "kind",
            when(z_score >= threshold, "hot").when(z_score <= -threshold, "cold"),
        )
    )


def _find_shared_edges(
    shapes: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return edges occurring twice with their shapes ``a`` and ``b``, and the rows of more frequent edges, if any."""
    edges = extract_edges(shapes, key)
    shared_edges = checkpoint_table(
        edges.groupBy(*_EDGE)
        .agg(F.min(key).alias("a"), F.max(key).alias("b"), count("*").alias("sides"))
        .filter(col("a") != col("b"))
    )
    paired_edges = shared_edges.filter(col("sides") == 2).drop("sides")
    overlapping_edges = shared_edges.filter(col("sides") > 2).select(*_EDGE)
    if overlapping_edges.isEmpty():
        return paired_edges, None
    return paired_edges, checkpoint_table(
        edges.join(materialize_for_join(overlapping_edges), _EDGE)
        .select(edges.columns)
        .distinct()
    )
