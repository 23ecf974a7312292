"""Point-in-polygon lookup, implemented as an equi-join on the cells of a hierarchical grid index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from herdline.functions import geometry
from herdline.operators.joins import salted_join, fanout_join
from herdline.runtime.hints import with_columns_evaluated_once
from herdline.runtime.workspace import materialize_as_parquet

# Grid cells are 4 ** level degrees wide, ranging from about 2 m to most of the globe.
_FINEST, _COARSEST = -8, 4


def find_containing_shapes(
    points: DataFrame, shapes: DataFrame, key: str, points_per_task: int = 20_000
) -> DataFrame:
    """Return each distinct point ``(x, y)`` in degrees that lies in a shape, with the smallest matching ``key``.

    Each polygon's bounding box is indexed at the finest grid level whose cells are at least as wide as the box.
    A box therefore covers at most four cells, and a cell holds only a few boxes of about its own size. Each point
    probes its cell at every level, and only polygons whose box contains a point are joined and tested. A polygon
    with more than ``points_per_task`` candidate points is tested across several tasks.
    """
    polygons = shapes.select(key, posexplode("geometry").alias("polygon_no", "polygon"))
    probes = (
        points.select("x", "y")
        .distinct()
        .withColumn(
            "level", explode(sequence(lit(_FINEST).cast("bigint"), lit(_COARSEST)))
        )
        .withColumns({"column": _cell_index("x"), "row": _cell_index("y")})
    )
    x, y, bbox = col("x"), col("y"), col("box")
    candidates = materialize_as_parquet(
        salted_join(
            probes, _build_bbox_index(polygons, key), ["level", "column", "row"]
        )
        .filter(x.between(bbox.min_x, bbox.max_x) & y.between(bbox.min_y, bbox.max_y))
        .select("x", "y", key, "polygon_no")
    )
    candidate_polygons = fanout_join(
        candidates, polygons, [key, "polygon_no"], points_per_task
    )
    tested = with_columns_evaluated_once(
        candidate_polygons, inside=geometry.polygon_contains("polygon", x, y)
    )
    return tested.filter("inside").groupBy("x", "y").agg(F.min(key).alias(key))


def _build_bbox_index(polygons: DataFrame, key: str) -> DataFrame:
    """Index each polygon's bounding ``box`` by the grid cells it overlaps.

    Polygons are deduplicated by bounding box and hash, keeping the smallest key, since duplicates would
    multiply the candidates without changing the result.
    """
    bbox = col("box")
    width = greatest(bbox.max_x - bbox.min_x, bbox.max_y - bbox.min_y)
    return (
        with_columns_evaluated_once(polygons, box=geometry.bounds(get("polygon", 0)))
        .groupBy(xxhash64("polygon"), "box")
        .agg(F.min(struct(key, "polygon_no")).alias("first"))
        .select("first.*", "box")
        .withColumn(
            "level",
            least(greatest(ceil(log2(width) / 2), lit(_FINEST)), lit(_COARSEST)),
        )
        .withColumn(
            "column",
            explode(sequence(_cell_index("box.min_x"), _cell_index("box.max_x"))),
        )
        .withColumn(
            "row", explode(sequence(_cell_index("box.min_y"), _cell_index("box.max_y")))
        )
    )


def _cell_index(coordinate: str) -> Column:
    return floor(col(coordinate) / F.pow(lit(4), "level"))
