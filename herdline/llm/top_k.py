"""Exact top-k inner-product search using branch and bound over vectors in a columnar layout.

Scores are accumulated one block of dimensions at a time, largest magnitude first. The contribution of the remaining
dimensions is bounded by the product of the two vectors' residual norms, so a candidate is pruned as soon as its
upper bound cannot beat the query's k-th best score. See de Vries et al., "Efficient k-NN search on vertically
decomposed data" (2002).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from herdline.llm.columns import column
from herdline.runtime.tasks import runs_in_tasks
from herdline.runtime.workspace import materialize_as_parquet

# Number of queries and candidates scored per tile, sized so that the score matrix fits in the CPU cache.
_TILE_QUERIES, _TILE_CANDIDATES = 64, 1024
# Below this fraction of active pairs, a sparse list of pairs is cheaper to process than the dense tile.
_COMPACTION_THRESHOLD = 0.02
_EMPTY_PAIRS = np.empty((3, 0), np.int64)


def quantise_vector(vector: Column, scale: int) -> Column:
    """Quantise each component as ``floor(scale * x)``. Null if the vector is null or contains null, NaN or infinity."""
    doubles = vector.cast("array<double>")
    return when(
        forall(doubles, lambda x: F.abs(x) < math.inf),
        transform(doubles, lambda x: floor(scale * x)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_dimensions: int = 8,
    cell_values: int = 2**21,
) -> DataFrame:
    """Return up to ``k`` candidates per query, ranked by the inner product of their integer vectors.

    The result has ``query_id``, a 1-based ``rank``, the candidate id as ``id_column``, and ``score``. Ties go to
    the smaller id. A candidate with the same id as the query is excluded. Other columns are ignored.

    Rows with a null id, vector or component are dropped, and duplicate rows are removed. Different vectors with the
    same query id share one ranking. Shorter or empty vectors are zero-padded. If either input is empty, so is the
    result. An error is raised if the vector norms are large enough for a score to overflow 64 bits.

    Both inputs are hash-partitioned into blocks of about ``cell_values`` values, and a task searches one candidate
    block for one query block. Nothing is broadcast, and identical vectors do not cause skew.
    """
    (queries, n_queries, query_width), (candidates, n_candidates, width) = (
        _materialize_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    width = max(width, query_width)
    candidate_blocks = math.ceil(n_candidates * width / cell_values) or 1
    cores = queries.sparkSession.sparkContext.defaultParallelism
    min_query_blocks = min(cores / candidate_blocks, n_queries / _TILE_QUERIES)
    query_blocks = (
        math.ceil(max(n_queries * max(width, k) / cell_values, min_query_blocks)) or 1
    )
    block_counts = {"query_block": query_blocks, "candidate_block": candidate_blocks}

    def group_by_cell(df: DataFrame, hash_key: str, replica_key: str) -> GroupedData:
        return (
            df.withColumn(
                hash_key, pmod(F.hash("id", "vector"), lit(block_counts[hash_key]))
            )
            .withColumn(
                replica_key,
                explode(sequence(lit(0), lit(block_counts[replica_key] - 1))),
            )
            # Repartition explicitly: Spark would size tasks by their small input rather than their compute cost.
            .repartition(
                min(2 * query_blocks * candidate_blocks, 100_000), *block_counts
            )
            .groupBy(*block_counts)
        )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_cell(
            query_rows, candidate_rows.sort_by("id"), k, width, block_dimensions
        )

    query_type, id_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, candidates)
    )
    cogrouped = group_by_cell(queries, *block_counts).cogroup(
        group_by_cell(candidates, *reversed(block_counts))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return (
        cogrouped.applyInArrow(
            search, f"query_id {query_type}, id {id_type}, score bigint"
        )
        .select("query_id", rank.alias("rank"), col("id").alias(id_column), "score")
        .filter(col("rank") <= k)
    )


def _materialize_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int, int]:
    """Materialize the distinct valid ``(id, vector)`` rows and return them with their count and maximum length."""
    vectors = df.select(
        column(id_column).alias("id"), column(vector_column).alias("vector")
    )
    if not vectors.schema["vector"].dataType.simpleString().endswith("int>"):
        raise TypeError(
            f"{vector_column} must be an array of integers; see quantised()"
        )
    is_valid = col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    vectors = materialize_as_parquet(vectors.filter(is_valid).distinct())
    count, width = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return vectors, count, width or 1


class _ColumnarVectors:
    """Vectors stored as ``values[block, dimension, vector]``; ``remains`` holds the residual norms after each block."""

    def __init__(
        self, ids: pa.ChunkedArray, matrix: np.ndarray, block_dimensions: int
    ) -> None:
        self.ids = ids.to_numpy()
        shape = len(matrix) // block_dimensions, block_dimensions, len(ids)
        self.values = np.ascontiguousarray(matrix).reshape(shape)
        norms = np.sqrt(
            np.cumsum(np.square(self.values[::-1], dtype=float).sum(axis=1), axis=0)
        )[::-1]
        self.norms = norms[0]
        self.remains = np.pad(norms[1:], ((0, 1), (0, 0)))


def _to_columnar_layout(
    tables: list[pa.Table], width: int, block_dimensions: int
) -> list[_ColumnarVectors]:
    """Convert the tables to a columnar layout with a shared dimension order.

    Dimensions are sorted by the product of their per-table sums of squares, descending, to tighten the bound fastest.
    """
    padded_width = math.ceil(width / block_dimensions) * block_dimensions
    matrices = []
    for rows in tables:
        matrix, lengths = (
            np.zeros((len(rows), padded_width), np.int64),
            pc.list_value_length(rows["vector"]).to_numpy(),
        )
        matrix[np.arange(padded_width) < lengths[:, None]] = pc.list_flatten(
            rows["vector"]
        ).to_numpy()
        matrices.append(matrix.T)
    order = np.argsort(
        -math.prod(np.square(matrix, dtype=float).sum(axis=1) for matrix in matrices),
        kind="stable",
    )
    return [
        _ColumnarVectors(rows["id"], matrix[order], block_dimensions)
        for rows, matrix in zip(tables, matrices)
    ]


@runs_in_tasks
def _search_cell(
    query_rows: pa.Table,
    candidate_rows: pa.Table,
    k: int,
    width: int,
    block_dimensions: int,
) -> pa.Table:
    """Return the top ``k`` candidates for each query. ``candidate_rows`` must be sorted by id."""
    queries, candidates = _to_columnar_layout(
        [query_rows, candidate_rows], width, block_dimensions
    )
    score_bound = queries.norms.max(initial=0) * candidates.norms.max(initial=0)
    if score_bound >= 2.0**63:
        raise OverflowError(
            "inner products may exceed 64 bits; quantise the vectors on a smaller scale"
        )
    if score_bound < 2.0**52:
        # Integers in this range are exact as doubles, which are much faster to multiply.
        queries.values, candidates.values = queries.values.astype(
            float
        ), candidates.values.astype(float)

    tiles = (
        slice(start, start + _TILE_QUERIES)
        for start in range(0, len(query_rows), _TILE_QUERIES)
    )
    query_idx, candidate_idx, scores = np.hstack(
        [
            _EMPTY_PAIRS,
            *(_top_k_for_tile(queries, tile, candidates, k) for tile in tiles),
        ]
    )
    ids = {
        "query_id": query_rows["id"].take(query_idx),
        "id": candidate_rows["id"].take(candidate_idx),
    }
    return pa.table({**ids, "score": scores})


def _top_k_for_tile(
    queries: _ColumnarVectors, tile: slice, candidates: _ColumnarVectors, k: int
) -> np.ndarray:
    """Return the top ``k`` pairs per query in the tile as three rows: query index, candidate index and score."""
    tolerance = 1e-9 * queries.norms[tile] * candidates.norms.max(initial=0)
    thresholds = np.full(len(tolerance), -np.inf)
    top_pairs, offset = _EMPTY_PAIRS, 0
    while offset < len(candidates.ids):
        # Start with small batches, since nothing can be pruned until a score threshold is established.
        batch = slice(offset, offset + min(max(offset, 2 * k), _TILE_CANDIDATES))
        new_pairs = _prune_candidates(queries, tile, candidates, batch, thresholds)
        top_pairs = np.hstack(
            [
                top_pairs,
                new_pairs[:, queries.ids[new_pairs[0]] != candidates.ids[new_pairs[1]]],
            ]
        )
        top_pairs = top_pairs[
            :, np.lexsort((top_pairs[1], -top_pairs[2], top_pairs[0]))
        ]
        rank = (
            np.arange(top_pairs.shape[1])
            - np.searchsorted(top_pairs[0], top_pairs[0])
            + 1
        )
        query_idx, _, kth_score = top_pairs[:, rank == k]
        # Later candidates have larger ids and lose ties, so they must score at least 1 higher.
        thresholds[query_idx - tile.start] = (
            kth_score + 0.5 - tolerance[query_idx - tile.start]
        )
        top_pairs = top_pairs[:, rank <= k]
        offset = batch.stop
    return top_pairs


def _prune_candidates(
    queries: _ColumnarVectors,
    tile: slice,
    candidates: _ColumnarVectors,
    batch: slice,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the pairs whose upper bound stays above ``thresholds`` through all blocks.

    The result has three rows: query index, candidate index and score.
    """
    blocks = zip(
        queries.values[..., tile],
        candidates.values[..., batch],
        queries.remains[:, tile],
        candidates.remains[:, batch],
    )
    scores = 0
    for left, right, left_residual, right_residual in blocks:
        scores += left.T @ right
        active = scores + np.outer(left_residual, right_residual) > thresholds[:, None]
        if np.count_nonzero(active) < _COMPACTION_THRESHOLD * active.size:
            break
    query_idx, candidate_idx = np.divmod(np.flatnonzero(active), active.shape[1])
    scores = scores[query_idx, candidate_idx]
    for left, right, left_residual, right_residual in blocks:
        scores += (left[:, query_idx] * right[:, candidate_idx]).sum(axis=0)
        active = (
            scores + left_residual[query_idx] * right_residual[candidate_idx]
            > thresholds[query_idx]
        )
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        scores = scores[active]
    return np.stack(
        [query_idx + tile.start, candidate_idx + batch.start, scores.astype(np.int64)]
    )
