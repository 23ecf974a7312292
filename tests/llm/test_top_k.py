import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, lit

from herdline.llm import top_k
from herdline.llm.top_k import quantise_vector, top_inner_products
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan


def make_vectors_df(spark, rows):
    return table(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    "spread, cell_values", [(2, 2**21), (40, 9000), (10**8, 2**21)]
)
def test_matches_brute_force_with_ties_many_cells_and_large_scores(
    spark, spread, cell_values
):
    rng = np.random.default_rng(spread)
    matrix = rng.integers(-spread, spread, (1500, 21)) // np.repeat([1, 2, 4], 7)
    matrix[::3] = matrix[0]
    rows = list(zip(rng.permutation(1500).tolist(), matrix.tolist()))
    queries_df = make_vectors_df(spark, rows[:150])
    candidates_df = make_vectors_df(spark, rows)
    actual_df = top_inner_products(
        queries_df, candidates_df, 5, block_dimensions=4, cell_values=cell_values
    )
    assert_same_rows(actual_df, brute_force_top_k(rows[:150], rows, 5))
    assert "Broadcast" not in physical_plan(actual_df)


def test_pruning_keeps_candidate_that_exceeds_threshold_only_in_last_block():
    def to_columnar(rows):
        return top_k._ColumnarVectors(
            pa.array(range(len(rows))), np.transpose(rows), block_dimensions=1
        )

    candidates = to_columnar([[-9, 0, 30], [5, 0, -30], *[[1, 1, 1]] * 200])
    actual = top_k._prune_candidates(
        to_columnar([[1, 1, 1]]),
        slice(0, 1),
        candidates,
        slice(0, 202),
        np.array([20.5]),
    )
    assert actual.T.tolist() == [[0, 0, 21]]


def test_handles_nulls_duplicates_and_mixed_vector_lengths(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, 5, 7])]
    input_df = with_conflicting_columns(
        make_vectors_df(
            spark, [*valid_rows, (1, [1, 2]), (None, [9, 9]), (5, None), (6, [1, None])]
        )
    )
    assert_same_rows(
        top_inner_products(input_df, input_df, 20),
        brute_force_top_k(valid_rows, valid_rows, 20),
    )


def test_empty_tables(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(vectors_df, empty_df, 3).count()
        == top_inner_products(empty_df, vectors_df, 3).count()
        == 0
    )


def test_rejects_score_overflow_and_non_integer_vectors(spark):
    input_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(input_df, input_df, 1).collect()
    with pytest.raises(TypeError, match="integers"):
        top_inner_products(input_df.withColumn("vector", array(lit(0.5))), input_df, 1)


def test_quantise_vector(spark):
    rows = [[0.5, -0.001, 0.0], [], None, [1.0, None], [math.nan], [1.0, -math.inf]]
    input_df = spark.createDataFrame([(row,) for row in rows], "x array<float>")
    assert [
        row[0] for row in input_df.select(quantise_vector(col("x"), 64)).collect()
    ] == [[32, -1, 0], [], *[None] * 4]


def test_orders_dimensions_by_descending_max_contribution():
    tables = [
        pa.table({"id": [0], "vector": [vector]})
        for vector in ([1, 50, -3, 2], [1, 0, 9, 2])
    ]
    query, candidate = top_k._to_columnar_layout(tables, width=4, block_dimensions=2)
    assert query.values.ravel().tolist() == [
        -3,
        2,
        1,
        50,
    ] and candidate.values.ravel().tolist() == [9, 2, 1, 0]
