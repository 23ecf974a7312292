"""Compare corpus queries with their DuckDB reference SQL, where it exists."""

import pytest

from herdline.llm import queries
from tests.support import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.near_copy_classes, queries.url_verdicts],
)
def test_matches_reference_sql_on_sample_data(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
