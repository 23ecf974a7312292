"""Test every named query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from herdline.plans.catalogue import named_queries
from herdline.sources.tables import SCHEMAS, table_path
from tests.builders import write_table
from tests.support import assert_matches_sql, sample_dir, get_reference_sql

QUERIES = named_queries()
# Queries without reference SQL have dedicated tests on the sample tables.
CASES = [
    (name, dataset)
    for name, query in QUERIES.items()
    for dataset in ("sample", "awkward", "empty")
    if get_reference_sql(query) or dataset != "sample"
]
QUERIES_REQUIRING_INPUT = {
    "county_inventory_job",
    "census_inventory_load",
    "csv_scan_preamble",
    "union_sources",
}


def check(spark: SparkSession, name: str, tables: str, data_dir: str) -> None:
    query = QUERIES[name]
    if tables == "empty" and name in QUERIES_REQUIRING_INPUT:
        with pytest.raises(ValueError, match="no "):
            query(spark, data_dir)
    elif get_reference_sql(query):
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
    else:
        assert bool(query(spark, data_dir).collect()) == (tables != "empty")


@pytest.fixture(scope="module")
def folders(awkward_dir, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        write_table(Path(table_path(empty_dir, name)), name, [])
    return {"sample": sample_dir("sf0.01"), "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    """Yield a future per selected case, run concurrently because one small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(check, spark, name, dataset, folders[dataset])
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_named_query(checks, case):
    checks[case].result()
