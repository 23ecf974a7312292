"""Tests for the command-line interface. The credential used here is fake."""

import pytest

from herdline.llm.cli import QUERIES, main
from tests.llm.corpus import documents
from tests.support import assert_same_rows


def test_prints_query_result_or_writes_all_rows(spark, tmp_path, capsys):
    documents(spark, [(1, "token=made-up-for-test"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["leaked_credentials", str(tmp_path)])
    assert "assign:0:22" in capsys.readouterr().out
    main(["leaked_credentials", str(tmp_path), "--output", f"{tmp_path}/results"])
    output_df = spark.read.parquet(f"{tmp_path}/results/leaked_credentials")
    assert_same_rows(output_df.select("doc_id", "spans"), [(1, "assign:0:22"), (2, "")])


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {query.__name__ for query in QUERIES} <= set(capsys.readouterr().out.split())
