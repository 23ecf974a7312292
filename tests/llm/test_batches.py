"""Tests for the Arrow batch helpers that pass Spark rows to vectorized code on executors."""

import subprocess
import sys
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.functions import create_map, length, lit, struct, zeroifnull

from herdline.llm import (
    credentials,
    decontamination,
    jaccard,
    language,
    main_text,
    packing,
    shingles,
    top_k,
)
from herdline.llm.batches import WorkerSingleton, map_texts, text_chunks
from herdline.llm.token_counts import _build_count_delta_cache
from herdline.llm.tokenizing import Encoder
from tests.llm.corpus import documents
from tests.support import assert_same_rows, session_settings


def test_text_chunks_split_on_row_boundaries_near_target_size():
    chunks = list(
        text_chunks(
            pa.array(["cut off", "ab", None, "cd", "e" * 9, "f", ""])[1:], chunk_bytes=4
        )
    )
    assert [texts.to_pylist() for _, texts in chunks] == [
        ["ab", "", "cd"],
        ["e" * 9],
        ["f", ""],
    ]
    assert [row_slice for row_slice, _ in chunks] == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert not list(text_chunks(pa.array([], pa.string())))


def test_map_texts_preserves_input_columns_and_overwrites_on_name_conflict(spark):
    extra_columns = {
        "when": lit(datetime(2020, 1, 2, 3)),
        "tags": create_map("doc_id", struct("text")),
    }
    docs = (
        documents(spark, [(1, "né"), (2, None)])
        .withColumns(extra_columns)
        .withColumn("none", lit(None))
    )
    conflicting_df = docs.withColumn("SIZE", lit("old"))
    result_df = map_texts(
        conflicting_df, "text", lambda texts: [pc.utf8_length(texts)], "size bigint"
    )
    assert result_df.columns == [*docs.columns, "size"]
    assert_same_rows(result_df, docs.withColumn("size", zeroifnull(length("text"))))


def test_map_texts_respects_user_configured_batch_size(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {config_key: "9m"}):
        map_texts(documents(spark, []), "text", lambda texts: [texts], "copy string")
        assert spark.conf.get(config_key) == "9m"


def test_executor_code_unpickles_without_package_installed(tmp_path):
    callables = [
        WorkerSingleton,
        Encoder,
        credentials._scan_credential_parts,
        decontamination._search_shard,
        jaccard._compare_groups,
        packing._chunk_texts,
    ]
    callables += [
        language._count_ngrams,
        language._predict_languages,
        main_text._extract_main_text_batch,
        shingles._shingle_batch,
        top_k._search_cell,
    ]
    script = "import pickle, sys; sys.modules['herdline'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps([*callables, _build_count_delta_cache])
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
