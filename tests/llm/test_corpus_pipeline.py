"""End-to-end tests for the corpus pipeline. All texts and credentials are synthetic."""

import random

import numpy as np

import corpus_pipeline
from herdline.llm.queries import PACKING_TOKENIZER
from herdline.llm.tables import SCHEMAS
from herdline.llm.tokenizing import load_tokenizer, read_tokenizer
from herdline.runtime.workspace import materialize_as_parquet
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def write_tables(spark, base_dir, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2).write.parquet(
            f"{base_dir}/{name}.parquet"
        )
    return str(base_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text, original, long_prefix, secret_prefix = (
        prose(rng, n_words) for n_words in (20, 150, 50_000, 200)
    )
    texts = {doc_id: prose(rng, 150) for doc_id in range(60)} | {
        None: prose(rng, 40),
        100: prose(rng, 50, "dd"),
        101: None,
        102: "",
        200: original,
        201: original.upper(),
        202: replace_random_words(rng, original, 1),
        300: f"{prose(rng, 100)} {benchmark_text}",
        301: f"{long_prefix} {benchmark_text}.",
        400: f"{secret_prefix} user=ann password=made-up-for-test",
    }

    def build_rows():
        return [
            (
                doc_id,
                text,
                "aa" if doc_id in range(60) else None,
                None,
                None if text is None else len(text),
            )
            for doc_id, text in texts.items()
        ]

    input_dir = write_tables(spark, tmp_path, benchmark=[(1, benchmark_text)])
    duplicate_rows = build_rows()[:1]
    docs = with_conflicting_columns(
        spark.createDataFrame(build_rows() + duplicate_rows, SCHEMAS["documents"])
    )
    expected_changes = [
        ([100, 101, 102], {}, duplicate_rows),
        ([201, 202], {}, []),
        ([300], {301: f"{long_prefix} ."}, []),
        ([], {400: f"{secret_prefix} user=[REDACTED] password=[REDACTED]"}, []),
    ]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), (dropped_ids, updated_texts, extra_rows) in zip(
        filter_stages, expected_changes, strict=True
    ):
        input_dtypes = docs.dtypes
        docs = materialize_as_parquet(stage(spark, docs, input_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        assert docs.dtypes == input_dtypes
        assert_same_rows(
            docs,
            [(*row, *CONFLICTING_COLUMN_NAMES) for row in build_rows() + extra_rows],
        )

    segments = pack_stage(spark, docs, input_dir).orderBy("start").collect()
    tokenizer = load_tokenizer(read_tokenizer(PACKING_TOKENIZER))
    for doc_id, text in texts.items():
        token_ids = np.frombuffer(
            b"".join(segment.ids for segment in segments if segment.doc_id == doc_id),
            "<u4",
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents=[], benchmark=[])
        ).count()
        == 0
    )
