import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from herdline.llm import queries
from herdline.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
)
from herdline.llm.fm_index import FMIndex
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def find_words(text):
    return list(WORD.finditer((text or "").encode().lower().decode()))


def brute_force_contamination(docs, items, window=13):
    """Yield (doc_id, n_words, n_hit, item_ids, span starts, span ends) by checking every n-gram against the benchmark."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = [match[0] for match in find_words(text)]
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        matches = find_words(text)
        words, hit_positions, matched_item_ids = (
            tuple(match[0] for match in matches),
            set(),
            set(),
        )
        for width in widths:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids_by_ngram[
                        words[start : start + width]
                    ] - {None}
        starts = [
            matches[position].start()
            for position in sorted(hit_positions)
            if position - 1 not in hit_positions
        ]
        ends = [
            matches[position].end()
            for position in sorted(hit_positions)
            if position + 1 not in hit_positions
        ]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_item_ids)
        ), starts, ends


def benchmark(spark, items):
    return table(spark, items, "item_id bigint, text string")


def select_contamination_summary(df):
    return df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "spans.start", "spans.end"
    )


@given(
    st.lists(st.lists(st.integers(1, 3), max_size=90), min_size=1, max_size=4),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(texts, pattern, sample_interval):
    symbols = [symbol for text in [*texts, *texts, [1, 2, 3]] for symbol in [*text, 0]]
    index = FMIndex(np.array(symbols), sample_interval)
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_query_matches_reference_on_sample_data(spark, data_dir):
    docs = read_sample_rows(data_dir, "documents", "doc_id", "text")
    items = read_sample_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            0 < n_words <= 20 * n_hit,
        )
        for doc_id, n_words, n_hit, item_ids, _, _ in brute_force_contamination(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir).drop("spans"), expected
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 100, "benchmark_bytes": 70}])
def test_dense_overlaps_match_brute_force_regardless_of_shard_and_benchmark_chunk_size(
    spark, sizes
):
    rng = random.Random(1)

    def random_text(n_words):
        words = rng.choices(["a", "B", "é", "É", "😀1"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(item_id, random_text(rng.randint(2, 7))) for item_id in range(12)]
    items += [
        (3, random_text(5)),
        (20, items[0][1]),
        (None, "a a"),
        (21, None),
        (22, " ,"),
        items[1],
    ]
    docs = [(doc_id, random_text(rng.randint(0, 40)).rstrip()) for doc_id in range(80)]
    docs += [
        (None, random_text(30)),
        (5, random_text(30)),
        docs[7],
        docs[7],
        (90, None),
        (91, ""),
    ]
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, docs)),
        benchmark(spark, items),
        ContaminationRule(4),
        **sizes,
    )
    assert_same_rows(
        select_contamination_summary(result_df),
        brute_force_contamination(docs, items, window=4),
    )


def test_matches_passage_at_end_of_long_text_but_not_across_documents(spark):
    rng = random.Random(2)
    passage = prose(rng, 13, "bb").split()
    docs = [
        (1, " ".join(passage[:6])),
        (2, " ".join(passage[6:])),
        (3, " ".join([prose(rng, 500_000), *passage])),
    ]
    items = [(7, " ".join(passage))]
    result_df = find_contamination(
        documents(spark, docs).coalesce(1), benchmark(spark, items)
    )
    assert_same_rows(
        select_contamination_summary(result_df), brute_force_contamination(docs, items)
    )
    assert "Exchange" not in physical_plan(result_df)


def test_drops_documents_at_five_percent_overlap_and_strips_spans_below_threshold(
    spark,
):
    docs = [
        (1, "x " * 38 + "Secret, test"),
        (2, "é " * 39 + "Secret, test!"),
        (3, "clean"),
        (4, None),
    ]
    clean_df = decontaminate(
        with_conflicting_columns(documents(spark, docs)),
        benchmark(spark, [(1, "secret test")]),
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        clean_df,
        [
            (2, "é " * 39 + "!", *CONFLICTING_COLUMN_NAMES),
            (3, "clean", *CONFLICTING_COLUMN_NAMES),
            (4, None, *CONFLICTING_COLUMN_NAMES),
        ],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_same_rows(select_contamination_summary(result_df), [(1, 2, 0, [], [], [])])


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # Synthetic text that deliberately contains invalid UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"\xff a b").cast("string").alias("text")
    )
    result_df = find_contamination(
        docs, benchmark(spark, [(1, "a b")]), keep=["doc_id"]
    )
    assert_same_rows(
        select_contamination_summary(result_df), [(0, 3, 2, ["1"], [2], [5])]
    )
