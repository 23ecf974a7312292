import random

import pytest
from hypothesis import given, settings
from pyspark.sql.functions import array, col, lit

from herdline.llm import queries
from herdline.llm.token_counts import (
    PrefixTokenCounter,
    max_prefix_length,
    compute_prefix_token_counts,
    token_count,
    truncate_to_token_budget,
)
from herdline.llm.tokenizing import load_tokenizer, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    edge_case_texts,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def count(definition):
    tokenizer = load_tokenizer(definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(definition):
    return PrefixTokenCounter(definition)


@settings(max_examples=500, deadline=None)
@given(text=edge_case_texts)
def test_prefix_counter_matches_brute_force(counter, count, text):
    assert counter.counts(text) == [count(text[:end]) for end in range(len(text) + 1)]


def test_document_prefix_counts_match_brute_force(spark, definition, count):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(1500)
    ]
    rows = [
        *enumerate([*texts, None, "", "-" * 300, " " * 70, "ab" * 90]),
        (None, "no id"),
        (0, texts[0]),
    ]
    actual_df = compute_prefix_token_counts(
        with_conflicting_columns(documents(spark, rows)), definition
    ).select("doc_id", "prefix_tokens")
    expected = [
        (doc_id, [count(text[: end + 1]) for end in range(len(text or ""))])
        for doc_id, text in rows
    ]
    assert_same_rows(actual_df, expected)


def test_truncation_keeps_longest_prefix_with_non_monotonic_counts(
    spark, definition, count
):
    text = "😀 the international understanding"
    counts = [count(text[:end]) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = compute_prefix_token_counts(
        documents(spark, [(1, text), (2, None)]), definition
    )
    counts_col = col("prefix_tokens")
    truncated_texts = array(
        *(
            truncate_to_token_budget(col("text"), counts_col, budget)
            for budget in range(7)
        )
    )
    expected = [
        text[: max(end for end, tokens in enumerate(counts) if tokens <= budget)]
        for budget in range(7)
    ]
    actual_df = counts_df.select(
        truncated_texts,
        token_count(counts_col, lit(9)),
        token_count(counts_col, lit(99)),
        max_prefix_length(counts_col, 1),
    )
    assert_same_rows(
        actual_df, [(expected, counts[9], counts[-1], 0), ([None] * 7, 0, 0, 0)]
    )


def test_handles_long_texts_long_words_and_empty_table(spark, definition, count):
    rows = [(1, prose(random.Random(2), 400_000, "cc")), (2, "x" * 200_000)]
    counts_df = compute_prefix_token_counts(documents(spark, rows), definition)
    actual_df = counts_df.select("doc_id", token_count(col("prefix_tokens")))
    assert_same_rows(actual_df, [(doc_id, count(text)) for doc_id, text in rows])
    assert compute_prefix_token_counts(documents(spark, []), definition).count() == 0


def test_token_budgets_query_on_sample_data(spark, data_dir, count):
    texts = dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    rows = queries.token_budgets(spark, data_dir).collect()
    expected = [
        (doc_id, len(text.encode()), tokens := count(text), tokens > 512)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in [row for row in rows if row.over_limit][:50]:
        text, cutoff = texts[row.doc_id], row.chars_within_limit
        assert count(text[:cutoff]) <= 512 < count(text[: cutoff + 1])


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        compute_prefix_token_counts(
            documents(spark, []), read_tokenizer(queries.PACKING_TOKENIZER)
        )
