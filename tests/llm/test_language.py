import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from herdline.llm import queries
from herdline.llm.kneser_ney import (
    ALPHABET_BITS,
    character_grams,
    cross_entropies,
    ngram_probabilities,
    fit_kneser_ney,
)
from herdline.llm.language import (
    filter_known_languages,
    identify_languages,
    train_language_models,
)
from herdline.llm.tables import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def make_labelled_df(spark, rows):
    return table(spark, rows, "lang string, text string")


def train_model(text, order):
    ngrams = character_grams(pa.array([text]), order)
    return fit_kneser_ney(ngrams.distinct, np.bincount(ngrams.ids))


def reference_kneser_ney_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability by its recursive definition, from a Counter of n-gram strings."""
    if not ngram:
        return 2.0**-ALPHABET_BITS
    lower_order_prob = reference_kneser_ney_probability(
        Counter(key[1:] for key in counts), ngram[1:]
    )
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    successor_counts = [
        count for key, count in counts.items() if key[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(1)
    rows = [
        (lang, prose(rng, rng.randint(3, 60), lang))
        for lang in ("aa", "bb", "cc")
        for _ in range(150)
    ]
    return [*rows, rows[0], (None, prose(rng, 500, "dd")), ("aa", None), ("ee", "123")]


@pytest.fixture(scope="module")
def models(spark, training_rows):
    return train_language_models(
        with_conflicting_columns(make_labelled_df(spark, training_rows))
    )


def test_cross_entropy_matches_reference():
    def get_trigrams(text):
        return [f"^^{text} "[start : start + 3] for start in range(len(text) + 1)]

    train_text = prose(random.Random(1), 60)
    test_text = "kaki zé tomo"
    expected_bits = [
        -math.log2(
            reference_kneser_ney_probability(Counter(get_trigrams(train_text)), ngram)
        )
        for ngram in get_trigrams(test_text)
    ]
    lengths, entropies = cross_entropies(
        [train_model(train_text, 3)], pa.array(["", "1. KAKI, zÉ -- tomo!", "?"]), 3
    )
    assert lengths.tolist() == [0, len(expected_bits), 0] and entropies[
        1, 0
    ] == pytest.approx(np.mean(expected_bits))


@pytest.mark.parametrize("context", ["ka", " t", "zk", "zz"])
def test_probabilities_sum_to_one(context):
    ngrams = np.array(
        [[*map(ord, context), code] for code in range(2**ALPHABET_BITS)], np.uint32
    )
    assert ngram_probabilities(
        train_model(prose(random.Random(1), 60), 3), ngrams
    ).sum() == pytest.approx(1)


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    true_labels = dict(read_sample_rows(data_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, data_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and 0.2 < len(held_out) / len(rows) < 0.3
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.99
    )
    assert np.mean([row.rejected for row in held_out]) <= 0.01 and all(
        0 <= row.score <= 1 for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    relabelled = when(crc32(col("doc_id").cast("string")) % 4 == 2, "xx").otherwise(
        col("lang")
    )
    docs = read_table(spark, data_dir, "documents").withColumn("lang", relabelled)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        queries.document_languages(spark, str(tmp_path)),
        queries.document_languages(spark, data_dir),
    )


def test_accepts_known_languages_and_rejects_unknown(spark, models):
    rng = random.Random(2)
    known_rows = [
        (lang, prose(rng, rng.randint(2, 40), lang))
        for lang in models.languages
        for _ in range(100)
    ]
    unknown_rows = [
        ("dd", prose(rng, 20, "dd")),
        ("noise", "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200))),
    ]
    for row in identify_languages(
        make_labelled_df(spark, known_rows + unknown_rows), models
    ).collect():
        assert row.lang_pred in ("aa", "bb", "cc")
        assert row.rejected == (row.lang != row.lang_pred) == (row.score < 0.5)


def test_edge_case_rows_and_long_text_starting_in_another_language(spark, models):
    rng = random.Random(3)
    accepted_rows = [
        (None, "kakito mora"),
        (None, "kakito mora"),
        (1, prose(rng, 3000, "aa") + prose(rng, 400_000, "bb")),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*accepted_rows, (2, None), (3, ""), (4, "12 + \u0301 😀")])
    )
    result_df = identify_languages(docs, models).select(
        "doc_id", "lang_pred", F.round("score")
    )
    assert_same_rows(
        result_df,
        [(None, "aa", 1.0)] * 2
        + [(1, "bb", 1.0)]
        + [(doc_id, "und", 0.0) for doc_id in (2, 3, 4)],
    )
    assert_same_rows(
        filter_known_languages(docs, models),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in accepted_rows],
    )
    assert identify_languages(documents(spark, []), models).count() == 0


def test_ties_resolve_to_first_language_in_sort_order(spark):
    identical_models = train_language_models(
        make_labelled_df(spark, [("y", "same text"), ("x", "same text")])
    )
    (row,) = identify_languages(
        documents(spark, [(1, "same")]), identical_models
    ).collect()
    assert row.lang_pred == "x" and 0.495 < row.score <= 0.5


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    result_df = identify_languages(
        documents(spark, [(1, "a"), (2, "1")]),
        train_language_models(make_labelled_df(spark, [])),
    )
    assert_same_rows(
        result_df.select("doc_id", "lang_pred", "rejected"),
        [(1, "und", False), (2, "und", True)],
    )


def test_models_respect_max_ngrams(spark, training_rows):
    pruned_models = train_language_models(
        make_labelled_df(spark, training_rows), max_ngrams=500
    )
    assert 490 <= sum(len(levels[-1][0]) for levels in pruned_models.models) <= 500
    result_df = identify_languages(
        make_labelled_df(spark, training_rows[:450]), pruned_models
    )
    assert result_df.filter("lang != lang_pred").count() == 0
