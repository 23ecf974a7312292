import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from herdline.llm import jaccard, shingles
from herdline.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    session_settings,
    task_metrics,
)


def brute_force_similarity_links(rows, similarity):
    """Return (doc_id, shingle count, component_id, link count) rows by comparing all pairs of documents."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.width + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + similarity.width]) for start in starts}
        )
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= similarity.ratio
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for index in (
                (merged := components[a] | components[b])
                if components[a] is not components[b]
                else ()
            ):
                components[index] = merged
    component_ids = [
        min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        for component in components
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


def make_edge_case_rows():
    """Build rows with near-threshold clusters, a transitive chain, a shared passage, tiny texts, nulls and duplicates."""
    rng = random.Random(1)
    base = prose(rng, 120)
    passage = prose(rng, 100)
    chain = [prose(rng, 150)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    long_text = prose(rng, 60_000)
    texts = [
        *(
            replace_random_words(rng, base, rng.choice([0, 1, 1, 1, 2, 3, 5]))
            for _ in range(120)
        ),
        *(f"{passage} {prose(rng, rng.randint(1, 30))}" for _ in range(60)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(100)),
        *(prose(rng, rng.randint(1, 80)) for _ in range(40)),
        *chain,
        *[long_text, replace_random_words(rng, long_text, 50), long_text[:200_000]],
        *[None, None, "", " \t\n", "One\tTWO", "one two", "é", "É", "one\u00a0two"],
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    null_id_text = prose(rng, 30)
    return [
        *rows,
        rows[0],
        rows[300],
        (rows[1][0], prose(rng, 30)),
        (None, base),
        (None, null_id_text),
        (None, null_id_text),
    ]


@pytest.mark.parametrize(
    "similarity, group_tokens",
    [(SimilarityConfig(3, 0.9), 2**17), (SimilarityConfig(2, 0.5), 2000)],
)
def test_clusters_and_link_counts_match_brute_force(spark, similarity, group_tokens):
    rows = make_edge_case_rows()
    result_df = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, rows)),
        similarity,
        True,
        group_tokens=group_tokens,
    )
    assert_same_rows(result_df, brute_force_similarity_links(rows, similarity))


def test_skipping_already_connected_groups_preserves_clusters(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("herdline.runtime.hints.BROADCAST_BYTES", -1)
    monkeypatch.setattr(jaccard, "_FEW_GROUPS", 1)
    rows = make_edge_case_rows()
    result_df = cluster_near_duplicates(documents(spark, rows), group_tokens=2000)
    assert_same_rows(
        result_df,
        [row[:3] for row in brute_force_similarity_links(rows, SimilarityConfig())],
    )


def test_large_cluster_needs_about_one_comparison_per_group(spark, monkeypatch):
    rng = random.Random(2)
    base = prose(rng, 200)
    recorded_counts, original_open = [], jaccard._open

    def spy_open(groups, routes, *args):
        recorded_counts.append((routes.count(), groups.count()))
        return original_open(groups, routes, *args)

    monkeypatch.setattr(jaccard, "_open", spy_open)
    docs = documents(
        spark, [(doc_id, replace_random_words(rng, base, 1)) for doc_id in range(1000)]
    )
    assert (
        cluster_near_duplicates(docs, group_tokens=3000)
        .filter("component_id = 0")
        .count()
        == 1000
    )
    assert all(
        100 < n_groups and n_routes < 2 * n_groups
        for n_routes, n_groups in recorded_counts
    )


def test_texts_with_only_common_shingles_are_pruned_before_grouping(spark, monkeypatch):
    # Use a tiny synthetic vocabulary so that, as in a very large corpus, every shingle also occurs in other texts.
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(100, 400)))
        for _ in range(300)
    ]
    rows = list(
        enumerate([*texts, replace_random_words(rng, texts[0], 1), *texts[1:100]])
    )
    candidate_counts = []
    original_anchored = jaccard._anchored

    def spy_anchored(sets, ratio):
        candidate_counts.append(sets.count())
        return original_anchored(sets, ratio)

    monkeypatch.setattr(jaccard, "_anchored", spy_anchored)
    result_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(3, 0.9)
    )
    assert_same_rows(
        result_df.select("doc_id", "component_id"),
        [(doc_id, doc_id % 300) for doc_id, _ in rows],
    )
    assert candidate_counts[0] < 15


def test_signatures_from_one_large_split_are_counted_in_small_tasks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(jaccard, "_PARTS_TASK_BYTES", 2**16)
    rng = random.Random(7)
    texts_df = (
        documents(spark, [(doc_id, prose(rng, 100)) for doc_id in range(3000)])
        .toDF("id", "text")
        .coalesce(1)
    )
    signatures_df = jaccard._materialize_signatures(texts_df, SimilarityConfig(3, 0.9))
    sets_df = jaccard._deduplicate_sets(signatures_df, "row", "max_private")
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    coalesce_by_size_conf = {
        f"{coalesce_prefix}.parallelismFirst": "false",
        f"{coalesce_prefix}.minPartitionSize": "1k",
    }
    with session_settings(spark, coalesce_by_size_conf), task_metrics(
        spark, tmp_path / "log"
    ) as tasks:
        jaccard._prefilter_by_signatures(signatures_df, sets_df)
    records_written = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ]
    records_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    assert (
        max(records_written) < sum(records_written) / 4
        and max(records_read) < sum(records_read) / 4
    )
    assert spark.conf.get("parquet.block.size", None) is None
    assert (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) is None
    )


@pytest.mark.parametrize(
    "ratio",
    [Fraction(1, 3), Fraction(6, 7), Fraction(9, 10), Fraction(99, 100), Fraction(1)],
)
def test_sets_at_threshold_share_enough_signatures(ratio):
    rng = np.random.default_rng(5)
    for union_size in [*range(1, 300), *range(1000, 1200)]:
        n_differences = int(union_size * (1 - ratio))
        # Evenly spaced differences are the worst case: they change as many partition signatures as possible.
        diff_indices = np.linspace(0, union_size - 1, n_differences).astype(int)
        tokens = np.sort(rng.integers(2**64, size=union_size, dtype=np.uint64))
        for split in {0, n_differences // 2}:
            pair = [
                shingles._compute_partition_signatures(
                    np.delete(tokens, removed), ratio
                )
                for removed in (diff_indices[:split], diff_indices[split:])
            ]
            for (signatures, max_private), (
                other_signatures,
                _,
            ) in itertools.permutations(pair):
                assert len(set(signatures) - set(other_signatures)) <= max_private


@pytest.mark.parametrize("threshold", [0.9, 1.0])
def test_duplicate_null_and_blank_rows_at_high_threshold(
    spark, many_partitions, threshold
):
    rng = random.Random(6)
    text_a, text_b, text_c = (prose(rng, 130) for _ in range(3))
    duplicate_id_rows = [
        (1, text_a),
        (1, text_a),
        (1, text_a.upper()),
        (1, text_b),
        (2, f"{text_a} more"),
        (2, f"{text_a} more"),
    ]
    null_id_rows = [
        (None, f"{text_b} more"),
        (None, text_c),
        (None, f"{text_c} more"),
        (None, None),
    ]
    rows = [
        *duplicate_id_rows,
        *null_id_rows,
        (3, None),
        (4, ""),
        (4, ""),
        (5, " \n"),
        (6, "word"),
        (7, "WORD"),
    ]
    similarity = SimilarityConfig(3, threshold)
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows), similarity, True),
        brute_force_similarity_links(rows, similarity),
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_group_is_pruned_when_overlap_with_its_token_union_is_too_small(monkeypatch):
    def build_matrix(*token_sets):
        members = pa.array(
            [
                {"set": 0, "size": len(tokens), "copies": 1, "tokens": list(tokens)}
                for tokens in token_sets
            ]
        )
        return jaccard._IncidenceMatrix(members, np.arange(10))

    monkeypatch.setattr(
        jaccard._IncidenceMatrix, "slab", lambda *_: pytest.fail("the group was opened")
    )
    query_indices, _ = jaccard._links(
        build_matrix(range(3, 13)),
        build_matrix(range(9), range(1, 10)),
        10,
        Fraction(4, 5),
    )
    assert not len(query_indices)


def test_deduplication_keeps_one_row_per_cluster(spark):
    words = prose(random.Random(3), 14).split()
    ten_shingles, eight_shingles, six_shingles = (
        " ".join(words[: n_shingles + 4]) for n_shingles in (10, 8, 6)
    )
    retained_rows = [
        (2, eight_shingles),
        (1, six_shingles),
        (7, "twice"),
        (7, "same id"),
        (None, "no id"),
        (8, None),
        (9, None),
        (10, ""),
    ]
    duplicate_rows = [
        (3, ten_shingles),
        (None, ten_shingles),
        (7, "twice"),
        (None, "no id"),
        (11, "TWICE"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + retained_rows))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in retained_rows]
    )


def test_deduplication_shuffles_texts_once_when_duplicates_exceed_broadcast_threshold(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("herdline.runtime.hints.BROADCAST_BYTES", 30_000)
    rows = [
        *((doc_id, "the same text") for doc_id in range(10_000)),
        (-1, "twice"),
        (-1, "twice"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert len(re.findall(r"\) SortMergeJoin", physical_plan(deduplicated_df))) == 1
    assert_same_rows(deduplicated_df, [(0, "the same text"), (-1, "twice")])


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, []), count_links=True).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_at_high_threshold(spark, rows):
    result_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(3, 0.9)
    )
    assert_same_rows(result_df, [(doc_id, 0, doc_id) for doc_id, _ in rows])
