"""Compare the generic operators with brute-force results, lowering thresholds to exercise the large-scale paths."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    inline,
    lit,
    spark_partition_id,
    when,
)

from herdline.operators import joins, profiles, rows
from herdline.operators.clustering import run_lloyd_iterations, weighted_kmeans
from herdline.operators.components import connected_components
from herdline.operators.ranking import compute_group_medians, rank_distinct_values
from herdline.runtime.hints import broadcast_if_small
from tests.support import assert_same_rows, physical_plan, session_settings


@pytest.mark.parametrize(("how", "hot"), [("inner", 0), ("left", 0), ("left", None)])
def test_salted_join_splits_hot_key_and_preserves_matches(
    spark, many_partitions, how, hot
):
    skewed_df = spark.range(3000).select(
        when(col("id") < 2000, hot).otherwise(col("id") % 50).alias("key"), "id"
    )
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (7, "c"), (99, "d"), (None, "e")], "key long, name string"
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], how, rows_per_task=50)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("block_rows", [1000, 4])
def test_attach_table_as_array_matches_cross_join(spark, block_rows):
    attached_df = joins.attach_table_as_array(
        spark.range(5), spark.range(30).toDF("other"), "others", block_rows
    )
    assert_same_rows(
        attached_df.select("id", inline("others")),
        [(a, b) for a in range(5) for b in range(30)],
    )


def test_broadcasts_only_tables_known_to_be_small(spark, many_partitions):
    def is_broadcast(df):
        return "BroadcastHashJoin" in physical_plan(
            spark.range(10).join(broadcast_if_small(df), "id")
        )

    assert is_broadcast(spark.range(1000))
    assert not is_broadcast(spark.range(10**9))
    assert not is_broadcast(spark.createDataFrame([(1,)], "id long"))


def test_medians_are_exact_across_group_sizes_and_distributions(spark, many_partitions):
    rng = random.Random(6)
    groups = {
        f"{size}": [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (1, 2, 3, 1000, 1001, 1002, 9000)
    }
    groups["two levels"] = [1.0] * 2000 + [3.0] * 2000
    groups["one level"] = [2.5] * 3000
    groups["lone middle"] = [1.0] * 2000 + [2.0] + [9.0] * 2000
    groups[None] = [4.0, 6.0]
    pairs = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    rng.shuffle(pairs)
    medians_df = compute_group_medians(
        spark.createDataFrame(pairs, "name string, value double"), ["name"], "value"
    )
    assert_same_rows(
        medians_df,
        [(name, statistics.median(values)) for name, values in groups.items()],
        tolerance=0,
    )


def test_rank_distinct_values_matches_window_rank(spark, many_partitions):
    values_df = spark.range(5000).select(
        (col("id") % 3 == 0).alias("group"), (F.hash("id") % 700).alias("value")
    )
    rank = F.rank().over(Window.partitionBy("group").orderBy(desc("value")))
    assert_same_rows(
        rank_distinct_values(values_df, ["group"], "value"),
        values_df.withColumn("rank", rank).distinct(),
    )


def test_connected_components_of_chains_stars_and_cycles_across_batches(
    spark, many_partitions
):
    node_ids = list(range(1500))
    random.Random(7).shuffle(node_ids)
    chain = node_ids[:900]
    star = node_ids[900:1400]
    cycle = node_ids[1400:1498]
    pair = node_ids[1498:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        pair,
        pair,
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        assignments = connected_components(
            spark.createDataFrame(edges, "a int, b int")
        ).collect()
    members = defaultdict(list)
    for node, component in assignments:
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, cycle, pair])
    )
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize("distinct_points", [1, 3, 4, 5])
def test_kmeans_avoids_empty_clusters_with_many_duplicate_points(
    spark, distinct_points
):
    points = [([0.0],)] * 2000 + [([float(i)],) for i in range(1, distinct_points)]
    assignments = weighted_kmeans(
        spark.createDataFrame(points, "at array<double>"), "at", lit(1.0), 4
    ).collect()
    assert len(assignments) == len(points)
    assert {row.cluster for row in assignments} == set(range(min(distinct_points, 4)))


def test_lloyd_iterations_recover_from_poor_initial_centroids(spark):
    weighted_points = [([x], 1.0) for x in (0.0, 1.0, 10.0, 11.0, 30.0)]
    points_df = spark.createDataFrame(
        weighted_points, "point array<double>, weight double"
    )
    _, centroids = run_lloyd_iterations(
        points_df, [[500.0], [600.0], [700.0]], clusters=3, max_misplaced=0
    )
    assert sorted(centroids) == [[0.5], [10.5], [30.0]]


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    versions_df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x")],
        "key string, at int, v string",
    )
    latest_df = rows.latest_per_key(versions_df, ["key"], ["at"], versions=count("*"))
    assert_same_rows(latest_df, [("a", 2, None, 2), (None, 1, "x", 1)])


def test_exclude_codes_keeps_rows_with_null_code(spark):
    codes_df = spark.createDataFrame([("02",), ("2",), (None,)], "code string")
    assert_same_rows(
        rows.exclude_codes(codes_df, "code", ["02", "15"]), [("2",), (None,)]
    )


def test_null_counts_include_nan_but_not_empty_strings(spark):
    df = spark.createDataFrame(
        [("", float("nan")), (None, None), (" ", 1.0)], "text string, number double"
    )
    assert_same_rows(profiles.null_counts(df), [("text", 1, 3, 2), ("number", 2, 3, 2)])
