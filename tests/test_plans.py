"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from herdline.operators.census.counties import select_county_boundaries, join_inventory
from herdline.operators.spatial import adjacency
from herdline.plans.catalogue import named_queries
from tests.builders import box, county, table
from tests.support import physical_plan, sample_dir


@pytest.fixture
def plan_of(spark, many_partitions):
    return lambda name: physical_plan(
        named_queries()[name](spark, sample_dir("sf0.001"))
    )


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_trade_rows", 0),
        ("reproject_boundaries", 0),
        ("polygon_centroids", 0),
        ("boundary_quality_audit", 0),
        ("series_rollup", 1),
        ("top_series", 1),
        ("trade_balance", 1),
        ("inventory_change", 1),
        ("county_herd_points", 2),
        ("series_dense_panel", 2),
        ("series_growth", 2),
        ("series_seasonal_adjustment", 2),
        ("series_level_shifts", 2),
    ],
)
def test_queries_have_expected_shuffle_count_and_no_python_udfs(
    plan_of, name, shuffles
):
    operators = extract_plan_operators(plan_of(name))
    assert operators.count("Exchange") == shuffles
    assert not [
        operator for operator in operators if re.search("Python|Pandas|Arrow", operator)
    ]


def test_cleaning_filters_are_pushed_down_and_lookup_is_broadcast(plan_of):
    plan = plan_of("series_rollup")
    assert (
        "GreaterThanOrEqual(period,2019-10-01)" in plan
        and "GreaterThanOrEqual(value,0)" in plan
    )
    assert "record_id" not in plan and "received_at" not in plan
    assert "BroadcastHashJoin" in extract_plan_operators(plan)


def test_date_window_audit_reads_only_period_column(plan_of):
    assert "ReadSchema: struct<period:date>" in plan_of("date_window_audit")


def test_json_is_parsed_once_despite_filters(plan_of):
    assert plan_of("drop_non_numeric").count("parseJson") == 1


def test_filter_does_not_duplicate_reprojection_expressions(spark):
    points_df = named_queries()["points_to_latlon"](spark, sample_dir("sf0.001"))
    assert (
        physical_plan(points_df.where("lat > 50")).count("ATAN2")
        == physical_plan(points_df).count("ATAN2")
        > 0
    )


@pytest.mark.parametrize(
    "name",
    ["county_herd_points", "boundary_attribute_join", "county_inventory_profile"],
)
def test_geometry_column_is_not_shuffled(plan_of, name):
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", plan_of(name), re.MULTILINE
    )
    assert exchange_inputs and not any(
        "geometry" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize(
    "name",
    [
        "nearest_lookup_keys",
        "nearest_herd_counties",
        "feature_location_check",
        "region_state_routes",
        "partner_shares",
    ],
)
def test_search_and_matrix_queries_avoid_cross_joins(plan_of, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_plan_operators(plan_of(name))
    )


def test_inventory_join_spreads_skewed_key_across_partitions(spark, many_partitions):
    boundaries_df = select_county_boundaries(
        table(spark, "county_boundaries", [county("30001", [box(0, 0, 1, 1)])])
    )
    record = {
        "geoid": "30001",
        "state_name": "MONTANA",
        "state_ansi": "30",
        "county_ansi": "001",
        "value": 1.0,
    }
    records_df = spark.range(3000).select(
        *(lit(value).alias(name) for name, value in record.items())
    )
    partition_counts = (
        join_inventory(boundaries_df, records_df, records_per_task=100)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 3000
        and max(count for _, count in partition_counts) < 700
    )


def test_hot_spots_deduplicate_identical_geometries_before_pairing(spark, monkeypatch):
    rows = [county(f"30{i:04d}", [box(i % 2, 0, i % 2 + 1, 1)]) for i in range(600)]
    counties_df = table(spark, "county_boundaries", rows)
    original_shared_borders = adjacency.shared_borders
    pair_counts = []

    def shared_borders_spy(*args):
        borders_df = original_shared_borders(*args)
        pair_counts.append(borders_df.count())
        return borders_df

    monkeypatch.setattr(adjacency, "shared_borders", shared_borders_spy)
    hot_spots_df = adjacency.detect_hot_spots(
        counties_df.withColumn("value", lit(1.0)), counties_df, "geoid", "value"
    )
    assert hot_spots_df.where(
        "num_neighbours = 599"
    ).count() == 600 and pair_counts == [1]
