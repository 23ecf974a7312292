"""Tests for withheld figure estimation and cattle belt detection in cases the sample data does not cover."""

from herdline.operators.census import figures, herds, withheld
from herdline.operators.census.counties import compute_herd_locations
from herdline.plans import inputs
from herdline.settings import CATTLE_INVENTORY
from tests.builders import box, county, figure, table
from tests.support import assert_same_rows


def get_current_cattle_figures(records_df):
    return figures.get_latest_figures(
        figures.build_figure_versions(
            figures.filter_by_statistic(records_df, CATTLE_INVENTORY)
        )
    )


def test_fitting_recovers_table_with_proportional_rows(spark):
    def make_class_record(county_ansi, class_name, value, **overrides):
        return figure(
            "30",
            county_ansi,
            value,
            domain_desc="HERD SIZE",
            domaincat_desc=class_name,
            **overrides,
        )

    records = [
        figure("30", "001", "150"),
        figure("30", "003", "300"),
        make_class_record("001", "MEDIUM", "50"),
        make_class_record("", "SMALL", "80", agg_level_desc="DISTRICT"),
        make_class_record("", "LARGE", "320", agg_level_desc="DISTRICT"),
        *(
            make_class_record(code, name, "(D)")
            for code in ("001", "003")
            for name in ("SMALL", "LARGE")
        ),
    ]
    assert_same_rows(
        withheld.estimate_classes(
            get_current_cattle_figures(table(spark, "census_records", records))
        ),
        [
            ("30001", "SMALL", 20.0),
            ("30001", "LARGE", 80.0),
            ("30003", "SMALL", 60.0),
            ("30003", "LARGE", 240.0),
        ],
    )


def test_oversized_blocks_produce_same_estimates(spark, awkward_dir):
    current_df = get_current_cattle_figures(inputs.census(spark, awkward_dir))
    assert_same_rows(
        withheld.estimate_classes(current_df, max_block_cells=2),
        withheld.estimate_classes(current_df),
    )


def test_belts_span_long_adjacency_chains_and_duplicate_geometries(spark):
    chain = [county(f"30{i:03d}", [box(i, 0, i + 1, 1)]) for i in range(60)]
    duplicates = [county(f"31{i:03d}", [box(0, 5, 1, 6)]) for i in range(40)]
    boundaries = [*chain, *duplicates, county("32000", [box(60, 1, 61, 2)])]
    records = [
        figure(row["geoid"][:2], row["geoid"][2:], "30,000") for row in boundaries
    ]
    counties_df = table(spark, "county_boundaries", boundaries)
    belts_df = herds.find_cattle_belts(
        compute_herd_locations(table(spark, "census_records", records), counties_df),
        counties_df,
    )
    belt_sizes = {"30": 60, "31": 40, "32": 1}
    county_states = [(row["geoid"], row["statefp"]) for row in boundaries]
    assert_same_rows(
        belts_df,
        [
            (geoid, f"{state}000", belt_sizes[state], belt_sizes[state] * 30e3)
            for geoid, state in county_states
        ],
    )
