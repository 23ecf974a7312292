"""Queries on the saved census responses, covering each step from parsing to the joined county inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from herdline.functions.geometry import num_vertices
from herdline.jobs import county_inventory
from herdline.operators.census import counties, figures
from herdline.operators.profiles import null_counts
from herdline.operators.spatial.boundaries import summarize_geometries
from herdline.plans import inputs
from herdline.runtime.workspace import new_scratch_path
from herdline.sources.census_responses import parse_responses
from herdline.sources.tables import read_table


def county_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the county inventory job. The stored table keeps each geometry; this result has its vertex count instead."""
    responses = read_table(spark, data_dir, "census_responses")
    joined = county_inventory.run(
        inputs.counties(spark, data_dir), responses, new_scratch_path(spark, "counties")
    )
    return joined.withColumn("num_vertices", num_vertices("geometry")).drop("geometry")


def census_inventory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric county cattle totals in the responses, with padded county keys; bad responses set aside."""
    responses = read_table(spark, data_dir, "census_responses")
    return county_inventory.load_inventory(
        responses, new_scratch_path(spark, "inventory")
    )


def census_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each response's status and record counts to identify those that need refetching."""
    return figures.audit_responses(
        parse_responses(read_table(spark, data_dir, "census_responses"))
    )


def json_envelope_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all valid responses, with their fields as strings."""
    return inputs.load_census_records(spark, data_dir).drop("fetched_at")


def census_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location columns and raw value of each county cattle total."""
    county_totals = figures.filter_by_statistic(
        inputs.load_census_records(spark, data_dir)
    )
    return county_totals.select(
        "response_id", "state_name", "state_ansi", "county_ansi", "value"
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the county cattle totals as numbers; non-numeric values become null."""
    return figures.with_numeric_value(census_slice(spark, data_dir))


def drop_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the county cattle totals with a numeric value."""
    return figures.filter_numeric_records(census_slice(spark, data_dir))


def padded_geo_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the county boundary join key to all county cattle totals, including non-numeric ones."""
    return figures.with_geoid(census_slice(spark, data_dir))


def boundary_attribute_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cattle totals to each county's geometry counts and bounding box, including non-contiguous states."""
    inventory = figures.county_inventory(inputs.load_census_records(spark, data_dir))
    summaries = summarize_geometries(
        counties.select_county_boundaries(inputs.counties(spark, data_dir))
    )
    joined = counties.join_inventory(summaries, inventory)
    summary_cols = summaries.drop("geoid", "statefp").columns
    return joined.select(*joined.drop(*summary_cols).columns, *summary_cols)


def county_inventory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the joined county table: null count per column, plus total row and column counts."""
    inventory = figures.county_inventory(inputs.load_census_records(spark, data_dir))
    boundaries = counties.select_county_boundaries(
        counties.filter_contiguous_counties(inputs.counties(spark, data_dir))
    )
    flagged = boundaries.withColumn(
        "has_outline", when(isnotnull("geometry"), True)
    ).drop("geometry")
    return null_counts(
        counties.join_inventory(flagged, inventory).withColumnRenamed(
            "has_outline", "geometry"
        )
    )
