"""Build a table of county boundaries with cattle counts from saved census responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from herdline.functions.geometry import num_vertices
from herdline.jobs.reporting import log, report, reported_failure
from herdline.operators.census.counties import (
    filter_contiguous_counties,
    select_county_boundaries,
    join_inventory,
)
from herdline.operators.census.figures import (
    Statistic,
    county_inventory,
    filter_array_by_statistic,
)
from herdline.operators.profiles import null_counts
from herdline.runtime.workspace import checkpoint_table
from herdline.settings import COUNTY_CATTLE_TOTAL
from herdline.sources import census_responses
from herdline.sources.sinks import write_parquet


@reported_failure("county inventory")
def run(
    counties: DataFrame,
    responses: DataFrame,
    output_dir: str,
    statistic: Statistic = COUNTY_CATTLE_TOTAL,
) -> DataFrame:
    """Join the contiguous counties to their counts, write that to ``<output_dir>/county_inventory``.

    Returns the stored table, and logs its first rows, null counts and shape.
    """
    inventory_df = load_inventory(responses, output_dir, statistic)
    boundaries_df = select_county_boundaries(filter_contiguous_counties(counties))
    joined_df = write_parquet(
        join_inventory(boundaries_df, inventory_df), f"{output_dir}/county_inventory"
    )
    preview_df = (
        joined_df.limit(5)
        .withColumn("num_vertices", num_vertices("geometry"))
        .drop("geometry")
    )
    report({"first_rows": preview_df, "null_counts_and_shape": null_counts(joined_df)})
    return joined_df


def load_inventory(
    responses: DataFrame, output_dir: str, statistic: Statistic = COUNTY_CATTLE_TOTAL
) -> DataFrame:
    """Parse the responses once and return the numeric records for ``statistic``.

    Failed, malformed and empty responses are written to ``<output_dir>/rejected_responses`` so they can be refetched.
    Raises ``ValueError`` if no response contains any records, since that indicates an incorrect request.
    """
    parsed_df = census_responses.clear_parsed_bodies(
        census_responses.parse_responses(responses)
    )
    parsed_df = checkpoint_table(
        parsed_df.withColumn("records", filter_array_by_statistic("records", statistic))
    )
    write_parquet(
        census_responses.rejected_responses(parsed_df),
        f"{output_dir}/rejected_responses",
    )

    status_counts = dict(parsed_df.groupBy("status").agg(count("*")).collect())
    num_valid = status_counts.pop("ok", 0)
    if status_counts:
        log.warning("census responses set aside: %s", status_counts)
    if not num_valid:
        raise ValueError("no census response holds any record")
    return county_inventory(
        census_responses.explode_response_records(parsed_df), statistic
    )
