"""Filter, key and parse census figures from either the bulk extract or the API."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from herdline.functions.keys import county_key, district_key, state_code
from herdline.functions.text import published_number
from herdline.operators.rows import all_of, has_values, latest_per_key
from herdline.runtime.hints import with_columns_evaluated_once
from herdline.settings import COUNTY_CATTLE_TOTAL

STATISTIC_COLUMNS = (
    "source_desc",
    "agg_level_desc",
    "year",
    "commodity_desc",
    "short_desc",
    "domain_desc",
    "domaincat_desc",
)
FIGURE_KEY = (*STATISTIC_COLUMNS, "area_code")
# Revisions arrive as new rows. One may share the original's load_time, so its higher row_id breaks the tie.
REVISION_ORDER = ("load_time", "row_id")
SUPPRESSED_MARKER = "(D)"

Statistic = Mapping[str, str]


def filter_by_statistic(
    records: DataFrame, statistic: Statistic = COUNTY_CATTLE_TOTAL
) -> DataFrame:
    """Keep the records that exactly match every attribute of ``statistic``."""
    return records.filter(has_values(statistic))


def filter_array_by_statistic(
    records: Column | str, statistic: Statistic = COUNTY_CATTLE_TOTAL
) -> Column:
    """Apply the same filter as ``filter_by_statistic`` to an array column of records."""
    return F.filter(
        records,
        lambda record: all_of(
            record[name] == value for name, value in statistic.items()
        ),
    )


def with_numeric_value(records: DataFrame) -> DataFrame:
    """Parse the formatted ``value`` as a double. Markers such as ``(D)`` and other non-numeric text become null."""
    parsed = with_columns_evaluated_once(records, _number=published_number("value"))
    return parsed.withColumn("value", col("_number")).drop("_number")


def filter_numeric_records(records: DataFrame) -> DataFrame:
    """Parse ``value`` as a double and drop records where it is not numeric."""
    return with_numeric_value(records).filter(isnotnull("value"))


def with_geoid(records: DataFrame) -> DataFrame:
    """Add ``geoid``, the join key for county boundaries."""
    return records.withColumn("geoid", county_key())


def has_county_key() -> Column:
    """Check that the state and county codes are both non-null and non-empty."""
    return (col("state_ansi") != "") & (col("county_ansi") != "")


def county_inventory(
    records: DataFrame, statistic: Statistic = COUNTY_CATTLE_TOTAL
) -> DataFrame:
    """Return the numeric API records for one statistic with their ``geoid``. Duplicates are preserved."""
    filtered = filter_by_statistic(records, statistic)
    columns = ("response_id", "state_name", "state_ansi", "county_ansi", "value")
    return with_geoid(filter_numeric_records(filtered.select(*columns)))


def audit_responses(
    responses: DataFrame, statistic: Statistic = COUNTY_CATTLE_TOTAL
) -> DataFrame:
    """Report each parsed response's status and record counts: total, matching ``statistic``, and numeric matches."""

    def count_records(records: Column | str) -> Column:
        return coalesce(array_size(records), lit(0)).cast("bigint")

    numeric_records = F.filter(
        "wanted", lambda record: isnotnull(published_number(record.Value))
    )
    return responses.withColumn(
        "wanted", filter_array_by_statistic("records", statistic)
    ).select(
        "response_id",
        "status",
        count_records("records").alias("num_records"),
        count_records("wanted").alias("num_in_slice"),
        count_records(numeric_records).alias("num_numeric"),
    )


def extract_head_counts(
    records: DataFrame, statistic: Statistic = COUNTY_CATTLE_TOTAL
) -> DataFrame:
    """Extract every county ``head`` count returned by the API, with its response id and fetch time."""
    numeric_records = filter_numeric_records(
        filter_by_statistic(records, statistic).filter(has_county_key())
    )
    return numeric_records.select(
        county_key().alias("geoid"),
        state_code().alias("state_code"),
        "fetched_at",
        "response_id",
        col("value").alias("head"),
    )


def area_code() -> Column:
    """Return the record's county or district key, or null for other aggregation levels."""
    level = col("agg_level_desc")
    return when(level == "COUNTY", county_key()).when(
        level == "DISTRICT", district_key()
    )


def has_full_key() -> Column:
    """Check that all statistic columns and the area code are non-null."""
    return all_of(map(isnotnull, (*STATISTIC_COLUMNS, area_code())))


def build_figure_versions(records: DataFrame) -> DataFrame:
    """Convert bulk extract records that have a complete key into figure versions with parsed numeric values."""
    return records.filter(has_full_key()).select(
        *STATISTIC_COLUMNS,
        area_code().alias("area_code"),
        "row_id",
        "load_time",
        district_key().alias("district"),
        published_number("value").alias("figure"),
        trim("value").eqNullSafe(SUPPRESSED_MARKER).alias("withheld"),
    )


def get_latest_figures(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each figure's latest version, even if non-numeric. ``aggregates`` are computed over all its versions."""
    return latest_per_key(versions, FIGURE_KEY, REVISION_ORDER, **aggregates)


def compute_herd_changes(
    records: DataFrame, start_year: str = "2017", end_year: str = "2022"
) -> DataFrame:
    """Return each county's latest cattle count for two census years, with their difference and ratio."""
    statistic = {
        name: value for name, value in COUNTY_CATTLE_TOTAL.items() if name != "year"
    }

    def get_latest_head_count(year: str) -> Column:
        version = when(col("year") == year, struct(*REVISION_ORDER, "value"))
        return published_number(F.max(version).value).alias(f"head_{year}")

    before = col(f"head_{start_year}")
    after = col(f"head_{end_year}")
    return (
        filter_by_statistic(records, statistic)
        .filter(col("year").isin(start_year, end_year) & has_county_key())
        .groupBy(county_key().alias("geoid"))
        .agg(get_latest_head_count(start_year), get_latest_head_count(end_year))
        .withColumns(
            {
                "head_change": after - before,
                "head_ratio": when(before > 0, after / before),
            }
        )
    )
