"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from herdline.functions.geometry import GEOMETRY_TYPE
from herdline.runtime.hints import repartition_if_small

SCHEMAS = {
    "trade_records": (
        "record_id bigint, period date, state string, commodity string, value bigint, quantity bigint, "
        "animal_type string, flow_type string, received_at timestamp_ntz"
    ),
    "trade_reports": (
        "report_id bigint, file_name string, animal_type string, flow_type string, "
        "received_at timestamp_ntz, content string"
    ),
    "commodity_lookup": "commodity string, commodity_label string",
    "census_records": (
        "row_id bigint, source_desc string, agg_level_desc string, year string, commodity_desc string, "
        "short_desc string, domain_desc string, domaincat_desc string, state_name string, "
        "state_ansi string, district_code string, county_ansi string, value string, load_time timestamp_ntz"
    ),
    "census_responses": "response_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "county_boundaries": f"geoid string, statefp string, county_name string, geometry {GEOMETRY_TYPE}",
    "county_features": "feature_id bigint, issued_at timestamp_ntz, feature string",
    "region_boundaries": f"caruid string, pruid string, carename string, geometry {GEOMETRY_TYPE}",
}

# Business columns shared by trade records from every source.
TRADE_COLUMNS = (
    "period",
    "state",
    "commodity",
    "value",
    "quantity",
    "animal_type",
    "flow_type",
)

# By default a file stream silently skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# These tables contain raw documents, which compress well and take far longer to parse than to read.
_DOCUMENT_TABLES = ("trade_reports", "census_responses", "county_features")


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
    return (
        repartition_if_small(df, df.columns[0])
        if table_name in _DOCUMENT_TABLES
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 2000
) -> DataFrame:
    """Stream a table's existing and newly arriving files in place, regardless of their age."""
    # A file stream requires a directory or a glob, and this glob also matches a single-file table.
    path_glob = f"{data_dir}/{{{table_name}.parquet}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(SCHEMAS[table_name]).parquet(path_glob)
