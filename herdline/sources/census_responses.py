"""Read and parse saved census API responses: JSON bodies of the form ``{"data": [record, ...]}``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, inline, isnull, lit, when, xxhash64

from herdline.sources.json_text import with_json_object

# Record fields as named by the API. All are strings, and any may be null or missing.
RECORD_FIELDS = (
    "source_desc",
    "agg_level_desc",
    "year",
    "commodity_desc",
    "short_desc",
    "domain_desc",
    "domaincat_desc",
    "state_name",
    "state_ansi",
    "district_code",
    "county_ansi",
    "Value",
)
_RECORDS_SCHEMA = (
    "array<struct<" + ",".join(f"{name}:string" for name in RECORD_FIELDS) + ">>"
)


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one response body per file, using the file's modification time as ``fetched_at``."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        xxhash64("path").alias("response_id"),
        col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("content").cast("string").alias("body"),
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response body, adding a ``records`` array and a ``status``.

    The status is ``http_error``, ``malformed`` (not exactly one complete JSON object), ``no_data`` or ``ok``. Only
    ``ok`` responses have records, even if a failed request returned a complete body.
    """
    is_success = col("http_status") < 400
    status = (
        when(~is_success, "http_error")
        .when(isnull("document"), "malformed")
        .when(array_size("document.data") > 0, "ok")
        .otherwise("no_data")
    )
    return (
        with_json_object(
            responses_df,
            "document",
            when(is_success, col("body")),
            f"struct<data:{_RECORDS_SCHEMA}>",
        )
        .withColumns({"status": status, "records": col("document.data")})
        .drop("document")
    )


def explode_response_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per record, keeping the response ID and fetch time."""
    records_df = parsed_df.select("response_id", "fetched_at", inline("records"))
    return records_df.withColumnRenamed("Value", "value")


def rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed responses that produced no records, with the reason in ``status``."""
    return parsed_df.filter(col("status") != "ok").drop("records")


def clear_parsed_bodies(parsed_df: DataFrame) -> DataFrame:
    """Set ``body`` to null where its records were extracted, to avoid storing the data twice."""
    return parsed_df.withColumn("body", when(col("status") != "ok", col("body")))
