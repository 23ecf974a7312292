"""Data quality checks for archived report files, and deduplication of restated figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    count,
    count_if,
    explode_outer,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    sha2,
    size,
    when,
)

from herdline.functions.text import split_csv_line, field_text, iso_date
from herdline.operators.joins import with_group_aggregates
from herdline.operators.rows import latest_per_key, total
from herdline.runtime.workspace import checkpoint_table
from herdline.sources.titled_csv import (
    get_field_by_name,
    infer_narrowest_type,
    split_documents,
)
from herdline.sources.trade_reports import REPORT_COLUMNS, parse_reports

FIGURE_KEY = ("animal_type", "flow_type", "period", "state", "commodity")


def audit_report_files(archive: DataFrame) -> DataFrame:
    """Return each report's ``status``, malformed line counts and the earlier report it duplicates, if any.

    The status is ``no_header``, ``missing_columns``, ``no_rows`` or ``ok``. A ragged line has more or fewer
    fields than the header. Duplicates are detected by SHA-256 digest to avoid shuffling file contents.
    """
    dedup_keys = ["animal_type", "flow_type", "digest"]
    status = (
        when(isnull("header"), "no_header")
        .when(
            size(array_except(lit(list(REPORT_COLUMNS)), "header")) > 0,
            "missing_columns",
        )
        .when(size("lines") == 0, "no_rows")
        .otherwise("ok")
    )
    line_counts = checkpoint_table(
        split_documents(archive.withColumn("digest", sha2("content", 256)))
        .withColumn("status", status)
        .withColumn("line", explode_outer("lines"))
        .withColumn("fields", split_csv_line("line"))
        .withColumn("period", get_field_by_name("Period"))
        .groupBy("report_id", "status", *dedup_keys)
        .agg(
            count("line").alias("data_lines"),
            count_if(array_size("fields") != array_size("header")).alias(
                "ragged_lines"
            ),
            (count("line") - count(iso_date(col("period")))).alias("bad_periods"),
        )
    )
    duplicate_of = nullif("original", "report_id").alias("duplicate_of")
    return with_group_aggregates(
        line_counts, dedup_keys, F.min("report_id").alias("original")
    ).select(
        "report_id", "status", "data_lines", "ragged_lines", "bad_periods", duplicate_of
    )


def infer_column_types(archive: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values of each column in each report."""
    return (
        split_documents(archive)
        .withColumn("line", explode_outer("lines"))
        .withColumn("fields", split_csv_line("line"))
        .select(
            "report_id", "fields", posexplode("header").alias("index", "column_name")
        )
        .withColumn("text", field_text(get("fields", "index")))
        .groupBy("report_id", (col("index") + 1).alias("position"), "column_name")
        .agg(
            infer_narrowest_type(col("text")).alias("inferred_type"),
            count("text").alias("num_values"),
        )
    )


def reported_figures(archive: DataFrame) -> DataFrame:
    """Sum each report's value and quantity by period, state and commodity, treating null measures as 0."""
    return (
        parse_reports(archive)
        .dropna(subset=list(FIGURE_KEY))
        .groupBy(*FIGURE_KEY, "report_id", "received_at")
        .agg(
            total("value").alias("total_value"),
            total("quantity").alias("total_quantity"),
        )
        .withColumn("num_reports", lit(1).cast("bigint"))
    )


def latest_figures(figures: DataFrame) -> DataFrame:
    """Keep the most recently received figure per key and sum ``num_reports``, regardless of input order."""
    return latest_per_key(
        figures,
        FIGURE_KEY,
        ("received_at", "report_id"),
        num_reports=F.sum("num_reports"),
    )
