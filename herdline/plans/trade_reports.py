"""Queries on the downloaded trade reports."""

from pyspark.sql import DataFrame, SparkSession

from herdline.jobs import trade_series
from herdline.jobs.stores import ReportStore, split_batches_by_year
from herdline.operators.trade.reports import audit_report_files, infer_column_types
from herdline.plans import inputs
from herdline.runtime.workspace import new_scratch_path
from herdline.sources.tables import read_table
from herdline.sources.titled_csv import read_titled_csv
from herdline.sources.trade_reports import (
    find_sources,
    parse_reports,
    read_report_folder,
    read_report_sources,
)


def trade_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trade job end to end, building the series table from report files and writing all audits."""
    reports_dir = inputs.restore_report_folder(spark, data_dir)
    lookup = inputs.lookup(spark, data_dir)
    return trade_series.run(
        spark, reports_dir, lookup, new_scratch_path(spark, "trade-series")
    )


def trade_reports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data lines of all report files as typed rows, tagged with each file's animal type and flow."""
    return read_report_folder(spark, inputs.restore_report_folder(spark, data_dir))


def csv_scan_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report files with schema inference, returning the union of the columns in their headers."""
    return read_titled_csv(spark, inputs.restore_report_folder(spark, data_dir))


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse report lines and attach their provenance: report ID, file name, tags and received timestamp."""
    return parse_reports(read_table(spark, data_dir, "trade_reports"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reports as one source per animal type and flow, and union them without deduplicating."""
    return read_report_sources(
        spark, find_sources(spark, inputs.restore_report_folder(spark, data_dir))
    )


def report_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each report for header status, ragged lines, unparseable dates and duplication of an earlier report."""
    return audit_report_files(read_table(spark, data_dir, "trade_reports"))


def report_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each report's column names and types to detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "trade_reports"))


def report_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the report archive in three-year batches and return the latest reported trade figures."""
    store = ReportStore(spark, new_scratch_path(spark, "report-store"))
    for year, reports in split_batches_by_year(
        read_table(spark, data_dir, "trade_reports"), "received_at", 3
    ):
        store.apply(year, reports)
    return store.read()
