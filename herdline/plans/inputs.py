"""Loaders for the source and derived tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from herdline.operators.census.counties import compute_herd_locations
from herdline.operators.trade.cleaning import clean
from herdline.operators.trade.labels import clean_and_label
from herdline.operators.trade.series import build_series_table
from herdline.runtime.workspace import new_scratch_path
from herdline.sources.census_responses import parse_responses, explode_response_records
from herdline.sources.tables import read_table
from herdline.sources.trade_reports import restore_reports


def trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trade records without the ``received_at`` column."""
    return read_table(spark, data_dir, "trade_records").drop("received_at")


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the commodity lookup table."""
    return read_table(spark, data_dir, "commodity_lookup")


def load_clean_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete, non-negative trade records within the analysis window."""
    return clean(trade(spark, data_dir))


def load_labelled_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned trade records that have a commodity label, keeping ``received_at``."""
    return clean_and_label(
        read_table(spark, data_dir, "trade_records"), lookup(spark, data_dir)
    )


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series table without running any audits."""
    return build_series_table(load_labelled_trade(spark, data_dir))


def restore_report_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the report files from the archive table to a new scratch directory and return its path."""
    report_dir = new_scratch_path(spark, "reports")
    restore_reports(
        read_table(spark, data_dir, "trade_reports"), report_dir, watched=False
    )
    return report_dir


def load_census_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records from all valid census responses."""
    return explode_response_records(
        parse_responses(read_table(spark, data_dir, "census_responses"))
    )


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census bulk extract."""
    return read_table(spark, data_dir, "census_records")


def counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county boundaries, with coordinates in degrees."""
    return read_table(spark, data_dir, "county_boundaries")


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the agricultural region boundaries of all provinces, in the national projection (EPSG:3347)."""
    return read_table(spark, data_dir, "region_boundaries")


def herds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cattle count and centroid of each county in the contiguous states."""
    return compute_herd_locations(census(spark, data_dir), counties(spark, data_dir))
