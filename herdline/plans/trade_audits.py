"""Data quality audits of the trade rows: what the cleaning rules drop and which issues they miss."""

from pyspark.sql import DataFrame, SparkSession

from herdline.operators import profiles
from herdline.operators.trade import cleaning, labels, quality, suggestions
from herdline.plans import inputs
from herdline.sources.tables import read_table


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw trade table."""
    return profiles.table_shape(read_table(spark, data_dir, "trade_records"))


def date_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and removed by the analysis window filter, and report the kept rows' date range."""
    return cleaning.audit_date_window(inputs.trade(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per checked column within the analysis window, omitting columns with no nulls."""
    return cleaning.count_nulls(
        cleaning.filter_to_window(inputs.trade(spark, data_dir))
    )


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean rows per calendar year, across all commodities."""
    return profiles.count_by(
        cleaning.with_calendar_columns(inputs.load_clean_trade(spark, data_dir)), "year"
    )


def count_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean, labelled rows per commodity label."""
    return profiles.count_by(
        inputs.load_labelled_trade(spark, data_dir), "commodity_label"
    )


def mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean rows retained and dropped by labelling."""
    labelled = labels.with_labels(
        inputs.load_clean_trade(spark, data_dir), inputs.lookup(spark, data_dir)
    )
    return labels.audit_labelling(labelled)


def excluded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commodities in clean rows that the lookup table marks as out of scope."""
    return labels.excluded_commodities(
        inputs.load_clean_trade(spark, data_dir), inputs.lookup(spark, data_dir)
    )


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commodities in clean rows that are missing from the lookup table, so their rows get dropped."""
    return labels.unmapped_commodities(
        inputs.load_clean_trade(spark, data_dir), inputs.lookup(spark, data_dir)
    )


def nearest_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmapped commodity to its closest lookup key to identify likely misspellings."""
    lookup = inputs.lookup(spark, data_dir)
    return suggestions.find_nearest_lookup_keys(
        labels.count_unmapped(inputs.trade(spark, data_dir), lookup), lookup
    )


def repeated_trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades that occur more than once, and the value by which that may inflate totals."""
    return quality.find_duplicate_rows(inputs.trade(spark, data_dir))


def code_flow_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export codes recorded as imports and import codes recorded as exports."""
    return quality.find_code_flow_mismatches(inputs.trade(spark, data_dir))


def frequent_trade_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partner-commodity pairs that account for over 0.2% of raw rows. The returned counts are exact."""
    return quality.find_frequent_lanes(inputs.trade(spark, data_dir)).withColumnRenamed(
        "num_rows", "approx_rows"
    )


def partner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partner name variants that split a series, with the most common spelling and the affected trade."""
    return quality.find_partner_name_variants(inputs.trade(spark, data_dir))


def trade_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay percentiles per month, to help decide how long to wait before publishing."""
    return quality.compute_arrival_delays(read_table(spark, data_dir, "trade_records"))
