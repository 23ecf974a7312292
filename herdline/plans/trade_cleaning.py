"""Queries that return the output of each trade cleaning step, in pipeline order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from herdline.jobs import trade_quarantine, trade_repair
from herdline.jobs.reporting import log_schema
from herdline.operators.rows import first_rows
from herdline.operators.trade import cleaning, labels
from herdline.plans import inputs
from herdline.runtime.workspace import new_scratch_path
from herdline.sources.tables import read_table


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the trade table's schema and return its first five raw rows."""
    log_schema("trade_records", read_table(spark, data_dir, "trade_records"))
    return first_rows(inputs.trade(spark, data_dir), 5, "record_id")


def date_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dated inside the analysis window."""
    return cleaning.filter_to_window(inputs.trade(spark, data_dir))


def date_window_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dated outside the analysis window, unchanged, for checking against their source."""
    return cleaning.outside_window(inputs.trade(spark, data_dir))


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-window rows with a non-null state, value, animal type and flow type."""
    return cleaning.drop_incomplete(date_window_filter(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows with null quantities filled with 0."""
    return cleaning.fill_missing_quantity(drop_missing_required(spark, data_dir))


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows: complete rows with a non-negative value and quantity."""
    return cleaning.drop_negative(fill_defaults(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year, month and ``yyyy-MM`` columns, derived from the period, to the clean rows."""
    return cleaning.with_calendar_columns(inputs.load_clean_trade(spark, data_dir))


def lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join commodity labels onto all raw rows, leaving null where a commodity has no label."""
    return labels.with_labels(
        inputs.trade(spark, data_dir), inputs.lookup(spark, data_dir)
    )


def clean_trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows with calendar columns and labels for row-level analysis, including unlabelled rows."""
    return labels.with_labels(
        time_features(spark, data_dir), inputs.lookup(spark, data_dir)
    )


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows with an in-scope commodity, which are the input to the series table."""
    return labels.drop_unlabelled(clean_trade_rows(spark, data_dir))


def trade_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all rows into kept and quarantine tables, and aggregate them by year received and disposition."""
    trade = read_table(spark, data_dir, "trade_records")
    lookup = inputs.lookup(spark, data_dir)
    return trade_quarantine.summarize_dispositions(
        trade_quarantine.run(trade, lookup, new_scratch_path(spark, "fates"))
    )


def trade_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trade records, standardize partner name variants and correct obvious commodity typos."""
    trade = read_table(spark, data_dir, "trade_records")
    lookup = inputs.lookup(spark, data_dir)
    return trade_repair.run(trade, lookup, new_scratch_path(spark, "repaired")).select(
        *"record_id period state commodity commodity_label value quantity animal_type flow_type".split(),
        *(
            isnotnull(f"{name}_before").alias(f"{name}_repaired")
            for name in ("state", "commodity")
        ),
    )
