"""Queries that build, summarize and store the series table."""

from pyspark.sql import DataFrame, SparkSession

from herdline.functions.keys import SERIES_DIMENSIONS
from herdline.jobs import trade_series
from herdline.jobs.stores import SeriesStore
from herdline.operators.profiles import distinct_values
from herdline.operators.rows import first_rows
from herdline.operators.trade import series
from herdline.plans import inputs
from herdline.runtime.workspace import new_scratch_path


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and unit price by series and period, and write audits of the dropped rows."""
    trade = inputs.trade(spark, data_dir)
    lookup = inputs.lookup(spark, data_dir)
    return trade_series.build_series(
        trade, lookup, new_scratch_path(spark, "monthly-series")
    )


def series_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade totals by series and period."""
    return series.aggregate_series(inputs.load_labelled_trade(spark, data_dir))


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the unit price (value per head) to the totals for each series and period."""
    return series.with_unit_price(series_rollup(spark, data_dir))


def series_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series ID with its dimensions: state, animal type, flow and label."""
    return series.with_series_id(
        inputs.load_labelled_trade(spark, data_dir)
        .select(*SERIES_DIMENSIONS)
        .distinct()
    )


def earliest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest rows of the series table as a preview."""
    return first_rows(inputs.series(spark, data_dir), 10, "period", "series_id")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct commodity labels in the series."""
    return distinct_values(
        inputs.load_labelled_trade(spark, data_dir), "commodity_label"
    )


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct series in the series table."""
    return series.compute_cardinality(inputs.series(spark, data_dir))


def series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each series' value over the full analysis window."""
    return series.sum_value_by_series(inputs.load_labelled_trade(spark, data_dir))


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series by total value."""
    return series.get_top_series_by_value(inputs.load_labelled_trade(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the periods each series covers, to identify series complete enough to model."""
    return series.coverage(inputs.series(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete and partial series and compute their mean number of periods."""
    return series.summarize_coverage(inputs.series(spark, data_dir))


def series_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series table partitioned by animal type, flow and year, and return each written partition's totals."""
    return trade_series.publish_series(
        inputs.series(spark, data_dir), new_scratch_path(spark, "published")
    )


def series_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge trade rows into the series store, one batch per year received, and return the table."""
    store = SeriesStore(spark, new_scratch_path(spark, "series-store"))
    store.backfill(inputs.load_labelled_trade(spark, data_dir))
    return store.read()
