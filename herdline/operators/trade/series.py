"""The series table and its summaries. A series is keyed by partner state, animal, flow and commodity label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_divide,
)

from herdline.functions.dates import month_start, year_month
from herdline.functions.keys import SERIES_DIMENSIONS, series_id
from herdline.operators.profiles import row_count
from herdline.operators.rows import first_rows, total
from herdline.settings import WINDOW, AnalysisWindow

SERIES_KEY = ("period", *SERIES_DIMENSIONS)
SERIES_TOTALS = ("total_value", "total_quantity", "num_transactions")


def aggregate_series(trades: DataFrame) -> DataFrame:
    """Compute total value, total quantity and row count for each series and period."""
    return trades.groupBy(*SERIES_KEY).agg(
        F.sum("value").alias("total_value"),
        F.sum("quantity").alias("total_quantity"),
        row_count(trades).alias("num_transactions"),
    )


def with_unit_price(totals: DataFrame) -> DataFrame:
    """Add ``avg_unit_price``: total value per head, or 0 if the quantity is zero or either total is null."""
    unit_price = coalesce(try_divide("total_value", "total_quantity"), lit(0.0))
    return totals.withColumn("avg_unit_price", unit_price)


def with_series_id(totals: DataFrame) -> DataFrame:
    """Add ``series_id``, derived from the series dimension columns."""
    return totals.withColumn("series_id", series_id())


def build_series_table(trades: DataFrame, whole_months: bool = False) -> DataFrame:
    """Build one row for each series and period that has trade; missing months are not filled.

    Periods are exact dates, so a mid-month date gets its own row unless ``whole_months`` is set.
    """
    if whole_months:
        trades = trades.withColumn("period", month_start("period"))
    totals = aggregate_series(trades).select(
        year_month("period").alias("year_month"), "*"
    )
    return with_series_id(with_unit_price(totals))


def sum_value_by_series(trades: DataFrame) -> DataFrame:
    """Compute each series' ``total_trade_value`` over all periods, directly from the trade rows."""
    return trades.groupBy(series_id().alias("series_id")).agg(
        F.sum("value").alias("total_trade_value")
    )


def get_top_series_by_value(trades: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` series by descending total value, breaking ties by ascending ``series_id``."""
    return first_rows(
        sum_value_by_series(trades), limit, desc("total_trade_value"), "series_id"
    )


def coverage(series: DataFrame, window: AnalysisWindow = WINDOW) -> DataFrame:
    """Count each series' distinct periods and flag it as complete if the count equals ``window.months``."""
    period_counts = series.groupBy("series_id").agg(
        count_distinct("period").alias("num_months")
    )
    return period_counts.withColumn("is_complete", col("num_months") == window.months)


def summarize_coverage(series: DataFrame, window: AnalysisWindow = WINDOW) -> DataFrame:
    """Return one row with the mean periods per series and the total, complete and partial series counts."""
    return coverage(series, window).agg(
        avg("num_months").alias("avg_months"),
        count("*").alias("total_series"),
        count_if("is_complete").alias("complete_series"),
        count_if(~col("is_complete")).alias("partial_series"),
    )


def compute_cardinality(series: DataFrame) -> DataFrame:
    """Return one row with the series table's row count and the exact number of distinct series."""
    row_counts = series.groupBy("series_id").count()
    return row_counts.agg(
        total("count").alias("num_series_rows"), count("*").alias("num_series")
    )
