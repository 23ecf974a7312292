"""Cleaning rules for loaded trade rows, and audits of the rows they remove."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, month, when, year

from herdline.functions.dates import year_month
from herdline.operators.profiles import null_counts, row_count
from herdline.operators.rows import all_of
from herdline.settings import WINDOW, AnalysisWindow

REQUIRED_COLUMNS = ("period", "state", "value", "animal_type", "flow_type")
MEASURES = ("value", "quantity")


def is_complete() -> Column:
    """Check whether all required columns are non-null."""
    return all_of(isnotnull(name) for name in REQUIRED_COLUMNS)


def is_negative() -> Column:
    """Check whether value or quantity is negative. Evaluates to null instead of false if either is null."""
    return (col("value") < 0) | (col("quantity") < 0)


def filter_to_window(trade: DataFrame, window: AnalysisWindow = WINDOW) -> DataFrame:
    """Return the rows whose period is inside the analysis window."""
    return trade.filter(window.contains("period"))


def outside_window(trade: DataFrame, window: AnalysisWindow = WINDOW) -> DataFrame:
    """Return the rows whose period is outside the analysis window. Null periods are neither inside nor outside."""
    return trade.filter(~window.contains("period"))


def drop_incomplete(trade: DataFrame) -> DataFrame:
    """Drop rows with a null in any required column. Quantity and commodity are optional."""
    return trade.filter(is_complete())


def fill_missing_quantity(trade: DataFrame) -> DataFrame:
    """Fill null quantities with 0 so that the row's value is still counted."""
    return trade.fillna(0, "quantity")


def drop_negative(trade: DataFrame) -> DataFrame:
    """Keep rows whose value and quantity are both non-negative. Fill null quantities first or they are dropped."""
    return trade.filter(~is_negative())


def clean(trade: DataFrame, window: AnalysisWindow = WINDOW) -> DataFrame:
    """Return the complete rows inside the analysis window that have no negative measure."""
    return drop_negative(
        fill_missing_quantity(drop_incomplete(filter_to_window(trade, window)))
    )


def with_calendar_columns(trade: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``year_month`` columns derived from the period."""
    return trade.withColumns(
        {
            "year": year("period"),
            "month": month("period"),
            "year_month": year_month("period"),
        }
    )


def audit_date_window(trade: DataFrame, window: AnalysisWindow = WINDOW) -> DataFrame:
    """Return a one-row summary of the date filter: rows kept and removed, and the date range of the kept rows."""
    in_window = window.contains("period")
    in_window_date = when(in_window, col("period"))
    return trade.agg(
        row_count(trade).alias("total_records"),
        row_count(trade, isnull("period")).alias("null_dates"),
        row_count(trade, in_window).alias("kept_records"),
        (row_count(trade) - row_count(trade, in_window)).alias("removed_records"),
        F.min(in_window_date).alias("min_date"),
        F.max(in_window_date).alias("max_date"),
    )


def count_nulls(trade: DataFrame) -> DataFrame:
    """Return the ``null_count`` of quantity and each required column, omitting columns without nulls."""
    counts = null_counts(trade, (*REQUIRED_COLUMNS, "quantity"))
    return counts.filter(col("null_count") > 0).select("column_name", "null_count")
