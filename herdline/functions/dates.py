"""Calendar features of trade periods."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_format, trunc, year


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def trade_year(date_col: Column | str) -> Column:
    """Return the trade year, which runs from October to September and is named for the year it ends in."""
    return year(add_months(date_col, 3))
