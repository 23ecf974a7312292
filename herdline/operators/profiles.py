"""Data profiling metrics for any table, each computed in a single pass.

A table may be pre-aggregated, with a ``source_rows`` column giving the number of original rows that each row
represents. In that case, the counts refer to the original table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
)

from herdline.operators.rows import total

SOURCE_ROW_COUNT_COLUMN = "source_rows"


def row_count(df: DataFrame, where: Column | None = None) -> Column:
    """Return an aggregate expression that counts the source rows of ``df``, optionally filtered by ``where``."""
    if SOURCE_ROW_COUNT_COLUMN not in df.columns:
        return count("*") if where is None else count_if(where)
    return total(
        SOURCE_ROW_COUNT_COLUMN
        if where is None
        else when(where, col(SOURCE_ROW_COUNT_COLUMN))
    )


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Return ``num_records`` for each value of a column, sorted by value in ascending order."""
    return df.groupBy(column).agg(row_count(df).alias("num_records")).orderBy(column)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column in ascending order, nulls first."""
    return df.select(column).distinct().orderBy(column)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``num_rows`` and ``num_columns``."""
    return df.agg(
        row_count(df).alias("num_rows"),
        lit(len(_data_columns(df))).alias("num_columns"),
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the ``null_count`` for each ``column_name`` (all by default), along with the table's shape.

    NaN counts as null in floating-point columns.
    """
    columns = columns or _data_columns(df)
    dtypes = dict(df.dtypes)

    def profile_column(name: str) -> Column:
        is_missing = (
            isnull(name) | isnan(name)
            if dtypes[name] in ("float", "double")
            else isnull(name)
        )
        return struct(
            lit(name).alias("column_name"),
            row_count(df, is_missing).alias("null_count"),
        )

    counts = df.agg(
        array(*map(profile_column, columns)).alias("profiles"),
        row_count(df).alias("num_rows"),
    )
    return counts.select(
        inline("profiles"), "num_rows", lit(len(_data_columns(df))).alias("num_columns")
    )


def _data_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != SOURCE_ROW_COUNT_COLUMN]
