"""Schema-agnostic row-level helpers."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, xxhash64


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def has_values(expected: Mapping[str, object]) -> Column:
    """Return a condition that is true when every given column equals its expected value."""
    return all_of(col(name) == value for name, value in expected.items())


def tag(df: DataFrame, **tags: object) -> DataFrame:
    """Append literal columns, such as the name of the data source."""
    return df.withColumns({name: lit(value) for name, value in tags.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def exclude_codes(df: DataFrame, column: str, codes: Sequence[str]) -> DataFrame:
    """Drop rows that match any of the codes. Unlike SQL's ``NOT IN``, this keeps rows with a null code."""
    return df.filter(isnull(column) | ~col(column).isin(*codes))


def first_rows(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``count`` rows in the given order. Each task keeps only its top rows, avoiding a full sort."""
    return df.orderBy(*order_by).limit(count)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_by``.

    ``totals`` are aggregates over all rows of a key; each adds or replaces a column. This uses an aggregation
    rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in totals
    ]
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("_newest")
    # Spark uses a sort-based aggregate here, which is fastest when the first column distinguishes the keys.
    grouping_keys = [xxhash64(*keys), *keys] if len(keys) > 1 else keys
    grouped = df.groupBy(*grouping_keys).agg(
        latest_row, *(value.alias(name) for name, value in totals.items())
    )
    return grouped.select(*keys, "_newest.*", *totals)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sums(*columns: str) -> list[Column]:
    """Return a sum of each column aliased to its original name, for merging partial aggregates."""
    return [F.sum(name).alias(name) for name in columns]
