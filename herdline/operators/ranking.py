"""Exact ranks and medians for groups of any size.

A window function or ``percentile`` shuffles a whole group to one task. Instead, distinct values are counted,
range-partitioned into evenly sized slices and ranked within each slice. Only the slice sizes are combined
per group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    greatest,
    isnotnull,
    least,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from herdline.runtime.hints import materialize_for_join
from herdline.runtime.workspace import checkpoint_table

# Half-width of the quantile interval searched for the median, as a fraction of the group's rows.
_MEDIAN_QUANTILE_MARGIN = 0.004


def rank_distinct_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's distinct non-null values with their ``rank``: 1 plus the count of rows with greater values."""
    counts, slices = _range_partition_values(df, keys, value)
    rank = col("_group_rows") - col("_rows_through") + 1
    return _cumulative_counts(counts, slices, value).select(
        "_group.*", value, rank.alias("rank")
    )


def compute_group_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each group's exact ``median`` of the non-null values, averaging the middle two for an even count.

    A first pass bounds the median using a quantile sketch with a guaranteed maximum rank error. Only the count
    of values outside the bounds matters, so they are clamped to the bounds and very few rows are shuffled.
    """
    non_null_df = df.filter(isnotnull(value)).select(
        struct(*keys).alias("_keys"), value
    )
    quantiles = percentile_approx(
        value,
        [0.5 - _MEDIAN_QUANTILE_MARGIN, 0.5 + _MEDIAN_QUANTILE_MARGIN],
        round(2 / _MEDIAN_QUANTILE_MARGIN),
    )
    # Skip clamping for small groups, where a single rank is wider than the quantile margin.
    bounds = non_null_df.groupBy("_keys").agg(
        when(count("*") > 4 / _MEDIAN_QUANTILE_MARGIN, quantiles).alias("_ends")
    )
    clamped = least(greatest(value, get("_ends", 0)), get("_ends", 1)).alias(value)
    counts, slices = _range_partition_values(
        non_null_df.join(materialize_for_join(bounds), "_keys").select(
            "_keys.*", clamped
        ),
        keys,
        value,
    )
    midpoint = col("_group_rows") / 2
    middle_slices = slices.filter(
        midpoint.between(col("_offset"), col("_offset") + col("_slice_rows"))
    )
    return (
        _cumulative_counts(counts, middle_slices, value)
        .filter(
            midpoint.between(col("_rows_through") - col("_rows"), col("_rows_through"))
        )
        .groupBy("_group")
        .agg(avg(value).alias("median"))
        .select("_group.*", "median")
    )


def _range_partition_values(
    df: DataFrame, keys: Sequence[str], value: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct value counts with their slice ID, and each slice's size and offset within its group."""
    # Range boundaries are sampled, so checkpoint to make sure both outputs use the same partitioning.
    counts = checkpoint_table(
        df.filter(isnotnull(value))
        .groupBy(*keys, value)
        .agg(count("*").alias("_rows"))
        .repartitionByRange(*keys, value)
        .select(
            struct(*keys).alias("_group"),
            spark_partition_id().alias("_slice"),
            value,
            "_rows",
        )
    )
    group_window = Window.partitionBy("_group")
    slices = (
        counts.groupBy("_group", "_slice")
        .agg(F.sum("_rows").alias("_slice_rows"))
        .withColumn(
            "_offset",
            F.sum("_slice_rows").over(group_window.orderBy("_slice"))
            - col("_slice_rows"),
        )
        .withColumn("_group_rows", F.sum("_slice_rows").over(group_window))
    )
    return counts, slices


def _cumulative_counts(counts: DataFrame, slices: DataFrame, value: str) -> DataFrame:
    """Return the values in ``slices`` with their inclusive cumulative row count within the group."""
    slice_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_count = col("_offset") + F.sum("_rows").over(slice_window)
    return counts.join(slices, ["_group", "_slice"]).withColumn(
        "_rows_through", cumulative_count
    )
