"""Performance hints for steps whose cost or size Spark cannot estimate. None of them affect query results."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    inline,
    lit,
    map_from_arrays,
    pmod,
    struct,
    try_element_at,
    xxhash64,
)

from herdline.runtime.workspace import materialize_as_parquet

# Both thresholds are on-disk sizes, which are several times smaller than in-memory sizes.
BROADCAST_BYTES = 8 * 2**20
BYTES_PER_CORE = 8 * 2**20

# Bounds on rows per task for in-memory steps. Within them, rows are split evenly across the cores.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is at most ``BROADCAST_BYTES``.

    A DataFrame of larger or unknown size falls back to a shuffle join. Adaptive query execution can still convert
    that to a broadcast join or split skewed partitions based on runtime statistics.
    """
    return broadcast(df) if _size_in_bytes(df) <= BROADCAST_BYTES else df


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize an aggregate before joining it back to its large source table, and broadcast it if it is small.

    Spark cannot tell at planning time that an aggregate is small, so it would otherwise shuffle the large table.
    """
    return broadcast_if_small(materialize_as_parquet(df))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition expensive rows across all cores if the input is too small to give each core a split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if _size_in_bytes(df) < num_cores * BYTES_PER_CORE
        else df
    )


def estimate_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the task count needed to hold ``num_rows`` in memory. Spark would size tasks by compressed bytes."""
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // MIN_TASK_ROWS)
    return max(math.ceil(num_rows / MAX_TASK_ROWS), parallelism, 1)


def bounded_distinct(
    df: DataFrame,
    group: Column | None = None,
    group_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Deduplicate mostly unique rows in a single shuffle, with at most about ``MAX_TASK_ROWS`` rows per task.

    A plain ``distinct`` first hash-aggregates each whole split, which removes almost nothing, and then shuffles to
    a fixed number of partitions. Here, rows with the same integer ``group`` are colocated in as few tasks as needed.
    Pass ``group_counts`` to reuse a ``count_rows_by_group`` result for these rows or a superset of them.
    """
    group = lit(0) if group is None else group
    group_counts = (
        count_rows_by_group(df, group) if group_counts is None else group_counts
    )
    if not group_counts:
        return df.distinct()
    *offsets, total_rows = accumulate(group_counts.values(), initial=0)
    num_tasks = estimate_task_count(df.sparkSession, total_rows)

    def lookup_by_group(values: list[int]) -> Column:
        return try_element_at(
            map_from_arrays(lit(list(group_counts)), lit(values)), group
        )

    # Range-partition on the group's offset plus a row hash within the group, so duplicates land in the same task.
    position = lookup_by_group(offsets) + pmod(
        xxhash64("*"), lookup_by_group(list(group_counts.values()))
    )
    assigned_df = df.withColumn(
        "_task", (position / (total_rows / num_tasks)).cast("int")
    )
    return assigned_df.repartitionById(num_tasks, "_task").distinct().drop("_task")


def count_rows_by_group(df: DataFrame, group: Column) -> dict[int, int]:
    """Return the row count for each value of a non-null, low-cardinality integer expression, sorted by value."""
    return dict(
        sorted(df.select(group.alias("group")).groupBy("group").count().collect())
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    Catalyst inlines a column's expression into every filter on it, which repeats expensive work such as parsing or
    traversing a geometry. A generator blocks this inlining, while filters on other columns are still pushed down.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def _size_in_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
