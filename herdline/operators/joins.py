"""Skew-resistant joins that keep task sizes bounded for inputs of any size."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

MAX_HOT_KEYS = 4096


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    rows_per_task: int = 100_000,
    tasks: int | None = None,
) -> DataFrame:
    """Join two DataFrames, salting the hot keys of ``skewed_df`` to handle any skew in its distinct rows.

    Adaptive query execution cannot split a hot key when the other side is an aggregate on the same keys.
    Instead, a key with more than ``rows_per_task`` rows is salted across as many shards as needed, and the
    matching rows of ``other_df`` are replicated to each shard. The hot key list is broadcast, so it is capped
    at the ``MAX_HOT_KEYS`` largest. Any other key has under ``1 / MAX_HOT_KEYS`` of the rows and is not salted.

    Set ``tasks`` if the join fans out, since Spark sizes tasks by their input. Duplicate rows get the same
    salt; if there may be many, pass ``skewed_df`` through ``materialize_with_row_ids`` first.
    """
    shard_counts = skewed_df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_task).alias("_shards")
    )
    hot_keys = (
        shard_counts.filter(col("_shards") > 1)
        .orderBy(desc("_shards"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    # Comparing keys as a struct is null-safe; in a left join, keys with nulls can be the most skewed.
    hot_keys = broadcast(hot_keys.select(struct(*keys).alias("_hot_key"), "_shards"))

    def with_shard_count(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, struct(*keys) == col("_hot_key"), "left").fillna(
            1, "_shards"
        )

    salted = with_shard_count(skewed_df).select(
        *skewed_df.columns,
        (pmod(xxhash64(*skewed_df.columns), "_shards") + 1).alias("_shard"),
    )
    replicated = with_shard_count(other_df).select(
        *other_df.columns, explode(sequence(lit(1), "_shards")).alias("_shard")
    )
    if tasks:
        salted, replicated = (
            side.repartition(tasks, *keys, "_shard") for side in (salted, replicated)
        )
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def fanout_join(
    narrow_df: DataFrame, wide_df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Run a salted inner join that adds large or expensive columns, such as geometries, to narrow rows.

    Spark would size the tasks by the small input size in bytes. This sizes them by the row count of
    ``narrow_df``, which is scanned several times and should be materialized.
    """
    tasks = math.ceil(narrow_df.count() / rows_per_task)
    return salted_join(
        narrow_df,
        wide_df,
        keys,
        rows_per_task=rows_per_task,
        tasks=tasks if tasks > 1 else None,
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window function but without shuffling a group to one task.

    Rows with a null key belong to no group and get null aggregates.
    """
    return salted_join(df, df.groupBy(*keys).agg(*aggregates), keys, "left")


def attach_table_as_array(
    df: DataFrame, other: DataFrame, name: str, block_rows: int = 1000
) -> DataFrame:
    """Attach all rows of ``other`` to each row of ``df``, as an array of structs in the column ``name``.

    Up to ``block_rows`` rows are attached as a scalar subquery, without shuffling ``df``. A larger table is
    split into blocks of about that size, and each row of ``df`` is repeated once per block.
    """
    num_blocks = math.ceil(other.count() / block_rows)
    rows_array = collect_list(struct(*other.columns)).alias(name)
    if num_blocks <= 1:
        return df.withColumn(name, other.agg(rows_array).scalar())

    # Replicate each block across several salt values to use the whole cluster even when there are few blocks.
    num_salts = math.ceil(df.sparkSession.sparkContext.defaultParallelism / num_blocks)
    other_blocks = (
        other.groupBy(pmod(F.hash(*other.columns), lit(num_blocks)).alias("_block"))
        .agg(rows_array)
        .withColumn("_lane", explode(sequence(lit(0), lit(num_salts - 1))))
    )
    return (
        df.withColumn("_lane", pmod(F.hash(*df.columns), lit(num_salts)))
        .withColumn("_block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .join(other_blocks, ["_block", "_lane"])
        .drop("_block", "_lane")
    )
