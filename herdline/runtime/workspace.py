"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which a cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave that unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="herdline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, so the result is neither recomputed nor lost."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, enabling accurate size statistics and column pruning.

    Use this instead of ``checkpoint_table`` in loops. A checkpoint inherits its plan's size estimate, which every
    join multiplies, until computing the estimate takes longer than computing the data.
    """
    path = new_scratch_path(df.sparkSession, "scratch")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_row_ids(df: DataFrame, id_col: str = "row") -> DataFrame:
    """Add a unique row ID and materialize the result, so the IDs stay stable across task retries."""
    return materialize_as_parquet(df.withColumn(id_col, monotonically_increasing_id()))
