"""Output table writers. A rerun overwrites previous output, complete or partial, but never unrelated files."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from herdline.runtime.session import default_setting
from herdline.sources.folders import HadoopDirectory

_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging-",
)
_MAX_CONCURRENT_WRITERS = 8

# Escape quotes by doubling them, as in RFC 4180, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet, partitioned by ``partition_by``, and read it back."""
    with use_concurrent_writers(df.sparkSession):
        _create_overwrite_writer(df, path, partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as UTF-8 CSV files, each with a header, and read it back."""
    _create_overwrite_writer(df, path).options(**_CSV_OPTIONS).csv(path)
    # By default the reader parses a quoted empty string as null. A custom nullValue keeps the two distinct.
    reader = df.sparkSession.read.schema(df.schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\0"
    )
    return reader.csv(path)


def write_lines(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame with a single string column as lines of text, and read it back."""
    _create_overwrite_writer(df, path).text(path)
    return df.sparkSession.read.schema(df.schema).text(path)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers within the context, so a task streams rows to one open file per partition.

    By default a task buffers and sorts all its rows first. It still falls back to sorting the remaining rows once
    it has ``_MAX_CONCURRENT_WRITERS`` files open.
    """
    return default_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_CONCURRENT_WRITERS)
    )


def _create_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return an overwrite-mode writer, after checking that ``path`` contains nothing but previous Spark output."""
    allowed_prefixes = _SPARK_OUTPUT_PREFIXES + tuple(
        f"{column}=" for column in partition_by[:1]
    )
    target_dir = HadoopDirectory(df.sparkSession, path)
    if target_dir.is_file() or not all(
        name.startswith(allowed_prefixes) for name in target_dir.names()
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output of this table"
        )
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
