"""Schemas and readers for the corpus tables, stored in a data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from herdline.runtime.hints import repartition_if_small
from herdline.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its Parquet schema, whose types may be wider than those in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")
