"""Read boundary tables from Parquet and GeoJSON files."""

import textwrap
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract,
    url_decode,
    when,
)

from herdline.functions.geometry import GEOMETRY_TYPE
from herdline.sources.geojson import (
    parse_features,
    read_feature_collections,
    read_feature_lines,
)

_FEATURE_READERS = {
    **dict.fromkeys(["geojsonl", "geojsons", "jsonl", "ndjson"], read_feature_lines),
    **dict.fromkeys(["geojson", "json"], read_feature_collections),
}
_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_boundaries(
    spark: SparkSession, path: str, properties: Mapping[str, str]
) -> DataFrame:
    """Read the ``properties`` columns and ``geometry`` from a file, or recursively from a directory.

    Each file's format is inferred from its extension: Parquet, GeoJSON or line-delimited GeoJSON. Formats may be
    mixed. Any other file raises an error, so that no boundaries are silently skipped.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files_df = files_df.select(
        "path", regexp_extract("path", r"\.([^./]*)$", 1).alias("suffix")
    )
    supported_suffix = when(
        lower("suffix").isin("parquet", *_FEATURE_READERS), col("suffix")
    )
    sample_paths = dict(files_df.groupBy(supported_suffix).agg(F.min("path")).collect())
    if None in sample_paths or not sample_paths:
        raise ValueError(
            f"{sample_paths.get(None, path)} is neither Parquet nor GeoJSON; convert it or keep it elsewhere"
        )

    def read_files(suffix: str) -> DataFrame:
        if suffix.lower() == "parquet":
            return _read_parquet_boundaries(spark, path, f"*.{suffix}", properties)
        return _features_to_boundaries(
            _FEATURE_READERS[suffix.lower()](spark, path, f"*.{suffix}"), properties
        )

    columns = [
        *(col(name).cast("string") for name in properties),
        col("geometry").cast(GEOMETRY_TYPE),
    ]
    return reduce(
        DataFrame.union,
        (read_files(suffix).select(*columns) for suffix in sorted(sample_paths)),
    )


def _read_parquet_boundaries(
    spark: SparkSession, path: str, glob_filter: str, columns: Iterable[str]
) -> DataFrame:
    """Read Parquet files, filling missing columns from partition paths like ``statefp=01`` with leading zeros kept."""

    def extract_partition_value(name: str) -> Column:
        file_path = col("_metadata.file_path")
        value = url_decode(
            url_decode(regexp_extract(file_path, f"/{name}=([^/]*)/", 1))
        )
        error = raise_error(concat(file_path, lit(f" has no column {name}")))
        return when(
            file_path.contains(f"/{name}="), nullif(value, lit(_HIVE_NULL_PARTITION))
        ).otherwise(error)

    df = spark.read.parquet(path, recursiveFileLookup=True, pathGlobFilter=glob_filter)
    existing_columns = {name.lower() for name in df.columns}
    return df.withColumns(
        {
            name: extract_partition_value(name)
            for name in columns
            if name not in existing_columns
        }
    )


def _features_to_boundaries(
    features_df: DataFrame, properties: Mapping[str, str]
) -> DataFrame:
    """Parse features, raising on corrupt ones rather than dropping them. A missing polygon gives a null geometry."""
    parsed_df = parse_features(features_df, properties)
    corrupt_row = (
        parsed_df.filter(col("problem").isin("malformed", "bad_coordinates"))
        .select("feature")
        .first()
    )
    if corrupt_row:
        raise ValueError(
            f"damaged feature: {textwrap.shorten(corrupt_row.feature, 200)}"
        )
    return parsed_df
