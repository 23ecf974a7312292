"""Readers for CSV files that start with a title line, which Spark's built-in CSV reader cannot skip.

The first line is always skipped, as are blank lines. The next line is the header. Each file has its own header,
so column order may vary and columns may be missing. Fields may be quoted but cannot contain line breaks.
Lines end at a line feed or at the end of the file; a single trailing carriage return is stripped.

The line readers return a *line table*: one row per data ``line``, with the column names in ``header``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    explode,
    get,
    isnotnull,
    left,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from herdline.functions.text import PARSERS, split_csv_line, field_text
from herdline.runtime.hints import broadcast_if_small, with_columns_evaluated_once
from herdline.runtime.workspace import materialize_as_parquet
from herdline.sources.tables import UNLIMITED_FILE_AGE

MAX_WHOLE_FILE_BYTES = 8 * 2**20
MAX_COLUMNS = 2000

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def split_documents(documents: DataFrame) -> DataFrame:
    """Split each row's whole-file ``content`` into a ``header`` (null if missing) and data ``lines``."""
    lines = split(replace(concat("content", lit("\n")), lit("\r\n"), lit("\n")), "\n")
    return (
        with_columns_evaluated_once(documents, body=_non_blank_lines_after_title(lines))
        .withColumns(
            {
                "header": _parse_header_names(get("body", 0)),
                "lines": F.slice("body", 2, array_size("body")),
            }
        )
        .drop("content", "body")
    )


def explode_document_lines(documents: DataFrame) -> DataFrame:
    """Explode whole files in the ``content`` column into a line table, preserving the other columns."""
    return split_documents(documents).withColumn("line", explode("lines")).drop("lines")


def read_lines(
    spark: SparkSession,
    path: str,
    file_columns: Mapping[str, Column] | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a UTF-8 file, or a directory recursively, into a line table with a ``file_path`` column.

    ``file_columns`` are extra columns computed once per file from ``file_path``. Files up to
    ``whole_file_bytes`` are read whole, which avoids a shuffle. Larger or compressed files are
    read line by line, in parallel splits where possible, so they do not have to fit in memory.
    """
    file_columns = dict(file_columns or {})
    # Filters on file size and name are pushed down to the file listing, so each scan opens only its own files.
    is_small = (col("_metadata.file_size") <= whole_file_bytes) & ~col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)
    files = spark.read.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    small_file_lines = _extract_whole_file_lines(
        files.filter(is_small), col("content"), file_columns
    )
    if files.filter(~is_small).isEmpty():
        return small_file_lines
    large_file_text = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True
    ).filter(~is_small)
    return small_file_lines.unionByName(
        _extract_split_file_lines(large_file_text, file_columns)
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    file_columns: Mapping[str, Column],
    files_per_batch: int,
) -> DataFrame:
    """Streaming version of ``read_lines``. Files must arrive atomically, be uncompressed and fit in memory."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    compressed_file_error = raise_error(
        concat(lit("cannot stream the compressed file "), "path")
    )
    content = when(
        col("path").rlike(_COMPRESSED_SUFFIX_PATTERN), compressed_file_error
    ).otherwise(col("content"))
    return _extract_whole_file_lines(files, content, dict(file_columns))


def get_field_by_name(name: str) -> Column:
    """Look up a value in ``fields`` by its name in ``header``. Returns null if it is missing or empty."""
    return field_text(get("fields", array_position("header", name).cast("int") - 1))


def parse_lines(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse a line table into typed columns. ``types`` maps header names to ``string`` or a key of ``PARSERS``.

    Missing, empty or unparsable fields become null. Fields not listed in ``types`` are ignored.
    """
    passthrough_columns = lines.drop("header", "line").columns
    # Header names are arbitrary strings, so use positional aliases until the final rename.
    alias_to_name = {f"_field{index}": name for index, name in enumerate(types)}
    raw_fields = lines.withColumn("fields", split_csv_line("line")).select(
        *passthrough_columns,
        *(
            get_field_by_name(name).alias(alias)
            for alias, name in alias_to_name.items()
        ),
    )
    typed_columns = {
        f"{alias}_typed": (
            col(alias) if types[name] == "string" else PARSERS[types[name]](col(alias))
        )
        for alias, name in alias_to_name.items()
    }
    return (
        with_columns_evaluated_once(raw_fields, **typed_columns)
        .drop(*alias_to_name)
        .toDF(*passthrough_columns, *types)
    )


def infer_column_types(
    lines: DataFrame, max_columns: int = MAX_COLUMNS
) -> dict[str, str]:
    """Map each header name in a line table to the narrowest type that fits its values across all files.

    Raises ``ValueError`` above ``max_columns`` names, which usually means data lines were misread as headers.
    """
    columns = (
        lines.withColumn("fields", split_csv_line("line"))
        .select("fields", posexplode("header").alias("position", "name"))
        .withColumn("text", field_text(get("fields", "position")))
        .filter(col("name") != "")
        .groupBy("name")
        .agg(
            F.min("position").alias("position"),
            infer_narrowest_type(col("text")).alias("type"),
        )
        .orderBy("position", "name")
        .take(max_columns + 1)
    )
    if len(columns) > max_columns:
        raise ValueError(
            f"the headers name over {max_columns} columns; do the files lack a title line?"
        )
    return {column.name: column.type for column in columns}


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the first of bigint, double and date that parses all non-null values.

    Falls back to string if none of them does, or if all values are null.
    """
    candidate_types = (
        when(
            every(when(isnotnull(text), isnotnull(PARSERS[type_name](text)))), type_name
        )
        for type_name in ("bigint", "double", "date")
    )
    return coalesce(*candidate_types, lit("string"))


def read_titled_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Read titled CSV files into a DataFrame. If ``types`` is omitted, an extra pass infers the schema."""
    lines = read_lines(spark, path).drop("file_path")
    types = types or infer_column_types(lines, max_columns)
    if not types:
        raise ValueError(f"no file in {path} has data lines to infer the columns from")
    return parse_lines(lines, types)


def _extract_whole_file_lines(
    files: DataFrame, content: Column, file_columns: dict[str, Column]
) -> DataFrame:
    documents = files.select(
        "_metadata.file_path", content.cast("string").alias("content")
    )
    return explode_document_lines(documents.withColumns(file_columns))


def _extract_split_file_lines(
    text_df: DataFrame, file_columns: dict[str, Column]
) -> DataFrame:
    """Build the line table for files read in splits.

    Splits have no line numbers, so each file's title and header are removed by matching their text. Only one
    occurrence of each is removed, since data lines may be identical to them. Only matching lines are shuffled.
    """
    value = col("value")
    line = (
        when(value.endswith("\r"), left(value, length(value) - 1))
        .otherwise(value)
        .alias("line")
    )
    lines = text_df.select("_metadata.file_path", "_metadata.file_block_start", line)
    file_headers = materialize_as_parquet(
        _extract_file_headers(lines.filter(col("file_block_start") == 0)).withColumns(
            file_columns
        )
    )
    non_blank_lines = lines.filter(_is_non_blank("line")).join(
        broadcast_if_small(file_headers), "file_path"
    )
    non_blank_lines = non_blank_lines.select(*file_headers.columns, "line")
    matches_title_or_header = coalesce(
        array_contains("opening", col("line")), lit(False)
    )
    matching_data_lines = non_blank_lines.filter(matches_title_or_header).exceptAll(
        file_headers.withColumn("line", explode("opening"))
    )
    missing_header_error = raise_error(
        concat(lit("no header near the start of "), "file_path")
    )
    data_lines = non_blank_lines.filter(~matches_title_or_header).union(
        matching_data_lines
    )
    return data_lines.withColumn(
        "header", coalesce("header", missing_header_error)
    ).drop("opening")


def _extract_file_headers(first_splits: DataFrame) -> DataFrame:
    """Return each file's raw title and header lines in ``opening``, and its column names in ``header``."""
    # The IDs are nondeterministic, but they always increase within a split and are only used for ordering.
    row_number = F.row_number().over(
        Window.partitionBy("file_path", _is_non_blank("line")).orderBy("line_id")
    )
    header_line = get(_non_blank_lines_after_title("lines"), 0)
    return (
        first_splits.withColumn("line_id", monotonically_increasing_id())
        .withColumn("place", row_number)
        .filter(col("place") <= 2)
        .groupBy("file_path")
        .agg(sort_array(collect_list(struct("line_id", "line"))).line.alias("lines"))
        .withColumns(
            {
                "opening": array(get("lines", 0), header_line),
                "header": _parse_header_names(header_line),
            }
        )
        .drop("lines")
    )


def _non_blank_lines_after_title(lines: Column | str) -> Column:
    return F.filter(lines, lambda line, index: (index > 0) & _is_non_blank(line))


def _is_non_blank(line: Column | str) -> Column:
    return ltrim(line) != ""


def _parse_header_names(header_line: Column | str) -> Column:
    return transform(
        split_csv_line(header_line), lambda field: coalesce(field_text(field), lit(""))
    )
