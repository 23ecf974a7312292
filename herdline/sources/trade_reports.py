"""Read and restore trade reports: titled CSV files that each cover one animal type and one flow type.

Reports are read from files, or from an *archive* table that stores one file per row in ``content``.

In a report folder, a file's tags (``animal_type`` and ``flow_type``) come from its partition directories, as in
``animal_type=Bovine/flow_type=Import/17.csv``, falling back to the file name, as in ``bovine_imports.csv``. Its
``report_id`` is the file stem if that is numeric, and otherwise a hash of the path.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    regexp_extract,
    url_decode,
    when,
    xxhash64,
)

from herdline.runtime.session import limited_setting
from herdline.runtime.tasks import open_file_system, runs_in_tasks
from herdline.sources.folders import HadoopDirectory
from herdline.sources.tables import TRADE_COLUMNS
from herdline.sources.titled_csv import (
    explode_document_lines,
    parse_lines,
    read_lines,
    stream_lines,
)

# Report columns to read: header name -> (output column name, type).
REPORT_COLUMNS = {
    "Period": ("period", "date"),
    "Commodity": ("commodity", "string"),
    "State": ("state", "string"),
    "Value ($)": ("value", "bigint"),
    "Quantity": ("quantity", "bigint"),
}
_WIDER_TYPES = {"Period": "month", "Value ($)": "money"}
ANIMAL_TYPES = ("Bovine", "Equine")
FLOW_TYPES = ("Import", "Export")

# Cap the Arrow batch size: Spark sends up to 64 MB by default, and a Python worker holds several batches at once.
_BATCH_BYTES = 2**20


class ReportSource(NamedTuple):
    """A report file or folder, and the tags to apply to all of its rows."""

    path: str
    animal_type: str
    flow_type: str


def parse_reports(archive: DataFrame) -> DataFrame:
    """Parse archived reports into one typed row per data line, preserving the archive's other columns."""
    return _parse_report_lines(explode_document_lines(archive))


def read_report_folder(
    spark: SparkSession, folder: str, widen: bool = False
) -> DataFrame:
    """Read all reports under a folder into one typed, tagged row per data line, without deduplicating.

    With ``widen``, ``yyyy-MM`` periods and values with cents are also accepted, and ``value`` is a decimal.
    """
    return _parse_report_lines(
        read_lines(spark, folder, _file_metadata_columns()), widen
    ).select("report_id", *TRADE_COLUMNS)


def read_report_sources(
    spark: SparkSession, sources: Sequence[ReportSource]
) -> DataFrame:
    """Read reports like ``read_report_folder``, using the tags given explicitly for each source."""
    if not sources:
        raise ValueError("there are no report sources to read")

    def read_source(source: ReportSource) -> DataFrame:
        tags = {
            "animal_type": lit(source.animal_type),
            "flow_type": lit(source.flow_type),
        }
        return read_lines(
            spark, source.path, {"report_id": _report_id_from_path(), **tags}
        )

    return _parse_report_lines(
        reduce(DataFrame.unionByName, map(read_source, sources))
    ).select("report_id", *TRADE_COLUMNS)


def find_sources(spark: SparkSession, folder: str) -> list[ReportSource]:
    """List one source per ``animal_type``/``flow_type`` partition, so callers can select a subset."""

    def list_partitions(parent: str, name: str) -> list[tuple[str, str]]:
        children = (
            child.partition("=") for child in HadoopDirectory(spark, parent).names()
        )
        return [
            (f"{parent}/{key}={value}", unquote(value))
            for key, _, value in children
            if key == name
        ]

    return [
        ReportSource(path, animal_type, flow_type)
        for animal_folder, animal_type in list_partitions(folder, "animal_type")
        for path, flow_type in list_partitions(animal_folder, "flow_type")
    ]


def stream_report_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Streaming version of ``read_report_folder``. Move files into the folder only once fully written."""
    lines = stream_lines(spark, folder, _file_metadata_columns(), files_per_batch)
    return _parse_report_lines(lines).select("report_id", *TRADE_COLUMNS)


def restore_reports(archive: DataFrame, folder: str, watched: bool = True) -> int:
    """Write archived reports back to a report folder, byte for byte, and return the number written.

    Use this to rebuild or backfill a landing folder. Each file's path depends only on its row, so task
    retries and repeated restores are idempotent. With ``watched``, each file is written under a temporary name
    and renamed once complete, which costs an extra copy on an object store.
    """
    HadoopDirectory(archive.sparkSession, folder).create()
    files = archive.filter(isnotnull("content")).select(
        "report_id", "animal_type", "flow_type", "content"
    )
    with limited_setting(
        archive.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    ):
        return files.mapInArrow(
            partial(_write_files, folder, watched), "report_id bigint"
        ).count()


def tag_folder_path(folder: str, animal_type: str, flow_type: str) -> str:
    """Return the partition directory for the given tags within a report folder."""
    return f"{folder}/animal_type={quote(animal_type, safe='')}/flow_type={quote(flow_type, safe='')}"


def _parse_report_lines(lines: DataFrame, widen: bool = False) -> DataFrame:
    types = {header: type_name for header, (_, type_name) in REPORT_COLUMNS.items()}
    parsed = parse_lines(lines, types | _WIDER_TYPES if widen else types)
    return parsed.withColumnsRenamed(
        {header: name for header, (name, _) in REPORT_COLUMNS.items()}
    )


def _file_metadata_columns() -> dict[str, Column]:
    return {
        "report_id": _report_id_from_path(),
        "animal_type": _tag_from_path("animal_type", ANIMAL_TYPES),
        "flow_type": _tag_from_path("flow_type", FLOW_TYPES),
    }


def _report_id_from_path() -> Column:
    numeric_id = regexp_extract("file_path", r"/(-?[0-9]+)\.csv$", 1).try_cast("bigint")
    return coalesce(numeric_id, xxhash64("file_path"))


def _tag_from_path(name: str, known_values: Sequence[str]) -> Column:
    # The value is URL-encoded twice: once in the directory name, and again because the path is a URI.
    partition_value = url_decode(
        url_decode(regexp_extract("file_path", f"/{name}=([^/]*)/", 1))
    )
    tag = when(col("file_path").contains(f"/{name}="), partition_value)
    for value in known_values:
        tag = tag.when(col("file_path").rlike(f"(?i){value}[^/]*$"), value)
    return tag.otherwise(
        raise_error(concat(lit(f"cannot tell the {name} of "), "file_path"))
    )


@runs_in_tasks
def _write_files(
    folder: str, watched: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per row through an Arrow file system, since Spark's writers cannot set per-row file names."""
    fs, root = open_file_system(folder)
    created_dirs = set()
    for batch in batches:
        for report, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            partition_dir = tag_folder_path(
                root, report["animal_type"], report["flow_type"]
            )
            if partition_dir not in created_dirs:
                fs.create_dir(partition_dir)
                created_dirs.add(partition_dir)
            target_path = f"{partition_dir}/{report['report_id']}.csv"
            write_path = (
                f"{partition_dir}/_{uuid.uuid4().hex}.draft" if watched else target_path
            )
            with fs.open_output_stream(write_path) as stream:
                stream.write(content.as_buffer())
            if watched:
                fs.move(write_path, target_path)
        yield batch.select(["report_id"])
