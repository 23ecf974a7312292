"""Apply vectorized functions to a text column inside Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from herdline.llm.columns import PassthroughColumns, column
from herdline.runtime.tasks import runs_in_tasks

CHUNK_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    df: DataFrame,
    text_col: str,
    func: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the ``keep`` columns (default: all), followed by the ``schema`` columns computed from ``text_col``.

    ``func`` receives a chunk of texts and the corresponding rows of each column in ``also``, and returns one array
    or list per new column. Null texts are passed as empty strings. New columns replace existing ones of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = PassthroughColumns(df, keep, added_schema.names).names
    input_cols = list(dict.fromkeys([*passthrough_cols, text_col]))
    input_df = df.select(
        *(
            col.alias(f"input_{i}")
            for i, col in enumerate([*map(column, input_cols), *also])
        )
    )
    output_schema = StructType(
        [*input_df.schema[: len(passthrough_cols)], *added_schema]
    )
    text_index = input_cols.index(text_col)
    output_names = output_schema.names
    added_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in text_chunks(batch.column(text_index), chunk_bytes):
                columns = batch[row_slice].columns
                results = func(texts, *columns[len(input_cols) :])
                yield pa.record_batch(
                    [
                        *columns[: len(passthrough_cols)],
                        *map(pa.array, results, added_types),
                    ],
                    output_names,
                )

    return map_small_batches(input_df, process_batches, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def map_small_batches(
    df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches to limit off-heap memory use for large rows.

    By default Spark sends up to 64 MB per batch, and both the JVM and Python hold several copies. This lowers the
    limit unless the user has configured one. Spark reads the setting at execution time, so it is left set on the
    session; it does not affect results.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)

    def run_with_system_pool(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers are reused across tasks, and Arrow's default allocator would retain much of its peak memory.
        default_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        pa.set_memory_pool(system_pool)
        yield from func(batches)
        default_pool.release_unused()
        system_pool.release_unused()

    return df.mapInArrow(run_with_system_pool, schema)


@runs_in_tasks
def text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield ``(row_slice, chunk)`` pairs of consecutive texts, each at most ``chunk_bytes`` plus its last text.

    Texts are never split. Nulls become empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    texts = texts.cast(pa.large_string())
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    ):
        chunk = texts[start:stop]
        yield slice(start, stop), _ensure_valid_utf8(
            chunk.fill_null("") if chunk.null_count else chunk
        )


def _ensure_valid_utf8(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ],
            texts.type,
        )
    return texts


class WorkerSingleton:
    """An object that each Python worker builds once from broadcast data and caches across tasks.

    The data must be of bounded size and of built-in, NumPy or Arrow types.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *data: object) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return the current process's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]
