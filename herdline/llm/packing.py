"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

A document is split only if it is longer than a sequence, or if keeping it whole would need too much padding. Spark
counts the chunks by length, the minimum bin slack heuristic plans all sequences from that histogram, and each chunk's
position is then derived from its rank among chunks of the same length.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    create_map,
    element_at,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    rpad,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from herdline.llm.batches import WorkerSingleton, map_texts
from herdline.llm.bin_slack import pack_bins
from herdline.llm.columns import PassthroughColumns, column
from herdline.llm.tokenizing import Encoder
from herdline.llm.words import lengths_to_offsets, expand_ranges, slice_by_offsets
from herdline.runtime.tasks import runs_in_tasks
from herdline.runtime.workspace import materialize_as_parquet

ID_BYTES = 4
ROWS_PER_SALT_BUCKET = 200

_CHUNK_COLUMNS = ("start", "length", "ids", "doc_tokens")
_SLOT_TYPE = pa.struct(
    dict.fromkeys(
        ["first_rank", "first_sequence", "first_offset", "per_sequence"], pa.int64()
    )
)
_PLAN_SCHEMA = pa.schema(
    {"length": pa.int64(), "lanes": pa.int64(), "slots": pa.list_(_SLOT_TYPE)}
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int,
    end_id: int,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    padding_target: float = 0.01,
    checksum_only: bool = False,
) -> DataFrame:
    """Chunk documents with ``tokenize_and_chunk`` and position the chunks as ``assign_chunks_to_sequences`` does.

    Some length distributions pack poorly, such as many chunks of just over half a sequence. If the plan's padding
    fraction exceeds ``padding_target``, chunks in underfilled sequences are split in two and the plan is rebuilt,
    which costs a second pass over the texts. Split points are hash-based, so duplicate rows are split identically.

    With ``checksum_only``, chunks have ``ids_crc32`` instead of ``ids``, and no token ids are stored or shuffled.
    """

    def build_state(chunks_df: DataFrame) -> _PackingState:
        if checksum_only:
            chunks_df = (
                chunks_df.drop("ids_crc32")
                .withColumn("ids", crc32("ids"))
                .withColumnRenamed("ids", "ids_crc32")
            )
        return _PackingState(chunks_df, capacity)

    unsplit_df = tokenize_and_chunk(docs, tokenizer, capacity, end_id, text, keep)
    state = build_state(unsplit_df)
    split_fractions = _underfilled_fractions(state, capacity, padding_target)
    return _apply_packing_plan(
        (
            build_state(_split_chunks(unsplit_df, split_fractions))
            if split_fractions
            else state
        ),
        ROWS_PER_SALT_BUCKET,
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str,
    capacity: int,
    end_id: int,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text in full, append ``end_id`` and split the ids into chunks of up to ``capacity`` tokens.

    ``tokenizer`` is a definition from ``read_tokenizer``. Each chunk has the ``keep`` columns, its ``start`` and
    ``length`` in tokens, its ``ids`` as little-endian 32-bit integers, and its document's length as ``doc_tokens``.
    These overwrite existing columns of the same name. A null or empty text yields one chunk containing only ``end_id``.
    Every row is processed, including duplicates and rows with a null id.
    """
    passthrough = PassthroughColumns(docs, keep, _CHUNK_COLUMNS)
    chunk_fn = partial(
        _chunk_texts,
        WorkerSingleton(docs.sparkSession, Encoder, tokenizer),
        capacity,
        end_id,
    )
    texts_df = docs.select(*passthrough.hidden, column(text).alias("text"))
    return (
        map_texts(
            texts_df,
            "text",
            chunk_fn,
            "doc_tokens bigint, pieces array<binary>",
            passthrough.aliases,
        )
        .select(
            *passthrough.aliases,
            "doc_tokens",
            posexplode("pieces").alias("piece", "ids"),
        )
        .select(
            *passthrough.restored,
            (col("piece").cast("long") * capacity).alias("start"),
            (octet_length("ids") / ID_BYTES).cast("long").alias("length"),
            "ids",
            "doc_tokens",
        )
    )


def assign_chunks_to_sequences(
    chunks_df: DataFrame, capacity: int, lane_rows: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0, and their chunks are contiguous from offset 0. Chunks of equal length are ordered
    by a hash of their columns, so the result does not depend on partitioning. Duplicate rows get distinct positions.
    The new columns overwrite any of the same name. Empty input gives empty output.

    One count per length is collected, and the broadcast plan has one row per length. To avoid skew, chunks of each
    length are ranked in salt buckets of about ``lane_rows`` rows, which spreads common lengths across tasks.
    """
    return _apply_packing_plan(_PackingState(chunks_df, capacity), lane_rows)


def assemble_sequences(assigned_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, the chunk start ``offsets``, and ``ids``.

    The ids are padded to ``capacity``, unless the token count is a power of two and so already a valid batch shape.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    grouped_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_ids = rpad(
        ids,
        (ID_BYTES * _padded_length(capacity)).cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _padded_length(capacity: int) -> Column:
    return when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)


class _PackingState:
    """Materialized chunks (``rows``), their length ``histogram``, and the packing patterns (``fillings``) for them."""

    def __init__(self, chunks_df: DataFrame, capacity: int) -> None:
        self.carried = PassthroughColumns(chunks_df, None, ["sequence_id", "offset"])
        row_hash = xxhash64(*self.carried.aliases)
        self.rows = materialize_as_parquet(
            chunks_df.select(*self.carried.hidden, "length").withColumn("lot", row_hash)
        )
        self.histogram = dict(
            self.rows.groupBy("length").count().limit(capacity + 1).collect()
        )
        self.fillings = list(pack_bins(self.histogram, capacity))


def _underfilled_fractions(
    state: _PackingState, capacity: int, padding_target: float
) -> dict[int, float]:
    """Return the fraction of chunks in underfilled sequences by length, or ``{}`` if the overall plan meets the target."""
    target_tokens = (1 - padding_target) * capacity
    total_tokens = sum(length * count for length, count in state.histogram.items())
    # Exclude one sequence: it holds the remainder and may be nearly empty even in an optimal plan.
    if total_tokens >= target_tokens * (
        sum(repeats for _, repeats in state.fillings) - 1
    ):
        return {}
    counts = Counter()
    for pattern, repeats in state.fillings:
        if sum(pattern.elements()) < target_tokens:
            counts.update(
                {length: count * repeats for length, count in pattern.items()}
            )
    return {length: count / state.histogram[length] for length, count in counts.items()}


def _split_chunks(chunks_df: DataFrame, fractions: Mapping[int, float]) -> DataFrame:
    """Split the given fraction of chunks of each length at pseudo-random points, giving varied lengths to fill gaps."""
    passthrough = PassthroughColumns(chunks_df, None, _CHUNK_COLUMNS)
    fractions_df = chunks_df.sparkSession.createDataFrame(
        pa.table({"length": list(fractions), "share": list(fractions.values())})
    )
    row_hash = xxhash64(*passthrough.aliases, *_CHUNK_COLUMNS)
    length = col("length")
    skip = col("skip")
    size = col("size")
    is_sampled = pmod(row_hash, lit(2**30)) < col("share") * 2**30
    split_point = when(is_sampled, pmod(xxhash64(row_hash), length) + 1).otherwise(
        length
    )
    return (
        chunks_df.select(*passthrough.hidden, *_CHUNK_COLUMNS)
        .join(broadcast(fractions_df), "length", "left")
        .select(
            "*",
            explode(
                create_map(lit(0), split_point, split_point, length - split_point)
            ).alias("skip", "size"),
        )
        .filter(size > 0)
        .select(
            *passthrough.restored,
            (col("start") + skip).alias("start"),
            size.alias("length"),
            substr(
                "ids", (ID_BYTES * skip + 1).cast("int"), (ID_BYTES * size).cast("int")
            ).alias("ids"),
            "doc_tokens",
        )
    )


def _apply_packing_plan(state: _PackingState, lane_rows: int) -> DataFrame:
    plan_df = state.rows.sparkSession.createDataFrame(
        _build_packing_plan(state, lane_rows)
    )
    salted_df = state.rows.join(broadcast(plan_df.drop("slots")), "length").withColumn(
        "lane", pmod("lot", "lanes")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )

    slot, rank = col("slot"), col("rank")
    rank_in_slot = rank - slot.first_rank
    return (
        salted_df.join(bucket_offsets_df, ["length", "lane"])
        .withColumn("rank", col("earlier") + rank_in_bucket)
        .join(broadcast(plan_df.drop("lanes")), "length")
        .withColumn(
            "slot",
            element_at(
                F.filter("slots", lambda candidate: candidate.first_rank <= rank), -1
            ),
        )
        .select(
            *state.carried.restored,
            (
                slot.first_sequence
                + call_function("div", rank_in_slot, slot.per_sequence)
            ).alias("sequence_id"),
            (
                slot.first_offset + rank_in_slot % slot.per_sequence * col("length")
            ).alias("offset"),
        )
    )


def _build_packing_plan(state: _PackingState, lane_rows: int) -> pa.Table:
    """Build each length's salt bucket count and slots. A slot maps a rank range to sequences with the same pattern."""
    slots = defaultdict(list)
    next_rank = defaultdict(int)
    next_sequence_id = 0
    for pattern, repeats in state.fillings:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots[length].append((next_rank[length], next_sequence_id, offset, count))
            next_rank[length] += count * repeats
            offset += count * length
        next_sequence_id += repeats
    bucket_counts = [math.ceil(state.histogram[length] / lane_rows) for length in slots]
    return pa.table(
        [list(slots), bucket_counts, list(slots.values())], schema=_PLAN_SCHEMA
    )


@runs_in_tasks
def _chunk_texts(
    encoder: WorkerSingleton, capacity: int, end_id: int, texts: pa.Array
) -> list:
    ids, bounds = encoder.get().encode(texts)
    ids = np.insert(ids, bounds[1:], end_id)
    doc_lengths = np.diff(bounds) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_index, chunk_index = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_offsets = np.append(
        lengths_to_offsets(doc_lengths)[doc_index] + chunk_index * capacity, len(ids)
    )
    return [
        doc_lengths,
        pa.ListArray.from_arrays(
            lengths_to_offsets(chunk_counts), slice_by_offsets(ids, chunk_offsets)
        ),
    ]
