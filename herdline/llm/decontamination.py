"""Detect and remove benchmark contamination in training text, using one FM-index per corpus shard.

Each task splits its documents into shards of a few megabytes and builds a word-level index for each. It runs a
backward search for every benchmark n-gram, locates the matches and merges them into spans. Documents are
never shuffled, so neither duplicates nor frequent passages can cause task skew.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from herdline.llm.batches import WorkerSingleton, map_texts
from herdline.llm.columns import PassthroughColumns, column
from herdline.llm.fm_index import END_OF_TEXT, FMIndex
from herdline.llm.spans import rewrite_marked
from herdline.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    expand_ranges,
    split_words,
    get_text_buffers,
    build_normalization_table,
)
from herdline.runtime.tasks import runs_in_tasks
from herdline.runtime.workspace import materialize_as_parquet

# Every non-alphanumeric ASCII character is a word separator.
_NORMALIZATION_TABLE = build_normalization_table(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)

_SPANS_TYPE = "array<struct<start:bigint,end:bigint,first_word:bigint,n_words:bigint>>"
_MATCH_SCHEMA = (
    f"n_words bigint, spans {_SPANS_TYPE}, new_items array<string>, cut_text string"
)
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "cut_text", "contaminated")


@dataclass(frozen=True)
class ContaminationRule:
    """Match n-grams of ``window`` words, and flag a document if at least ``percent`` percent of its words match."""

    window: int = 13
    percent: int = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text: str = "text",
    keep: Sequence[str] | None = None,
    shard_bytes: int = 2 * 2**20,
    benchmark_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Find the words in each document that are covered by an n-gram of a benchmark item ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter
    than the window is treated as a single n-gram. Each row is returned with its ``keep`` columns (default: all) and:

    - ``n_words`` and ``n_hit``: the total word count, and the number of words covered by a matching n-gram;
    - ``item_ids``: the ids of the matching items, as distinct sorted strings;
    - ``spans``: the runs of matched words, with ``start`` and exclusive ``end`` in code points;
    - ``cut_text``: the text with those spans removed, or null if there are none;
    - ``contaminated``: whether the percentage of matched words reaches the rule's threshold.

    These overwrite columns of the same name. Null or empty texts have no words and are never flagged, and nothing
    is flagged if the benchmark is empty. Duplicate rows each get a result. An item with a null id still matches but
    is omitted from ``item_ids``. Texts are never split across shards, so an oversized text enlarges its shard.

    The benchmark is measured and broadcast in shards of about ``benchmark_bytes``. Each additional benchmark shard
    costs another pass over the corpus. Neither size setting affects the result.
    """
    passthrough = PassthroughColumns(docs, keep, _RESULT_COLUMNS)
    text_alias = passthrough.alias_of(text, default="text")
    cols_with_text = list(dict.fromkeys([*passthrough.aliases, text_alias]))
    df = docs.select(*passthrough.hidden, column(text).alias("text")).select(
        *cols_with_text,
        array().cast(_SPANS_TYPE).alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    for items, is_last in _iter_benchmark_shards(benchmark, benchmark_bytes):
        search_fn = partial(
            _search_shard,
            WorkerSingleton(docs.sparkSession, _NgramIndex, items, rule.window),
        )
        keep_cols = [*(passthrough.aliases if is_last else cols_with_text), "item_ids"]
        df = map_texts(
            df,
            text_alias,
            search_fn,
            _MATCH_SCHEMA,
            keep_cols,
            shard_bytes,
            also=[col("spans")],
        )
        df = df.withColumn("item_ids", sort_array(array_union("item_ids", "new_items")))
        df = df if is_last else materialize_as_parquet(df)

    n_hit = col("n_hit")
    return (
        df.withColumn(
            "n_hit",
            aggregate(
                "spans", lit(0).cast("long"), lambda acc, span: acc + span.n_words
            ),
        )
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= rule.percent * col("n_words"))
        )
        .select(*passthrough.restored, *_RESULT_COLUMNS)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text: str = "text",
) -> DataFrame:
    """Drop contaminated documents and remove matching benchmark spans from the rest.

    The output has the same columns as ``docs``. Rows without a match, including null texts, are unchanged.
    """
    passthrough = PassthroughColumns(docs, None, ())
    text_alias = passthrough.alias_of(text)
    annotated_df = find_contamination(
        docs.select(*passthrough.hidden), benchmark, rule, text_alias
    )
    retained_df = annotated_df.filter(~col("contaminated"))
    return retained_df.withColumn(text_alias, coalesce("cut_text", text_alias)).select(
        *passthrough.restored
    )


def _iter_benchmark_shards(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Hash-partition the distinct items and yield ``(shard, is_last)``, each at most ``max_bytes`` plus one item."""
    valid_text = make_valid_utf8(col("text").cast("string"))
    items = (
        benchmark.select(col("item_id").cast("string"), valid_text.alias("text"))
        .filter("text != ''")
        .distinct()
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_shards = 1
    while True:
        shard_key = pmod(xxhash64("item_id", "text"), lit(n_shards))
        shard_sizes = items.groupBy(shard_key).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_shard_bytes = shard_sizes.agg(F.max("load")).first()[0] or 0
        if largest_shard_bytes <= max_bytes:
            break
        n_shards = math.ceil(1.1 * n_shards * largest_shard_bytes / max_bytes)
    for shard_id in range(n_shards):
        yield items.filter(shard_key == shard_id).toArrow(), shard_id == n_shards - 1


class _NgramIndex:
    """The n-grams of a benchmark shard, stored as slices of the items' word ids."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(
            items["text"].cast(pa.large_string()).combine_chunks(), _NORMALIZATION_TABLE
        )
        n_words = np.diff(words.bounds)
        widths = np.minimum(n_words, window)
        self.item_ids = items["item_id"].combine_chunks()
        self.items, self.starts = expand_ranges(
            words.bounds[:-1], np.where(n_words > 0, n_words - widths + 1, 0)
        )
        self.lengths = widths[self.items]
        self._vocabulary = words.vocabulary
        self._ids = words.ids

    def spelled_in(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the words encoded in a shard's vocabulary, and the indices of n-grams with no out-of-vocabulary word."""
        symbols = (
            pc.index_in(self._vocabulary, vocabulary).fill_null(-1).to_numpy() + 1
        )[self._ids]
        oov_cumsum = lengths_to_offsets(symbols == 0)
        return symbols, np.flatnonzero(
            oov_cumsum[self.starts] == oov_cumsum[self.starts + self.lengths]
        )


@runs_in_tasks
def _search_shard(
    benchmark: WorkerSingleton, texts: pa.Array, earlier: pa.ListArray
) -> list:
    """Return each text's word count, spans (merged with ``earlier``), matching item ids, and text without the spans."""
    ngrams = benchmark.get()
    words = split_words(texts, _NORMALIZATION_TABLE)
    index = FMIndex(np.insert(words.ids + 1, words.bounds[1:], END_OF_TEXT))
    text_starts = words.bounds + np.arange(len(words.bounds))

    symbols, candidates = ngrams.spelled_in(words.vocabulary)
    first_rows, counts = index.search(
        symbols, ngrams.starts[candidates], ngrams.lengths[candidates]
    )
    # Identical n-grams map to the same suffix array rows, so deduplicate them and locate each only once.
    matches = np.stack([first_rows, counts, ngrams.lengths[candidates]])[:, counts > 0]
    items = ngrams.items[candidates[counts > 0]]
    (first_rows, counts, lengths), item_phrases = np.unique(
        matches, axis=1, return_inverse=True
    )
    phrases, rows = expand_ranges(first_rows, counts)
    starts = index.locate(rows)

    prev_spans = earlier.flatten()
    prev_starts = (
        text_starts[earlier.value_parent_indices().to_numpy()]
        + prev_spans.field("first_word").to_numpy()
    )
    intervals = _merge_intervals(
        np.append(starts, prev_starts),
        np.append(lengths[phrases], prev_spans.field("n_words").to_numpy()),
    )

    phrase_texts = _distinct_rows(
        phrase=phrases, text=np.searchsorted(text_starts, starts, "right") - 1
    )
    pairs = phrase_texts.join(
        _distinct_rows(phrase=item_phrases.ravel(), item=items),
        "phrase",
        use_threads=False,
    )
    pairs = _distinct_rows(text=pairs["text"], item=pairs["item"]).sort_by("text")
    pairs = pa.table(
        {"text": pairs["text"], "id": ngrams.item_ids.take(pairs["item"])}
    ).drop_null()
    item_ids = _group_by_text(
        pairs["id"].combine_chunks(), pairs["text"].to_numpy(), len(texts)
    )
    spans = _to_text_spans(texts, words, text_starts, *intervals)
    return [np.diff(words.bounds), spans, item_ids, rewrite_marked(texts, spans, "")]


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return the resulting starts and lengths."""
    sorted_starts = np.sort(starts)
    sorted_ends = np.sort(starts + lengths)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = sorted_starts[1:] > sorted_ends[:-1]
    return (
        sorted_starts[is_gap[:-1]],
        sorted_ends[is_gap[1:]] - sorted_starts[is_gap[:-1]],
    )


def _to_text_spans(
    texts: pa.Array,
    words: TokenizedTexts,
    text_starts: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.Array:
    """Convert shard-level symbol intervals to per-text spans with code point offsets."""
    data, offsets = get_text_buffers(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    text_idx = np.searchsorted(text_starts, starts, "right") - 1
    first_word = starts - text_idx
    byte_offsets = np.stack(
        [
            offsets[text_idx],
            words.byte_starts[first_word],
            words.byte_ends[first_word + lengths - 1],
        ]
    )
    text_offset, start, end = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    fields = [
        start - text_offset,
        end - text_offset,
        starts - text_starts[text_idx],
        lengths,
    ]
    return _group_by_text(
        pa.StructArray.from_arrays(fields, ["start", "end", "first_word", "n_words"]),
        text_idx,
        len(texts),
    )


def _group_by_text(
    values: pa.Array, sorted_text_idx: np.ndarray, texts: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_text_idx, np.arange(texts + 1)), values
    )


def _distinct_rows(**columns: object) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
