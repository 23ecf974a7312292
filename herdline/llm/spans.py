"""Remove or mask spans of text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, size

from herdline.llm.batches import map_texts
from herdline.llm.columns import PassthroughColumns
from herdline.runtime.tasks import runs_in_tasks


def replace_spans(
    df: DataFrame, spans: Column, replacement: str, text: str = "text"
) -> DataFrame:
    """Replace each range of text covered by ``spans`` with ``replacement``.

    A span has a ``start`` and an exclusive ``end``, in code points. Overlapping or adjacent spans are merged.
    Rows without spans, including those with null text, are returned unchanged and bypass the Python workers.
    This requires scanning the input twice, so ``df`` should be materialized.
    """
    passthrough = PassthroughColumns(df, None, ())
    spans_df = df.select(*passthrough.hidden, spans.alias("spans"))
    has_spans = coalesce(size("spans") > 0, lit(False))
    text_alias = passthrough.alias_of(text)

    def rewrite_batch(texts: pa.Array, span_lists: pa.ListArray) -> list[list]:
        return [rewrite_marked(texts, span_lists, replacement)]

    rewritten_df = map_texts(
        spans_df.filter(has_spans),
        text_alias,
        rewrite_batch,
        f"{text_alias} string",
        passthrough.aliases,
        also=[col("spans")],
    )
    return (
        spans_df.filter(~has_spans)
        .drop("spans")
        .unionByName(rewritten_df)
        .select(*passthrough.restored)
    )


@runs_in_tasks
def rewrite_marked(
    texts: pa.Array, spans: pa.ListArray, replacement: str
) -> list[str | None]:
    """Replace spans in a batch of texts on an executor. Return each rewritten text, or ``None`` if it has no spans."""
    rows = zip(texts, spans.to_pylist())
    return [
        _replace_text_spans(text.as_py(), row_spans, replacement) if row_spans else None
        for text, row_spans in rows
    ]


def _replace_text_spans(text: str, spans: list[dict], replacement: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])
