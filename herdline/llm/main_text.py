"""Main text extraction from web pages using a minimum cut over each page's text blocks.

A logistic classifier and the markup give each block its log odds of being content, which become its source and sink
capacities. Edges between adjacent blocks and between siblings penalize labelling them differently, so a short line
inside an article is kept and an isolated sentence among menus is dropped.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit, pmod, xxhash64

from herdline.llm.batches import map_texts
from herdline.llm.columns import column
from herdline.llm.min_cut import source_side
from herdline.llm.page_layout import FEATURES, PageLayout
from herdline.llm.words import as_list
from herdline.runtime.tasks import runs_in_tasks

# Default classifier coefficients: log odds of being content per unit of each feature.
PRIOR_WEIGHTS = {
    "bias": -4.5,
    "log_words": 0.4,
    "link_share": -9.0,
    "sentence": 0.7,
    "paragraph": 0.5,
    "heading": 0.5,
    "headline": 6.0,
    "notice": -3.0,
    "in_body": 5.5,
    "in_thread": -9.0,
    "link_label": -7.0,
    "inset": -8.0,
}

# Log odds added by boilerplate and article markup, and the penalty for labelling adjacent siblings differently.
_FURNITURE_ODDS = -15.0
_ARTICLE_ODDS = 1.5
_SMOOTHNESS = 1.5
# Effective size of the training sample in blocks, weighed against a unit-variance prior.
_EVIDENCE = 100
_CAPACITY_PER_UNIT = 100


def extract_main_text(
    pages: DataFrame,
    weights: dict[str, float] | None = None,
    html: str = "html",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus each page's main ``text``, overwriting any column of that name.

    Character references are decoded, whitespace within a block is collapsed, and content blocks are joined with
    newlines in page order. ``weights`` come from ``fit_block_weights`` and default to ``PRIOR_WEIGHTS``.

    The text is empty if the page is null, empty or has no content. Malformed HTML is parsed roughly as a browser
    would, and long pages are not truncated. Ties between labellings go to the one with less content. Rows are
    processed independently, including duplicates, with no shuffle.
    """
    weight_vector = np.array([(weights or PRIOR_WEIGHTS)[name] for name in FEATURES])
    return map_texts(
        pages,
        html,
        partial(_extract_main_text_batch, weight_vector),
        "text string",
        keep,
    )


def fit_block_weights(
    pages: DataFrame, html: str = "html", sample_pages: int = 2000
) -> dict[str, float]:
    """Fit the block classifier on a hash-based sample of about ``sample_pages`` pages from a crawl.

    Labels come from pages with an ``<article>`` element: blocks inside it are content, and the others are not. The
    fit is regularized towards ``PRIOR_WEIGHTS``, which are returned if there is no such page. Blocks are aggregated
    by their rounded features in Spark, so the collected result is bounded in size.
    """
    modulus = math.ceil(pages.count() / sample_pages) or 1
    sample_df = (
        pages.select(column(html).alias("html"))
        .filter(pmod(xxhash64("html"), lit(modulus)) == 0)
        .distinct()
    )
    blocks_df = map_texts(
        sample_df,
        "html",
        _build_training_examples,
        "blocks array<struct<features:array<double>,content:boolean>>",
        [],
    )
    examples = sorted(
        blocks_df.select(inline("blocks"))
        .groupBy("features", "content")
        .count()
        .collect()
    )
    if not examples:
        return dict(PRIOR_WEIGHTS)

    features, labels, counts = (np.array(values, float) for values in zip(*examples))
    sample_weights = _EVIDENCE * counts / counts.sum()
    weights = prior = np.array([PRIOR_WEIGHTS[name] for name in FEATURES])
    # The curvature of the logistic loss is at most 1/4. Using this bound in the Hessian makes every step improve the fit.
    inverse_hessian = np.linalg.inv(
        features.T * sample_weights @ features / 4 + np.eye(len(prior))
    )
    for _ in range(500):
        residuals = labels - (1 + np.tanh(features @ weights / 2)) / 2
        weights = weights + inverse_hessian @ (
            features.T @ (sample_weights * residuals) - (weights - prior)
        )
    return dict(zip(FEATURES, weights.tolist()))


@runs_in_tasks
def main_text(html: str, weights: np.ndarray) -> str:
    """Extract the main text of a single page, given weights in ``FEATURES`` order."""
    layout = PageLayout(html)
    log_odds = (
        layout.features @ weights
        + _FURNITURE_ODDS * layout.furniture
        + _ARTICLE_ODDS * layout.article
    )
    edges = (
        (a, b, round(_CAPACITY_PER_UNIT * _SMOOTHNESS * strength))
        for a, b, strength in layout.closeness()
    )
    is_content = source_side(
        np.rint(_CAPACITY_PER_UNIT * log_odds).astype(int).tolist(), edges
    )
    return "\n".join(block.text for block in compress(layout.blocks, is_content))


def _extract_main_text_batch(weights: np.ndarray, pages: pa.Array) -> list[list[str]]:
    return [[main_text(html, weights) for html in as_list(pages)]]


def _build_training_examples(pages: pa.Array) -> list[list]:
    def label_blocks(layout: PageLayout) -> list[tuple]:
        return (
            list(zip(layout.features.round(1).tolist(), layout.article.tolist()))
            if layout.article.any()
            else []
        )

    return [[label_blocks(PageLayout(html)) for html in as_list(pages)]]
