"""Tests for main text extraction from HTML. All pages and reader comments are synthetic."""

import html
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from herdline.llm import queries
from herdline.llm.html_blocks import Page
from herdline.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    main_text,
)
from herdline.llm.min_cut import source_side
from herdline.llm.page_layout import FEATURES, PageLayout
from herdline.llm.tables import read_table
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.llm.sites import SyntheticSite
from tests.support import assert_same_rows, sample_dir

FIRST_PARAGRAPH = "The herd crossed the river at dawn, and the drovers counted every head on the far bank."
SECOND_PARAGRAPH = (
    "By noon the wind had turned, so they made camp early and mended the wagon."
)
ARTICLE = f"Crossing\n{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}"
PAGE_PARTS = {
    "title": "<h1>Crossing</h1>",
    "body": f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>",
    "links": "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news</a></ul>",
    "comment": "<p>I rode that trail myself years ago, and I must say that the river was never as kind as this.</p>",
    "first": FIRST_PARAGRAPH,
    "second": SECOND_PARAGRAPH,
}
LAYOUTS = [
    "<header><h1>Site</h1>{links}</header><article>{title}{body}</article>"
    "<aside>{comment}</aside><footer>© Site</footer>",
    "<main><article><header>{title}<p>By Ann</p></header>{body}<footer>Share it.</footer></article>"
    "<section id=comments><article>{comment}{comment}</article><article>{comment}</article></section></main>",
    "<body class=has-sidebar><div class='page with-sidebar'><div id=topNav>{links}</div><div class=post>{title}{body}"
    "</div><div class=sidebar>{comment}</div></div><div class=cookie-bar>We use cookies.</div>",
    "<div class=a>{links}</div><div class=b>{title}{body}</div><div class=c><div>{comment}</div><div>{comment}</div>"
    "<div>{comment}</div></div><div class=d>© Site. All rights reserved.</div>",
    "<article>{title}<p>{first}</p><div class=ad>Buy our fine saddles today.</div><p>Short.<p>{second}{links}"
    "<h3>3 comments</h3>{comment}</article>",
    "<form><table><tr><td>{links}<td class=x>{title}{first}<br><br>Short.<br><br>{second}</table></form>",
    "<div>{links}</div><div class=x>{title}<div>{first}</div><div>Short.</div><div>{second}</div></div>"
    "<form><p>Type your address to hear from us.</p><input><button>Go</button></form>",
    "{links}{title}{body}<p hidden>Not shown.</p><script>let p = '<p>no</p>'</script><style>p {{}}</style>",
    "<div class=x>{title}<section><p>{first}</p></section><section><p>Short.</p><p>{second}</p></section></div>{links}",
    "<div>{links}</div><div><h2>Crossing</h2>{body}</div><div>{comment}</div>",
    "<title>Crossing | Site</title><div id=page><div id=header><h1>Site</h1></div><div class=post>"
    "<div class=post-header><h2>Crossing</h2></div><div class=text>{body}</div></div><div>{comment}</div></div>",
    "<article class='post tag-social'>{title}{body}</article><div id=comments>"
    + "{comment}" * 20,
]
FRAGMENTS = [
    *re.findall("<[^>]*>|[^<]+", "".join(LAYOUTS).format(**PAGE_PARTS)),
    *"<>&'",
]


def vector(weights):
    return np.array([weights[name] for name in FEATURES])


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_block_weights(
        read_table(spark, sample_dir("sf0.01"), "pages"), sample_pages=100
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=14),
)
def test_min_cut_returns_optimal_labelling_with_fewest_source_nodes(gains, edges):
    def score_labelling(labels):
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(itertools.compress(gains, labels)) - cut_weight, -sum(labels)

    assert tuple(source_side(gains, edges)) == max(
        itertools.product([False, True], repeat=7), key=score_labelling
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(fitted, layout):
    assert fitted != PRIOR_WEIGHTS
    for weights in (PRIOR_WEIGHTS, fitted):
        assert main_text(layout.format(**PAGE_PARTS), vector(weights)) == ARTICLE


@pytest.mark.parametrize(
    "style, least_precision",
    [("tags", 1), ("names", 1), ("codes", 0.98), ("bare", 0.98)],
)
def test_precision_and_recall_on_synthetic_sites(fitted, style, least_precision):
    n_correct = n_extracted = n_expected = 0
    for site in (SyntheticSite(style, seed) for seed in range(10_000, 10_300)):
        extracted_words = Counter(main_text(site.page, vector(fitted)).split())
        expected_words = Counter(site.article.split())
        n_correct = n_correct + (extracted_words & expected_words).total()
        n_extracted = n_extracted + extracted_words.total()
        n_expected = n_expected + expected_words.total()
    assert (
        n_correct >= least_precision * n_extracted and n_correct >= 0.995 * n_expected
    )


@pytest.mark.parametrize(
    "extra",
    [
        "<div><h3>Talk</h3><div><b>Ann</b>{comment}</div><div><b>Bo, 3 May</b>{comment}</div></div>",
        "<ol><li><div>Ann</div>{comment}<li><div>Bo</div>{comment}</ol>",
        "<div><h3>More to read</h3>{links}</div>",
        "<div class=x7>Our saddles last a lifetime.</div>",
        "<div>Our saddles last a lifetime. <a href='/shop'>Buy one</a></div>",
    ],
)
def test_removes_boilerplate_without_class_hints_inside_article(fitted, extra):
    for tag, weights in itertools.product(["article", "div"], [PRIOR_WEIGHTS, fitted]):
        assert (
            main_text(
                f"<{tag}>{{title}}{{body}}{extra}</{tag}>".format(**PAGE_PARTS),
                vector(weights),
            )
            == ARTICLE
        )


@pytest.mark.parametrize(
    "extra",
    [
        "<ul><li><b>Water</b> is scarce.<li><b>Grass</b> is not.</ul>",
        "<div><p><b>Ann:</b> Was it far?</p><p><b>Bo:</b> It was.</p></div>",
        "<div><div><h2>Day one</h2>{comment}</div><div><h2>Day two</h2>{comment}</div></div>",
        "<div><div><b>Step one</b>{comment}</div><div><b>Step two</b>{comment}</div></div><p>{first}</p>",
        "<table><tr><td>Ann<td>{first}<tr><td>Bo<td>{second}</table>",
        "<div><pre>count(herd)</pre></div><blockquote>{first}</blockquote>",
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(fitted, extra):
    page = ("<div>{title}{body}" + extra + "</div>").format(**PAGE_PARTS)
    assert main_text(page, vector(fitted)).splitlines() == [
        block.text for block in Page(page).blocks
    ]


def test_layout_columns_with_classes_differing_only_by_number_are_not_merged():
    page = (
        "<div class=col-8>{title}{body}</div><div class=col-4>{comment}</div>".format(
            **PAGE_PARTS
        )
    )
    assert main_text(page, vector(PRIOR_WEIGHTS)) == ARTICLE


def test_keeps_negative_scoring_block_between_content_blocks():
    page = f"<div><p>{FIRST_PARAGRAPH}</p><p>cookies</p><p>{SECOND_PARAGRAPH}</p></div>"
    assert (PageLayout(page).features @ vector(PRIOR_WEIGHTS))[1] < 0
    assert (
        main_text(page, vector(PRIOR_WEIGHTS))
        == f"{FIRST_PARAGRAPH}\ncookies\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#233;<br>e", ["a bc d &lt; é e"]),
        ("<p title='a > b'>1 < 2<!-- <p>no --></span></div><P>next", ["1 < 2", "next"]),
        ("<p><b>open<br><p>on<script>cut off", ["open", "on"]),
        (
            "a<svg><title>no</title><path/></svg>b<p style='display: none'>no</p><a href=x",
            ["ab"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(5),
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_main_text_is_subset_of_page_blocks_for_arbitrary_html(fragments):
    page = "".join(fragments)
    assert set(main_text(page, vector(PRIOR_WEIGHTS)).splitlines()) <= {
        block.text for block in Page(page).blocks
    }


@pytest.mark.parametrize("data_dir", ["sf0.1"], indirect=True)
def test_query_matches_reference_on_sample_data(spark, data_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(node).split()) for node in text_nodes if node.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)


def test_edge_case_rows_long_and_deeply_nested_pages_and_empty_table(spark):
    page = LAYOUTS[0].format(**PAGE_PARTS)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, PAGE_PARTS["links"], ""),
        (None, page, ARTICLE),
        (None, page, ARTICLE),
    ]
    cases += [
        (
            4,
            "<article>" + f"<{tag}>{FIRST_PARAGRAPH}" * 20_000,
            "\n".join([FIRST_PARAGRAPH] * 20_000),
        )
        for tag in ("p", "div")
    ]
    pages = spark.createDataFrame(cases, "page_id bigint, html string, text string")
    result_df = extract_main_text(
        with_conflicting_columns(pages.withColumn("text", pages.page_id))
    ).select("page_id", "text")
    assert_same_rows(result_df, pages.select("page_id", "text"))
    assert (
        extract_main_text(pages.limit(0)).count() == 0
        and fit_block_weights(pages.limit(0)) == PRIOR_WEIGHTS
    )
