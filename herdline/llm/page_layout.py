"""Feature extraction for a page's text blocks, based on markup and DOM structure."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np

from herdline.llm.html_blocks import HEADINGS, Block, Element, Page
from herdline.llm.page_shapes import BlockMasks
from herdline.runtime.tasks import runs_in_tasks

# Features of the block itself, followed by features of its position in the page.
FEATURES = (
    *(
        "bias",
        "log_words",
        "link_share",
        "sentence",
        "paragraph",
        "heading",
        "headline",
        "notice",
    ),
    *("in_body", "in_thread", "link_label", "inset"),
)

# Tags, and keywords in classes, ids and roles, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header legal login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar "
    "topbar widget".split()
)
# Elements that structure their parent's text rather than act as content containers themselves.
_CONTENT_STRUCTURE_TAGS = (
    frozenset("blockquote dd dl dt figcaption figure li ol p pre ul".split()) | HEADINGS
)
_ROOT_TAGS = ("", "html", "body")
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|newsletter|advertisement|sponsored|sign up|log in"
)
_MAX_NOTICE_CHARS = 300
_END_OF_CONTENT_PATTERN = re.compile(
    r"(\d+ |reader )?(comments|replies|responses)( \(\d+\))?|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)
# A headline's ancestor is treated as the article once it has this fraction of the top-scoring container's prose.
_MIN_PROSE_RATIO = 0.15


class PageLayout:
    """A page's blocks, their classifier ``features``, and markup-based boilerplate (``furniture``) and article masks."""

    def __init__(self, html: str) -> None:
        self._page = Page(html)
        self.blocks = self._page.blocks
        boilerplate_elements = self._marked()
        masks = BlockMasks(self._page)
        headline_index = self._headline(boilerplate_elements)
        is_headline = np.arange(len(self.blocks)) == headline_index
        self.furniture = (
            self._furniture(boilerplate_elements, masks.extents) & ~is_headline
        )
        self.article = (
            self._blocks_inside(lambda element: element.tag == "article")
            & ~self.furniture
        )

        in_thread = masks.threads(headline_index)
        link_label = masks.link_labels() & ~is_headline
        excluded = self.furniture | in_thread
        in_body = self._blocks_inside(
            self._body_roots(headline_index, excluded).__contains__
        )
        position_features = zip(
            in_body, in_thread, link_label, masks.insets(in_body & ~excluded)
        )
        rows = [
            (*_extract_block_features(*args), *flags)
            for args, flags in zip(zip(self.blocks, is_headline), position_features)
        ]
        self.features = np.array(rows, float).reshape(len(rows), len(FEATURES))

    def closeness(self) -> Iterator[tuple[int, int, float]]:
        """Yield edges between blocks that tend to share a label, with a strength of up to 1.

        Edges between adjacent blocks are stronger the closer the blocks are in the DOM. Siblings are also connected
        across intervening blocks, such as an ad. Marked boilerplate is connected only to other marked boilerplate.
        """
        last_child: dict[Element | None, int] = {}
        previous_path: list[Element] = []
        for index, block in enumerate(self.blocks):
            box = block.element.box
            path = [element for element, _ in zip(_ancestors(box), range(4))]
            distance = next(
                (
                    hops + previous_path.index(element)
                    for hops, element in enumerate(path)
                    if element in previous_path
                ),
                8,
            )
            sibling = last_child.get(box.parent, index - 1)
            for neighbour, strength in {
                sibling: 0.5,
                index - 1: 1 / max(distance - 1, 1),
            }.items():
                if (
                    neighbour >= 0
                    and self.furniture[neighbour] == self.furniture[index]
                ):
                    yield neighbour, index, strength
            last_child[box.parent], previous_path = index, path

    def _inside(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements matching ``predicate`` and all their descendants."""
        matches = set()
        for element in self._page.elements:
            if element.parent in matches or predicate(element):
                matches.add(element)
        return matches

    def _blocks_inside(self, predicate: Callable[[Element], bool]) -> np.ndarray:
        matches = self._inside(predicate)
        return np.array([block.element in matches for block in self.blocks], bool)

    def _totals(self, counts: Counter) -> Counter:
        """Sum per-element counts over each element's subtree."""
        totals = counts.copy()
        for element in reversed(self._page.elements):
            totals[element.parent] += totals[element]
        return totals

    def _marked(self) -> set[Element]:
        """Return the elements marked as boilerplate by their tag, class, id or role.

        Markers are ignored on wrappers, such as ``<div class="has-sidebar">`` or a form around the whole page. A
        wrapper is an element that contains ``<main>``, or an ``<h1>`` and a substantial fraction of the prose.
        """
        prose, h1_counts = Counter(), Counter()
        for block in self.blocks:
            prose[block.element] += block.prose
            h1_counts[block.element] += block.element.box.tag == "h1"
        main_counts = Counter(
            element for element in self._page.elements if element.tag == "main"
        )
        prose, h1_counts, main_counts = map(
            self._totals, (prose, h1_counts, main_counts)
        )

        def is_boilerplate(element: Element) -> bool:
            min_ratio = (
                0
                if element.tag == "article"
                else 0.5 if _is_header(element) else _MIN_PROSE_RATIO
            )
            contains_article = (
                h1_counts[element]
                and prose[element] > min_ratio * prose[None]
                and element.tag != "header"
            )
            is_wrapper = (
                element.tag in _ROOT_TAGS or main_counts[element] or contains_article
            )
            return not is_wrapper and (
                element.tag in _BOILERPLATE_TAGS
                or not element.words.isdisjoint(_BOILERPLATE_WORDS)
            )

        return set(filter(is_boilerplate, self._page.elements))

    def _furniture(
        self,
        boilerplate_elements: set[Element],
        block_ranges: dict[Element | None, range],
    ) -> np.ndarray:
        """Flag blocks inside a boilerplate element or in a section headed as comments or related articles."""
        mask = self._blocks_inside(boilerplate_elements.__contains__)
        for index, block in enumerate(self.blocks):
            if block.element.box.tag in HEADINGS - {
                "h1"
            } and _END_OF_CONTENT_PATTERN.fullmatch(block.text):
                mask[index : block_ranges[block.element.box.parent].stop] = True
        return mask

    def _headline(self, boilerplate_elements: set[Element]) -> int | None:
        """Find the index of the heading that starts the page title, or of an ``<h1>``. It may be in the article header."""
        landmarks = self._inside(lambda element: element.tag in ("article", "main"))
        inner_headers = {
            element
            for element in boilerplate_elements
            if _is_header(element) and element.parent.tag not in _ROOT_TAGS
        }
        in_header = self._inside(inner_headers.__contains__)
        excluded = self._inside((boilerplate_elements - inner_headers).__contains__)
        scores = {}
        for index, block in enumerate(self.blocks):
            tag = block.element.box.tag
            in_landmark = block.element in landmarks
            if tag in HEADINGS and block.element not in excluded:
                is_title = self._page.title.startswith(block.text[:40])
                is_logo = not in_landmark and (
                    block.link_share == 1 or block.element in in_header and not is_title
                )
                if (is_title or tag == "h1") and not is_logo:
                    scores[index] = in_landmark, is_title, tag == "h1", len(block.text)
        return max(scores, key=scores.get, default=None)

    def _body_roots(
        self, headline_index: int | None, excluded: np.ndarray
    ) -> set[Element]:
        """Find the body containers: the headline's nearest ancestor with enough prose, or else those with the most."""
        direct_prose, text_boxes = Counter(), set()
        for block, is_excluded in zip(self.blocks, excluded):
            if not is_excluded:
                candidates = (
                    element
                    for element, _ in zip(_ancestors(block.element.box), range(8))
                )
                container = next(
                    (
                        node
                        for node in candidates
                        if node.tag not in _CONTENT_STRUCTURE_TAGS and node.box is node
                    ),
                    None,
                )
                direct_prose[container or block.element.box] += block.prose
                text_boxes.add(block.element.box)
        if not direct_prose:
            return set()

        def group_key(element: Element) -> object:
            """Group similar siblings if they are sections of one text, or ``<div>`` elements used as paragraphs."""
            is_groupable = (
                element.words or element.tag == "section" or element in text_boxes
            )
            return (
                (element.parent, element.kind, element.words)
                if is_groupable
                else element
            )

        group_prose = Counter()
        subtree_prose = self._totals(direct_prose)
        for element, prose in direct_prose.items():
            group_prose[group_key(element)] += prose
        top_group = max(group_prose, key=group_prose.get)
        roots = {element for element in direct_prose if group_key(element) == top_group}
        articles = [
            element
            for element in self._page.elements
            if element.tag == "article" and subtree_prose[element]
        ]
        if headline_index is not None:
            ancestors = list(_ancestors(self.blocks[headline_index].element))
            eligible = (
                element
                for element in ancestors
                if subtree_prose[element] >= _MIN_PROSE_RATIO * group_prose[top_group]
            )
            nearest = next(
                (element for element in ancestors if element.tag == "article"), None
            ) or next(eligible)
            if nearest.tag not in _ROOT_TAGS:
                return (
                    roots
                    if nearest in roots and (nearest.words or nearest.tag == "section")
                    else {nearest}
                )
        return {max(articles, key=subtree_prose.get)} if articles else roots


def _ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _is_header(element: Element) -> bool:
    return element.tag == "header" or not element.words.isdisjoint(
        ["header", "masthead", "banner"]
    )


@runs_in_tasks
def _extract_block_features(block: Block, is_headline: bool) -> tuple:
    text = block.text
    return (
        1,
        math.log(min(text.count(" ") + 1, 100)),
        0 if is_headline else block.link_share**2,
        block.is_sentence,
        block.element.box.tag == "p",
        block.is_heading,
        is_headline,
        len(text) <= _MAX_NOTICE_CHARS and bool(_NOTICE_PATTERN.search(text.lower())),
    )
