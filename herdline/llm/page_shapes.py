"""Structural boilerplate detection for sites without informative tags or class names."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

from herdline.llm.html_blocks import Block, Element, Page
from herdline.runtime.tasks import runs_in_tasks

_POST_TAGS = ("article", "div", "li")
# Maximum number of words in a comment's byline (author name and optional date).
_SIGNATURE_WORDS = 8
# An element kind with more than this fraction of the prose is treated as the article's dominant paragraph style.
_USUAL_SHARE = 0.6


class BlockMasks:
    """Boolean masks over a page's blocks. Each is computed in time linear in page size, regardless of nesting depth."""

    def __init__(self, page: Page) -> None:
        self._page, self._blocks = page, page.blocks
        self.extents = _get_block_ranges(page)

    def threads(self, headline_index: int | None) -> np.ndarray:
        """Flag comment threads: two or more posts that each start with a byline, in a dedicated container.

        The container may have a heading. It must follow some prose, and that prose must not continue after it.
        """
        children = defaultdict(list)
        for element in self._page.elements:
            if element.box is element and element in self.extents:
                children[element.parent].append(element)
        prose_indices = np.flatnonzero(
            [block.is_sentence and not block.is_heading for block in self._blocks]
        )
        prose_indices = (
            prose_indices
            if headline_index is None
            else prose_indices[prose_indices > headline_index]
        )

        mask = np.zeros(len(self._blocks), bool)
        for container, siblings in children.items():
            for are_posts, (first, *rest) in groupby(siblings, self._is_post):
                if are_posts and rest:
                    container_range = self.extents[container]
                    start = self.extents[first].start
                    num_preceding = np.searchsorted(
                        prose_indices, container_range.start
                    )
                    is_dedicated = (
                        start
                        == container_range.start
                        + self._blocks[container_range.start].is_heading
                    )
                    if (
                        is_dedicated
                        and num_preceding
                        and not self._goes_on(
                            prose_indices[num_preceding - 1], container_range.stop
                        )
                    ):
                        mask[container_range.start : self.extents[rest[-1]].stop] = True
        return mask

    def link_labels(self) -> np.ndarray:
        """Flag link list titles: non-sentence blocks followed only by links within their parent."""
        mask = np.zeros(len(self._blocks), bool)
        links_end = len(self._blocks)
        for index, block in reversed(list(enumerate(self._blocks))):
            parent_end = self.extents[block.element.box.parent].stop
            mask[index] = not block.is_sentence and index + 2 < parent_end <= links_end
            if block.link_share <= 0.5:
                links_end = index
        return mask

    def insets(self, candidates: np.ndarray) -> np.ndarray:
        """Flag inline ads: single-block divs that end in a bare link or differ from the candidates' dominant style."""
        prose, counts = Counter(), Counter()
        for index in np.flatnonzero(candidates):
            block = self._blocks[index]
            prose[block.element.box.kind] += block.prose
            counts[block.element.box.kind] += 1
        dominant_tag, _ = dominant_kind = max(prose, key=prose.get, default=("", ""))
        has_dominant_kind = (
            dominant_tag == "p" or counts[dominant_kind] > 1
        ) and prose[dominant_kind] > _USUAL_SHARE * prose.total()

        def is_inline_ad(block: Block) -> bool:
            box = block.element.box
            if box.tag != "div" or len(self.extents[box]) > 1:
                return False
            is_outlier = (
                has_dominant_kind
                and box.kind != dominant_kind
                and 2 * counts[box.kind] <= counts[dominant_kind] + 1
            )
            return is_outlier or block.ends_in_link and not block.is_sentence

        return candidates & np.array(list(map(is_inline_ad, self._blocks)), bool)

    def _is_post(self, element: Element) -> bool:
        block_range = self.extents[element]
        first_block = self._blocks[block_range.start]
        if element.tag not in _POST_TAGS or first_block.is_heading:
            return False
        if len(block_range) > 1 and not first_block.is_sentence:
            return first_block.text.count(" ") < _SIGNATURE_WORDS
        # A list item that starts with bold text is more likely an article bullet point than a comment.
        return element.tag != "li" and 0 < first_block.lead_words <= _SIGNATURE_WORDS

    def _goes_on(self, before: int, after: int) -> bool:
        """Return whether block ``after`` is a paragraph or heading with the same parent as block ``before``."""
        if after == len(self._blocks):
            return False
        before_box = self._blocks[before].element.box
        after_box = self._blocks[after].element.box
        return before_box.parent is after_box.parent and (
            after_box.tag == "p" or self._blocks[after].is_heading
        )


@runs_in_tasks
def _get_block_ranges(page: Page) -> dict[Element | None, range]:
    """Map each element that contains blocks to their index range. The ``None`` key covers the whole page."""
    block_ranges = {}

    def extend_range(element: Element | None, child_range: range) -> None:
        current = block_ranges.get(element, child_range)
        block_ranges[element] = range(
            min(current.start, child_range.start), max(current.stop, child_range.stop)
        )

    for index, block in enumerate(page.blocks):
        extend_range(block.element, range(index, index + 1))
    for element in reversed(page.elements):
        if element in block_ranges:
            extend_range(element.parent, block_ranges[element])
    return block_ranges
