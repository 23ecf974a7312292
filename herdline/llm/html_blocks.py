"""A single-pass, error-tolerant HTML parser that extracts visible text blocks and their positions in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from herdline.runtime.tasks import runs_in_tasks

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline elements do not break a text block. All other elements are treated as block-level.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark math nobr "
    "picture q rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements are not parsed as markup. Non-rendered elements are parsed, but contain no body text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate to eight digits: that already exceeds every code point, and int() rejects thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_SENTENCE_ENDS = tuple('.!?:;…"”»)。！？')


@dataclass(eq=False, repr=False)
class Element:
    """A DOM node. ``words`` holds its class, id and role tokens; ``box`` is its nearest block-level ancestor or self."""

    tag: str
    parent: "Element | None" = None
    words: frozenset[str] = frozenset()
    classes: str = ""
    hidden: bool = False
    in_link: bool = False
    box: "Element" = field(init=False)

    def __post_init__(self) -> None:
        self.box = self.parent.box if self.tag in _INLINE_TAGS else self

    @property
    def kind(self) -> tuple[str, str]:
        """A key for grouping identically styled elements. Digits are significant: ``col-8`` differs from ``col-4``."""
        return self.tag, self.classes


@dataclass
class Block:
    """A text block with collapsed whitespace. ``element`` is the element containing its longest text fragment.

    ``lead_words`` is the word count of a leading inline element, such as a name in bold.
    """

    text: str
    element: Element
    link_share: float
    lead_words: int
    ends_in_link: bool

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.element.box.tag in HEADINGS

    @property
    def is_sentence(self) -> bool:
        """Whether the text ends with sentence-ending punctuation."""
        return self.text.endswith(_SENTENCE_ENDS)

    @property
    def prose(self) -> float:
        """The number of characters outside links and headings."""
        return 0 if self.is_heading else len(self.text) * (1 - self.link_share)


class Page:
    """A parsed HTML page with its ``title``, ``elements`` (parents before children) and non-empty ``blocks``.

    Unmatched end tags are ignored, and missing ones are implied. One ``<br>`` becomes a space; two end a block.
    """

    def __init__(self, html: str) -> None:
        self.title = ""
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self._after_break = False

        position = 0
        while tag_match := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : tag_match.start()])
            position, (is_end_tag, name, attributes) = (
                tag_match.end(),
                tag_match.groups(""),
            )
            tag = name.lower()
            if tag == "br":
                self._line_break()
            elif is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(html[position : end_match.start()]).split()
                    )
                position = end_match.end()
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, source: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block_if_shown()
            while (
                self._current.box.tag == "p"
                or self._current.box.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(self._current.box.tag)
        elif tag == "a" == self._current.tag:
            self._end(tag)
        if tag in _VOID_TAGS or source == "/" or source.endswith((" /", '"/', "'/")):
            return

        attributes = {
            name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
        }
        identifiers = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        hidden = (
            self._current.hidden
            or tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
        )
        in_link = self._current.in_link or (tag == "a" and "href" in attributes)
        words = frozenset(map(str.lower, _NAME_WORD.findall(identifiers)))
        self._current = Element(
            tag, self._current, words, attributes.get("class", ""), hidden, in_link
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and (self._open_tags[tag] or tag == "p"):
            self._end_block_if_shown()
        while self._open_tags[tag]:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def _line_break(self) -> None:
        if self._after_break:
            self._end_block_if_shown()
        self._add_text(" ")
        self._after_break = True

    def _add_text(self, source: str) -> None:
        if source and not self._current.hidden:
            self._pieces.append((_decode_entities(source), self._current))
            self._after_break &= source.isspace()

    def _end_block_if_shown(self) -> None:
        if self._pieces and not self._current.hidden:
            self._end_block()

    def _end_block(self) -> None:
        pieces, self._pieces = self._pieces, []
        if text := " ".join("".join(piece for piece, _ in pieces).split()):
            fragments, elements = zip(
                *((piece, element) for piece, element in pieces if piece.strip())
            )
            lengths = [len(fragment.strip()) for fragment in fragments]
            link_density = sum(
                length for length, element in zip(lengths, elements) if element.in_link
            ) / sum(lengths)
            has_leading_inline = (
                len(elements) > 1 and elements[0].box is not elements[0]
            )
            lead_words = len(fragments[0].split()) if has_leading_inline else 0
            main_element = elements[lengths.index(max(lengths))]
            self.blocks.append(
                Block(
                    text, main_element, link_density, lead_words, elements[-1].in_link
                )
            )


@runs_in_tasks
def _decode_entities(source: str) -> str:
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", source)) if "&" in source else source
