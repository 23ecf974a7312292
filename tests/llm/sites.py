"""Synthetic websites: random layouts around a known article, with all sections drawn from the same text generator."""

import random

# How page sections are marked up: semantic tags, descriptive class names, opaque class names, or plain divs.
STYLES = ("tags", "names", "codes", "bare")

_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "story": "article",
}
_POST_TEMPLATES = (
    "<b>{}</b><p>{}</p>",
    "<a href='/u'>{}</a><p>{}</p>",
    "<div>{}</div><div>{}</div>",
    "<p><b>{}</b> {}</p>",
)
_SYLLABLES = "an ble ed en er es ha he in ing ly nd on or ou re sh st th ti".split()


class SyntheticSite:
    """A random HTML ``page`` in the given markup style, with its ground-truth ``article`` text."""

    def __init__(self, style: str, seed: int) -> None:
        self._style = style
        self._random = random.Random(seed)
        self._codes = {}
        title = self._words(3, 8)
        paragraphs = [
            self._prose(1, 6) for _ in range(self._random.choice([1, 2, 3, 5, 8, 20]))
        ]
        self.article = "\n".join([title, *paragraphs])

        story = (
            self._story(title, paragraphs)
            + self._maybe(self._related)
            + self._maybe(self._comments)
        )
        columns = [
            self._box("content", story) if self._chance() else story,
            self._maybe(self._sidebar),
        ]
        self._random.shuffle(columns)
        columns_template = self._random.choice(
            [
                "{}{}",
                "<table><tr><td>{}</td><td>{}</td></tr></table>",
                "<div>{}{}</div>",
            ]
        )
        header_html = (
            self._maybe(self._notice) + self._header() + self._maybe(self._advert)
        )
        body = (
            header_html
            + columns_template.format(*columns)
            + self._maybe(self._form)
            + self._footer()
        )
        body = self._box("page", body) if self._chance() else body
        self.page = f"<html><head><title>{title} | {self._words(1, 2)}</title></head><body>{body}</body></html>"

    def _story(self, title: str, paragraphs: list[str]) -> str:
        tag = self._random.choice("p p p div".split())
        blocks = [f"<{tag}>{self._with_link(text)}</{tag}>" for text in paragraphs]
        if self._chance():
            blocks.insert(self._random.randint(1, len(blocks)), self._advert())
        layout = self._random.choice(["flat", "wrapped", "split"])
        midpoint = (len(blocks) + 1) // 2
        if layout == "wrapped":
            blocks = [self._box("text", *blocks)]
        elif layout == "split":
            blocks = [
                self._box("text", *blocks[:midpoint]),
                self._maybe(self._advert),
                self._box("text", *blocks[midpoint:]),
            ]
        trailing_boilerplate = self._maybe(self._related, 0.2) + self._maybe(
            self._comments, 0.3
        )
        return self._box("story", f"<h1>{title}</h1>", *blocks, trailing_boilerplate)

    def _comments(self) -> str:
        template = self._random.choice(_POST_TEMPLATES)
        count = self._random.choice([1, 2, 3, 6, 15])
        posts = [
            self._box("comment", template.format(self._words(1, 2), self._prose(1, 3)))
            for _ in range(count)
        ]
        return self._box("comments", self._maybe(self._heading), *posts)

    def _header(self) -> str:
        menu = self._box("menu", self._links(1, 2))
        return self._box(
            "header",
            f"<a href='/'>{self._words(1, 2)}</a><p>{self._prose(1, 1)}</p>",
            menu,
        )

    def _footer(self) -> str:
        return self._box(
            "footer", f"<p>&copy; {self._prose(1, 2)}</p>", self._links(1, 2)
        )

    def _sidebar(self) -> str:
        return self._box(
            "sidebar", self._heading(), f"<p>{self._prose(1, 4)}</p>", self._links(2, 6)
        )

    def _related(self) -> str:
        return self._box("related", self._heading(), self._links(3, 8))

    def _notice(self) -> str:
        return self._box(
            "notice", f"<p>{self._prose(1, 3)}</p><button>{self._words(1, 1)}</button>"
        )

    def _advert(self) -> str:
        template = self._random.choice(
            ["{}", "<a href='/buy'>{}</a>", "<img src=a.png>{} <a href='/buy'>Here</a>"]
        )
        return self._box("advert", template.format(self._prose(1, 1)))

    def _form(self) -> str:
        return f"<form><p>{self._prose(1, 2)}</p><label>{self._words(1, 2)}</label><input></form>"

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>"

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            f"<li><a href='/x'>{self._words(min_words, max_words)}</a></li>"
            for _ in range(self._random.randint(3, 7))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _with_link(self, text: str) -> str:
        first, second, rest = text.split(" ", 2)
        return (
            f"{first} <a href='/y'>{second}</a> {rest}" if self._chance(0.2) else text
        )

    def _box(self, section: str, *content: str) -> str:
        if self._style == "tags" and section in _TAGS:
            return f"<{_TAGS[section]}>{''.join(content)}</{_TAGS[section]}>"
        class_name = (
            self._codes.setdefault(section, f"c{len(self._codes)}")
            if self._style == "codes"
            else section
        )
        return (
            ("<div>" if self._style == "bare" else f"<div class={class_name}>")
            + "".join(content)
            + "</div>"
        )

    def _prose(self, min_sentences: int, max_sentences: int) -> str:
        return " ".join(
            self._words(5, 20) + "."
            for _ in range(self._random.randint(min_sentences, max_sentences))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        choices = self._random.choices
        return " ".join(
            "".join(choices(_SYLLABLES, k=self._random.randint(1, 4)))
            for _ in range(count)
        ).capitalize()

    def _maybe(self, build_section, probability: float = 0.5) -> str:
        return build_section() if self._chance(probability) else ""

    def _chance(self, probability: float = 0.5) -> bool:
        return self._random.random() < probability
