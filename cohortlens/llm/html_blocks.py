"""Parse a web page into blocks of visible text, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories: text structure, page layout, void elements, and elements whose content is ignored.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody td tfoot th thead tr "
    "ul".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside center dialog div fieldset footer form header main menu nav section".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
# Tags, and keywords in class, id or role attributes, that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert alertdialog banner complementary consent contentinfo copyright dialog disclaimer disqus foot gdpr header "
    "masthead modal nav navbar navigation newsletter notice overlay pager pagination popup recommended related replies "
    "reply respond responses share sharing side signup social subscribe toolbar topbar trending widget".split()
)
# These identify boilerplate even as substrings of a longer word, such as "commentlist".
BOILERPLATE_STEMS = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|menu|sidebar"
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Modifier classes such as "has-sidebar" or "tag-cookies" don't describe the element's own role.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class TagPath:
    """A group of elements with the same block tag path from the root and the same class/id/role words on layout tags."""

    parent: TagPath | None
    tag: str
    is_layout: bool = True
    is_furniture: bool = False
    n_elements: int = 0


class Block(NamedTuple):
    path: TagPath
    text: str
    n_link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    is_unread: bool


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's tag paths (parents first) and text blocks (in document order). Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return list(parser.paths.values()), parser.blocks


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self) -> None:
        super().__init__()
        self.paths: dict[tuple, TagPath] = {(): TagPath(None, "body", n_elements=1)}
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", self.paths[()], False)]
        self._n_open = Counter()
        self._texts = []
        self._n_link_chars = 0
        self._follows_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self._handle_empty(tag)
            return
        is_block = tag in PROSE_TAGS or tag in LAYOUT_TAGS
        if is_block and not self._stack[-1].is_unread:
            self._close("p")
        if tag == "a" or (tag == "p" and self._stack[-1].tag == "p"):
            self._close(tag)
        while self._stack[-1].path.tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._stack[-1].path.tag)

        _, path, is_ignored = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        identifiers = _MODIFIER.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        words = frozenset(map(str.lower, _NAME_WORD.findall(identifiers)))
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        is_ignored |= (
            is_hidden
            or tag in IGNORED_TAGS
            or (not is_block and bool(words & ADVERT_WORDS))
        )
        if is_block and not is_ignored:
            self.end_block()
            path = self._child(path, tag, words, attributes.get("role"))
            path.n_elements += 1
        self._stack.append(_OpenElement(tag, path, is_ignored))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unread:
            self._texts.append(data)
            self._follows_break &= data.isspace()
            if self._n_open["a"]:
                self._n_link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The inherited method raises on most such sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            path = self._stack[-1].path
            # Give link-only list items an <a> leaf to distinguish menus from lists in the article content.
            if path.tag == "li" and self._n_link_chars >= len(text):
                path = self._child(path, "a", frozenset(), None)
            self.blocks.append(Block(path, text, self._n_link_chars))
        self._texts, self._n_link_chars = [], 0

    def _handle_empty(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace, and end the block on a second consecutive ``<br>`` or an ``<hr>``."""
        if tag == "body":
            self._close("title")
        elif tag == "hr" or (tag == "br" and self._follows_break):
            self.end_block()
        elif tag == "br":
            self._texts.append(" ")
            self._follows_break = True

    def _child(
        self, parent: TagPath, tag: str, words: frozenset[str], role: str | None
    ) -> TagPath:
        has_boilerplate_word = bool(words & BOILERPLATE_WORDS) or any(
            map(BOILERPLATE_STEMS.search, words)
        )
        # Ignore keywords on headings: their ids mirror their text, which may legitimately mention e.g. cookies.
        is_boilerplate = tag in BOILERPLATE_TAGS or (
            tag not in HEADINGS and has_boilerplate_word
        )
        if tag in LAYOUT_TAGS and role in ("article", "main"):
            tag = role
        is_layout = tag in LAYOUT_TAGS or (tag == "td" and bool(words))
        key = (parent, tag, is_boilerplate, words if is_layout else None)
        return self.paths.get(key) or self.paths.setdefault(
            key, TagPath(parent, tag, is_layout, is_boilerplate)
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            if self._stack[-1].path is not self._stack[-2].path:
                self.end_block()
            self._n_open[self._stack.pop().tag] -= 1
