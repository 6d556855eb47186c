"""Parse HTML pages into text blocks and scored container elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import xxhash

# HTML tags, grouped by their role in content extraction.
CONTAINER_TAGS = set("body main article section div td center".split())
TEXT_BLOCK_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre address caption figcaption summary th".split()
)
GROUPING_TAGS = set(
    "ul ol dl table thead tbody tfoot tr blockquote figure details fieldset hgroup hr".split()
)
BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
SKIPPED_TAGS = set(
    "title script style noscript template iframe object svg canvas audio video select textarea button".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS | GROUPING_TAGS | BOILERPLATE_TAGS

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that indicate boilerplate, article content or a wrapper element.
ADVERT_WORDS = set(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar header masthead banner
    footer contentinfo copyright sidebar aside complementary widget related recommended trending notice alert cookie
    cookies consent gdpr popup modal dialog newsletter subscribe signup login search share sharing social comment
    comments reply replies discussion disqus""".split()
)
ARTICLE_WORDS = set("article main content post entry story body".split())
WRAPPER_WORDS = set("has with no without category tag".split())

# Grid layout keywords, which say nothing about an element's content.
GRID_WORDS = set("col column columns grid span xs sm md lg xl xxl".split())

# Minimum link count and link density at which a list or container is classified as a menu.
MENU_LINKS, MENU_SHARE = 3, 0.8

# A container's score is its non-link text length, weighted by these factors. Scores do not decay within an article.
ANCESTOR_SCORE_DECAY = 0.5
BOILERPLATE_PENALTY = 0.01
ARTICLE_NAME_BOOST = 2.5
ARTICLE_TAG_BOOST = 4


@dataclass(slots=True)
class _Element:
    tag: str
    parent: _Element | None
    path: int
    first_block: int
    is_furniture: bool = False
    is_article: bool = False
    is_advert: bool = False
    is_named: bool = False
    series: int = 0
    end_block: int = 0
    links: int = 0
    characters: int = 0
    linked_characters: int = 0
    score: float = 0.0
    furniture_depth: int = 0

    def weighed_score(self) -> float:
        boost = (
            ARTICLE_TAG_BOOST
            if self.tag == "article"
            else ARTICLE_NAME_BOOST if self.is_article else 1
        )
        return self.score * boost * BOILERPLATE_PENALTY**self.furniture_depth


def parse_page(html: str | None) -> dict:
    """Parse a page into its ``declared_language``, ordered text ``blocks`` and scored ``containers``.

    A container spans the blocks from ``first_block`` to ``end_block`` (exclusive). Its ``path`` hashes the tags, classes
    and ids from the root down, ignoring numbers, so it is stable across pages that share a template. ``is_part`` marks
    a possible section of a multi-part article, and siblings that continue the same content share a ``series`` id.
    ``furniture_depth`` counts the boilerplate elements (menus, adverts, etc.) enclosing a block or container.
    """
    parser = _PageParser()
    parser.feed(html or "")
    parser.close()
    for element in parser.elements[1:]:
        element.furniture_depth = element.parent.furniture_depth + element.is_furniture
    _assign_series_ids(parser.elements)
    containers = [
        {
            "path": node.path,
            "score": node.weighed_score(),
            "is_part": node.tag == "section"
            or node.is_article
            and node.tag != "article",
            "first_block": node.first_block,
            "end_block": node.end_block,
            "furniture_depth": node.furniture_depth,
            "series": node.series,
        }
        for node in parser.elements
        if node.tag in CONTAINER_TAGS
    ]
    blocks = [
        {"text": text, "furniture_depth": parent.furniture_depth}
        for text, parent in parser.blocks
    ]
    return {
        "declared_language": parser.language,
        "blocks": blocks,
        "containers": containers,
    }


def _assign_series_ids(elements: list[_Element]) -> None:
    """Assign a shared series id to containers with the same parent and path.

    Unnamed containers can match by coincidence and ``article`` elements are self-contained, so these only continue a
    series when separated by an advert.
    """
    last_advert_index: dict[int, int] = {}
    last_match_index: dict[tuple[int, int], int] = {}
    for index, element in enumerate(elements):
        parent_id = id(element.parent)
        if element.is_advert:
            last_advert_index[parent_id] = index
        if element.tag in CONTAINER_TAGS:
            prev_index = last_match_index.get((parent_id, element.path))
            is_mergeable = element.is_named and element.tag != "article"
            continues_series = prev_index is not None and (
                is_mergeable or last_advert_index.get(parent_id, 0) > prev_index
            )
            element.series = elements[prev_index].series if continues_series else index
            last_match_index[parent_id, element.path] = index


class _PageParser(HTMLParser):
    """HTML parser that tracks open elements and, like a browser, tolerates missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.language: str | None = None
        self.elements = [_Element("body", None, 0, 0)]
        self.blocks: list[tuple[str, _Element]] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._text: list[str] = []
        self._linked = 0
        self._unread: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in ("html", "head", "body"):
            self.language = (
                self.language or attributes.get("lang") or attributes.get("xml:lang")
            )
            return
        if tag in BLOCK_TAGS and not (
            self._unread and self._unread.tag in SKIPPED_TAGS
        ):
            self._end_block()
            self.handle_endtag("p")
            while self._current.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_current()
        if tag == "br":
            self.handle_data(" ")
        elif (
            tag == "meta"
            and attributes.get("http-equiv", "").lower() == "content-language"
        ):
            self.language = self.language or attributes.get("content")
        elif tag not in VOID_TAGS:
            self._open_element(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        can_close_containers = tag in BLOCK_TAGS or tag in SKIPPED_TAGS
        while 0 <= target_depth < self._open[tag] and (
            can_close_containers or self._current.tag not in CONTAINER_TAGS
        ):
            self._close_current()

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._text.append(data)
            self._linked += len(data.strip()) if self._open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, avoid emitting the partial markup as text.
        if not re.match(r"<[!/?A-Za-z]", self.rawdata):
            super().close()
        while self._current:
            self._close_current()

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        element = _Element(
            tag, self._current, self._current.path, len(self.blocks), links=tag == "a"
        )
        words = _extract_attribute_words(attributes)
        boilerplate_markers = words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
        element.is_advert = not boilerplate_markers.isdisjoint(ADVERT_WORDS)
        in_article = (
            self._open["article"]
            or self._current.is_article
            or words & ARTICLE_WORDS - {"main"}
        )
        is_content_header = boilerplate_markers == {"header"} and (
            in_article or tag in TEXT_BLOCK_TAGS
        )
        if tag in BLOCK_TAGS:
            names = (
                re.sub(
                    r"\d+",
                    "",
                    f"{attributes.get('class', '')} {attributes.get('id', '')}",
                )
                .lower()
                .split()
            )
            element.path = (
                xxhash.xxh3_64_intdigest(
                    ".".join([tag, *sorted(set(names))]), element.path
                )
                >> 1
            )
            element.is_furniture = bool(boilerplate_markers) and not is_content_header
            element.is_article = tag in ARTICLE_WORDS or not words.isdisjoint(
                ARTICLE_WORDS
            )
            element.is_named = not words <= GRID_WORDS
        if not self._unread and (tag in SKIPPED_TAGS or _is_hidden(attributes)):
            self._unread = element
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def _close_current(self) -> None:
        element = self._current
        parent = self._current.parent
        if element.tag in BLOCK_TAGS and not self._unread:
            self._end_block()
            is_menu = (
                element.links >= MENU_LINKS
                and element.linked_characters >= MENU_SHARE * element.characters
            )
            element.is_furniture |= (
                is_menu
                and element.tag not in TEXT_BLOCK_TAGS
                and not element.is_article
            )
        element.end_block = len(self.blocks)
        if parent and not element.is_furniture:
            parent.links += element.links
            parent.characters += element.characters
            parent.linked_characters += element.linked_characters
            in_article = (
                self._open["article"] or element.is_article and parent.is_article
            )
            should_decay = (
                element.tag == "article"
                or element.tag in CONTAINER_TAGS
                and not in_article
            )
            parent.score += element.score * (
                ANCESTOR_SCORE_DECAY if should_decay else 1
            )
        if self._unread is element:
            self._unread = None
        self._current = parent
        self._open[element.tag] -= 1

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.blocks.append((text, self._current))
            self._current.characters += len(text)
            self._current.linked_characters += self._linked
            self._current.score += max(0, len(text) - self._linked)
        self._text, self._linked = [], 0


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    names = [
        name
        for key in ("class", "id", "role")
        if key in attributes
        for name in attributes[key].split()
    ]
    words_per_name = [
        [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)]
        for name in names
    ]
    return {
        word
        for words in words_per_name
        if WRAPPER_WORDS.isdisjoint(words)
        for word in words
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
