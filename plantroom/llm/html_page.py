"""Parse a web page into text runs within containers, tolerating unclosed tags and truncated markup."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# HTML elements grouped by their role in extraction.
_CONTAINER_TAGS = frozenset("article center div main section table td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5
    h6 header hgroup hr li menu nav ol p pre summary tbody tfoot th thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset({"html", "head", "body"})
# The open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright discussion foot footer login masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply responses share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes that describe a single page's state or topic rather than the structure of the site's template.
_VARYING_CLASS = re.compile(
    r"(?:author|category|has|is|no|tag|with)[-_].*|active|current|even|first|last|odd"
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}

# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 256
# The fraction of a container's score that its parent inherits. Two similar sections together outscore either one.
_INHERITED, _INHERITED_FROM_SECTION = 0.5, 0.7
_ARTICLE_BONUS, _HEADLINE_BONUS = 3, 2
# Thresholds for detecting unmarked menus: minimum link count and minimum ratio of link text to other text.
_MENU_LINKS, _MENU_LINK_RATIO = 3, 3


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    path: str
    is_furniture: bool = False
    in_link: bool = False
    in_article: bool = False
    holds_headline: bool = False
    characters: int = 0
    link_characters: int = 0
    links: int = 0
    score: float = 0.0

    @property
    def is_headline(self) -> bool:
        return self.tag == "h1" and not self.is_furniture

    @property
    def is_menu(self) -> bool:
        is_candidate = (
            self.tag in ("div", "td")
            or self.tag in ("ul", "ol")
            and not self.in_article
        )
        return (
            is_candidate
            and self.links >= _MENU_LINKS
            and self.link_characters >= _MENU_LINK_RATIO * self.characters
        )


class Page:
    """A parsed page. A container's *path* lists the tag and normalized classes of each container from the root to it."""

    def __init__(self, html: str):
        self._elements = [_Element("body", None, "body")]
        self._open = self._elements[:]
        self._runs: list[tuple[_Element | None, str]] = []
        self._parse(html)
        self._spread_furniture()

    def best_path(self) -> str | None:
        """Return the path of the container with the highest text density, or None if the page has no prose."""
        for element, text in self._runs:
            if element and not element.is_furniture:
                element.score += len(text.strip()) * (0.01 if element.in_link else 1)
        scores = Counter()
        headline_paths = {
            element.path for element in self._elements if element.is_headline
        } - {"body"}
        for element in reversed(self._elements):
            score, element.score, parent, path = (
                element.score,
                0.0,
                element.parent,
                element.path,
            )
            if score and (
                not parent or element.tag in _CONTAINER_TAGS and not parent.in_article
            ):
                bonus = (_ARTICLE_BONUS if element.in_article else 1) * (
                    _HEADLINE_BONUS if path in headline_paths else 1
                )
                scores[path] = max(scores[path], score * bonus)
                score *= (
                    _INHERITED_FROM_SECTION if element.tag == "section" else _INHERITED
                )
            if parent:
                parent.score += score
        return max(scores, key=scores.get, default=None)

    def text_at(self, path: str | None) -> str | None:
        """Return the text of the containers at ``path``, excluding boilerplate, or None if no container matches."""
        selected = set()
        for element in self._elements:
            if not element.is_furniture and (
                element.path == path or element.parent in selected
            ):
                selected.add(element)
        text = "".join(
            text
            for element, text in self._runs
            if element is None or element in selected
        )
        return " ".join(text.split()) if selected else None

    def _parse(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position, (closing, tag, attributes) = markup.end(), markup.groups()
            if not tag or (tag := tag.lower()) in _IMPLIED_TAGS:
                continue
            if tag in _BLOCK_TAGS or tag == "br":
                self._runs.append((None, " "))
            if closing:
                self._end(tag)
            elif (
                tag not in _BLOCK_TAGS
                and attributes.endswith(('"/', "'/", " /"))
                or attributes == "/"
            ):
                continue
            elif tag in _RAW_TEXT_END:
                position = _RAW_TEXT_END[tag].search(html, position).end()
            elif tag not in _VOID_TAGS:
                self._start(tag, attributes)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text:
            element = self._open[-1]
            length = len(text.strip())
            self._runs.append((element, unescape(text)))
            element.link_characters += length * element.in_link
            element.characters += length * (not element.in_link)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            for open_tag in [
                element.tag
                for element in reversed(self._open)
                if element.tag in _BLOCK_TAGS
            ]:
                if open_tag != "p" and open_tag not in _IMPLICITLY_CLOSED_TAGS.get(
                    tag, ()
                ):
                    break
                self._end(open_tag)
        del self._open[_MAX_DEPTH:]
        parent, (classes, is_boilerplate, is_header) = self._open[
            -1
        ], _parse_attributes(attributes)
        element = _Element(
            tag,
            parent,
            f"{parent.path}/{tag}{classes}" if tag in _CONTAINER_TAGS else parent.path,
            is_furniture=is_boilerplate
            or tag in _BOILERPLATE_TAGS
            or (is_header or tag == "header")
            and not parent.in_article,
            in_link=parent.in_link or tag == "a",
            in_article=parent.in_article or tag == "article",
            holds_headline=tag in ("h1", "main"),
            links=int(tag == "a"),
        )
        self._elements.append(element)
        self._open.append(element)

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element. An unmatched inline end tag cannot close its enclosing container."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return
            if tag not in _BLOCK_TAGS and self._open[depth].tag in _CONTAINER_TAGS:
                return

    def _spread_furniture(self) -> None:
        """Propagate boilerplate flags to descendants, exempting wrappers of the headline and most text (e.g. a page-wide form)."""
        body, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.characters += element.characters
            element.is_furniture |= element.is_menu
            if not element.is_furniture:
                element.parent.link_characters += element.link_characters
                element.parent.links += element.links
            element.parent.holds_headline |= element.holds_headline
        for element in descendants:
            wraps_page = (
                element.tag != "header"
                and element.holds_headline
                and 2 * element.characters > body.characters
            )
            element.is_furniture = (
                element.parent.is_furniture or element.is_furniture and not wraps_page
            )


@lru_cache(maxsize=1024)
def _parse_attributes(raw_attributes: str) -> tuple[str, bool, bool]:
    """Return an element's normalized classes and whether its attributes mark it as boilerplate and as a header."""
    attributes = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(raw_attributes.lower())
    }
    classes = [
        name
        for name in attributes.get("class", "").split()
        if not _VARYING_CLASS.fullmatch(name)
    ]
    words = set(
        re.findall(
            "[a-z]+",
            " ".join([*classes, attributes.get("id", ""), attributes.get("role", "")]),
        )
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    normalized_classes = sorted(
        {re.sub(r"[0-9][0-9a-f]*", "#", name) for name in classes}
    )
    return (
        "".join(f".{name}" for name in normalized_classes),
        is_hidden or bool(words & _BOILERPLATE_KEYWORDS),
        "header" in words,
    )
