"""A lenient HTML parser that builds a tree of block elements and prunes boilerplate by markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Elements nested deeper than this are flattened into their parent, as in browsers.
MAX_DEPTH = 120

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose tags contain body text; container tags only provide layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_CONTAINER_TAGS = frozenset(
    """article caption center details div fieldset hgroup legend main section summary table tbody
    td tfoot th thead tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that indicate non-article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot advert advertisement advertising adverts alert alertdialog
    aside banner breadcrumb breadcrumbs byline comment commentlist comments complementary consent
    contentinfo cookie cookies copyright crumbs dialog disclaimer discussion foot footer gdpr header
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply respond search share sharing sidebar signup social sponsor sponsored
    subscribe tags toolbar topbar widget""".split()
)
# Captions that identify a boilerplate section by its first line.
_BOILERPLATE_CAPTION = re.compile(
    r"(\d+ |readers? )?(comments?|replies|responses)( \(\d+\))?:?|advertisement:?|sponsored:?"
    r"|leave a (comment|reply)|related( articles| links| posts| stories)?:?|share this\b.*",
    re.IGNORECASE,
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_LINK_LIST_TAGS = frozenset("center div dl ol section table ul".split())
_MAX_LINK_DENSITY = 0.8
_MAX_CAPTION_CHARS = 30
_MIN_ARTICLE_CHARS = 200
_ARTICLE_TO_PAGE_RATIO = 4

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^=>]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier and taxonomy classes (e.g. "has-sidebar"), which do not describe the element's role.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+$")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass
class Text:
    """A text node that spans no block boundary. `linked` counts its characters inside links."""

    parts: list[str] = field(default_factory=list)
    chars: int = 0
    linked: int = 0

    def __str__(self) -> str:
        return " ".join("".join(self.parts).split())


@dataclass
class Element:
    """A block element. `label` is its tag and first class; `words` holds class/id/role keywords."""

    tag: str
    label: str
    words: frozenset[str] = frozenset()
    hidden: bool = False
    children: list[Element | Text] = field(default_factory=list)

    @property
    def is_marked(self) -> bool:
        has_boilerplate_word = not self.words.isdisjoint(_BOILERPLATE_WORDS)
        return self.hidden or has_boilerplate_word or self.tag in _BOILERPLATE_TAGS

    def descendants(self) -> Iterator[Element | Text]:
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.descendants()


class _OpenTag(NamedTuple):
    """A parser stack entry: an open tag and the block element that receives its text."""

    tag: str
    block: Element
    depth: int
    in_link: bool
    in_marked: bool


class _ContentSummary(NamedTuple):
    chars: int
    linked: int
    tags: frozenset[str]


def parse(html: str) -> Element:
    """Parse HTML into a tree with boilerplate removed.

    Accepts any string: missing end tags are inferred and unmatched end tags are ignored.
    """
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[position:])
    _prune_boilerplate(builder.root, builder.unmarked_chars, in_article=False)
    return builder.root


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body", "body")
        self.unmarked_chars = 0
        self._stack = [_OpenTag("", self.root, 0, False, False)]
        self._open_tags: Counter[str] = Counter()

    def add_text(self, raw: str) -> None:
        top = self._stack[-1]
        siblings = top.block.children
        text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw)) if "&" in raw else raw
        n_chars = len(text.strip())
        if not siblings or isinstance(siblings[-1], Element):
            if not n_chars:
                return
            siblings.append(Text())
        siblings[-1].parts.append(text)
        siblings[-1].chars += n_chars
        if top.in_link:
            siblings[-1].linked += n_chars
        elif not top.in_marked:
            self.unmarked_chars += n_chars

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        is_block = tag in PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block or tag in ("aside", "footer", "form", "header", "nav"):
            self._end_implied_by(tag)
        elif attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            return
        _, block, depth, in_link, in_marked = self._stack[-1]
        element = _make_element(tag, attributes)
        is_marked = element.is_marked
        if (is_block or is_marked) and depth < MAX_DEPTH:
            block.children.append(element)
            block, depth = element, depth + 1
        elif is_block:
            self.add_text(" ")
        self._stack.append(
            _OpenTag(tag, block, depth, in_link or tag == "a", in_marked or is_marked)
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
        if tag in PROSE_TAGS or tag in _CONTAINER_TAGS or tag == "br":
            self.add_text(" ")

    def _end_implied_by(self, tag: str) -> None:
        for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            if self._stack[-1].block.tag == end_tag:
                self.end(end_tag)


def _make_element(tag: str, attributes: str) -> Element:
    if not attributes:
        return Element(tag, tag)
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if values.keys().isdisjoint(
        ("class", "id", "role", "hidden", "aria-hidden", "style")
    ):
        return Element(tag, tag)
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
    first_name = [_NUMERIC_SUFFIX.sub("", name) for name in names.split()[:1]]
    # Use only the first class of an <article>; the rest describe state, as in "post comments-open".
    semantic_names = (
        "".join(first_name) if tag == "article" else _MODIFIER.sub("", names)
    )
    words = frozenset(re.findall("[a-z0-9]+", semantic_names))
    hidden = "hidden" in values or values.get("aria-hidden") == "true"
    hidden = hidden or bool(_HIDING_STYLE.search(values.get("style", "").lower()))
    return Element(tag, ".".join([tag, *first_name]), words, hidden)


def _prune_boilerplate(
    element: Element, unmarked_chars: int, in_article: bool
) -> _ContentSummary:
    """Remove boilerplate descendants in place and return a summary of the remaining content."""
    in_article = in_article or element.tag in ("article", "main")
    retained_children = []
    n_chars = 0
    n_link_chars = 0
    tags = {element.tag}
    for child in element.children:
        if isinstance(child, Text):
            retained_children.append(child)
            n_chars = n_chars + child.chars
            n_link_chars = n_link_chars + child.linked
            continue
        content = _prune_boilerplate(child, unmarked_chars, in_article)
        if not _is_boilerplate(child, content, unmarked_chars):
            retained_children.append(child)
            n_chars = n_chars + content.chars
            n_link_chars = n_link_chars + content.linked
            tags |= content.tags
        elif _is_article_header(child, in_article):
            subtree = (
                node
                for node in (child, *child.descendants())
                if isinstance(node, Element)
            )
            headings = [node for node in subtree if node.tag in HEADING_TAGS]
            retained_children += headings
            tags.update(heading.tag for heading in headings)
    element.children = retained_children
    return _ContentSummary(n_chars, n_link_chars, frozenset(tags))


def _is_boilerplate(
    element: Element, content: _ContentSummary, unmarked_chars: int
) -> bool:
    if not element.is_marked and not _has_boilerplate_caption(element):
        is_link_dense = content.linked > _MAX_LINK_DENSITY * content.chars
        return (
            element.tag in _LINK_LIST_TAGS
            and is_link_dense
            and "h1" not in content.tags
        )
    return element.hidden or not _encloses_article(element, content, unmarked_chars)


def _has_boilerplate_caption(element: Element) -> bool:
    if element.tag not in ("div", "section") or not element.children:
        return False
    first = element.children[0]
    if (
        isinstance(first, Element)
        and first.tag in PROSE_TAGS - {"h1"}
        and first.children
    ):
        first = first.children[0]
    is_short = isinstance(first, Text) and first.chars < _MAX_CAPTION_CHARS
    return is_short and bool(_BOILERPLATE_CAPTION.fullmatch(str(first)))


def _encloses_article(
    element: Element, content: _ContentSummary, unmarked_chars: int
) -> bool:
    """Check whether an element that looks like boilerplate contains the main content.

    Some sites wrap the whole page in a form or in a block with a misleading name.
    """
    if "main" in content.tags or {"article", "h1"} <= content.tags:
        return True
    has_most_text = (
        content.chars - content.linked > _ARTICLE_TO_PAGE_RATIO * unmarked_chars
    )
    if element.tag == "form":
        is_long = content.chars > _MIN_ARTICLE_CHARS
        return has_most_text and (
            is_long or not content.tags.isdisjoint(("article", "h1"))
        )
    return has_most_text and {"h1", "p"} <= content.tags and not _is_header(element)


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in element.words


def _is_article_header(element: Element, in_article: bool) -> bool:
    belongs_to_article = in_article or not element.words.isdisjoint(_ARTICLE_WORDS)
    return _is_header(element) and belongs_to_article and not element.hidden
