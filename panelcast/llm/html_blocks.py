"""Split a web page into flat text blocks with word count and link density features.

The scanner is lenient and tracks only the nesting of block elements instead of building a full DOM. It accepts
unclosed and unmatched tags, and runs in time linear in the page length. Class and id attributes are ignored.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html import unescape
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by layout role.
_HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _names("p pre blockquote")
_COMPOUND_TAGS = _names(
    "ul ol dl li table thead tbody tfoot tr blockquote figure hgroup header"
)
_BOILERPLATE_TAGS = _names("nav header footer aside form menu dialog")
_CONTAINER_TAGS = _names(
    "html body main article section div center address details summary fieldset legend"
)
_ITEM_TAGS = _names("li dd dt td th caption figcaption")
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _COMPOUND_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | _ITEM_TAGS
)
_KIND_BY_TAG = (
    dict.fromkeys(_ITEM_TAGS, 1)
    | dict.fromkeys(_PARAGRAPH_TAGS, 2)
    | dict.fromkeys(_HEADING_TAGS, 3)
    | {"h1": 4}
)
_IMPLICITLY_CLOSED_TAGS = _names("li dd dt td th tr")
_CODE_TAGS = _names("script style")
_NON_CONTENT_TAGS = _CODE_TAGS | _names(
    "title noscript template iframe svg object video audio canvas textarea select button"
)
# The flag that an element sets on all of its descendant blocks.
_FLAG_BY_TAG = dict.fromkeys(_BOILERPLATE_TAGS, "aside") | {
    tag: tag for tag in ("article", "main", "header", "form")
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _NON_CONTENT_TAGS
}


class Block(NamedTuple):
    """A run of text between two block boundaries, with HTML entities decoded and whitespace collapsed.

    ``kind`` is 4 for an ``h1``, 3 for any other heading, 2 for a paragraph, 1 for a list item, cell or caption, and
    0 otherwise. The ``in_`` flags indicate which elements enclose the block; menus and footers count as asides. The
    article, main and title flags are 1 for true, -1 for false, and 0 if the page has no such element.

    The remaining features describe the block's context at the scopes below. A ``_share`` is the fraction of the
    page's non-link words that fall within the scope, and a *title* is an ``h1``:

    ===========  ==============================================================================
    ``box``      the block and its siblings in the same container
    ``outer``    all blocks in the parent of that container
    ``article``  all blocks in the enclosing article element, if any
    ``page``     all blocks; ``page_article_share`` is the share of the largest article element
    ``lead``     the blocks between the preceding title (or the page start) and the block's box
    ===========  ==============================================================================
    """

    text: str
    words: float
    link_density: float
    box_words: float
    box_link_density: float
    box_share: float
    outer_share: float
    article_share: float
    page_article_share: float
    lead_share: float
    lead_link_density: float
    kind: float
    in_article: float
    in_main: float
    in_aside: float
    in_header: float
    in_form: float
    box_has_title: float
    article_has_title: float
    lead_has_title: float


@dataclass(eq=False)
class _Element:
    """A block element. Paragraphs, lists and similar tags inherit ``container``; others are their own container."""

    tag: str
    parent: "_Element | None"
    flags: frozenset[str] = frozenset()
    container: "_Element | None" = None
    article: "_Element | None" = None

    def child(self, tag: str) -> "_Element":
        element = _Element(
            tag,
            self,
            self.flags | {_FLAG_BY_TAG[tag]} if tag in _FLAG_BY_TAG else self.flags,
        )
        element.container = (
            self.container
            if tag in _PARAGRAPH_TAGS or tag in _COMPOUND_TAGS
            else element
        )
        element.article = element if tag == "article" else self.article
        return element


@dataclass
class _Tally:
    words: float = 0
    linked: float = 0
    has_title: bool = False

    def add(self, other: "_Tally") -> None:
        self.words += other.words
        self.linked += other.linked
        self.has_title |= other.has_title


def split_blocks(html: str | None) -> list[Block]:
    """Return a page's text blocks in document order, skipping scripts, styles, comments and form controls."""
    scanner = _BlockScanner()
    scanner.scan(html or "")
    elements, runs = scanner.elements, scanner.runs
    run_tallies = [
        _Tally(words, words * link_density, element.tag == "h1")
        for element, _, words, link_density in runs
    ]
    box_tallies = defaultdict(_Tally)
    subtree_tallies = defaultdict(_Tally)
    for (element, *_), tally in zip(runs, run_tallies):
        box_tallies[element.container].add(tally)
        subtree_tallies[element].add(tally)
    for element in elements[:0:-1]:
        subtree_tallies[element.parent].add(subtree_tallies[element])

    def share(tally: _Tally) -> float:
        return (tally.words - tally.linked) / max(page.words - page.linked, 1)

    def build_block(
        element: _Element, text: str, words: int, link_density: float, lead: _Tally
    ) -> Block:
        box = box_tallies[element.container]
        article = subtree_tallies[element.article]
        outer = subtree_tallies[element.container.parent] if element.container else page
        return Block(
            *(text, words, link_density, box.words, box.linked / box.words),
            *(
                share(box),
                share(outer),
                share(article),
                max_article_share,
                share(lead),
                lead.linked / max(lead.words, 1),
            ),
            _KIND_BY_TAG.get(element.tag, 0),
            *(
                1 if flag in element.flags else -(flag in page_flags)
                for flag in ("article", "main")
            ),
            *(int(flag in element.flags) for flag in ("aside", "header", "form")),
            *(
                1 if tally.has_title else -page.has_title
                for tally in (box, article, lead)
            ),
        )

    page = subtree_tallies[elements[0]]
    page_flags = {flag for element, *_ in runs for flag in element.flags}
    max_article_share = max(
        (
            share(subtree_tallies[element])
            for element in elements
            if element.tag == "article"
        ),
        default=0,
    )
    leads = _lead_tallies([element.container for element, *_ in runs], run_tallies)
    return [build_block(*run, lead) for run, lead in zip(runs, leads)]


def _lead_tallies(
    containers: list[_Element | None], tallies: list[_Tally]
) -> Iterator[_Tally]:
    since_title, lead_by_container = _Tally(), {}
    for container, tally in zip(containers, tallies):
        if tally.has_title:
            since_title = _Tally(has_title=True)
        if tally.has_title or container not in lead_by_container:
            lead_by_container[container] = replace(since_title)
        if not tally.has_title:
            since_title.add(tally)
        yield lead_by_container[container]


class _BlockScanner:
    """Collects block ``elements`` (parents first) and text ``runs`` with their word count and link density."""

    def __init__(self):
        self.elements = [_Element("html", None)]
        self.runs: list[tuple[_Element, str, int, float]] = []
        self._open = self.elements.copy()
        self._n_open = Counter()
        self._text, self._linked = [], []
        self._link_depth = 0
        self._after_break = False

    def scan(self, html: str) -> None:
        position, unclosed_tags = 0, set()
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag not in _NON_CONTENT_TAGS:
                self._start(tag, attributes)
            elif tag not in unclosed_tags and not attributes.endswith("/"):
                if end_tag := _END_TAG_PATTERNS[tag].search(html, position):
                    position = end_tag.end()
                elif tag in _CODE_TAGS:
                    position = len(html)
                else:
                    unclosed_tags.add(tag)
        self._add_text(html[position:])
        self._end_run()

    def _add_text(self, text: str) -> None:
        self._text.append(unescape(text))
        self._after_break &= text.isspace()
        if self._link_depth:
            self._linked.append(self._text[-1])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            current_tag = self._open[-1].tag
            closes_heading = current_tag in _HEADING_TAGS and tag in _PARAGRAPH_TAGS
            if (
                current_tag == "p"
                or closes_heading
                or (current_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS)
            ):
                self._end(current_tag)
            element = self._open[-1].child(tag)
            self.elements.append(element)
            self._open.append(element)
            self._n_open[tag] += 1
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_run()
        elif tag == "br":
            self._text.append(" ")
            self._after_break = True

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            remaining = self._n_open[tag] - 1
            while self._n_open[tag] > remaining >= 0:
                self._n_open[self._open.pop().tag] -= 1
        if tag == "a" or len(self._open) < self._link_depth:
            self._link_depth = 0

    def _end_run(self) -> None:
        if not self._text:
            return
        if words := "".join(self._text).split():
            n_link_words = min(len(" ".join(self._linked).split()), len(words))
            self.runs.append(
                (self._open[-1], " ".join(words), len(words), n_link_words / len(words))
            )
        self._text, self._linked, self._after_break = [], [], False
