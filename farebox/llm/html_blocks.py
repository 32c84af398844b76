"""A page's text as blocks, each with the containers it stands in."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

#: Elements whose content is no text of the page; the last four describe formulas and drawings without being shown.
SKIPPED = frozenset(
    "script style noscript template title textarea iframe object canvas audio video select annotation annotation-xml desc metadata".split()
)
#: Elements that hold what surrounds an article.
SURROUNDING = frozenset("head nav header footer aside form menu dialog button fieldset".split())
#: Words in a class, id or role that say the same of any other element.
SURROUNDING_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup modal overlay"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar widget header masthead footer copyright"
    " share sharing social newsletter subscribe signup login search related recommended".split()
)
#: Elements and words that may also mark a wrapper of the whole page, which holds the article too.
WRAPPERS = frozenset("form fieldset".split())
LAYOUT_WORDS = frozenset("nav navbar navigation menu breadcrumb breadcrumbs sidebar widget header masthead footer banner".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus reply replies respond".split())
#: Words of the two lists above that may as well name a part of an article; within one, the host's template decides.
UNSURE_WORDS = frozenset("header masthead banner widget alert overlay share sharing social signup login search related recommended respond".split())
#: Words that say an element holds the article, whatever else its class says.
CONTENT_WORDS = frozenset("article content main body post entry story text".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p li dt dd blockquote pre tr caption figure figcaption address summary hr".split())
CONTAINERS = frozenset("html body main article section div ul ol dl table details center".split()) | SURROUNDING
#: Containers further down share the path and wrappers of the one at this depth, so that memory stays in proportion to the page.
DEEPEST = 100
_VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^\"'>])*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>?",
    re.DOTALL,
)
_NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """One block: the path of its containers, its own element, its text, and whether it surrounds the article.

    ``unsure`` blocks stand in an article, in an element whose name might
    also be that of something else.
    """

    path: str
    element: str
    text: str
    surrounds: bool
    unsure: bool


class Place(NamedTuple):
    """An open container: its path, whether it surrounds the article, and the possible wrappers it stands in, by number.

    ``article`` holds the wrappers of the innermost article or main element
    around it, if any; ``within`` tells whether an article element is.
    """

    name: str = ""
    path: str = ""
    depth: int = 0
    outside: bool = False
    unsure: bool = False
    within: bool = False
    wrappers: tuple[int, ...] = ()
    article: tuple[int, ...] | None = None

    def inner(self, name: str, attributes: str, number: int) -> Place:
        """The place within a container that opens here."""
        label, outside, wraps, unsure = _label(name, attributes, self.within)
        shallow = self.depth < DEEPEST
        wrappers = (*self.wrappers, number) if wraps and (shallow or not self.wrappers) else self.wrappers
        return Place(
            name, f"{self.path}/{label}" if shallow else self.path, self.depth + 1, self.outside or outside, self.unsure or unsure,
            self.within or name == "article", wrappers, wrappers if name in ("article", "main") else self.article,
        )


def _label(name: str, attributes: str, within: bool) -> tuple[str, bool, bool, bool]:
    """A container's name in paths, with its class words; whether it surrounds the article, may instead wrap it, or is unsure.

    Within an article, only a name made up of surrounding words alone marks an
    element: ``cookie-notice`` does, ``section-menu`` doesn't.
    """
    outside, wraps, unsure = name in SURROUNDING - WRAPPERS, name in WRAPPERS, False
    if not attributes.strip():
        return name, outside, wraps, unsure
    names = [_WORDS.findall(own) for m in _NAMING.finditer(attributes) for own in (m[1] or m[2] or m[3] or "").lower().split()]
    words = {word for own in names for word in own}
    outside |= bool(_HIDDEN.search(attributes))
    named = SURROUNDING_WORDS.intersection(words)
    if within and name != "article":
        sure = (SURROUNDING_WORDS | COMMENT_WORDS) - UNSURE_WORDS
        outside |= any(own and sure.issuperset(own) for own in names)
        unsure = bool(named) or not COMMENT_WORDS.isdisjoint(words)
    elif name not in ("html", "body", "main"):
        outside |= not COMMENT_WORDS.isdisjoint(words)
        if name != "article" and CONTENT_WORDS.isdisjoint(words):
            outside |= not named <= LAYOUT_WORDS
            wraps |= bool(named)
    return ".".join([name, *sorted(words)]), outside, wraps, unsure


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single spaces.

    Elements left open end with their container; a heading in an article's
    own header belongs to the article.  A form, or an element with a layout
    word in its class, surrounds the article unless it wraps it: the articles
    in the fewest such elements are the page's own.
    """
    page = page or ""
    placed: list[tuple[str, str, str, Place]] = []
    stack = [Place()]
    opened: Counter[str] = Counter()
    unclosed: set[str] = set()
    element, pieces = "", []

    def close_block() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                heads = element in HEADINGS and stack[-1].name == "header" and stack[-2].name == "article"
                placed.append((stack[-1].path, element, text, stack[-2] if heads else stack[-1]))

    at = 0
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            pieces.append(page[at : found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        closes = bool(found[1] or found[4])
        if name in SKIPPED and not closes:
            if not (found[3] or found[6] or "").endswith("/"):
                end = None if name in unclosed else re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.IGNORECASE).search(page, at)
                if end is None:
                    unclosed.add(name)
                at = end.end() if end else len(page) if name in ("script", "style") else at
        elif name in CONTAINERS:
            close_block()
            element = ""
            if not closes:
                stack.append(stack[-1].inner(name, found[3] or found[6] or "", at))
                opened[name] += 1
            elif opened[name]:
                while (last := stack.pop().name) != name:
                    opened[last] -= 1
                opened[name] -= 1
        elif name in PARAGRAPHS:
            close_block()
            element = "" if closes or name in _VOID else name
        elif name in ("br", "td", "th", "img", "text"):
            pieces.append(" ")
    pieces.append(page[at:])
    close_block()
    articles = {place.wrappers for *_, place in placed if not place.outside and place.wrappers == place.article}
    least = min(map(len, articles), default=0)
    wrapping = {number for wrappers in articles if len(wrappers) == least for number in wrappers}
    return [
        Block(path, element, text, place.outside or not wrapping.issuperset(place.wrappers), place.unsure)
        for path, element, text, place in placed
    ]
