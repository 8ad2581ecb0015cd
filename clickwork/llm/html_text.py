"""The main text of web pages, found by scoring the page's containers.

The page is read once into blocks of text and the containers around them.
Each block passes points for its length and commas to its container, and half
of them to the next one out; points are discounted by the share of link text.
The container with most points is the article, together with the blocks and
containers beside it that score well or are no lists of links.  What is marked as a menu, advert, form, comment section and the
like is left out, unless it is a container that holds the article.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from clickwork.llm.arrow_text import map_text, slices

#: Elements whose content is never part of an article.
DROPPED = frozenset("head script style noscript template svg math canvas iframe object audio video nav header footer aside form "
                    "button select textarea input dialog menu".split())
#: Names in class, id or role that mark such content.
MARKED = frozenset("ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
                   "notice notices alert popup modal overlay paywall nav navbar navigation menu breadcrumb breadcrumbs sidebar aside "
                   "complementary contentinfo header masthead footer comment comments respond replies disqus share sharing social related "
                   "recommended newsletter subscribe subscription signup login search pagination pager widget toolbar skip".split())
#: What such names are combined with, as in "site-footer" or "comment-list".
PLACES = frozenset("site area list box bar container wrapper wrap inner outer buttons icons links posts left right top bottom slot unit".split())
#: Names that mark an element whatever stands before them, as in "post-comments".
ENDINGS = frozenset("ad ads advert adverts advertisement comment comments footer nav navbar navigation sidebar breadcrumb breadcrumbs pagination".split())
#: Beginnings that only say what else the page has, as in "has-sidebar".
ABOUT = frozenset("has with no without".split())
CONTAINERS = frozenset("html body main article section div td th table tbody thead tfoot tr ul ol dl blockquote figure details fieldset center".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre address figcaption caption summary hr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose start ends an open paragraph.
BLOCKS = CONTAINERS | PARAGRAPHS | frozenset("nav header footer aside form menu dialog".split())
ROWS = frozenset("tbody thead tfoot tr td th".split())
#: A start of the first kind ends open elements of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th", "caption"}} | dict.fromkeys(("tbody", "thead", "tfoot"), ROWS | {"caption"})
#: What may stand in a head; anything else ends it.
IN_HEAD = frozenset("title meta link style script noscript base template".split())
#: An end tag in one of these doesn't end an element around it, unless it is one of a table or of the whole page or article.
CLOSED = frozenset("table td th caption template object select".split())
THROUGH = ROWS | frozenset("table caption html body main article".split())
#: Share of link text up to which what stands beside the best container is part of the article.
MOST_LINKS = 0.25
#: Never dropped for their names.
KEPT = frozenset("html body main article h1 h2 h3 h4 h5 h6 th caption".split())


@lru_cache(1 << 14)
def _is_mark(name: str) -> bool:
    """Whether a class or id says that it is no part of an article: "sidebar",
    "sidebar-left" and "main-sidebar" do, "has-sidebar" and "related-work" don't."""
    parts = [part for part in re.split(r"[\W\d_]+", name) if len(part) > 1]
    if not parts or parts[0] in ABOUT:
        return False
    return parts[-1] in ENDINGS or not MARKED.isdisjoint(parts) and MARKED.union(PLACES).issuperset(parts)


@dataclass
class Container:
    tag: str
    parent: int
    first: int
    marked: bool = False
    within: str = ""  # "article" in or at such an element, else "main" in or at one
    stop: int = -1
    points: float = 0.0
    length: int = 0
    links: int = 0


class _Page(HTMLParser):
    """Blocks of text, and containers as ranges of blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.places: list[tuple[int, int]] = []  # each block's container and length of link text
        self.containers = [Container("page", -1, 0)]
        # Tag, the container that it opened or lies in, and whether its text is left out.
        self.open = [("page", 0, False)]
        self.text: list[str] = []
        self.linked = 0
        self.in_link = False

    def flush(self) -> None:
        """End the current block."""
        text = " ".join("".join(self.text).split())
        if text:
            self.places.append((self.open[-1][1], min(self.linked, len(text))))
            self.blocks.append(text)
        self.text, self.linked, self.in_link = [], 0, False

    def close_to(self, depth: int) -> None:
        self.flush()
        while len(self.open) > depth:
            # The last element to close in a container is the container.
            self.containers[self.open.pop()[1]].stop = len(self.blocks)

    def end_implied(self, tag: str) -> None:
        """Close what the start of ``tag`` ends without an end tag."""
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            for depth, (above, _, _) in enumerate(self.open):
                if above == "head":
                    self.close_to(depth)
                    break
        if tag not in BLOCKS:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            above = self.open[depth][0]
            if above == "p" or above in ENDS.get(tag, ()):
                self.close_to(depth)
                if tag not in ENDS:
                    break
            elif above in BLOCKS or above in DROPPED:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_implied(tag)
        _, at, left_out = self.open[-1]
        if left_out:
            if tag not in VOID:
                self.open.append((tag, at, True))
            return
        if tag in ("br", "wbr", "img"):
            self.text.append(" " if tag != "wbr" else "")
            return
        named = dict(attrs)
        names = " ".join(filter(None, map(named.get, ("class", "id", "role")))).lower().split()
        marked = tag not in KEPT and any(map(_is_mark, names)) or tag not in ("html", "body") and ("hidden" in named or named.get("aria-hidden") == "true")
        within = self.containers[at].within
        block = tag in CONTAINERS or tag in PARAGRAPHS
        if block or tag in DROPPED:
            self.flush()
        if tag in VOID:
            return
        if tag == "form" or tag == "header" and within or block and (marked or tag in CONTAINERS):
            # Whether a marked element holds the article shows at the page's end.
            self.containers.append(Container(tag, at, len(self.blocks), marked or tag == "form", tag if tag == "article" or tag == "main" and not within else within))
            self.open.append((tag, len(self.containers) - 1, False))
        elif marked or tag in DROPPED:
            self.open.append((tag, at, True))
        elif tag == "a":
            self.in_link = True
        elif block:
            self.open.append((tag, at, False))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only drawings and formulas, and elements in them, can end themselves.
        if tag not in ("svg", "math") and not (self.open[-1][2] and any(above in ("svg", "math") for above, _, _ in self.open)):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        block = tag in BLOCKS or tag in DROPPED
        for depth in range(len(self.open) - 1, 0, -1):
            above = self.open[depth][0]
            if above == tag:
                if block:
                    self.close_to(depth)
                else:
                    del self.open[depth:]
                return
            if above in BLOCKS if not block else above in CLOSED and tag not in THROUGH:
                break
        if tag in ("html", "body"):
            self.close_to(1)
        elif not self.open[-1][2]:
            if tag == "a":
                self.in_link = False
            elif block:
                self.flush()

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.close_to(len(self.open) - 1)
        if not self.open[-1][2]:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data.strip())

    def finish(self) -> None:
        self.close()
        self.close_to(0)
        self.drop_marked()
        for text, (at, linked) in zip(self.blocks, self.places, strict=True):
            if text:
                every = self.containers
                every[at].length += len(text)
                every[at].links += linked
                points = 1 + text.count(",") + min(len(text) / 100, 3)
                every[at].points += points
                if at:
                    every[every[at].parent].points += points / 2
        for x in self.containers[:0:-1]:
            self.containers[x.parent].length += x.length
            self.containers[x.parent].links += x.links

    def drop_marked(self) -> None:
        """Empty the blocks of marked containers, but not of those around the
        page's article: the article or main element with most text, if that is
        more than all text outside of marked containers.  An article in another
        one is a comment or a teaser."""
        every = self.containers
        if not any(x.marked for x in every):
            return
        own = [0] * len(every)
        for text, (at, linked) in zip(self.blocks, self.places, strict=True):
            own[at] += len(text) - linked
        for k in range(len(every) - 1, 0, -1):
            if not every[k].marked:
                own[every[k].parent] += own[k]
        found = max((k for k, x in enumerate(every) if x.tag in ("article", "main") and not x.marked and every[x.parent].within != "article"), key=own.__getitem__, default=0)
        at = found if own[found] > own[0] else 0
        while at > 0:
            every[at].marked = False
            at = every[at].parent
        for x in every[1:]:
            x.marked |= every[x.parent].marked
        self.blocks = ["" if every[at].marked else text for text, (at, _) in zip(self.blocks, self.places, strict=True)]


def _score(x: Container) -> float:
    """Points less the share of link text; an element that says that it is the
    article counts threefold."""
    return x.points * (1 - x.links / x.length) * (3 if x.tag in ("article", "main") else 1) if x.length else 0.0


def main_text(html: str | None) -> str:
    """The blocks of the page's article, joined by empty lines.

    Character references are decoded, and white space inside a block is one
    space.  A page without text, or without a page, gives an empty text.
    """
    html = html or ""
    # A tag that the page's end cuts off is no text.
    if cut := re.compile("<[A-Za-z/!?]").search(html, html.rfind(">") + 1):
        html = html[:cut.start()]
    page = _Page()
    page.feed(html)
    page.finish()
    every = page.containers
    best = max(range(len(every)), key=lambda k: (_score(every[k]), -k))
    # An article or main element around the best container is the whole of it.
    at = best
    while at > 0:
        if every[at].tag in ("article", "main"):
            best = at
        at = every[at].parent
    kept = set(range(every[best].first, every[best].stop))
    if best and every[best].tag not in ("article", "main"):
        # Containers that add only links are passed: what stands beside the outermost counts.
        inner, least = best, max(10.0, 0.2 * _score(every[best]))
        while (beside := every[inner].parent) > 0 and every[beside].length - every[beside].links == every[inner].length - every[inner].links:
            inner = beside
        for k, x in enumerate(every):
            if k != inner and x.parent == beside and (_score(x) >= least or x.links <= MOST_LINKS * x.length):
                kept.update(range(x.first, x.stop))
        kept.update(k for k, (at, linked) in enumerate(page.places) if at == beside and linked <= MOST_LINKS * len(page.blocks[k]))
    return "\n\n".join(page.blocks[k] for k in sorted(kept) if page.blocks[k])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every
    page; a page without an article has an empty text."""

    def work(batches):
        for batch in slices(batches, "html"):
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return map_text(pages.select("page_id", "url", "html"), work, "page_id long, url string, text string, n_chars long")
