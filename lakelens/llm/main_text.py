"""The article text of a web page, by composite text density.

Every element gets a density: its characters per tag, lowered by the share of
them in links. An article's paragraphs are dense siblings, so the element whose
children's densities have the largest sum holds the article. Elements beside
it count too if they are at least as dense as the sparsest element on the way
from the body to it. So do, whatever their density, the articles next to an
article, and the headings and paragraphs right before them.
"""

from __future__ import annotations

import re
from functools import cached_property
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.S
)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = set("script style textarea title xmp iframe noframes noembed plaintext".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: What an opening tag closes, up to the nearest of the elements that hold it.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
}

#: Elements that never belong to an article, and words in class, id or role that mark such an element, or a wrapper around it and the article.
ASIDE = RAW | set("head nav footer aside button select dialog menu noscript template svg canvas object".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner sidebar nav navbar"
    " navigation menu breadcrumb breadcrumbs masthead header footer contentinfo complementary cookie cookies consent gdpr"
    " notice notices alert popup modal overlay newsletter subscribe subscription signup login search share sharing social"
    " related recommended comment comments commentlist disqus respond reply replies pagination pager widget toolbar skip"
    " hidden".split()
)
#: Of these, the words for what can be longer than the article.
WORDY = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion cookie cookies consent gdpr"
    " comment comments commentlist disqus respond reply replies".split()
)
ARTICLE = {"article", "main"}


class Element:
    """One element: its tag, its parts in page order (texts and elements), whether it is set aside, and words that speak for that."""

    def __init__(self, tag: str, parent: Element | None, aside: bool = False, marks: frozenset[str] | set[str] = frozenset()):
        self.tag, self.parent, self.aside, self.marks = tag, parent, aside, marks
        self.parts: list[str | Element] = []
        self.own = self.plain = self.article = 0
        self.headed = self.main = False
        self.chars = self.tags = self.link_chars = self.link_tags = 0

    @property
    def children(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element) and not p.aside]

    def survey(self) -> None:
        """Fill in the characters outside links, those of the longest article within, and whether it holds the main one."""
        for part in self.parts:
            if isinstance(part, str):
                self.own += len("".join(part.split()))
            elif not part.aside:
                self.plain += 0 if part.marks & WORDY else part.plain
                self.article = max(self.article, part.article)
                self.headed = self.headed or part.headed
                self.main = self.main or part.main
        self.plain = 0 if self.tag == "a" else self.plain + self.own
        self.headed = self.headed or self.tag == "h1"
        if self.tag in ARTICLE and not self.marks:
            self.article = max(self.article, self.plain)
            self.main = self.main or self.headed or self.tag == "main"

    def wraps_article(self, page: Element) -> bool:
        """Whether the element holds the main article, one of some length, or most of the page's text outside links.

        The last doesn't count beside an article of some length: that one may be short, and a sidebar long.
        """
        if self.main or self.marks & WORDY:
            return self.main
        return self.article * 10 > page.article or self.plain * 2 > page.plain and self.plain > page.article * 10

    def measure(self) -> None:
        """Fill in the characters and tags below the element, all and within links."""
        self.chars = self.own
        for part in self.children:
            self.chars += part.chars
            self.tags += part.tags + 1
            self.link_chars += part.link_chars
            self.link_tags += part.link_tags + (part.tag == "a")
        if self.tag == "a":
            self.link_chars = self.chars

    def density(self, body: Element) -> float:
        """Characters per tag, adjusted for links."""
        if not self.chars:
            return 0.0
        tags, link_chars, link_tags = max(self.tags, 1), max(self.link_chars, 1), max(self.link_tags, 1)
        plain = max(self.chars - self.link_chars, 1)
        base = log(self.chars * link_chars / plain + self.chars * body.link_chars / max(body.chars, 1) + e)
        return self.chars / tags * max(log(self.chars * tags / (link_chars * link_tags) + 1), 0.0) / log(base + e)

    @cached_property
    def within_article(self) -> bool:
        return self.tag in ARTICLE or bool(self.parent and self.parent.within_article)


def _aside_and_marks(tag: str, attributes: str, parent: Element) -> tuple[bool, set[str]]:
    """Whether an element is set aside in any case, and what speaks for it unless the element wraps the article."""
    marks = {"form"} if tag == "form" else set()
    if tag in ASIDE or tag == "header" and not parent.within_article:
        return True, marks
    if not attributes or tag in ("html", "body"):
        return False, marks
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id", "role"):
            marks |= ASIDE_WORDS.intersection(re.split(r"[^a-z]+", value))
        elif tag in ARTICLE:
            continue
        elif name == "hidden" or name == "aria-hidden" and value == "true":
            return True, marks
        elif name == "style" and re.search(r"display\s*:\s*none", value):
            return True, marks
    return False, marks


def parse(html: str) -> tuple[Element, list[Element]]:
    """The page's root and all its elements, parents first. Any text is accepted; missing end tags are implied."""
    root = at = Element("html", None)
    elements, end = [root], 0
    while match := MARKUP.search(html, end):
        if match.start() > end:
            at.parts.append(unescape(html[end : match.start()]))
        end, (closing, tag, attributes) = match.end(), match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            open_ = at
            while open_ and open_.tag != tag:
                open_ = open_.parent
            at = open_.parent if open_ and open_.parent else at
            continue
        if tag in ("html", "body") and at is root:
            continue
        closes, within = CLOSES.get(tag, (set() if tag in INLINE or tag in VOID else {"p"}, {"td", "th", "button", "table"}))
        open_ = at
        while open_.parent and open_.tag not in closes and open_.tag not in within:
            open_ = open_.parent
        if open_.tag in closes:
            at = open_.parent
        new = Element(tag, at, *_aside_and_marks(tag, attributes, at))
        at.parts.append(new)
        elements.append(new)
        if tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>|\Z", re.I).search(html, end)
            end = close.end()
        elif tag not in VOID and not attributes.endswith("/"):
            at = new
    at.parts.append(unescape(html[end:]))
    return root, elements


def _pieces(element: Element, chosen: set[int] | None) -> list[str]:
    """Texts in page order with breaks around blocks; ``chosen``: only below these elements."""
    out, stack = [], [(element, chosen is None)]
    while stack:
        part, taken = stack.pop()
        if isinstance(part, str):
            if taken:
                out.append(part)
            continue
        if part.aside:
            continue
        taken = taken or id(part) in chosen
        gap = "" if part.tag in INLINE else "\n"
        stack.append((gap, True))
        stack += [(p, taken) for p in reversed(part.parts)]
        stack.append((gap, True))
    return out


def _parts_of_article(article: Element) -> list[Element]:
    """The articles next to one, and the headings and paragraphs right before each, without those that are mostly links."""
    found, lead = [], []
    for x in article.parent.children if article.parent else []:
        if x.tag == "article" and not x.marks and x.link_chars * 2 <= x.chars:
            found += [*lead, x]
        lead = [*lead, x] if re.fullmatch("h[1-6]|p", x.tag) and x.link_chars * 2 <= x.chars else []
    return found


def page_text(html: str | None) -> str:
    """The main text of one page, blocks joined by one space; empty if there is none."""
    if not html:
        return ""
    root, elements = parse(html)
    for element in reversed(elements):
        element.survey()
    for element in elements:
        if element.marks and element.tag not in ARTICLE and not element.wraps_article(root):
            element.aside = True
    for element in reversed(elements):
        element.measure()
    shown = []
    for element in elements:
        element.aside = element.aside or bool(element.parent and element.parent.aside)
        if not element.aside:
            shown.append(element)
    density = {id(x): x.density(root) for x in shown}
    best = max(shown, key=lambda x: sum(density[id(c)] for c in x.children))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    whole = next((x for x in reversed(path) if x.tag in ARTICLE), best)
    least = min(density[id(x)] for x in path)
    on_path = {id(x) for x in path[path.index(whole) :]}
    beside = [c for x in path[path.index(whole) + 1 :] for c in x.children if id(c) not in on_path]
    chosen = {id(whole)} | {id(c) for c in beside if density[id(c)] >= least}
    if whole.tag == "article":
        chosen |= {id(x) for x in _parts_of_article(whole)}
    return " ".join("".join(_pieces(root, chosen)).split())


def main_text(html: Column) -> Column:
    """Main text of each page: whole, with character references decoded. Null, empty and text-free pages give ''."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(page_text)

    return extract(html)
