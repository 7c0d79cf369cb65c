"""Main text of web pages, found by boosted trees over the nodes of the page.

Every element is described by its tag, the words in its class, id and role, how much text, links and
markup its subtree holds, its depth, and how it compares to its siblings.  Boosted trees give each
element a probability that it belongs to the article.  These may contradict each other, so they are
decoded from the leaves up: a subtree is kept whole, dropped whole, or split among its children,
whichever is most likely for all its elements together.

The trees are fitted on generated pages, whose parts are known, in many layouts.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm import boosting

HIDDEN = frozenset("head title script style noscript template svg iframe object canvas audio video "
                   "select textarea button datalist annotation annotation-xml".split())
# Every other element is inline markup: its text belongs to the block around it.
BLOCKS = frozenset("html body address article aside blockquote center details dialog dir div dl dt dd "
                   "fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 header hgroup "
                   "legend li listing main menu nav ol optgroup option p plaintext pre search section "
                   "summary table caption colgroup thead tbody tfoot tr td th ul xmp".split())
# What stands on either side of these isn't one word; scripts and pictures can be inside a word.
APART = BLOCKS | frozenset("br hr input select textarea button head title".split())
# Anything else ends an open head, whose end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template "
                    "title".split())
# A block that starts ends these open ones, up to the nearest of the limits.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LIMITS = tuple("ul ol dl table body html article section div".split())

TAG_KINDS = {
    "content": "article main", "menu": "nav menu", "header": "header", "footer": "footer",
    "aside": "aside", "form": "form fieldset", "text": "p h1 h2 h3 h4 h5 h6 pre blockquote",
    "list": "ul ol dl li", "table": "table tbody tr td th",
}
WORD_KINDS = {
    "content": "content article main post entry story body text page blog news",
    "menu": "nav navigation menu navbar breadcrumb breadcrumbs pagination pager toc skip links",
    "header": "header masthead top logo branding",
    "footer": "footer bottom copyright colophon legal",
    "aside": "sidebar aside widget related recommended popular trending teaser more",
    "advert": "ad ads advert adverts advertisement sponsored sponsor promo banner",
    "notice": "cookie cookies consent notice alert gdpr modal popup overlay warning message",
    "comment": "comment comments reply replies discussion respond disqus",
    "form": "form search login signup subscribe newsletter",
    "share": "share sharing social follow tags author meta byline",
}
_TAGS = {tag: i for i, tags in enumerate(TAG_KINDS.values()) for tag in tags.split()}
_WORDS = {word: i for i, words in enumerate(WORD_KINDS.values()) for word in words.split()}
_SPLIT_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPLIT_COST = 1.0                 # what it takes to judge the children of an element separately
PAGES_TOGETHER = 256


@dataclass
class Page:
    """The elements of a page in page order; parents come before their children."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    names: list[str] = field(default_factory=lambda: [""])
    parts: list[str | None] = field(default_factory=lambda: [None])
    # (element, text, whether it is a link); element -1 is a break between blocks.
    texts: list[tuple[int, str, bool]] = field(default_factory=list)


class _Reader(HTMLParser):
    """Builds a Page in one pass; tolerates missing and stray end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page, self.open, self.hidden, self.link = Page(), [0], 0, False
        # Where the open elements of each tag stand in ``open``, so that no tag needs a search.
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def _break(self, tag):
        if tag in APART:
            self.page.texts.append((-1, " ", False))
            self.link = False

    def _end_head(self):
        if self.page.tags[self.open[-1]] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        self._break(tag)
        if tag in BLOCKS:
            self._end_open(tag)
        elif tag not in HIDDEN:
            if tag == "mn" and self.page.texts and self.page.texts[-1][1][-1:].isdigit():
                self.handle_data(" ")      # the parts of a fraction are two numbers
            self.link = self.link or tag == "a"
            return
        page, given = self.page, dict(attrs)
        page.tags.append(tag)
        page.parents.append(self.open[-1])
        page.names.append(" ".join(given.get(a) or "" for a in ("class", "id", "role")))
        page.parts.append(given.get("data-part"))
        self.places[tag].append(len(self.open))
        self.open.append(len(page.tags) - 1)
        self.hidden += tag in HIDDEN

    def _end_open(self, tag):
        """End tags that this start tag implies."""
        limit = max((self.places[t][-1] for t in LIMITS if self.places[t]), default=0)
        ended = [places[i] for places in map(self.places.__getitem__, CLOSES.get(tag, ("p",)))
                 if (i := bisect_right(places, limit)) < len(places)]
        if ended:
            self._close(min(ended))

    def _close(self, i):
        for element in self.open[i:]:
            tag = self.page.tags[element]
            self.places[tag].pop()
            self.hidden -= tag in HIDDEN
        del self.open[i:]

    def handle_endtag(self, tag):
        self._break(tag)
        if self.places[tag]:
            self._close(self.places[tag][-1])
        elif tag == "a":
            self.link = False

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not self.hidden:
            self.page.texts.append((self.open[-1], data, self.link))


def parse(html: str | None) -> Page:
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    return reader.page


def describe(page: Page) -> np.ndarray:
    """Features of each element, one row each."""
    n = len(page.tags)
    parents = np.array(page.parents)
    text, links, stops = np.zeros(n), np.zeros(n), np.zeros(n)
    for element, data, link in page.texts:
        if element >= 0:
            text[element] += len(data.strip())
            links[element] += len(data.strip()) * link
            stops[element] += data.count(".") + data.count(",")
    tags = np.zeros((n, len(TAG_KINDS) + len(WORD_KINDS)))
    depth = np.zeros(n)
    children, position, paragraphs = np.zeros(n), np.zeros(n), np.zeros(n)
    for i in range(1, n):
        parent, tag = page.parents[i], page.tags[i]
        depth[i] = depth[parent] + 1
        position[i] = children[parent]
        children[parent] += 1
        paragraphs[i] = tag == "p"
        if tag in _TAGS:
            tags[i, _TAGS[tag]] = 1
        if page.names[i].strip():
            for word in _SPLIT_NAME.findall(page.names[i]):
                kind = _WORDS.get(word.lower())
                if kind is not None:
                    tags[i, len(TAG_KINDS) + kind] = 1
    markup = np.ones(n)
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        for sums in (text, links, stops, markup, paragraphs):
            sums[parent] += sums[i]
    # Elements without telling names take on half of what their parents are.
    inherited = tags.copy()
    for i in range(1, n):
        inherited[i] = np.maximum(inherited[i], inherited[page.parents[i]] / 2)
    some = np.maximum(text, 1)
    return np.column_stack([
        np.log1p(text), links / some, stops / some, text / markup, np.log1p(markup),
        np.log1p(paragraphs), depth, text / some[parents], np.log1p(children[parents]),
        position / np.maximum(children[parents], 1), inherited])


def decode(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """Which elements to keep, so that no ancestor contradicts its descendants.

    The page as a whole has no say in it.  Text outside of all elements is kept.
    """
    n = len(page.tags)
    log_odds = np.where(np.isin(page.tags, ("", "html", "body")), 0, log_odds)
    keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    split = np.full(n, -SPLIT_COST)
    best = np.empty(n)
    for i in range(n - 1, -1, -1):
        best[i] = max(keep[i], drop[i], split[i])
        parent = page.parents[i]
        if i:
            keep[parent] += keep[i]
            drop[parent] += drop[i]
            split[parent] += best[i]
    kept, decided = log_odds > 0, np.zeros(n, bool)
    for i in range(n):
        parent = page.parents[i]
        if i and decided[parent]:
            kept[i], decided[i] = kept[parent], True
        elif i and max(keep[i], drop[i]) >= split[i]:
            kept[i], decided[i] = keep[i] > drop[i], True
    kept[0] = True
    return kept


def main_texts(pages: list[Page], trees: boosting.BoostedTrees) -> Iterator[str]:
    """The main text of each page: blocks in page order, joined by single spaces."""
    features = [describe(page) for page in pages]
    log_odds = trees.predict(np.concatenate(features)) if pages else np.empty(0)
    at = 0
    for page, rows in zip(pages, features):
        kept = decode(page, log_odds[at:at + len(rows)])
        at += len(rows)
        yield " ".join("".join(data for element, data, _ in page.texts
                               if element < 0 or kept[element]).split())


class _Layouts:
    """Generates pages of known parts: the attribute data-part says what belongs to the article."""

    def __init__(self, seed: int):
        self.random = np.random.Generator(np.random.PCG64(seed))
        lengths = self.random.integers(1, 11, 5000)
        self.supply = ["x" * n + ("." if n == 10 else "") for n in lengths]

    def pick(self, options: str) -> str:
        return str(self.random.choice(options.split()))

    def chance(self, p: float) -> bool:
        return self.random.random() < p

    def words(self, low: int, high: int) -> str:
        """A run of between ``low`` and ``high`` words; short runs are as likely as long ones."""
        many = int(np.exp(self.random.uniform(np.log(low), np.log(high))))
        start = int(self.random.integers(0, len(self.supply) - many))
        return " ".join(self.supply[start:start + many])

    def name(self, kinds: str, p: float = 0.8) -> str:
        if not self.chance(p):
            return ""
        word = self.pick(WORD_KINDS[self.pick(kinds)])
        return f' {self.pick("class id")}="{word}{self.pick("-box -1 _wrap -area")}"'

    def paragraphs(self, low: int, high: int, longest: int) -> str:
        return "".join(f"<p>{self.words(3, longest)}</p>"
                       for _ in range(self.random.integers(low, high)))

    def links(self) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{self.words(1, 3)}</a></li>'
                                for _ in range(self.random.integers(2, 12))) + "</ul>"

    def other(self) -> str:
        """A part that isn't the article."""
        kind = self.pick("menu header footer aside advert notice comment comment form share")
        tag = {"menu": "nav", "header": "header", "footer": "footer", "aside": "aside",
               "form": "form"}.get(kind, "div")
        named = tag == "div" or self.chance(0.5)
        tag = self.pick(f"{tag} {tag} div section") if named else tag
        inside = {"menu": self.links, "share": self.links,
                  "comment": lambda: self.paragraphs(1, 8, 120),
                  "aside": lambda: self.links() if self.chance(0.5) else self.paragraphs(1, 4, 60),
                  "form": lambda: f"<label>{self.words(1, 6)}</label><input>{self.words(1, 8)}",
                  }.get(kind, lambda: self.words(2, 40) if self.chance(0.6)
                        else self.paragraphs(1, 3, 40))()
        return f'<{tag}{self.name(kind, 1.0 if named else 0.3)} data-part="other">{inside}</{tag}>'

    def article(self) -> str:
        tag = self.pick("article article main div div section")
        body = [f"<h1>{self.words(2, 12)}</h1>"] if self.chance(0.8) else []
        for _ in range(self.random.integers(1, 7)):
            body.append(self.paragraphs(1, 4, 200) if self.chance(0.8) else
                        f"<h2>{self.words(1, 8)}</h2><ul><li>{self.words(2, 30)}</li></ul>")
        if self.chance(0.3):
            body.insert(self.random.integers(0, len(body) + 1), self.other())
        if self.chance(0.25):      # no element of its own
            return re.sub(r"<(p|h1|h2|ul)>", r'<\1 data-part="article">', "".join(body))
        name = self.name("content", 1.0 if tag in ("div", "section") else 0.3)
        return f'<{tag}{name} data-part="article">{"".join(body)}</{tag}>'

    def page(self) -> str:
        others = [self.other() for _ in range(self.random.integers(0, 9))]
        at = self.random.integers(0, len(others) + 1)
        inside = "".join(others[:at]) + self.article() + "".join(others[at:])
        if self.chance(0.4):
            inside = f'<div id="{self.pick("wrapper container page site")}">{inside}</div>'
        return f"<html><body>{inside}</body></html>"


@cache
def fit_extractor(pages: int = 800, seed: int = 0) -> boosting.BoostedTrees:
    """Fit the trees on ``pages`` generated pages."""
    layouts, rows, labels = _Layouts(seed), [], []
    for _ in range(pages):
        page = parse(layouts.page())
        part = page.parts
        for i in range(1, len(part)):
            part[i] = part[i] or part[page.parents[i]]
        known = np.array([p is not None for p in part])
        rows.append(describe(page)[known])
        labels.append(np.array([p == "article" for p in part])[known])
    return boosting.fit(np.concatenate(rows), np.concatenate(labels).astype(float))


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page; a null or empty page has an empty text."""
    trees = fit_extractor()

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        found: list[str] = []
        for at in range(0, len(html), PAGES_TOGETHER):
            some = [parse(x.as_py()) for x in html[at:at + PAGES_TOGETHER]]
            found.extend(main_texts(some, trees))
        return pa.array(found, pa.string())

    return pages.withColumn(text_col, main_text(html_col))
