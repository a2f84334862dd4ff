r"""The main text of web pages, by tag-path ratios.

A page's text nodes are grouped by their path of tags from the root. For each
path, the length and the punctuation of its text are set against its number of
nodes: paragraphs score high, link lists and captions low. The scores are
smoothed along the page, so that a short heading or paragraph shares in its
neighbours' score, and fused over each container (article, section, division
or cell) by text length. Containers that reach a share of the best score are
content, and so is all that lies in them or in the article they belong to,
however short.

Menus, page headers, footers, sidebars, notices, adverts, forms, reader
comments, scripts and styles are left out with all they hold. They are
known by tag, ``role``, ``class`` or ``id``; within an article only an ``id`` of
reader comments counts. A form or division so marked may still be a wrapper around
the article, named for its layout. It stays if it holds a main heading or an
article, and more scored text than all unmarked elements. Without a heading it
must be a form or have a compound name, and hold ``far`` times as much.

Character references are decoded, white space within a block becomes one space,
and blocks are joined by an empty line in page order. Null and empty pages have
an empty text. Broken markup is read as browsers do: open paragraphs end at the
next one, and a tag cut off at the end is dropped. Time and memory grow with the
page's length, however deeply its tags are nested.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<[/!?a-zA-Z][^>]*+(?:>|\Z)|(?P<text>[^<]++|<)""", re.S)
LABELS = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol",
          "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
BOILERPLATE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select"}
BOILERPLATE_LABELS = {
    "ad", "ads", "adsense", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related",
    "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
COMMENT_LABELS = {"comment", "comments", "disqus"}
#: An element that ends when one of these tags opens beside it.
ENDS_AT = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
           "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


@dataclass
class Node:
    """A piece of text, with the numbers of its path of tags, its container, its marked element and its block."""

    text: str
    path: int
    container: int
    marked: int
    block: int


@dataclass
class Element:
    """An open tag. ``stop`` is the place of the nearest open block, itself included."""

    tag: str
    path: int
    container: int
    marked: int
    stop: int


@dataclass
class Marked:
    """An element marked as boilerplate: whether it may wrap an article, by layout or as it holds a heading."""

    outer: int
    wrapper: bool
    layout: bool
    heading: bool = False


@dataclass
class Page:
    """A page's text and the nesting of what may hold its article. Number 0 is the page itself."""

    nodes: list[Node] = field(default_factory=list)
    containers: list[tuple[str, int]] = field(default_factory=lambda: [("", 0)])  # tag, number of the outer one
    marked: list[Marked] = field(default_factory=lambda: [Marked(0, True, True)])


def _labels(rest: str, in_article: bool) -> tuple[set[str], bool]:
    """The parts of an element's role, classes and id that name boilerplate, and whether one is a whole name."""
    found, whole = set(), False
    for name, value in LABELS.findall(rest) if "=" in rest else ():
        known = COMMENT_LABELS if in_article and name.lower() == "id" else BOILERPLATE_LABELS
        value = value.strip("\"'").lower()
        found |= known & {*re.split(r"[^a-z0-9]+", value)}
        whole |= not known.isdisjoint(value.split())
    return found, whole


def read_page(html: str) -> Page:
    """All text outside scripts and styles."""
    page, paths, open_tags = Page(), {}, Counter()
    open_ = [Element("", 0, 0, 0, 0)]
    block = at = 0

    def close(place: int) -> None:
        open_tags.subtract(x.tag for x in open_[place:])
        del open_[place:]

    while at < len(html):
        token = TOKEN.match(html, at)
        at = token.end()
        top = open_[-1]
        if token["text"]:
            page.nodes.append(Node(token["text"], top.path, top.container, top.marked, block))
        elif token["tag"]:
            tag = token["tag"].lower()
            block += tag in BLOCKS
            if tag == "br":
                page.nodes.append(Node(" ", top.path, top.container, top.marked, block))
            if token["close"]:
                if open_tags[tag] > 0:
                    close(next(i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag))
            elif tag in RAW:
                end = re.compile(f"</{tag}\\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag not in VOID:
                if tag in ENDS_AT.get(open_[top.stop].tag, ()):
                    close(top.stop)
                outer = open_[-1]
                path = paths.setdefault((outer.path, tag), len(paths) + 1)
                in_article = open_tags["article"] + open_tags["main"] > 0
                plain = tag in ("html", "body", "article", "main") or in_article and tag in HEADINGS
                labels, whole = (set(), False) if plain else _labels(token["rest"], in_article)
                container, marked = outer.container, outer.marked
                by_tag = tag in BOILERPLATE_TAGS or tag == "header" and not in_article
                if labels or by_tag:
                    wrapper = labels.isdisjoint(COMMENT_LABELS) and (tag == "form" or not by_tag)
                    page.marked.append(Marked(marked, wrapper and page.marked[marked].wrapper, not whole))
                    marked = len(page.marked) - 1
                page.marked[marked].heading |= tag in ("article", "main", "h1")
                if tag in CONTAINERS:
                    page.containers.append((tag, container))
                    container = len(page.containers) - 1
                stop = len(open_) if tag in BLOCKS or tag in ENDS_AT else outer.stop
                open_.append(Element(tag, path, container, marked, stop))
                open_tags[tag] += 1
    return page


def path_scores(nodes: list[Node], reach: int = 2) -> list[float]:
    """Each node's path ratio, smoothed over its neighbours."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for n in nodes:
        length[n.path] += len(n.text)
        marks[n.path] += len(PUNCTUATION.findall(n.text))
        count[n.path] += 1
    ratio = [length[n.path] / count[n.path] * (1 + marks[n.path] / count[n.path]) for n in nodes]
    near = (ratio[max(0, i - reach):i + reach + 1] for i in range(len(nodes)))
    return [sqrt(r * sum(x) / len(x)) for r, x in zip(ratio, near)]


def article_wrappers(page: Page, far: float = 100) -> set[int]:
    """The marked elements that stay, as they wrap the article."""
    filled = [n for n in page.nodes if not n.text.isspace()]
    scored = defaultdict(float)
    for n, score in zip(filled, path_scores(filled)):
        scored[n.marked] += len(n.text) * score
    for m in reversed(page.marked):
        page.marked[m.outer].heading |= m.heading
    kept, total = {0}, scored[0]
    for i in sorted(scored, key=scored.get, reverse=True):
        m = page.marked[i]
        if m.wrapper and (m.heading and scored[i] > total or m.layout and scored[i] > far * total):
            while i not in kept:
                kept.add(i)
                total += scored[i]
                i = page.marked[i].outer
    return kept


def content_containers(page: Page, nodes: list[Node], share: float = 0.05) -> set[int]:
    """The containers whose fused path ratio is at least ``share`` of the best one, and all within
    them or within the article that holds most of the text."""
    filled = [n for n in nodes if not n.text.isspace()]
    total, weight = defaultdict(float), defaultdict(int)
    for n, score in zip(filled, path_scores(filled)):
        total[n.container] += len(n.text) * score
        weight[n.container] += len(n.text)
    fused = {c: total[c] / weight[c] for c in total}
    content = {c for c, score in fused.items() if score >= share * max(fused.values())}
    held = [total[c] for c in range(len(page.containers))]
    for c in range(len(held) - 1, 0, -1):  # inner containers have higher numbers
        held[page.containers[c][1]] += held[c]
    for c, (tag, outer) in enumerate(page.containers):
        around_all = page.containers[outer][0] in ("", "body")
        if (outer in content and c and (tag == "td" or not around_all)
                or tag in ("article", "main") and 2 * held[c] > held[0]
                or tag not in ("", "body") and 10 * held[c] > 9 * held[0]):
            content.add(c)
    return content


def main_text(html: str | None) -> str:
    page = read_page(html or "")
    wrappers = article_wrappers(page)
    nodes = [n for n in page.nodes if n.marked in wrappers]
    content = content_containers(page, nodes)
    blocks: dict[int, list[str]] = defaultdict(list)
    for n in nodes:
        if n.container in content:
            blocks[n.block].append(n.text)
    texts = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(t for t in texts if t)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) for every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(h) for h in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
