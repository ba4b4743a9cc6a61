"""Main text of web pages, found by consensus among the pages of a host.

Pages of one site share templates, so they can settle together where the
article is.  Containers are named by their path of tags and classes, numbers left
out.  Each page scores its containers by the running text in them and votes for the
one it would take; Spark adds up, per host and path, how many pages have the path
and how many vote for it.  A path that wins on most pages that have it is where a
template keeps its articles; one that is often there and seldom wins is a teaser
list, a discussion or the like, however long it may be on some page.  Every page is
then read again at the winning path it has the most text at.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinship.session import cut_lineage

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-zA-Z][^<>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CONTAINERS = frozenset("html body main article section div td form aside nav header footer figure details dialog".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre address figcaption caption tr th ul ol dl table "
                         "thead tbody hr title head summary fieldset select option button label legend".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold article text; in a form its labels do not either.
_NEVER = frozenset("head title select option button".split())
_FORM_LABELS = frozenset("label legend".split())
#: Elements that hold none unless they wrap the page.
_OUTSIDE = frozenset("nav aside footer header form dialog".split())
#: Words in class, id or role that mark such elements.
_OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_ROOTS = frozenset("html body main article".split())


#: What lies deeper than a path so long counts as being directly there.
_PATH_CHARS = 300
#: The least part of its host's votes that a template's path has.
_TEMPLATE_PART = 0.01


class Block(NamedTuple):
    path: str        # of the container it stands in
    text: str
    linked: int      # how much of the text is links
    outside: bool    # whether it is outside any article by the names around it
    element: str     # the name of the element it stands in


@dataclass(slots=True)
class _Element:
    name: str
    path: str
    parent: _Element | None
    never: bool = False
    marked: bool = False      # by its name, outside any article
    own: int = 0              # running text directly in it
    inside: int = 0           # and in all it holds
    has_text: bool = False
    core: bool = False        # has the page's main part or first-level heading inside
    free: bool = True         # nothing around it is marked
    outside: bool = False
    in_article: bool = False
    headers_only: bool = True  # what is outside around it are headers and headings


def _entered(name: str, attributes: str, parent: _Element, in_form: bool) -> _Element:
    names = {m[1].lower(): next(g for g in m.groups()[1:] if g is not None) for m in _NAMES.finditer(attributes)}
    words = set(re.findall("[a-z]+", " ".join(names.values()).lower())) if names else set()
    never = parent.never or name in _NEVER or name in _FORM_LABELS and in_form
    marked = name in _OUTSIDE or name not in _ROOTS and not words.isdisjoint(_OUTSIDE_NAMES)
    path = parent.path
    if name in _CONTAINERS and name not in ("html", "body") and len(path) < _PATH_CHARS:  # many pages leave those two out
        path += "/" + ".".join([name, *sorted(set(re.sub(r"\d+", "", names.get("class", "")).lower().split()))])
    return _Element(name, path, parent, never, marked)


def _judge(elements: list[_Element], found: list[tuple[str, int, _Element]]) -> None:
    """Set which elements lie outside any article.  A marked element does not
    count if it wraps the page: it holds most of the running text and is a form, or
    has the main part or first-level heading inside, or leaves no unmarked text
    beside it.  Long reader comments do none of that."""
    for text, linked, e in found:
        if not e.never:
            e.own += len(text) - min(linked, len(text))
            e.has_text = True
    for e in reversed(elements):
        e.inside += e.own
        e.core |= e.has_text and e.name in ("main", "h1")
        if e.parent:
            e.parent.inside += e.inside
            e.parent.has_text |= e.has_text
            e.parent.core |= e.core
    for e in elements:
        e.free = not e.marked and (not e.parent or e.parent.free)
    total, beside = elements[0].inside, any(e.free and e.own for e in elements)
    for e in elements:
        wraps = 2 * e.inside > total and (e.name == "form" or e.core or not beside)
        e.outside = e.never or e.marked and not wraps
        e.in_article = e.name in ("article", "main")
        if e.parent:
            e.outside |= e.parent.outside
            e.in_article |= e.parent.in_article
            e.headers_only = e.parent.headers_only and (not e.outside or e.name == "header" or e.name in _HEADINGS)


def _is_outside(e: _Element) -> bool:
    """A header inside an article still gives the article its headings."""
    return e.outside and not (e.name in _HEADINGS and e.in_article and e.headers_only)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with one space between words."""
    top = _Element("", "page", None)
    elements, found = [top], []
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    linked, link_from, at = 0, -1, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((text, linked, top))
        parts.clear()
        linked = 0

    def leave() -> None:
        nonlocal top
        is_open[top.name] -= 1
        top = top.parent

    for tag in _TAG.finditer(html):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
            if link_from >= 0:
                linked += tag.start() - at
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            link_from = -1 if tag["close"] else at
        elif name == "br":
            parts.append(" ")
        elif name in _CONTAINERS or name in _TEXT_BLOCKS:
            end_block()
            link_from = -1
            if tag["close"]:
                if is_open[name]:
                    while top.name != name:
                        leave()
                    leave()
            else:
                while top.name in ("p", *_HEADINGS) or top.name == name and name in ("li", "dt", "dd", "option"):
                    leave()
                if name != "hr":
                    top = _entered(name, tag["attributes"] or "", top, is_open["form"] > 0)
                    is_open[name] += 1
                    elements.append(top)
    parts.append(html[at:])
    end_block()
    _judge(elements, found)
    return [Block(e.path, text, linked, _is_outside(e), e.name)
            for text, linked, e in found]


def _around(path: str) -> Iterator[str]:
    """A path and those of the containers around it."""
    while path:
        yield path
        path = path.rpartition("/")[0]


def running_text(page: list[Block]) -> dict[str, int]:
    """For each container path, the characters of running text inside it."""
    own: Counter[str] = Counter()
    for block in page:
        own[block.path] += 0 if block.outside else len(block.text) - min(block.linked, len(block.text))
    inside: dict[str, int] = defaultdict(int)
    for path, weight in own.items():
        for around in _around(path) if weight else ():
            inside[around] += weight
    return inside


def best_path(page: list[Block]) -> str:
    """The container that a page on its own would take for its article.

    From the page inwards, it is entered as long as one container has more than
    half of the text; an article element, and a container with paragraphs of its
    own, is not taken apart."""
    inside = running_text(page)
    whole = {b.path for b in page if b.element == "p" and not b.outside and b.linked < len(b.text)}
    within: dict[str, list[str]] = defaultdict(list)
    for path in inside:
        within[path.rpartition("/")[0]].append(path)
    path = max(within[""], key=lambda p: (inside[p], p), default="")
    while within[path] and path.rpartition("/")[2].partition(".")[0] != "article" and path not in whole:
        most = max(within[path], key=lambda p: (inside[p], p))
        if 2 * inside[most] <= inside[path]:
            break
        path = most
    return path


def main_text(html: str | None, articles: dict[str, int] | None) -> str:
    """The article of a page: the blocks in the container that the host's pages
    keep articles in (``articles`` has the votes by path; of several the one with
    the most text here), or else in the page's own best.  Headings that stand
    before the container, in one around it, belong to the article."""
    page = blocks(html or "")
    inside = running_text(page)
    path = max((p for p in articles or {} if p in inside), key=lambda p: (inside[p], articles[p], p), default=None) or best_path(page)
    around, started, out = set(_around(path)), False, []
    for b in page:
        within = (b.path + "/").startswith(path + "/")
        started |= within and not b.outside
        if not b.outside and (within or b.element in _HEADINGS and not started and b.path in around):
            out.append(b.text)
    return "\n\n".join(out)


def _host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        return ""


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text): one row per page, the text empty where there is none.

    Pages with a null or unreadable URL vote together.  A null page has no text.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                          F.col(html_col).cast("string").alias("html"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            present: Counter[tuple[str, str]] = Counter()
            votes: Counter[tuple[str, str]] = Counter()
            for url, html in zip(batch["url"], batch["html"]):
                page, host = blocks(html or ""), _host(url)
                present.update((host, path) for path in running_text(page))
                if path := best_path(page):
                    votes[host, path] += 1
            yield pd.DataFrame([(*key, n, votes[key]) for key, n in present.items()], columns=["host", "path", "pages", "votes"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, dict(articles) if articles is not None else None)
                     for html, articles in zip(batch["html"], batch["articles"])]
            yield batch[["id", "url"]].assign(text=texts)

    voted = source.select("url", "html").mapInPandas(vote, "host string, path string, pages long, votes long")
    voted = cut_lineage(voted.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.sum("votes").alias("votes"))
                        .where(F.col("votes") > 0), "path-votes")
    # At most a hundred paths per host have a hundredth of its votes.
    least = voted.groupBy("host").agg((F.sum("votes") * _TEMPLATE_PART).alias("least"))
    winners = voted.join(least, "host").where((F.col("votes") >= F.greatest("least", F.lit(2))) & (2 * F.col("votes") >= F.col("pages")))
    winners = cut_lineage(winners.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("path", "votes"))).alias("articles")), "host-paths")

    # The host as the votes have it, so that both sides agree on every URL.
    hosts = F.pandas_udf(lambda urls: urls.map(_host), "string")
    found = source.withColumn("page_host", hosts("url")).join(winners, F.col("page_host") == winners["host"], "left")
    schema = T.StructType([source.schema["id"], T.StructField("url", T.StringType()), T.StructField("text", T.StringType())])
    return found.select("id", "url", "html", "articles").mapInPandas(read, schema)
