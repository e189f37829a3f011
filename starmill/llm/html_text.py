"""Extract the main text of web pages by the consensus of their host's pages.

The container that holds most of a page's prose gives the page's vote: its path
of tags and classes, with numbers dropped. The path with most votes is where
that host keeps its articles, and every page of the host is read there. A page
without such a container keeps its own choice.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.tables import Workspace, corpus_table

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.S,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Characters outside links from which a block counts as prose.
PROSE = 20

#: Elements whose content is never text of a page.
UNSEEN = frozenset("script style title noscript template textarea iframe svg math object canvas audio video".split())
#: Elements beside the article.
ASIDE = frozenset("nav footer aside form button select dialog menu".split())
#: Words for such elements in class names, ids and roles.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer login menu modal nav navbar navigation newsletter notice notices pagination pager popup promo promotion "
    "related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand with those in one name: "related-posts" is beside the article, "has-sidebar" and "comments-open" are not.
PLAIN_NAMES = frozenset(
    "area articles bar block bottom box button buttons card column container content dialog entry first form global google group "
    "header icons inner item items left links list main overlay page post posts primary reply right second secondary section "
    "site slot stories text top unit wrap wrapper".split()
)
#: Those of the elements and names above that some pages have around their article.
AROUND = frozenset("dialog form modal notice notices popup sidebar widget".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header "
    "hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | ASIDE
VOID = frozenset(["hr"])
#: An opening tag that ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ARTICLE = frozenset(["article", "main"])


@dataclass
class Element:
    tag: str
    path: str
    parent: Element | None
    aside: bool
    around: bool  # an aside by its name that may hold the article all the same
    in_article: bool
    hidden: bool = False
    prose: int = 0
    score: float = 0.0


@dataclass
class Page:
    """The visible blocks of a page in order, each with the element it stands in."""

    blocks: list[tuple[Element, str]] = field(default_factory=list)

    def best(self) -> Element | None:
        """The container with most prose, widened to all of the article around it."""
        seen = {id(e): e for e, _ in self.blocks}
        for e in list(seen.values()):
            while e := e.parent:
                seen[id(e)] = e
        best = max(seen.values(), key=lambda e: e.score, default=None)
        if best and not best.in_article:
            # Other prose beside the container, such as an introduction, belongs to the article.
            outer = best
            while outer := outer.parent:
                if outer.prose > best.prose:
                    best = outer
            return best
        outer = best
        while outer and outer.in_article:
            if outer.tag in ARTICLE:
                best = outer
            outer = outer.parent
        return best

    def text(self, path: str) -> str:
        """The blocks inside the containers at ``path``."""
        inside: dict[int, bool] = {}

        def within(e: Element | None) -> bool:
            passed: list[int] = []
            while e is not None and id(e) not in inside and e.path != path:
                passed.append(id(e))
                e = e.parent
            found = e is not None and inside.get(id(e), True)
            inside.update(dict.fromkeys(passed, found))
            return found

        return "\n\n".join(text for e, text in self.blocks if within(e))


def _element(tag: str, attributes: str, parent: Element | None) -> Element:
    names = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)} if attributes else {}
    classes = ".".join(sorted(re.sub(r"\d+", "", names.get("class", "")).split()))
    named: set[str] = set()
    for name in " ".join(names.values()).split():
        words = {w.lower() for w in _NAME_PART.findall(name)}
        if words <= ASIDE_NAMES | PLAIN_NAMES | {"header"}:
            named |= words
    in_article = tag in ARTICLE or (parent is not None and parent.in_article)
    head = not in_article and (tag == "header" or "header" in named)
    aside = tag in ASIDE or head or (tag not in ("html", "body", "main") and bool(named & ASIDE_NAMES))
    path = parent.path if parent else ""
    if tag not in ("html", "body"):  # often left out
        path += f">{tag}" + (f".{classes}" if classes else "")
    reasons = (named & ASIDE_NAMES) | ({tag} & ASIDE)
    around = aside and not head and (reasons <= AROUND or (tag in ARTICLE and "comment" not in named))
    return Element(tag, path, parent, aside, around, in_article)


def _hide(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> None:
    """Hide what stands beside the article, but nothing that holds it. Parents come before their children."""
    shown: set[int] = set()
    if any(e.around for e in elements):
        # Prose and articles in each element, without those in asides that never hold the article.
        held, beside, free = {id(e): [0, int(e.tag in ARTICLE)] for e in elements}, set(), False
        within: set[int] = set()
        for e in elements:
            if (e.aside and not e.around) or id(e.parent) in beside:
                beside.add(id(e))
            if e.aside or id(e.parent) in within:
                within.add(id(e))
            free = free or (e.tag in ARTICLE and id(e) not in within)
        for e, _, weight in blocks:
            held[id(e)][0] += weight
        for e in reversed(elements):
            if e.parent is not None and id(e) not in beside:
                held[id(e.parent)][0] += held[id(e)][0]
                held[id(e.parent)][1] += held[id(e)][1]
        prose, articles = held[id(elements[0])]
        for e in elements:
            if e.around and id(e) not in beside:
                most = 2 * held[id(e)][0] > prose
                if most or 0 < articles == held[id(e)][1] or (e.tag in ARTICLE and not free):
                    shown.add(id(e))
    for e in elements:
        e.hidden = (e.aside and id(e) not in shown) or (e.parent is not None and e.parent.hidden)


def read_page(html: str) -> Page:
    """Cut a page, however badly formed, into its visible blocks."""
    at, root = 0, Element("", "", None, False, False, False)
    elements, blocks = [root], []
    current, parts, linked, in_link = root, [], 0, False

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append((current, text, max(0, len(text) - 2 * linked)))
            parts.clear()
        linked = 0

    def close(tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        nonlocal current
        e = current
        while e.parent is not None and e.tag not in tags and e.tag not in within:
            e = e.parent
        if e.parent is not None and e.tag in tags:
            current = e.parent

    while found := _TAG.search(html, at):
        if found.start() > at:
            piece = unescape(html[at : found.start()])
            parts.append(piece)
            linked += len(piece) * in_link
        at = found.end()
        shut, tag, attributes = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag in UNSEEN:
            if not shut and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "a":
            in_link = not shut
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            if shut:
                close({tag})
            else:
                close({"p"}, BLOCKS - {"p"})
                if tag in ENDS:
                    close(ENDS[tag], frozenset(["ul", "ol", "dl", "table"]))
                if tag not in VOID:
                    current = _element(tag, attributes, current)
                    elements.append(current)
    if at < len(html):
        parts.append(unescape(html[at:]))
    flush()
    _hide(elements, blocks)
    for e, _, weight in blocks:
        if not e.hidden:
            e.prose += weight >= PROSE
            holder = e.parent if e.tag in ("p", "li", "pre", "blockquote") and e.parent else e
            holder.score += weight
            if holder.parent is not None:
                holder.parent.score += 0.5 * weight
    for e in reversed(elements):
        if e.parent is not None:
            e.parent.prose += e.prose
    return Page([(e, text) for e, text, _ in blocks if not e.hidden])


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], list[float]] = defaultdict(lambda: [0, 0.0])
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if best := read_page(html.as_py()).best():
                vote = votes[host, best.path]
                vote[0] += 1
                vote[1] += best.score
        rows = [(h, p, n, s) for (h, p), (n, s) in votes.items()]
        columns = [list(c) for c in zip(*rows, strict=True)] or [[]] * 4
        types = [pa.string(), pa.string(), pa.int64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "path", "pages", "score"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 256):
            part, texts = batch.slice(low, 256), []
            for html, path in zip(part.column(2), part.column(3).to_pylist(), strict=True):
                page = read_page(html.as_py())
                text = page.text(path) if path is not None else ""
                if not text and (best := page.best()):
                    text = page.text(best.path)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_host(url: Column) -> Column:
    """The lower-case host of a URL; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def extract_texts(
    pages: DataFrame, work: Workspace, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The main text of every page: (page_id, url, text), a row for each input row.

    Blocks follow in page order with an empty line between; white space inside a
    block is one space and character references are decoded. Menus, page headers,
    footers, sidebars, notices, adverts, forms and comments are left out. NULL or
    empty pages have an empty text. Pages without a host vote together. Ties
    between paths go to the one with more prose, then the first by name. Other
    columns are ignored.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html")
    host = page_host(F.col(url_col)).alias("host")
    order = F.struct("pages", "score", "path")
    chosen = work.keep_small(
        pages.select(host, html)
        .mapInArrow(_votes, "host string, path string, pages long, score double")
        .groupBy("host", "path")
        .agg(F.sum("pages").alias("pages"), F.sum("score").alias("score"))
        .groupBy("host")
        .agg(F.max(order).alias("best"))
        .select("host", F.col("best.path").alias("path")),
        "paths",
    )
    return (
        pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), html, host)
        .join(chosen, "host", "left")
        .select("page_id", "url", "html", "path")
        .mapInArrow(_texts, "page_id long, url string, text string")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    texts = extract_texts(corpus_table(spark, root, "pages"), Workspace(spark, "page-texts"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
