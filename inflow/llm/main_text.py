"""Main text of web pages, with the article's place agreed on by all pages of a host.

Every page names the container that holds its running text, as a path of tags and
classes without numbers. The path that most pages of a host name is where the text
of all its pages is taken from.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from inflow.llm.storage import lookup
from inflow.sources.catalog import read_table

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set("body main article section div center table td".split())
BLOCKS = CONTAINERS | set(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary "
    "tbody tfoot th thead tr ul aside dialog footer form header menu nav".split()
)
#: An element that starts ends an open one of these, unless one of the others stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Elements, roles and words in classes and ids that mark what is not part of an article.
OUTSIDE = set(
    "head script style noscript template nav header footer aside iframe button select textarea svg object dialog menu".split()
)
OUTSIDE_ROLES = set("alert banner complementary contentinfo dialog menu navigation search".split())
OUTSIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that also name a layout around the article.
LAYOUT_WORDS = set("banner footer header masthead menu nav navbar navigation share sharing sidebar social toolbar widget".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NEVER_OUTSIDE = {"html", "body", "main"} | HEADINGS
CONTENT_WORDS = set("article content entry main post story text".split())


def _words(name: str) -> list[str]:
    return re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())


def _outside(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in OUTSIDE or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if tag in NEVER_OUTSIDE:
        return False
    return attributes.get("role") in OUTSIDE_ROLES or "display:none" in (attributes.get("style") or "").replace(" ", "")


def _marks(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """What speaks against an article: words in the element's class and id, or that it is a form."""
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split() if tag not in NEVER_OUTSIDE else []
    return {w for words in map(_words, names) if words and words[0] not in ("with", "has", "no") for w in words} & OUTSIDE_WORDS | {tag} & {"form"}


class _Page(HTMLParser):
    """Collects a page's text blocks: the path of their container, text, and length of the text in links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, tuple[int, ...]]] = []
        #: For each element marked by name: may it be the layout around an article, and does it hold one?
        self.layout: list[bool] = []
        self.holds: set[int] = set()
        self.marked: tuple[int, ...] = ()
        self.marks_of: list[tuple[int, ...]] = []
        self.article_elsewhere = False
        #: Whether what follows is left out; "title" in the header of an article.
        self.path, self.outside = "", False
        self.blocks: list[tuple[str, str, int]] = []
        self.parts: list[str] = []
        self.in_link, self.linked = False, 0
        self.feed(html)
        self.close()
        self.end_block()
        self.drop_marked()

    def drop_marked(self) -> None:
        """Drop the blocks in elements marked by name, unless such an element holds the
        page's only article or most of its running text, or nothing else is left."""
        running = [len(text) - linked for _, text, linked in self.blocks]
        inside = [0] * len(self.layout)
        for size, marks in zip(running, self.marks_of):
            for mark in marks:
                inside[mark] += size
        kept = {
            mark for mark, layout in enumerate(self.layout)
            if (mark in self.holds and not self.article_elsewhere) or (layout and 2 * inside[mark] > sum(running))
        }
        self.blocks = [b for b, marks in zip(self.blocks, self.marks_of) if kept.issuperset(marks)] or self.blocks

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append((self.path, text, self.linked))
                self.marks_of.append(self.marked)
            self.parts, self.linked = [], 0

    def leave(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        if any(tag in BLOCKS for tag, *_ in self.open[depth:]):
            self.end_block()
        _, self.path, self.outside, self.marked = self.open[depth]
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag == "hr":
                self.end_block()
            self.handle_data(" " if tag == "br" else "")
            return
        if tag == "a":
            self.in_link = True
        if tag == "body" and self.open:
            self.leave(0)
        if tag in BLOCKS:
            self.end_block()
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] in BLOCKS:
                    if self.open[depth][0] == "p":
                        self.leave(depth)
                    break
            ended, between = ENDS.get(tag, ((), ()))
            for depth in range(len(self.open) - 1, -1, -1) if ended else ():
                if self.open[depth][0] in between:
                    break
                if self.open[depth][0] in ended:
                    self.leave(depth)
                    break
        attributes = dict(attrs)
        marks = _marks(tag, attributes)
        outside = self.outside or _outside(tag, attributes) or bool(marks and tag not in BLOCKS)
        if tag == "header" and not self.outside and any(t == "article" for t, *_ in self.open):
            outside = "title"
        elif tag in HEADINGS and self.outside == "title":
            # Of an article's own header, the headings belong to it.
            outside = False
        if outside or tag in BLOCKS:
            self.open.append((tag, self.path, self.outside, self.marked))
            self.outside = outside
            if marks and not outside:
                self.marked += (len(self.layout),)
                # Some sites wrap the whole page in a form.
                self.layout.append(tag == "article" or marks <= LAYOUT_WORDS | {"form"})
            elif tag in ("article", "main") and not outside:
                self.holds.update(self.marked)
                self.article_elsewhere |= not self.marked
            if tag in CONTAINERS and not outside:
                classes = sorted(re.sub(r"\d+", "0", c) for c in (attributes.get("class") or "").split())
                self.path += "/" + ".".join([tag, *classes])

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.leave(depth)
                break

    def handle_data(self, data: str) -> None:
        if data and not self.outside:
            self.parts.append(data)
            self.linked += len(data) * self.in_link


def _within(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def best_container(blocks: list[tuple[str, str, int]]) -> str:
    """The path with the most running text below it; text in links counts against
    it, names that speak of an article count for it, and the innermost wins a tie."""
    scores: dict[str, int] = {}
    for path, text, linked in blocks:
        while path:
            scores[path] = scores.get(path, 0) + len(text) - 2 * linked
            path = path.rpartition("/")[0]

    def rank(path: str) -> tuple[float, int, str]:
        speaks = not CONTENT_WORDS.isdisjoint(_words(path.rpartition("/")[2]))
        return scores[path] * (1.5 if speaks else 1.0), path.count("/"), path

    return max(scores, key=rank, default="")


def article(html: str, container: str | None) -> str:
    """Text of ``html`` inside ``container``, or inside its own best one if it has none such."""
    blocks = _Page(html).blocks
    found = [text for path, text, _ in blocks if container and _within(path, container)]
    if not found:
        own = best_container(blocks)
        found = [text for path, text, _ in blocks if _within(path, own) or not own]
    return "\n\n".join(found)


@F.arrow_udf(StringType())
def _container_of(html: pa.Array) -> pa.Array:
    return pa.array((best_container(_Page(h.as_py()).blocks) for h in html), pa.string())


@F.arrow_udf(StringType())
def _article_of(html: pa.Array, container: pa.Array) -> pa.Array:
    return pa.array((article(h.as_py(), c.as_py()) for h, c in zip(html, container)), pa.string())


def host_of(url: str | Column) -> Column:
    """Host name of a URL in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_containers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The container that most pages of each ``host`` name: ``host``, ``container``."""
    votes = (
        pages.select(host_of(F.col(url_col)).alias("host"), F.coalesce(html_col, F.lit("")).alias("html"))
        .where("host IS NOT NULL AND html != ''")
        .select("host", _container_of("html").alias("container"))
        .groupBy("host", "container").agg(F.count(F.lit(1)).alias("votes"))
    )
    return votes.where("container != ''").groupBy("host").agg(F.max_by("container", F.struct("votes", "container")).alias("container"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and ``text`` of every row of ``pages``.

    Blocks keep page order and are joined by an empty line. A page without a host
    speaks for itself only, as does one that lacks its host's container. Null and
    empty pages have an empty text; repeated rows are extracted each.
    """
    containers = lookup(host_containers(pages, url_col, html_col))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"),
        host_of(F.col(url_col)).alias("host"),
    )
    return rows.join(containers, "host", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), _article_of("html", "container").alias("text"))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
