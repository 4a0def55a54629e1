"""The main text of web pages, by wrappers inferred for each host.

A wrapper says where a host's pages have text, as a regular expression without unions does: in slots that all pages share, in
optional ones and in repeated ones. Streams of tags are aligned by the way that leads to each tag from the root, so pages can be added in
any order, in many tasks at once. A slot that one side lacks becomes optional, one that a page has several times becomes repeated.
A slot whose text is the same wherever it is aligned is part of the template; where texts differ, it is content.

The main text is what fills the slots of the article (or of the main element, or else of the whole body), apart from template
slots and from menus, footers, adverts, reader comments and the like, which differ from page to page and are known by their names. Names and forms
around the main text itself don't make it template, nor does equal text inside an article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest, xxh64_intdigest

from semlake.llm.intermediate import written

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME = re.compile(r"[a-z]+(?:-+[a-z]+)*")

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr img br".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new block element ends when they are still open.
ENDED_BY_BLOCK = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that end an open one of the same kind.
ENDED_BY_LIKE = frozenset(("li", "dt", "dd", "tr", "td", "th", "option"))

TEMPLATE_TAGS = frozenset("head nav footer aside button select dialog menu".split())
#: Whole names in class, id or role, without a number at their end.
TEMPLATE_NAMES = frozenset(
    "banner breadcrumb breadcrumbs consent footer masthead menu nav navbar navigation popup promotion related replies "
    "share sharing social sponsor subscribe toolbar adsbygoogle "
    "footer-menu footer-nav main-menu main-nav main-navigation nav-bar nav-menu page-footer related-articles related-posts "
    "share-buttons side-bar site-footer site-nav site-navigation social-links social-share top-bar top-menu top-nav".split())
#: Words that also tell as a part of a longer name, unless one of ``NOT_HERE`` stands before them.
TEMPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising comment comments cookie cookies disqus newsletter notice notices "
    "promo promoted sidebar sponsored".split())
NOT_HERE = frozenset("no not without has have with".split())
#: Names of boxes that hold anything; outside of an article it's hardly ever the main text.
BOXES = frozenset(("widget", "widgets", "widget-area"))
#: Different pages of a host, and their share, from which on equal text in a slot counts as template.
FEWEST_PAGES, NEARLY_ALL = 3, 0.9


class Page:
    """A page's elements, each with its parent before it, and its text blocks in order.

    ``slots`` holds, for each element, a hash of the labels from the root to it. ``regions`` holds the outermost article around an
    element, or else the outermost main element, or -1. Element 0 is the page itself.
    """

    def __init__(self, html: str) -> None:
        self.labels, self.parents, self.slots, self.regions = [""], [-1], [0], [-1]
        self.blocks: list[tuple[int, str]] = []
        self._read(html)

    def _read(self, html: str) -> None:
        open_, text, at = [0], [], 0
        counts: dict[str, int] = {}
        names = [""]

        def end_block() -> None:
            joined = " ".join(unescape("".join(text)).split())
            text.clear()
            if joined:
                self.blocks.append((open_[-1], joined))

        def close() -> None:
            open_.pop()
            counts[names.pop()] -= 1

        for match in TOKEN.finditer(html):
            text.append(html[at:match.start()])
            at = match.end()
            name = (match["name"] or "").lower()
            if name in INLINE or not name:
                text.append(" " * (name == "br"))
                continue
            end_block()
            if match["close"]:
                if counts.get(name):
                    while names[-1] != name:
                        close()
                    close()
                continue
            if names[-1] in ENDED_BY_BLOCK or names[-1] == name and name in ENDED_BY_LIKE:
                close()
            if name not in EMPTY:
                self._add(open_[-1], name, match["attributes"])
                open_.append(len(self.labels) - 1)
                names.append(name)
                counts[name] = counts.get(name, 0) + 1
        text.append(html[at:])
        end_block()

    def _add(self, parent: int, name: str, attributes: str) -> None:
        label, region = _label(name, attributes), self.regions[parent]
        if name == "article" and (region < 0 or self.labels[region].partition(".")[0] == "main") or name == "main" and region < 0:
            region = len(self.labels)
        self.labels.append(label)
        self.parents.append(parent)
        self.slots.append(xxh64_intdigest(label, self.slots[parent]))
        self.regions.append(region)

    def around_main_text(self) -> tuple[int, set[int]]:
        """The article (or main element) with most text, and the elements around it; -1 and the elements with most of the text if there is none."""
        sizes = [0] * len(self.labels)
        for element, text in self.blocks:
            sizes[self.regions[element]] += len(text) if self.regions[element] >= 0 else 0
        main = max(range(len(sizes)), key=sizes.__getitem__)
        if sizes[main]:
            around, element = set(), self.parents[main]
            while element >= 0:
                around.add(element)
                element = self.parents[element]
            return main, around
        for element, text in self.blocks:
            sizes[element] += len(text)
        for element in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[element]] += sizes[element]
        return -1, {element for element, size in enumerate(sizes) if 2 * size > sizes[0]}

    def main_text(self, template: set[int]) -> str:
        """The main text, without slots that are ``template`` on this host unless they are in an article."""
        main, around = self.around_main_text()
        left_out = [False] * len(self.labels)
        for element in range(1, len(self.labels)):
            left_out[element] = left_out[self.parents[element]] or (
                element != main and _is_template(self.labels[element], element in around, self.regions[element] >= 0))
        inside, others = [], []
        for element, text in self.blocks:
            if not left_out[element]:
                if self.regions[element] >= 0:
                    inside.append(text)
                elif self.slots[element] not in template:
                    others.append(text)
        return "\n\n".join(inside or others)

    def outer_slots(self) -> list[dict]:
        """Text slots outside of articles, with a hash of all text in them and how often the page has them."""
        texts: dict[int, list[str]] = {}
        for element, text in self.blocks:
            if self.regions[element] < 0:
                texts.setdefault(self.slots[element], []).append(text)
        return [{"slot": f"{slot:016x}", "text": xxh64_hexdigest("\n".join(found)), "times": len(found)} for slot, found in texts.items()]


def _label(name: str, attributes: str) -> str:
    """An element's name with the whole names in its class, id and role, without numbers at their end."""
    marks = [value for match in MARKS.finditer(attributes) for value in match.groups()[1:] if value] if attributes else []
    names = (mark.rstrip("-0123456789") for mark in " ".join(marks).lower().replace("_", "-").split())
    return ".".join([name, *sorted({mark for mark in names if NAME.fullmatch(mark)})])


@lru_cache(10_000)
def _is_template(label: str, around_main_text: bool, in_region: bool) -> bool:
    name, *marks = label.split(".")
    if name in TEMPLATE_TAGS or name == "header" and not in_region:
        return True
    if around_main_text:
        return False
    words = {word for mark in marks if NOT_HERE.isdisjoint(parts := mark.split("-")) for word in parts}
    return (name == "form" or not TEMPLATE_NAMES.isdisjoint(marks) or not TEMPLATE_WORDS.isdisjoint(words)
            or not in_region and not BOXES.isdisjoint(marks))


def _page_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A fingerprint of each page that has text, and its text slots outside of articles."""
    for pages in batches:
        rows = []
        for host, html in zip(pages["host"], pages["html"], strict=True):
            page = Page(html)
            if page.blocks:
                rows.append((host, xxh64_hexdigest(html), page.outer_slots()))
        yield pd.DataFrame(rows, columns=["host", "page", "slots"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host: one row for each ``slot`` outside of articles, with ``optional``, ``repeated`` and ``template``.

    ``pages`` needs ``host`` and ``html``, neither null. Every page takes part; copies of a page count once. ``template``
    slots hold the same text on nearly all of the host's pages, so there are no more of them than a page has.
    """
    found = written(pages.select("host", "html").mapInPandas(
        _page_slots, "host string, page string, slots array<struct<slot string, text string, times int>>"), "page_slots")
    different = found.groupBy("host", "page").agg(F.first("slots").alias("slots"))
    sizes = different.groupBy("host").agg(F.count("*").alias("pages"))
    texts = (different.select("host", F.inline("slots")).groupBy("host", "slot", "text")
             .agg(F.count("*").alias("n"), F.max("times").alias("times")))
    slots = texts.groupBy("host", "slot").agg(F.sum("n").alias("with_slot"), F.max("n").alias("equal"), F.max("times").alias("times"))
    return slots.join(sizes, "host").select(
        "host", "slot", (F.col("with_slot") < F.col("pages")).alias("optional"), (F.col("times") > 1).alias("repeated"),
        ((F.col("equal") >= FEWEST_PAGES) & (F.col("equal") >= NEARLY_ALL * F.col("pages"))).alias("template"))


def _main_texts(pages: pd.Series, templates: pd.Series) -> pd.Series:
    return pd.Series([Page(html).main_text({int(slot, 16) for slot in (() if slots is None else slots)})
                      for html, slots in zip(pages, templates, strict=True)], dtype=object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, the main ``text``, and its length ``n_chars`` in code points.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Character references are decoded, white space within a block
    becomes one blank, and blocks are joined by an empty line. Null and empty pages have an empty text. Pages
    without a host in their URL form one host. Repeated rows are extracted alike.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][^:/?#]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    # Written, so that Spark knows how small it is before it would move any page.
    template = written(infer_wrappers(rows).filter("template").groupBy("host").agg(F.collect_list("slot").alias("slots")), "template_slots")
    extract = F.pandas_udf(_main_texts, "string")
    return rows.join(template, "host", "left").select("page_id", "url", extract("html", "slots").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
