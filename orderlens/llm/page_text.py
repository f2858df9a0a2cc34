"""The main text of web pages, without the template their site repeats.

Each page is parsed into blocks of text, and every element is reduced to a hash
of its subtree. Subtrees that stand on most of a host's pages are that site's
template and are deleted from all of them. Elements that never hold an article
(menus, headers, footers, sidebars, forms, notices, adverts, comments) count as
well, but are skipped by their tag, role or class even where they change from
page to page or the host has too few pages to show a template; they leave the
hashes of the elements around them as they are. What remains inside the page's
article is its text, or inside its main part, or its body, in this order.

Pages with equal text count once towards a host's total, so copies of an
article are not taken for a template.

A null page has an empty text. Pages without an address form one host. Broken
markup is read as far as it goes: open elements end with their parent, odd
declarations count as comments, and elements nested more than DEEPEST deep are
read as part of the one around them.
Repeated rows get equal texts, an empty table gives an empty result, and extra
columns are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import table_path
from orderlens.sources.workspace import staged

TEMPLATE_RATIO = 0.5
#: The fewest pages that prove a template: two may be an article and its edited copy.
LEAST_PAGES = 3
#: Elements within each other that are told apart.
DEEPEST = 100

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup td th time tt u var wbr".split()
)
SKIPPED = set(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
SKIPPED_ROLES = set("alert alertdialog banner complementary contentinfo dialog menu navigation search".split())
#: Words that mark an element as no part of an article if its class or id is made of
#: them and of words for places; others, as in "has-sidebar", tell of its surroundings.
SKIPPED_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer menu modal nav navbar navigation newsletter notice popup promo promotion related replies sidebar"
    " share sharing social sponsor sponsored subscribe".split()
)
PLACE_NAMES = set(
    "area bar block bottom box container content global group header inner left list main outer page panel primary"
    " right row secondary section site top widget wrap wrapper".split()
)
#: Elements whose start ends an open element of these tags.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
REGIONS = {"article": 2, "main": 1}


class Element:
    __slots__ = ("tag", "parent", "skipped", "region", "content", "hash", "flat")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, region: int):
        self.tag, self.parent, self.skipped, self.region = tag, parent, skipped, region
        self.content: list[str] = []
        self.hash = 0
        #: Open elements too deep to stand on their own.
        self.flat: list[str] = []


class PageBlocks(HTMLParser):
    """Collects a page's blocks with the elements around each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = Element("", None, False, 0)
        self.text: list[str] = []
        self.blocks: list[tuple[str, Element]] = []
        self.depth = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read declarations such as `<![if ...]>` as comments, as browsers do."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((text, self.open))
            self.open.content.append(text)

    def close_element(self) -> None:
        done = self.open
        if done.content:
            done.hash = xxhash.xxh64_intdigest("\x00".join([done.tag, *done.content])) - 2**63
            if done.parent.skipped or not done.skipped:
                done.parent.content.append(str(done.hash))
        self.open = done.parent
        self.depth -= 1

    def close_until(self, tags: set[str], within: set[str]) -> None:
        """End the nearest open element of ``tags`` unless one of ``within`` stands between."""
        found = self.open
        while found.parent and found.tag not in tags and found.tag not in within:
            found = found.parent
        if found.parent and found.tag in tags:
            while self.open is not found:
                self.close_element()
            self.close_element()

    def is_skipped(self, tag: str, attributes: dict[str, str | None]) -> bool:
        in_article = self.open.region == REGIONS["article"]
        if tag in SKIPPED or (tag == "header" and not in_article) or "hidden" in attributes:
            return True
        if tag in ("html", "body", "main"):
            return False
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
        words = [set(re.findall("[a-z]+", name)) for name in names]
        named = any(w & SKIPPED_NAMES and w <= SKIPPED_NAMES | PLACE_NAMES for w in words)
        return named or (attributes.get("role") or "").lower() in SKIPPED_ROLES

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "td", "th"):
            self.text.append(" ")
        attributes = dict(attrs)
        if tag in VOID or (tag in INLINE and not self.is_skipped(tag, attributes)):
            if tag not in INLINE:
                self.end_block()
            return
        self.end_block()
        if tag not in INLINE:
            self.close_until({"p"}, {"div", "article", "section", "td", "li", "body"})
        self.close_until(ENDS.get(tag, set()), {"ul", "ol", "dl", "table", "select"})
        region = max(self.open.region, REGIONS.get("main" if attributes.get("role") == "main" else tag, 0))
        skipped = self.open.skipped or self.is_skipped(tag, attributes)
        if self.depth >= DEEPEST and skipped == self.open.skipped and region == self.open.region:
            self.open.flat.append(tag)
            return
        self.open = Element(tag, self.open, skipped, region)
        self.depth += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE or self.open.tag == tag:
            self.end_block()
            if self.open.flat and self.open.flat[-1] == tag:
                self.open.flat.pop()
            else:
                self.close_until({tag}, {"body"} if tag != "html" else set())

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def result(self) -> list[dict]:
        self.close()
        self.end_block()
        while self.open.parent:
            self.close_element()
        blocks = []
        for text, element in self.blocks:
            within, inner = [], element
            while inner.parent:
                if inner.tag not in ("html", "body", *REGIONS):
                    within.append(inner.hash)
                inner = inner.parent
            # Skipped text is never shown, so only its hashes are kept.
            blocks.append({"text": None if element.skipped else text, "region": element.region, "within": within})
        return blocks


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.iloc[start : start + 500]
            blocks = []
            for html in part["html"]:
                page = PageBlocks()
                page.feed(html or "")
                blocks.append(page.result())
            yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "blocks": blocks})


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def site_templates(blocks: DataFrame, ratio: float = TEMPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per host the hashes of subtrees on more than ``ratio`` of its pages.

    ``blocks`` has host and blocks. Shares add up to a page's mean number of
    elements, which bounds a host's list by that number over ``ratio``.
    """
    pages = blocks.select(
        "host",
        F.xxhash64(F.array_compact("blocks.text")).alias("page"),
        F.array_distinct(F.flatten("blocks.within")).alias("elements"),
    )
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    counts = (
        pages.select("host", "page", F.explode("elements").alias("element"))
        .distinct()
        .groupBy("host", "element")
        .agg(F.count("*").alias("found"))
        .where(F.col("found") >= least_pages)
    )
    frequent = counts.join(totals, "host").where(F.col("found") > ratio * F.col("pages"))
    return frequent.groupBy("host").agg(F.collect_list("element").alias("template"))


def main_text(pages: DataFrame, ratio: float = TEMPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``page_id``, ``url``, ``host`` and ``text`` of every row of ``pages`` (page_id, url, html)."""
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    schema = (
        f"page_id {kinds['page_id']}, url {kinds['url']},"
        " blocks array<struct<text:string,region:int,within:array<bigint>>>"
    )
    parsed = pages.select("page_id", "url", "html").mapInPandas(_parse, schema)
    blocks = staged(parsed.withColumn("host", host_of(F.col("url"))), "page_blocks")
    # Written first, so that its true size decides how it is joined.
    templates = staged(site_templates(blocks, ratio, least_pages), "site_templates")
    own = F.filter(
        "blocks",
        lambda b: b["text"].isNotNull()
        & (F.col("template").isNull() | ~F.coalesce(F.arrays_overlap(b["within"], "template"), F.lit(False))),
    )
    best = F.filter("own", lambda b: b["region"] == F.array_max("own.region"))
    return (
        blocks.join(templates, "host", "left")
        .withColumn("own", own)
        .select("page_id", "url", "host", F.array_join(F.transform(best, lambda b: b["text"]), "\n\n").alias("text"))
    )


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages of a folder of tables."""
    texts = main_text(spark.read.parquet(table_path(tables, "pages")))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "host")
