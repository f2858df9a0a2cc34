"""Removal of lines that a site repeats on many of its pages.

A line's frequency is the share of a host's pages that contain it. Lines above
a boilerplate ratio are dropped from all pages of that host and stay on every
other host. Headers and footers need a lower ratio: they are the lines above it
that open or close a page, up to the first and from the last line of the page's
own. Within a page such lines stay, since ordinary short sentences are as
frequent there. Pages with the same text count as one page, so copies of an
article never turn its lines into boilerplate.

A share counts as above a ratio when its lower confidence bound is, so that on
small hosts a sentence that happens to stand on a few pages stays.

Lines compare without surrounding blanks, tabs and carriage returns; blank lines
are never dropped. A
page that consists of boilerplate alone becomes an empty text. Null texts stay
null. Pages without a host form one group of their own. Repeated rows are
cleaned alike, an empty table gives an empty result, and extra columns pass
through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import table_path
from orderlens.sources.workspace import staged

BOILERPLATE_RATIO = 0.05
#: The share above which a line is a header or footer where it opens or closes a page.
EDGE_RATIO = 0.01
#: The fewest pages that prove a repeat: two may be an article and its edited copy.
LEAST_PAGES = 3
#: Standard errors between a share and its lower bound; one in ten shares is this far off by chance.
CONFIDENCE = 1.28
BLANKS = " \t\r"


def _trimmed(line: Column | str) -> Column:
    return F.trim(line, F.lit(BLANKS))


def least_share(found: Column, of: Column) -> Column:
    """Lower confidence bound (Wilson's) of the share ``found / of``."""
    share, z = found / of, CONFIDENCE
    spread = F.sqrt(share * (1 - share) / of + z**2 / (4 * of * of))
    return (share + z**2 / (2 * of) - z * spread) / (1 + z**2 / of)


def line_key(line: Column) -> Column:
    return F.xxhash64(_trimmed(line))


def boilerplate_lines(
    pages: DataFrame,
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = LEAST_PAGES,
    edge_ratio: float = EDGE_RATIO,
) -> DataFrame:
    """Per host (columns host and text) the keys of its lines above ``ratio``
    (``boilerplate``) and above the lower of both ratios (``at_edges``).

    Each page adds at most its own number of lines to the host's sum of
    shares, so a host has at most (mean lines per page / lower ratio) keys.
    """
    page = F.xxhash64("text")
    totals = pages.select("host", page.alias("page")).distinct().groupBy("host").agg(F.count("*").alias("pages"))
    lines = pages.select("host", page.alias("page"), F.explode(F.split("text", "\n")).alias("line"))
    counts = (
        lines.where(_trimmed("line") != "")
        .select("host", "page", line_key(F.col("line")).alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("with_line"))
        .where(F.col("with_line") >= least_pages)
    )
    share = least_share(F.col("with_line"), F.col("pages"))
    frequent = counts.join(totals, "host").where(share > min(ratio, edge_ratio))
    return frequent.groupBy("host").agg(
        F.collect_list(F.when(share > ratio, F.col("line"))).alias("boilerplate"),
        F.collect_list("line").alias("at_edges"),
    )


def without_boilerplate(lines: Column, boilerplate: Column, at_edges: Column) -> Column:
    """``lines`` without boilerplate, and without the lines of ``at_edges`` that open or close them."""
    blank = lambda line: _trimmed(line) == ""
    own = F.transform(lines, lambda line: ~blank(line) & ~F.array_contains(at_edges, line_key(line)))
    size, first = F.size(lines), F.array_position(own, True).cast("int")
    header = F.when(first == 0, size).otherwise(first - 1)
    footer = F.when(first == 0, 0).otherwise(F.array_position(F.reverse(own), True).cast("int") - 1)
    return F.concat(
        F.filter(F.slice(lines, 1, header), blank),
        F.filter(
            F.slice(lines, header + 1, size - header - footer),
            lambda line: blank(line) | ~F.array_contains(boilerplate, line_key(line)),
        ),
        F.filter(F.slice(lines, size - footer + 1, footer), blank),
    )


def drop_site_boilerplate(
    docs: DataFrame,
    host: Column,
    text_column: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = LEAST_PAGES,
    edge_ratio: float = EDGE_RATIO,
    number: str = "dropped_lines",
) -> DataFrame:
    """``docs`` with boilerplate lines removed and how many in the column ``number``."""
    host = F.coalesce(host, F.lit(""))
    known = boilerplate_lines(
        docs.select(host.alias("host"), F.col(text_column).alias("text")).where(F.col("text").isNotNull()),
        ratio,
        least_pages,
        edge_ratio,
    )
    # Written first, so that its true size decides how it is joined.
    known = staged(known, "boilerplate_lines")
    hosts = known.select(
        F.col("host").alias("host of page"),
        F.col("boilerplate").alias("known lines"),
        F.col("at_edges").alias("known edges"),
    )
    lines = F.split(F.col(text_column), "\n")
    kept = without_boilerplate(lines, F.col("known lines"), F.col("known edges"))
    joined = docs.join(hosts, host == F.col("host of page"), "left").withColumn(
        "kept lines", F.when(F.col("known lines").isNotNull(), kept)
    )
    cleaned = F.coalesce(F.array_join("kept lines", "\n"), F.col(text_column))
    dropped = F.coalesce(F.size(lines) - F.size("kept lines"), F.lit(0))
    return joined.withColumns(
        {text_column: cleaned, number: F.when(F.col("kept lines").isNotNull(), dropped).otherwise(0)}
    ).drop("host of page", "known lines", "known edges", "kept lines")


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """All documents of a folder of tables without the lines their source repeats."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "source", "text")
    return drop_site_boilerplate(docs, F.col("source"))
