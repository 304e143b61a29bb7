"""Boilerplate lines of web pages, by their frequency within the site.

Menus, notices and banners repeat on most pages of one site but may be rare on
the web, so a line is judged against its own host: the number of the host's
pages that contain it, divided by all pages of the host. Lines above ``ratio``
are dropped from every page of that host.

The lines of a page are the stretches of text between its block tags. A line
counts once per page. One that stands on fewer than ``least_pages`` pages is
never boilerplate: by default, only a line seen on a single page is exempt. Pages whose address has no
readable host, and NULL pages, keep what lines they have.

Page counts per host and line are combined on the map side. A host can have at
most (lines per page / ratio) lines above the ratio, so the list of a host's
boilerplate stays short however many pages it has, and that list, not the
pages, is what a host gathers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import store_table

#: Parts that a browser doesn't show; a comment or script that never ends runs to the end of the page.
UNSEEN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<!doctype[^<>]*>"
#: The first head of a page; if it never ends, everything stays. The atomic group keeps the search from starting over at later tags.
HEAD = r"(?is)\A((?>.*?(?=<head\b)))<head\b.*?</head\s*>"
BLOCK_TAG = (r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|nav|article|section|header|footer|main|aside|table|tr|td|th"
             r"|body|html|blockquote|pre|form|hr|title)\b[^<>]*>")
LINE_BREAK = r"[\n\x0B\f\r\x85\u2028\u2029]"
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def page_lines(html: Column) -> Column:
    """The visible lines of a page, in order, without markup."""
    shown = F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), UNSEEN, " "), HEAD, "$1 ")
    text = F.regexp_replace(shown, BLOCK_TAG, "\n")
    text = F.regexp_replace(text, "<[^<>]*>", "")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.filter(F.transform(F.split(text, LINE_BREAK), lambda line: F.btrim(line, F.lit(" \t"))), lambda line: line != "")


def page_host(url: Column) -> Column:
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def drop_site_boilerplate(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                          ratio: float = 0.3, least_pages: int = 2) -> DataFrame:
    """(id, url, host, n_lines, n_dropped, text) of every page; ``text`` has
    the kept lines."""
    rows = store_table(pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), page_host(F.col(url_col)).alias("host"),
        page_lines(F.col(html_col)).alias("lines")), "page-lines")
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    totals = rows.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    frequent = (
        rows.filter(F.col("host").isNotNull()).select("host", F.explode(hashes).alias("line"))
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("with_line")).filter(F.col("with_line") >= least_pages)
        .join(totals, "host").filter(F.col("with_line") > ratio * F.col("pages")))
    sites = store_table(frequent.groupBy(F.col("host").alias("site")).agg(F.collect_list("line").alias("boilerplate")), "sites")
    kept = F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("boilerplate", F.xxhash64(line))))
    return rows.join(sites, F.col("host") == F.col("site"), "left").withColumn("kept", kept).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "host", F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
