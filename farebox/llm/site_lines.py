"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import written

#: Share of a site's pages from which a line counts as boilerplate.
BOILERPLATE_RATIO = 0.05
#: Pages that must carry a line at least: what stands on one page alone repeats nothing.
LEAST_PAGES = 2


def drop_site_boilerplate(
    documents: DataFrame, site: str = "source", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``documents`` with boilerplate lines taken out of ``text``, and ``dropped_lines``.

    A line is boilerplate on a site if more than ``ratio`` of the site's
    pages, and at least ``least_pages``, contain it.  Pages with one and the
    same text count once, so copies of a page don't turn its lines into
    boilerplate.  Lines are compared without the blanks around them; blank
    lines stay.  Every row stays, with an empty text if all its lines go; a
    null text stays null.  Pages with a null site form a site of their own.
    An empty table gives no rows.  Other columns stay, but for one named
    ``dropped_lines``.
    """
    documents = documents.drop("dropped_lines")
    # A site has few boilerplate lines, as each fills a share of its pages.  The
    # table is written, so Spark knows its size and need not shuffle the texts.
    boilerplate = written(site_boilerplate(documents.select(F.col(site).alias("site"), "text"), ratio, least_pages))
    # Documents travel as one column, whatever their own columns are called.
    whole = documents.select(F.struct("*").alias("document"), F.col(site).alias("own_site"))
    joined = whole.join(boilerplate, F.col("own_site").eqNullSafe(F.col("site")), "left")
    lines = F.split("document.text", "\n")
    kept = F.when(F.col("boilerplate").isNotNull(), F.filter(lines, lambda line: ~F.array_contains(F.col("boilerplate"), _line(line))))
    own = lambda name: F.col("document").getField(name)
    return joined.withColumn("kept", kept).select(
        *((F.coalesce(F.array_join("kept", "\n"), own(c)) if c == "text" else own(c)).alias(c) for c in documents.columns),
        F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("dropped_lines"),
    )


def site_boilerplate(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``(site, boilerplate)``: the hashes of each site's boilerplate lines, from ``pages(site, text)``."""
    lines = F.filter(F.transform(F.split("text", "\n"), _blanks_off), lambda line: line != "")
    pages = pages.select("site", F.xxhash64("text").alias("page"), F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line))).alias("lines"))
    totals = pages.groupBy(F.col("site").alias("total_site")).agg(F.count_distinct("page").alias("pages"))
    return (
        pages.select("site", "page", F.explode("lines").alias("line"))
        .groupBy("site", "line").agg(F.count_distinct("page").alias("carrying"))
        .where(F.col("carrying") >= least_pages)
        .join(totals, F.col("site").eqNullSafe(F.col("total_site")))
        .where(F.col("carrying") > ratio * F.col("pages"))
        .groupBy("site").agg(F.collect_list("line").alias("boilerplate"))
    )


def _blanks_off(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\f"))


def _line(line: Column) -> Column:
    return F.xxhash64(_blanks_off(line))
