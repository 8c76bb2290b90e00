"""Removing the lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import kept_names, numbered, restored
from tallyloom.session import written


def _line_hash(line) -> Column:
    return F.xxhash64(F.trim(line))


def _site_key(site: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(site)), F.lit("")).alias("_site")


def _line_hashes(text: str) -> Column:
    """Hashes of the lines of ``text`` that are not blank, in order."""
    return F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), _line_hash)


def frequent_lines(pages: DataFrame, site: str, text: str, ratio: float, least_pages: int) -> DataFrame:
    """``_site``, ``_line`` (a hash) and ``_n`` of lines that stand on ``_n``
    pages of a site: more than ``ratio`` of them and at least ``least_pages``.

    Pages with the same text count as one. A site has at most (mean lines of a
    page / ratio) such lines, so they stay few however many pages it has.
    """
    distinct = pages.select(_site_key(site), F.xxhash64(text).alias("_page"),
                            F.array_distinct(_line_hashes(text)).alias("_lines")).where(F.col("_lines").isNotNull())
    # One row for each page and line, and one with no line for the page itself.
    counted = distinct.select("_site", "_page", F.explode(F.concat("_lines", F.array(F.lit(None).cast("long")))).alias("_line"))
    pages_of = written(counted.distinct().groupBy("_site", "_line").agg(F.count(F.lit(1)).alias("_n"))
                       .where((F.col("_n") >= least_pages) | F.col("_line").isNull()), "line-pages")
    totals = pages_of.where(F.col("_line").isNull()).select("_site", F.col("_n").alias("_total"))
    return (pages_of.where(F.col("_line").isNotNull()).join(totals, "_site")
            .where(F.col("_n") > F.col("_total") * ratio).drop("_total"))


def _lists(lines: DataFrame) -> DataFrame:
    """The lines of each site in one row, written so that its size is known."""
    return written(lines.groupBy("_site").agg(F.collect_list("_line").alias("_lines")), "site-lines")


def site_boilerplate(pages: DataFrame, site: str, text: str, ratio: float, least_pages: int) -> DataFrame:
    """The boilerplate lines of each site: ``_site`` and ``_lines``, hashes of
    its frequent lines without those of articles copied with small changes.

    Frequent lines that follow one another are a block. A line of such an
    article has the same lines next to it on most of its pages, but every
    change cuts the article into other blocks. Only lines like that stay: a
    header or footer is the same block on page after page, however long it is,
    and a line that pages repeat by itself stands among different ones.
    """
    frequent = written(frequent_lines(pages, site, text, ratio, least_pages), "frequent-lines")
    rows = pages.select(_site_key(site), F.xxhash64(text).alias("_page"), _line_hashes(text).alias("_all")).join(
        _lists(frequent), "_site")
    marked = F.transform("_all", lambda x: F.when(F.array_contains("_lines", x), x.cast("string")).otherwise("|"))
    blocks = F.filter(F.split(F.array_join(marked, " "), r" ?\| ?"), lambda x: x != "")
    hashed = F.transform(blocks, lambda x: F.struct(F.split(x, " ").alias("lines"), F.xxhash64(x).alias("key")))
    in_blocks = F.flatten(F.transform(hashed, lambda x: F.transform(x["lines"], lambda line: F.struct(
        line.cast("long").alias("_line"), F.lit(True).alias("_block"), x["key"].alias("_key")))))
    at = F.filter(F.sequence(F.lit(0), F.size("_all") - 1), lambda i: F.array_contains("_lines", F.get("_all", i)))
    in_between = F.transform(at, lambda i: F.struct(
        F.get("_all", i).alias("_line"), F.lit(False).alias("_block"),
        F.xxhash64(F.get("_all", i - 1), F.lit(0), F.get("_all", i + 1)).alias("_key")))
    found = rows.select("_site", "_page", F.explode(F.concat(in_blocks, in_between)).alias("_at")).select("_site", "_page", "_at.*")
    same = (found.distinct().groupBy("_site", "_line", "_block", "_key").agg(F.count(F.lit(1)).alias("_same"))
            .groupBy("_site", "_line").agg(F.max(F.when(F.col("_block"), F.col("_same"))).alias("_blocks"),
                                           F.max(F.when(~F.col("_block"), F.col("_same"))).alias("_places")))
    copied = (F.col("_places") * 2 > F.col("_n")) & (F.col("_blocks") * 2 < F.col("_n"))
    return _lists(frequent.join(same, ["_site", "_line"]).where(~copied))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.01,
                     least_pages: int = 5) -> DataFrame:
    """``pages`` without the lines that their site repeats.

    A line goes from every page if it stands on more than ``ratio`` of the
    site's distinct pages and on at least ``least_pages`` of them. Copies of a
    page count as one, and an article that was copied with small changes keeps
    its lines (see :func:`site_boilerplate`).
    Lines are compared without the spaces around them. Null sites form one
    site; null texts stay null, and blank lines stay. Adds ``lines_dropped``
    (replacing a column of that name); repeated rows and all other columns stay.
    """
    names = kept_names(pages, "lines_dropped")
    found = site_boilerplate(pages, site, text, ratio, least_pages)
    lines = F.split("_text", "\n")
    joined = pages.select(*numbered(names), _site_key(site), F.col(text).alias("_text")).join(found, "_site", "left")
    left = F.filter(lines, lambda x: ~F.array_contains("_lines", _line_hash(x)))
    cut = joined.withColumn("_left", F.when(F.col("_lines").isNotNull(), left))
    whole = F.col("_left").isNull()
    result = [F.when(whole, F.col("_text")).otherwise(F.array_join("_left", "\n")).alias(name)
              if name == text else column for name, column in zip(names, restored(names))]
    return cut.select(*result, F.when(whole, 0).otherwise(F.size(lines) - F.size("_left")).alias("lines_dropped"))
