"""Boilerplate lines: lines that a large share of a host's pages contain.

Everything here is DataFrame expressions. Only 16-byte keys of lines are
shuffled; the texts themselves stay where they are read as long as the lists of
boilerplate lines are small enough for Spark to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line on more than this share of a host's pages is boilerplate: menus and footers
# reach it, headings and set phrases that some unrelated pages share don't ...
MAX_SHARE = 0.05
# ... if it stands on this many pages at least: few pages say little of a host.
MIN_PAGES = 5
# Pages that have this share of their lines in common with others are near copies.
COPY_SHARE = 0.8


def _line_key(line: Column) -> Column:
    """128 bits of the trimmed line."""
    return F.unhex(F.md5(F.trim(line)))


def _frequent_lines(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """``host, lines``: the lines on many of each host's distinct ``page`` values."""
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("pages")) \
        .withColumnRenamed("host", "total_host")
    found = pages.select("host", "page", F.explode("lines").alias("line")) \
        .groupBy("host", "line").agg(F.count_distinct("page").alias("on_pages")) \
        .where(F.col("on_pages") >= min_pages)
    return found.join(totals, F.col("host").eqNullSafe(F.col("total_host"))) \
        .where(F.col("on_pages") > max_share * F.col("pages")) \
        .groupBy("host").agg(F.collect_set("line").alias("lines"))


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text",
                      max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host, lines``: the keys of each host's boilerplate lines.

    Pages of one host with equal texts count as one page, and so do near copies:
    pages with the same frequent lines, which make up four fifths of each. So a page
    that is copied many times, with changes or without, doesn't turn its own lines
    into boilerplate. A line must be frequent by both counts, of distinct texts and
    of such groups. Blank lines are none. A null host is a host of its own. The
    lists are short: at most the average number of lines of the host's pages,
    divided by ``max_share``.
    """
    pages = docs.where(F.length(text) > 0).select(
        F.col(host).alias("host"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    pages = pages.select("host", "page", F.array_distinct(F.transform(lines, _line_key)).alias("lines"))
    frequent = _frequent_lines(pages, max_share, min_pages).toDF("frequent_host", "frequent")
    # Copies that differ here and there still have the same smallest key among the
    # frequent lines, but for the few that lack just this line.
    shared = F.array_intersect("lines", "frequent")
    group = F.when(F.size(shared) >= COPY_SHARE * F.size("lines"), F.xxhash64(F.array_min(shared))) \
        .otherwise(F.col("page"))
    groups = pages.join(frequent, F.col("host").eqNullSafe(F.col("frequent_host"))) \
        .select("host", group.alias("page"), shared.alias("lines"))
    return _frequent_lines(groups, max_share, min_pages)


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text",
                     max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES,
                     dropped: str | None = None) -> DataFrame:
    """The rows of ``docs`` with boilerplate lines taken out of their texts.

    Every row stays, also one that has no line left (its text is then empty),
    and so do all columns; a null text stays null. ``dropped`` names a further
    column for the number of lines taken out.
    """
    # Longer than any column of ``docs``, so no name can clash.
    prefix = "_" * max(map(len, docs.columns))
    owner, listed = f"{prefix}_host", f"{prefix}_lines"
    lists = boilerplate_lines(docs, host, text, max_share, min_pages).toDF(owner, listed)
    joined = docs.join(lists, F.col(host).eqNullSafe(F.col(owner)), "left")
    kept = F.filter(F.split(text, "\n"),
                    lambda line: ~F.array_contains(listed, _line_key(line)))
    cleaned = F.when(F.col(listed).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    columns = [cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    if dropped:
        count = F.size(F.split(text, "\n")) - F.size(kept)
        columns.append(F.when(F.col(listed).isNotNull() & F.col(text).isNotNull(), count)
                       .otherwise(0).alias(dropped))
    return joined.select(columns)
