"""Drop the lines that a site repeats on many of its pages.

Menus, notices and slogans are boilerplate relative to their site: the measure of a
line is the number of the site's pages that contain it, divided by the number of all
pages of the site.  Copies of one page count as one page, so that a page does not
become boilerplate by being delivered many times.

Only hashes of lines are shuffled, first combined within each task.  The lines to
drop are few for each site: with a ratio ``r`` at most the average number of lines on
a page divided by ``r``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.llm.storage import materialise, unused_name
from tradepanel.sources.tables import read_table

#: Share of a site's pages from which on a line counts as boilerplate.
MAX_RATIO = 0.01
#: Pages that must contain a line in any case, so that small sites keep their texts.
MIN_PAGES = 3


def line_key(line: Column) -> Column:
    """What makes two lines equal: their text without surrounding blanks."""
    return F.xxhash64(F.trim(line))


def boilerplate(
    docs: DataFrame, site_col: str = "source", text_col: str = "text",
    max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``(site, line, n_pages, ratio)``: hashes of the lines on over ``max_ratio`` of a site's pages."""
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda line: F.trim(line) != "")
    pages = (
        docs.where(F.col(text_col).isNotNull())
        .select(
            F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
            F.xxhash64(text_col).alias("page"),
            F.array_distinct(F.transform(lines, line_key)).alias("lines"),
        )
        .groupBy("site", "page")
        .agg(F.first("lines").alias("lines"))
    )
    pages = materialise(pages, "site-pages")
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("all_pages"))
    counts = (
        pages.select("site", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("n_pages"))
        .where(F.col("n_pages") >= min_pages)
    )
    return (
        counts.join(totals, "site")
        .withColumn("ratio", F.col("n_pages") / F.col("all_pages"))
        .where(F.col("ratio") > max_ratio)
        .drop("all_pages")
    )


def drop_boilerplate(
    docs: DataFrame, site_col: str = "source", text_col: str = "text",
    max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES, dropped_col: str = "dropped_lines",
) -> DataFrame:
    """``docs`` with boilerplate lines cut out of the text, and ``dropped_col``, their number.

    Every row stays, also one of which no line is left.  Blank lines stay where they
    are.  Missing texts stay missing with no dropped lines; rows without a site form a
    site of their own.  An existing column ``dropped_col`` is replaced.
    """
    found = boilerplate(docs, site_col, text_col, max_ratio, min_pages)
    site, drop, kept = (unused_name(docs, name) for name in ("site", "drop", "kept"))
    per_site = materialise(found.groupBy(F.col("site").alias(site)).agg(F.collect_set("line").alias(drop)), "site-boilerplate")
    lines = F.split(F.col(text_col), "\n")
    joined = docs.join(per_site, F.coalesce(docs[site_col].cast("string"), F.lit("")) == F.col(site), "left")
    left = F.filter(lines, lambda line: ~F.array_contains(drop, line_key(line)))
    cut = joined.withColumn(kept, F.when(F.col(drop).isNotNull(), left))
    dropped = F.size(lines) - F.when(F.col(kept).isNotNull(), F.size(kept))
    texts = {text_col: F.coalesce(F.array_join(kept, "\n"), F.col(text_col))}
    return cut.select(
        *[texts.get(c, F.col(c)).alias(c) for c in docs.columns if c != dropped_col],
        F.coalesce(dropped, F.lit(0)).alias(dropped_col),
    )


def drop_boilerplate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` without the lines that their source repeats."""
    documents = read_table(spark, tables_dir, "documents", ("doc_id", "text", "source"))
    return drop_boilerplate(documents.select("doc_id", "source", "text"))
