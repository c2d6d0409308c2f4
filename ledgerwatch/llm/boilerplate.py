"""Lines that many pages of one site share, and pages without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import new_run_dir

#: A line is boilerplate if several pages of its site have it, and more than this share of them.
RATIO = 0.3
#: A table of sites up to this size goes to every task; a larger one is joined by shuffling.
BROADCAST_BYTES = 16_000_000

_HIDDEN = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>|<!--.*?-->"
_BLOCK_NAME = r"/?(?:address|article|aside|blockquote|body|br|div|dd|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b"
_BLOCK = rf"(?i)<{_BLOCK_NAME}[^>]*>|\n"
#: A `<` before anything else, such as a space or digit, is text.
_INLINE = rf"(?i)<(?!{_BLOCK_NAME})[a-z/!?][^>]*>"


def text_lines(html: Column) -> Column:
    """The visible lines of a page, trimmed: one for each block element or line break, without blank ones."""
    # Inline tags go first: an unclosed one then ends with the next tag, not paragraphs later.
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _HIDDEN, ""), _INLINE, ""), _BLOCK, "\n")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def host(url: Column) -> Column:
    """The lower-case host of a URL, without user or port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def remove_boilerplate(pages: DataFrame, ratio: float = RATIO) -> DataFrame:
    """(page_id, host, n_lines, n_dropped, text) for each row of `pages` (page_id, url, html).

    A line is dropped if two or more pages of its host have it, and more than
    `ratio` of them; lines are known by a 64-bit hash. text joins the others with
    line breaks. A page counts once for a line that it repeats, and rows that
    repeat one page_id are not two pages. Null html has no lines; pages without a
    host are a site of their own.
    """
    spark, run = pages.sparkSession, new_run_dir(pages.sparkSession, "boilerplate")
    # Pages without an id are told apart by their html.
    page = F.when(F.col("page_id").isNull(), F.xxhash64("html")).otherwise(F.xxhash64("page_id")).alias("page")
    rows = pages.select("page_id", page, host(F.col("url")).alias("host"), text_lines(F.coalesce("html", F.lit(""))).alias("lines"))
    marks = rows.select("host", "page", F.explode(F.concat(F.array(F.lit(None).cast("long")), F.array_distinct(
        F.transform("lines", lambda line: F.xxhash64(line))))).alias("line"))
    # The null line stands for the page itself, so one aggregation counts both.
    counts = marks.groupBy("host", "line").agg(F.count_distinct("page").alias("count")).where("line IS NULL OR count > 1")
    counts.write.parquet(f"{run}/counts")
    counts = spark.read.parquet(f"{run}/counts")
    totals = counts.where("line IS NULL").select("host", F.col("count").alias("pages"))
    # At most the lines of an average page divided by the ratio, for each host.
    common = (counts.where("line IS NOT NULL").join(totals, "host").where(F.col("count") > ratio * F.col("pages"))
              .groupBy("host").agg(F.collect_list("line").alias("common")))
    common.write.parquet(f"{run}/common")
    common = spark.read.parquet(f"{run}/common")
    size = common.agg(F.sum(F.size("common") * 8 + F.octet_length("host") + 32)).first()[0] or 0
    rows = rows.join(F.broadcast(common) if size <= BROADCAST_BYTES else common, "host", "left")
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line))))
    return rows.withColumn("kept", kept).select(
        "page_id", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
