"""Remove lines that many pages of one site share, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.llm.storage import read_table

# A line is boilerplate when more than this share of its site's pages hold it,
BOILERPLATE_RATIO = 0.05
# and at least this many different pages do: a line of a single page is not shared.
LEAST_PAGES = 2
# Each site's pages meet its boilerplate in this many parts, so that one site with most pages doesn't fill one task.
SITE_PARTS = 64


def line_hash(line):
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The boilerplate line hashes of each site, as one array.

    Pages with equal text count once, so copies of a page don't make its lines
    boilerplate.  A site has at most (lines per page / ratio) such lines.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    pages = docs.select("site", F.xxhash64("text").alias("page"), F.array_distinct(F.transform(lines, line_hash)).alias("lines"))
    pages = pages.groupBy("site", "page").agg(F.first("lines").alias("lines"))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("held_by"))
    return (
        counts.filter(F.col("held_by") >= least_pages)
        .join(totals, "site")
        .filter(F.col("held_by") > ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    docs: DataFrame,
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = LEAST_PAGES,
    site_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with the boilerplate lines of each site taken out of the texts.

    Every other column and row stays.  Lines are compared without surrounding
    blanks; blank lines stay.  Null sites form one site of their own, null
    texts stay null.
    """
    site = F.coalesce(F.concat(F.lit("="), F.col(site_column).cast("string")), F.lit(""))
    found = boilerplate_lines(docs.select(site.alias("site"), F.col(text_column).alias("text")), ratio, least_pages)
    parts = F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))).alias("_boilerplate_part")
    found = found.select(F.col("site").alias("_boilerplate_site"), F.col("boilerplate").alias("_boilerplate"), parts)
    part = F.pmod(F.xxhash64(text_column), F.lit(SITE_PARTS))
    kept = F.filter(F.split(text_column, "\n"), lambda line: ~F.array_contains("_boilerplate", line_hash(line)))
    text = F.when(F.col("_boilerplate").isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(found, (site == F.col("_boilerplate_site")) & (part == F.col("_boilerplate_part")), "left")
    return joined.withColumn(text_column, text).select(docs.columns)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` without its sources' boilerplate lines."""
    return drop_boilerplate(read_table(spark, data_dir, "documents"))
