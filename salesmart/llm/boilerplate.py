"""Drop the lines that a site repeats on many of its pages.

A line is boilerplate on a site when the share of the site's different pages
that hold it exceeds a ratio. The same line may be boilerplate on one site and content
on another. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import TOKEN
from salesmart.session import stored

MAX_RATIO = 0.1
#: Different pages that must hold a line: fewer may share one by chance, or be two versions of a page.
MIN_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text",
                      max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``site, lines``: per site, the hashes of lines on more than ``max_ratio`` of its pages.

    A line counts once per page, and pages with the same lines count as one, so
    that copies of a text do not make it boilerplate. A line must be on
    ``min_pages`` such pages. Lines without a word never are boilerplate.
    A site's array holds fewer than (mean lines per page) / ``max_ratio`` hashes.
    """
    held = F.array_distinct(F.transform(F.filter(_lines(F.col(text)), lambda x: x.rlike(TOKEN)),
                                        lambda x: F.xxhash64(x)))
    rows = stored(pages.select(F.col(site).alias("site"), held.alias("held")).distinct(), "different_pages")
    frequent = stored(rows.select("site", F.explode("held").alias("line")).groupBy("site", "line")
                      .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_pages), "frequent_lines")
    totals = rows.groupBy(F.col("site").alias("_site")).agg(F.count(F.lit(1)).alias("total"))
    return (frequent.join(totals, F.col("site").eqNullSafe(F.col("_site")))
            .filter(F.col("n") > max_ratio * F.col("total"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines cut from ``text``, and ``dropped_lines``, how many went.

    A page that would lose all its words is left whole: it may be the only one
    with that text, or a copy that a later step has to choose from. A null
    site is a site of its own, a null text stays null. An input column named
    ``dropped_lines`` is replaced.
    """
    found = stored(boilerplate_lines(pages, site, text, max_ratio, min_pages), "boilerplate").select(
        F.col("site").alias("_site"), F.col("lines").alias("_lines"))
    kept = F.filter(_lines(F.col(text)), lambda x: ~F.array_contains("_lines", F.xxhash64(x)))
    return (pages.join(found, F.col(site).eqNullSafe(F.col("_site")), "left")
            .withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
            .withColumn("dropped_lines", F.when(
                F.exists("_kept", lambda x: x.rlike(TOKEN)), F.size(_lines(F.col(text))) - F.size("_kept")).otherwise(0))
            .withColumn(text, F.when(F.col("dropped_lines") == 0, F.col(text)).otherwise(F.array_join("_kept", "\n")))
            .drop("_site", "_lines", "_kept"))


def drop_boilerplate_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    return drop_boilerplate(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "source", "dropped_lines", "text")
