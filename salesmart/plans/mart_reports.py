"""Reports read off the flagship monthly mart: shares, month-over-month, top-k, running sums.

The mart has one row per month and category, so it is small and bounded by
months x categories; its windows partition by month or by category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.money import ratio
from salesmart.plans import marts
from salesmart.plans.marts import SALES_BY_CATEGORY_INNER_SQL


def _flagship(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.sales_by_category_inner_job(spark, source_dir)


def category_share_by_month(mart: DataFrame) -> DataFrame:
    """Each category's share of its month's total sales (NULL month rows left out)."""
    m = mart.filter(F.col("monthly").isNotNull())
    month_total = F.sum("total_sales").over(Window.partitionBy("monthly"))
    return m.select("monthly", "category", "total_sales",
                    ratio("total_sales", month_total).alias("share"))


def _previous_month(monthly: str) -> F.Column:
    return F.date_format(F.add_months(F.to_date(F.concat(F.col(monthly), F.lit("-01"))), -1), "yyyy-MM")


def category_month_over_month(mart: DataFrame) -> DataFrame:
    """Bills against the same category's bills in the calendar month just before."""
    m = mart.filter(F.col("monthly").isNotNull()).select("monthly", "category", "total_bills")
    w = Window.partitionBy("category").orderBy("monthly")
    prev_month = F.lag("monthly").over(w)
    prev_bills = F.lag("total_bills").over(w)
    out = (m.withColumn("_pm", prev_month).withColumn("_pb", prev_bills)
           .withColumn("prev_bills",
                       F.when(F.col("_pm") == _previous_month("monthly"), F.col("_pb")).cast("bigint")))
    growth = F.when(F.col("prev_bills") != 0,
                    (F.col("total_bills") - F.col("prev_bills")).cast("double") / F.col("prev_bills"))
    return out.select("monthly", "category", "total_bills", "prev_bills", growth.alias("growth"))


def top_categories_per_month(mart: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling categories per month, ties broken by category."""
    m = mart.filter(F.col("monthly").isNotNull() & F.col("category").isNotNull()
                    & F.col("total_sales").isNotNull())
    w = Window.partitionBy("monthly").orderBy(F.col("total_sales").desc(), F.col("category").asc())
    return (m.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("monthly", "rank", "category", "total_sales"))


def running_sales_by_category(mart: DataFrame) -> DataFrame:
    """Cumulative sales and bills per category, month by month."""
    m = mart.filter(F.col("monthly").isNotNull())
    w = (Window.partitionBy("category").orderBy("monthly")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.select("monthly", "category",
                    F.sum("total_sales").over(w).alias("cum_sales"),
                    F.sum("total_bills").over(w).cast("bigint").alias("cum_bills"))


def category_share_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_share_by_month(_flagship(spark, source_dir))


def category_month_over_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_month_over_month(_flagship(spark, source_dir))


def top_categories_per_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_categories_per_month(_flagship(spark, source_dir))


def running_sales_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_sales_by_category(_flagship(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CATEGORY_SHARE_BY_MONTH_SQL = f"""
WITH m AS ({SALES_BY_CATEGORY_INNER_SQL})
SELECT monthly, category, total_sales,
       CASE WHEN SUM(total_sales) OVER (PARTITION BY monthly) = 0 THEN NULL
            ELSE total_sales / SUM(total_sales) OVER (PARTITION BY monthly) END AS share
FROM m WHERE monthly IS NOT NULL
"""

CATEGORY_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT monthly, category, total_bills FROM ({SALES_BY_CATEGORY_INNER_SQL}) WHERE monthly IS NOT NULL)
SELECT a.monthly, a.category, a.total_bills, b.total_bills AS prev_bills,
       CASE WHEN b.total_bills IS NULL OR b.total_bills = 0 THEN NULL
            ELSE CAST(a.total_bills - b.total_bills AS DOUBLE) / b.total_bills END AS growth
FROM m a LEFT JOIN m b ON a.category IS NOT DISTINCT FROM b.category
 AND b.monthly = strftime(CAST(a.monthly || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

TOP_CATEGORIES_PER_MONTH_SQL = f"""
WITH m AS (SELECT * FROM ({SALES_BY_CATEGORY_INNER_SQL})
           WHERE monthly IS NOT NULL AND category IS NOT NULL AND total_sales IS NOT NULL),
r AS (SELECT monthly, CAST(row_number() OVER (PARTITION BY monthly ORDER BY total_sales DESC, category) AS INTEGER) AS rank,
             category, total_sales FROM m)
SELECT * FROM r WHERE rank <= 5
"""

RUNNING_SALES_BY_CATEGORY_SQL = f"""
WITH m AS (SELECT * FROM ({SALES_BY_CATEGORY_INNER_SQL}) WHERE monthly IS NOT NULL)
SELECT monthly, category,
       SUM(total_sales) OVER (PARTITION BY category ORDER BY monthly ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_sales,
       CAST(SUM(total_bills) OVER (PARTITION BY category ORDER BY monthly ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_bills
FROM m
"""
