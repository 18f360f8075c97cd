"""Product dimension, sales fact and the monthly sales-by-category marts.

Two rule sets exist and give different answers on purpose:

* ``inner`` (SQL rules): inner joins; an all-NULL sum is NULL; a NULL month or
  English category stays a group. This is the flagship mart.
* ``left`` (dataframe rules): left joins; an unpaid order adds a bill and zero
  sales; rows whose day, product or English name is NULL are dropped before
  grouping; output ordered by month and category.

In both, items and payments join on ``order_id`` alone, so an order with n
lines of a product and m payments contributes its whole payment total n times
to that product, and ``total_bills`` adds up per-product distinct order counts.
Both over-counts are the mart's definition, not accidents.

The marts do not materialise that n x m fan-out: payments are first summed per
order and every line then carries its order's total, which gives the same
exact-cents sums with one row per line. Orders, lines and payment totals are
all hash-partitioned on ``order_id``, so the three-way join and the per-order
distinct count share one shuffle per input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.classify import DEFAULT_THRESHOLDS, volume_class
from salesmart.functions.money import CENTS_TYPE, ratio, to_cents
from salesmart.functions.timestamps import month_label, parse_timestamp_strict, to_day
from salesmart.sources.tables import SourceTables

DELIVERED = "delivered"

FACT_COLUMNS = ("order_id", "customer_id", "order_purchase_timestamp", "product_id",
                "payment_value", "order_status")


def month_range(first: str, last: str) -> list[str]:
    """All ``YYYY-MM`` labels from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


#: Months of the bills pivot: October 2016 to August 2018.
DEFAULT_PIVOT_MONTHS = tuple(month_range("2016-10", "2018-08"))


# ---------------------------------------------------------------- dimension

def dim_products(products: DataFrame, translation: DataFrame, how: str = "inner") -> DataFrame:
    """``product_id, product_category_name_english``.

    The category must equal a lookup entry exactly (case, spaces and Unicode
    form matter; NULL never matches). ``inner`` keeps matched products only,
    ``left`` keeps every product with a NULL name when unmatched. The lookup
    is a fixed-size seed, so the planner broadcasts it by its size statistics.
    """
    if how not in ("inner", "left"):
        raise ValueError(how)
    t = translation.select("product_category_name", "product_category_name_english")
    return (products.select("product_id", "product_category_name")
            .join(t, "product_category_name", how)
            .select("product_id", "product_category_name_english"))


# ---------------------------------------------------------------- fact

def fact_sales(orders: DataFrame, lines: DataFrame, payments: DataFrame, how: str = "inner") -> DataFrame:
    """One row per order x line x payment (``inner``), or per order kept whole (``left``).

    ``left`` keeps every order: n lines and m payments give n x max(m, 1)
    rows, or max(m, 1) rows with a NULL product when there is no line.
    ``payment_value`` is rounded to cents.
    """
    if how not in ("inner", "left"):
        raise ValueError(how)
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_status")
    li = lines.select("order_id", "product_id")
    p = payments.select("order_id", to_cents("payment_value").alias("payment_value"))
    return o.join(li, "order_id", how).join(p, "order_id", how).select(*FACT_COLUMNS)


def _order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: the exact sum of its payments in cents (NULL when all are NULL)."""
    return payments.groupBy("order_id").agg(F.sum(to_cents("payment_value")).alias("paid"))


def daily_product_sales(orders: DataFrame, lines: DataFrame, payments: DataFrame,
                        how: str = "inner") -> DataFrame:
    """``daily, product_id, sales (decimal), bills`` over delivered orders.

    Equal to grouping the delivered rows of ``fact_sales(how)`` by day and
    product: sales is the sum of payment_value and bills the distinct orders.
    ``inner`` keeps an all-NULL sum NULL; ``left`` counts it as 0 and drops
    rows whose day or product is NULL.
    """
    delivered = orders.filter(F.col("order_status") == DELIVERED).select(
        "order_id", "order_purchase_timestamp")
    li = lines.select("order_id", "product_id")
    paid = _order_payment_totals(payments)
    if how == "inner":
        rows = delivered.join(li, "order_id").join(paid, "order_id")
        rows = rows.withColumn("daily", to_day(parse_timestamp_strict(
            "order_purchase_timestamp", "order_purchase_timestamp")))
        sales = F.sum("paid")
    elif how == "left":
        delivered = delivered.withColumn("daily", to_day(parse_timestamp_strict(
            "order_purchase_timestamp", "order_purchase_timestamp")))
        rows = (delivered.join(li, "order_id").join(paid, "order_id", "left")
                .filter(F.col("daily").isNotNull() & F.col("product_id").isNotNull()))
        sales = F.coalesce(F.sum("paid"), F.lit(0).cast(CENTS_TYPE))
    else:
        raise ValueError(how)
    return rows.groupBy("daily", "product_id").agg(
        sales.alias("sales"), F.count_distinct("order_id").alias("bills"))


# ---------------------------------------------------------------- marts

def sales_by_category_inner(orders: DataFrame, lines: DataFrame, payments: DataFrame,
                            products: DataFrame, translation: DataFrame) -> DataFrame:
    """The flagship mart: ``monthly, category, total_sales, total_bills, values_per_bills``."""
    daily = daily_product_sales(orders, lines, payments, "inner")
    dim = dim_products(products, translation, "inner")
    return (daily.join(dim, "product_id")
            .groupBy(month_label("daily").alias("monthly"),
                     F.col("product_category_name_english").alias("category"))
            .agg(F.sum("sales").cast("double").alias("total_sales"),
                 F.sum("bills").cast("bigint").alias("total_bills"))
            .withColumn("values_per_bills", ratio("total_sales", "total_bills")))


def sales_by_category_left(orders: DataFrame, lines: DataFrame, payments: DataFrame,
                           products: DataFrame, translation: DataFrame) -> DataFrame:
    """The dataframe-rules mart, ordered by ``monthly, product_category_name_english``."""
    daily = daily_product_sales(orders, lines, payments, "left")
    dim = dim_products(products, translation, "left")
    return (daily.join(dim, "product_id", "left")
            .filter(F.col("product_category_name_english").isNotNull())
            .groupBy(month_label("daily").alias("monthly"), "product_category_name_english")
            .agg(F.sum("sales").cast("double").alias("total_sales"),
                 F.sum("bills").cast("bigint").alias("total_bills"))
            .withColumn("values_per_bills", ratio("total_sales", "total_bills"))
            .orderBy("monthly", "product_category_name_english"))


def with_volume_class(mart: DataFrame, thresholds: tuple[int, int, int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """The mart plus ``class`` A-D from ``total_bills``."""
    return mart.withColumn("class", volume_class("total_bills", thresholds))


def bills_pivot_by_month(mart: DataFrame, months: Sequence[str] = DEFAULT_PIVOT_MONTHS) -> DataFrame:
    """``category`` plus one bigint column of summed bills per listed month.

    Months outside the list are ignored but their category keeps a row;
    empty cells are 0. Passing the list avoids a job to discover the values.
    """
    months = list(months)
    pivot = mart.groupBy("category").pivot("monthly", months).agg(F.sum("total_bills"))
    return pivot.select("category", *[F.coalesce(F.col(f"`{m}`"), F.lit(0)).cast("bigint").alias(m)
                                      for m in months])


# ---------------------------------------------------------------- jobs over a source folder

def _inputs(spark: SparkSession, source_dir: str):
    t = SourceTables(spark, source_dir)
    return t.orders, t.lines, t.payments, t.products, t.translation


def dim_products_inner_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return dim_products(t.products, t.translation, "inner")


def dim_products_left_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return dim_products(t.products, t.translation, "left")


def fact_sales_inner_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return fact_sales(t.orders, t.lines, t.payments, "inner")


def fact_sales_left_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return fact_sales(t.orders, t.lines, t.payments, "left")


def sales_by_category_inner_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_category_inner(*_inputs(spark, source_dir))


def sales_by_category_left_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_category_left(*_inputs(spark, source_dir))


def sales_by_category_classed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_volume_class(sales_by_category_inner(*_inputs(spark, source_dir)))


def bills_pivot_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bills_pivot_by_month(sales_by_category_inner(*_inputs(spark, source_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DUCK_DAY = ("CAST(CASE WHEN {c} IS NULL OR {c} = '' THEN NULL "
             "ELSE strptime({c}, '%Y-%m-%d %H:%M:%S') END AS DATE)")

DIM_PRODUCTS_INNER_SQL = """
SELECT p.product_id, t.product_category_name_english
FROM products p JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

DIM_PRODUCTS_LEFT_SQL = """
SELECT p.product_id, t.product_category_name_english
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

FACT_SALES_INNER_SQL = """
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, l.product_id,
       CAST(p.payment_value AS DECIMAL(18,2)) AS payment_value, o.order_status
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
JOIN order_payments p ON o.order_id = p.order_id
"""

FACT_SALES_LEFT_SQL = """
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, l.product_id,
       CAST(p.payment_value AS DECIMAL(18,2)) AS payment_value, o.order_status
FROM shop_orders o LEFT JOIN order_lines l ON o.order_id = l.order_id
LEFT JOIN order_payments p ON o.order_id = p.order_id
"""

SALES_BY_CATEGORY_INNER_SQL = f"""
WITH fact AS ({FACT_SALES_INNER_SQL}),
dim AS ({DIM_PRODUCTS_INNER_SQL}),
daily AS (
  SELECT {_DUCK_DAY.format(c='order_purchase_timestamp')} AS daily, product_id,
         SUM(payment_value) AS sales, COUNT(DISTINCT order_id) AS bills
  FROM fact WHERE order_status = 'delivered' GROUP BY 1, 2
)
SELECT strftime(d.daily, '%Y-%m') AS monthly, dim.product_category_name_english AS category,
       CAST(SUM(d.sales) AS DOUBLE) AS total_sales, CAST(SUM(d.bills) AS BIGINT) AS total_bills,
       CAST(SUM(d.sales) AS DOUBLE) / CAST(SUM(d.bills) AS DOUBLE) AS values_per_bills
FROM daily d JOIN dim ON d.product_id = dim.product_id
GROUP BY 1, 2
"""

SALES_BY_CATEGORY_LEFT_SQL = f"""
WITH fact AS ({FACT_SALES_LEFT_SQL}),
dim AS ({DIM_PRODUCTS_LEFT_SQL}),
daily AS (
  SELECT {_DUCK_DAY.format(c='order_purchase_timestamp')} AS daily, product_id,
         COALESCE(SUM(payment_value), 0) AS sales, COUNT(DISTINCT order_id) AS bills
  FROM fact WHERE order_status = 'delivered'
  GROUP BY 1, 2
  HAVING daily IS NOT NULL AND product_id IS NOT NULL
)
SELECT strftime(d.daily, '%Y-%m') AS monthly, dim.product_category_name_english,
       CAST(SUM(d.sales) AS DOUBLE) AS total_sales, CAST(SUM(d.bills) AS BIGINT) AS total_bills,
       CAST(SUM(d.sales) AS DOUBLE) / CAST(SUM(d.bills) AS DOUBLE) AS values_per_bills
FROM daily d LEFT JOIN dim ON d.product_id = dim.product_id
WHERE dim.product_category_name_english IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
"""

SALES_BY_CATEGORY_CLASSED_SQL = f"""
SELECT *, CASE WHEN total_bills >= 0 AND total_bills < 100 THEN 'D'
               WHEN total_bills >= 100 AND total_bills < 200 THEN 'C'
               WHEN total_bills >= 200 AND total_bills < 300 THEN 'B'
               ELSE 'A' END AS class
FROM ({SALES_BY_CATEGORY_INNER_SQL})
"""


def bills_pivot_sql(months: Sequence[str] = DEFAULT_PIVOT_MONTHS) -> str:
    cells = ",\n       ".join(
        f"CAST(COALESCE(SUM(CASE WHEN monthly = '{m}' THEN total_bills END), 0) AS BIGINT) AS \"{m}\""
        for m in months)
    return f"SELECT category,\n       {cells}\nFROM ({SALES_BY_CATEGORY_INNER_SQL})\nGROUP BY category"


BILLS_PIVOT_BY_MONTH_SQL = bills_pivot_sql()
