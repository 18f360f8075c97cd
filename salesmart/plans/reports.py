"""Operational reports over orders, lines and payments.

Each report is one declarative plan. Aggregations run partial-then-final, so
a hot product, seller or buyer is combined map-side before any shuffle, and
per-product or per-seller totals are formed before they meet a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.money import ratio, to_cents, zero_cents
from salesmart.functions.timestamps import month_label, parse_timestamp_lenient, to_day
from salesmart.plans.marts import DELIVERED, dim_products
from salesmart.sources.tables import SourceTables


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats (re-sent rows) counted once; NULL equals NULL."""
    return lines.distinct()


def dated_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``purchased`` (NULL when the text is not valid) and ``monthly``."""
    purchased = parse_timestamp_lenient("order_purchase_timestamp")
    return (orders.withColumn("purchased", purchased)
            .withColumn("monthly", month_label("purchased")))


def delivered_dated_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders (status exactly 'delivered') with a valid purchase time."""
    return (dated_orders(orders)
            .filter((F.col("order_status") == DELIVERED) & F.col("purchased").isNotNull()))


# ---------------------------------------------------------------- orders

def delivery_delay_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, late ones, late share and mean delay in days."""
    delivered_at = parse_timestamp_lenient("order_delivered_customer_date")
    estimated = parse_timestamp_lenient("order_estimated_delivery_date")
    d = (delivered_dated_orders(orders)
         .withColumn("delay_days", F.datediff(to_day(delivered_at), to_day(estimated)))
         .filter(delivered_at.isNotNull() & estimated.isNotNull()))
    return (d.groupBy("monthly")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("delay_days") > 0, 1)).alias("late_orders"),
                 F.avg("delay_days").alias("avg_delay_days"))
            .select("monthly", "orders", "late_orders",
                    ratio("late_orders", "orders").alias("late_share"), "avg_delay_days"))


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Orders per purchase month (NULL when invalid) and status exactly as stored."""
    return (dated_orders(orders).groupBy("monthly", "order_status")
            .agg(F.count(F.lit(1)).alias("orders")))


def basket_size_distribution(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How many orders have each (distinct line count, distinct product count)."""
    per_order = (distinct_lines(lines).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count_distinct("product_id").alias("products")))
    return (orders.select("order_id").join(per_order, "order_id", "left")
            .select(F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products"))
            .groupBy("lines", "products").agg(F.count(F.lit(1)).alias("orders")))


def order_payment_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id seen anywhere: what the lines charge, what was paid, and a verdict."""
    charged = (distinct_lines(lines).groupBy("order_id")
               .agg(F.sum(F.coalesce(to_cents("price"), zero_cents())
                          + F.coalesce(to_cents("freight_value"), zero_cents())).alias("charged")))
    paid = (payments.groupBy("order_id")
            .agg(F.coalesce(F.sum(to_cents("payment_value")), zero_cents()).alias("paid")))
    snapshot = orders.select("order_id").distinct().withColumn("in_snapshot", F.lit(True))
    joined = (snapshot.join(charged, "order_id", "full").join(paid, "order_id", "full"))
    diff = F.col("paid") - F.col("charged")
    status = (F.when(F.col("charged").isNotNull() & F.col("paid").isNotNull(),
                     F.when(F.abs(diff) <= F.lit(0.01).cast("decimal(18,2)"), "match").otherwise("mismatch"))
              .when(F.col("paid").isNotNull(), "no_lines")
              .when(F.col("charged").isNotNull(), "no_payments")
              .otherwise("neither"))
    return joined.select(
        "order_id",
        F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"),
        F.col("charged").cast("double").alias("charged"),
        F.col("paid").cast("double").alias("paid"),
        diff.cast("double").alias("diff"),
        status.alias("status"))


def revenue_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly delivered orders, paid orders and revenue with each payment counted once."""
    per_order = (payments.groupBy("order_id")
                 .agg(F.sum(to_cents("payment_value")).alias("paid"),
                      F.count(F.lit(1)).alias("n_payments")))
    d = delivered_dated_orders(orders).select("order_id", "monthly")
    return (d.join(per_order, "order_id", "left").groupBy("monthly")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("n_payments") > 0, 1)).alias("paid_orders"),
                 F.coalesce(F.sum("paid"), zero_cents()).cast("double").alias("revenue")))


# ---------------------------------------------------------------- payments

def payment_type_mix_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments and value per purchase month and payment type, with the month's value share."""
    months = dated_orders(orders).filter(F.col("purchased").isNotNull()).select("order_id", "monthly")
    per = (payments.join(months, "order_id").groupBy("monthly", "payment_type")
           .agg(F.count(F.lit(1)).alias("payments"),
                F.coalesce(F.sum(to_cents("payment_value")), zero_cents()).alias("value_c")))
    month_total = F.sum("value_c").over(Window.partitionBy("monthly"))
    return per.select("monthly", "payment_type", "payments",
                      F.col("value_c").cast("double").alias("value"),
                      ratio("value_c", month_total).alias("share_of_value"))


def installments_distribution(payments: DataFrame) -> DataFrame:
    """Payments, value and mean value at each number of installments."""
    cents = to_cents("payment_value")
    return (payments.groupBy("payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.coalesce(F.sum(cents), zero_cents()).cast("double").alias("value"),
                 ratio(F.sum(cents), F.count(cents)).alias("avg_value")))


# ---------------------------------------------------------------- sellers and products

def delivered_lines(orders: DataFrame, lines: DataFrame, require_time: bool) -> DataFrame:
    """Distinct lines of delivered orders, with the order's ``monthly``."""
    o = dated_orders(orders).filter(F.col("order_status") == DELIVERED)
    if require_time:
        o = o.filter(F.col("purchased").isNotNull())
    return distinct_lines(lines).join(o.select("order_id", "monthly"), "order_id")


def seller_monthly_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller and month: item sales, freight, lines and distinct orders."""
    return (delivered_lines(orders, lines, True).groupBy("seller_id", "monthly")
            .agg(F.sum(to_cents("price")).cast("double").alias("item_sales"),
                 F.coalesce(F.sum(to_cents("freight_value")), zero_cents()).cast("double").alias("freight"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders")))


def _top(df: DataFrame, measure: str, key: str, k: int, columns: list[str]) -> DataFrame:
    """The k best rows by ``measure`` desc then ``key`` asc, with a 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-k merged once, so only
    k rows per partition move; the rank window then sorts k rows.
    """
    top = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), *columns)


def top_sellers(orders: DataFrame, lines: DataFrame, k: int = 100) -> DataFrame:
    """The k sellers with the highest item sales over delivered orders."""
    per = (delivered_lines(orders, lines, False).groupBy("seller_id")
           .agg(F.sum(to_cents("price")).cast("double").alias("item_sales"),
                F.count_distinct("order_id").alias("orders")))
    return _top(per, "item_sales", "seller_id", k, ["seller_id", "item_sales", "orders"])


def top_products_by_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame,
                            translation: DataFrame, k: int = 100) -> DataFrame:
    """The k products with the highest item sales over delivered orders, with English category."""
    per = (delivered_lines(orders, lines, False).groupBy("product_id")
           .agg(F.sum(to_cents("price")).cast("double").alias("item_sales"),
                F.count(F.lit(1)).alias("units")))
    top = _top(per, "item_sales", "product_id", k, ["product_id", "item_sales", "units"])
    dim = dim_products(products, translation, "left").withColumnRenamed(
        "product_category_name_english", "category")
    return (top.join(dim, "product_id", "left")
            .select("rank", "product_id", "category", "item_sales", "units"))


def freight_ratio_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per source category as stored: lines, item sales, freight and freight / sales."""
    per_product = (distinct_lines(lines).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.sum(to_cents("price")).alias("item_c"),
                        F.sum(to_cents("freight_value")).alias("freight_c")))
    cats = products.select("product_id", "product_category_name")
    return (per_product.join(cats, "product_id", "left").groupBy("product_category_name")
            .agg(F.sum("lines").alias("lines"), F.sum("item_c").alias("item_c"),
                 F.sum("freight_c").alias("freight_c"))
            .select("product_category_name", "lines",
                    F.col("item_c").cast("double").alias("item_sales"),
                    F.col("freight_c").cast("double").alias("freight"),
                    ratio("freight_c", "item_c").alias("ratio")))


def seller_delivery_performance(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller and purchase month: delivered orders, late ones, late share and mean delay.

    An order counts once per seller it has lines from. Orders need valid
    purchase, delivered-to-customer and estimated-delivery texts; the delay is
    the delivery date minus the promised date, in days.
    """
    delivered_at = parse_timestamp_lenient("order_delivered_customer_date")
    estimated = parse_timestamp_lenient("order_estimated_delivery_date")
    o = (delivered_dated_orders(orders)
         .filter(delivered_at.isNotNull() & estimated.isNotNull())
         .select("order_id", "monthly",
                 F.datediff(to_day(delivered_at), to_day(estimated)).alias("delay_days")))
    sellers = (lines.filter(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct())
    per = sellers.join(o, "order_id")
    return (per.groupBy("seller_id", "monthly")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("delay_days") > 0, 1)).alias("late_orders"),
                 F.avg("delay_days").alias("avg_delay_days"))
            .select("seller_id", "monthly", "orders", "late_orders",
                    ratio("late_orders", "orders").alias("late_share"), "avg_delay_days"))


def category_price_bands(orders: DataFrame, lines: DataFrame, products: DataFrame,
                         translation: DataFrame) -> DataFrame:
    """Delivered lines and their sales per English category and price band.

    Lines are summed per product and band before they meet the catalogue. A
    NULL or negative price has no band.
    """
    price = F.col("price")
    band = (F.when(price < 0, None).when(price < 100, "0-100").when(price < 200, "100-200")
            .when(price < 300, "200-300").when(price >= 300, "300+"))
    delivered = orders.filter(F.col("order_status") == DELIVERED).select("order_id")
    per_product = (distinct_lines(lines).join(delivered, "order_id", "left_semi")
                   .select("product_id", to_cents("price").alias("price"))
                   .groupBy("product_id", band.alias("price_band"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price")))
    return (per_product.join(dim_products(products, translation, "inner"), "product_id")
            .groupBy(F.col("product_category_name_english").alias("category"), "price_band")
            .agg(F.sum("n").alias("lines"), F.coalesce(F.sum("price"), zero_cents()).cast("double").alias("item_sales")))


# ---------------------------------------------------------------- jobs

def delivery_delay_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_delay_by_month(SourceTables(spark, source_dir).orders)


def order_status_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_by_month(SourceTables(spark, source_dir).orders)


def basket_size_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return basket_size_distribution(t.orders, t.lines)


def order_payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return order_payment_reconciliation(t.orders, t.lines, t.payments)


def revenue_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return revenue_by_month(t.orders, t.payments)


def payment_type_mix_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return payment_type_mix_by_month(t.orders, t.payments)


def installments_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return installments_distribution(SourceTables(spark, source_dir).payments)


def seller_monthly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return seller_monthly_sales(t.orders, t.lines)


def top_sellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return top_sellers(t.orders, t.lines)


def top_products_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return top_products_by_revenue(t.orders, t.lines, t.products, t.translation)


def seller_delivery_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return seller_delivery_performance(t.orders, t.lines)


def freight_ratio_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return freight_ratio_by_category(t.lines, t.products)


def category_price_bands_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return category_price_bands(t.orders, t.lines, t.products, t.translation)


# ---------------------------------------------------------------- reference SQL (DuckDB)

#: DuckDB expression for a valid purchase time (NULL otherwise).
def duck_ts(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


_P = duck_ts("order_purchase_timestamp")
_CENTS = "CAST({} AS DECIMAL(18,2))"

DELIVERY_DELAY_BY_MONTH_SQL = f"""
WITH d AS (
  SELECT strftime({_P}, '%Y-%m') AS monthly,
         date_diff('day', CAST({duck_ts('order_estimated_delivery_date')} AS DATE),
                          CAST({duck_ts('order_delivered_customer_date')} AS DATE)) AS delay_days
  FROM shop_orders
  WHERE order_status = 'delivered' AND {_P} IS NOT NULL
    AND {duck_ts('order_delivered_customer_date')} IS NOT NULL
    AND {duck_ts('order_estimated_delivery_date')} IS NOT NULL
)
SELECT monthly, COUNT(*) AS orders, COUNT(*) FILTER (WHERE delay_days > 0) AS late_orders,
       CAST(COUNT(*) FILTER (WHERE delay_days > 0) AS DOUBLE) / COUNT(*) AS late_share,
       AVG(delay_days) AS avg_delay_days
FROM d GROUP BY monthly
"""

ORDER_STATUS_BY_MONTH_SQL = f"""
SELECT strftime({_P}, '%Y-%m') AS monthly, order_status, COUNT(*) AS orders
FROM shop_orders GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
per AS (SELECT order_id, COUNT(*) AS lines, COUNT(DISTINCT product_id) AS products FROM l GROUP BY 1)
SELECT CAST(COALESCE(per.lines, 0) AS BIGINT) AS lines, CAST(COALESCE(per.products, 0) AS BIGINT) AS products,
       COUNT(*) AS orders
FROM shop_orders o LEFT JOIN per ON o.order_id = per.order_id
GROUP BY 1, 2
"""

ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT order_id, SUM(COALESCE({_CENTS.format('price')}, 0) + COALESCE({_CENTS.format('freight_value')}, 0)) AS charged
      FROM l GROUP BY 1),
p AS (SELECT order_id, COALESCE(SUM({_CENTS.format('payment_value')}), 0) AS paid FROM order_payments GROUP BY 1),
s AS (SELECT DISTINCT order_id FROM shop_orders),
ids AS (SELECT order_id FROM s UNION SELECT order_id FROM c UNION SELECT order_id FROM p)
SELECT ids.order_id, s.order_id IS NOT NULL AS in_snapshot,
       CAST(c.charged AS DOUBLE) AS charged, CAST(p.paid AS DOUBLE) AS paid,
       CAST(p.paid - c.charged AS DOUBLE) AS diff,
       CASE WHEN c.charged IS NOT NULL AND p.paid IS NOT NULL THEN
              CASE WHEN abs(p.paid - c.charged) <= 0.01 THEN 'match' ELSE 'mismatch' END
            WHEN p.paid IS NOT NULL THEN 'no_lines'
            WHEN c.charged IS NOT NULL THEN 'no_payments'
            ELSE 'neither' END AS status
FROM ids LEFT JOIN s ON ids.order_id = s.order_id
LEFT JOIN c ON ids.order_id = c.order_id LEFT JOIN p ON ids.order_id = p.order_id
"""

REVENUE_BY_MONTH_SQL = f"""
WITH per AS (SELECT order_id, SUM({_CENTS.format('payment_value')}) AS paid, COUNT(*) AS n
             FROM order_payments GROUP BY 1),
d AS (SELECT order_id, strftime({_P}, '%Y-%m') AS monthly FROM shop_orders
      WHERE order_status = 'delivered' AND {_P} IS NOT NULL)
SELECT monthly, COUNT(*) AS orders, COUNT(*) FILTER (WHERE per.n > 0) AS paid_orders,
       CAST(COALESCE(SUM(per.paid), 0) AS DOUBLE) AS revenue
FROM d LEFT JOIN per ON d.order_id = per.order_id GROUP BY monthly
"""

PAYMENT_TYPE_MIX_BY_MONTH_SQL = f"""
WITH m AS (SELECT order_id, strftime({_P}, '%Y-%m') AS monthly FROM shop_orders WHERE {_P} IS NOT NULL),
per AS (SELECT monthly, payment_type, COUNT(*) AS payments,
               COALESCE(SUM({_CENTS.format('payment_value')}), 0) AS v
        FROM order_payments p JOIN m ON p.order_id = m.order_id GROUP BY 1, 2)
SELECT monthly, payment_type, payments, CAST(v AS DOUBLE) AS value,
       CASE WHEN SUM(v) OVER (PARTITION BY monthly) = 0 THEN NULL
            ELSE CAST(v AS DOUBLE) / CAST(SUM(v) OVER (PARTITION BY monthly) AS DOUBLE) END AS share_of_value
FROM per
"""

INSTALLMENTS_DISTRIBUTION_SQL = f"""
SELECT payment_installments, COUNT(*) AS payments,
       CAST(COALESCE(SUM({_CENTS.format('payment_value')}), 0) AS DOUBLE) AS value,
       CASE WHEN COUNT(payment_value) = 0 THEN NULL
            ELSE CAST(SUM({_CENTS.format('payment_value')}) AS DOUBLE) / COUNT(payment_value) END AS avg_value
FROM order_payments GROUP BY 1
"""

_DELIVERED_LINES = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
dl AS (SELECT l.*, strftime({p}, '%Y-%m') AS monthly, {p} AS purchased
       FROM l JOIN shop_orders o ON l.order_id = o.order_id WHERE o.order_status = 'delivered')
"""

SELLER_MONTHLY_SALES_SQL = _DELIVERED_LINES.format(p=_P.replace("order_purchase_timestamp", "o.order_purchase_timestamp")) + f"""
SELECT seller_id, monthly, CAST(SUM({_CENTS.format('price')}) AS DOUBLE) AS item_sales,
       CAST(COALESCE(SUM({_CENTS.format('freight_value')}), 0) AS DOUBLE) AS freight,
       COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders
FROM dl WHERE purchased IS NOT NULL GROUP BY 1, 2
"""

TOP_SELLERS_SQL = _DELIVERED_LINES.format(p=_P.replace("order_purchase_timestamp", "o.order_purchase_timestamp")) + f"""
, per AS (SELECT seller_id, CAST(SUM({_CENTS.format('price')}) AS DOUBLE) AS item_sales,
                 COUNT(DISTINCT order_id) AS orders FROM dl GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY item_sales DESC NULLS LAST, seller_id) AS INTEGER) AS rank,
         seller_id, item_sales, orders FROM per) WHERE rank <= 100
"""

TOP_PRODUCTS_BY_REVENUE_SQL = _DELIVERED_LINES.format(p=_P.replace("order_purchase_timestamp", "o.order_purchase_timestamp")) + f"""
, per AS (SELECT product_id, CAST(SUM({_CENTS.format('price')}) AS DOUBLE) AS item_sales,
                 COUNT(*) AS units FROM dl GROUP BY 1),
top AS (SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY item_sales DESC NULLS LAST, product_id) AS INTEGER) AS rank,
         product_id, item_sales, units FROM per) WHERE rank <= 100)
SELECT top.rank, top.product_id, t.product_category_name_english AS category, top.item_sales, top.units
FROM top LEFT JOIN products p ON top.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

FREIGHT_RATIO_BY_CATEGORY_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT p.product_category_name, COUNT(*) AS lines,
       CAST(SUM({_CENTS.format('l.price')}) AS DOUBLE) AS item_sales,
       CAST(SUM({_CENTS.format('l.freight_value')}) AS DOUBLE) AS freight,
       CASE WHEN SUM({_CENTS.format('l.price')}) = 0 THEN NULL
            ELSE CAST(SUM({_CENTS.format('l.freight_value')}) AS DOUBLE) / CAST(SUM({_CENTS.format('l.price')}) AS DOUBLE) END AS ratio
FROM l LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY 1
"""

SELLER_DELIVERY_PERFORMANCE_SQL = f"""
WITH d AS (
  SELECT order_id, strftime({_P}, '%Y-%m') AS monthly,
         date_diff('day', CAST({duck_ts('order_estimated_delivery_date')} AS DATE),
                          CAST({duck_ts('order_delivered_customer_date')} AS DATE)) AS delay_days
  FROM shop_orders
  WHERE order_status = 'delivered' AND {_P} IS NOT NULL
    AND {duck_ts('order_delivered_customer_date')} IS NOT NULL
    AND {duck_ts('order_estimated_delivery_date')} IS NOT NULL),
s AS (SELECT DISTINCT order_id, seller_id FROM order_lines WHERE seller_id IS NOT NULL)
SELECT s.seller_id, d.monthly, COUNT(*) AS orders, COUNT(*) FILTER (WHERE delay_days > 0) AS late_orders,
       CAST(COUNT(*) FILTER (WHERE delay_days > 0) AS DOUBLE) / COUNT(*) AS late_share,
       AVG(delay_days) AS avg_delay_days
FROM s JOIN d ON s.order_id = d.order_id GROUP BY 1, 2
"""

CATEGORY_PRICE_BANDS_SQL = """
WITH l AS (SELECT product_id, CAST(price AS DECIMAL(18,2)) AS price FROM (SELECT DISTINCT * FROM order_lines)
           WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered'))
SELECT t.product_category_name_english AS category,
       CASE WHEN price < 0 THEN NULL WHEN price < 100 THEN '0-100' WHEN price < 200 THEN '100-200'
            WHEN price < 300 THEN '200-300' WHEN price >= 300 THEN '300+' END AS price_band,
       COUNT(*) AS lines, CAST(COALESCE(SUM(price), 0) AS DOUBLE) AS item_sales
FROM l JOIN products p ON l.product_id = p.product_id
JOIN category_translation t ON p.product_category_name = t.product_category_name GROUP BY 1, 2
"""
