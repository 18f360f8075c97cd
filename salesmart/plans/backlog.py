"""Open orders per day, how long orders stay undelivered, and how prices move from sale to sale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.money import to_cents
from salesmart.functions.timestamps import month_label, parse_timestamp_lenient, to_day
from salesmart.plans.history import plain_status
from salesmart.plans.marts import DELIVERED
from salesmart.plans.reports import duck_ts
from salesmart.sources.tables import SourceTables

#: The last day that the order tables cover.
LAST_DAY = dt.date(2018, 10, 17)


def _live_orders(orders: DataFrame) -> DataFrame:
    """``placed, delivered, status`` of orders with a valid purchase time that were not given up."""
    return (orders.select(to_day(parse_timestamp_lenient("order_purchase_timestamp")).alias("placed"),
                          to_day(parse_timestamp_lenient("order_delivered_customer_date")).alias("delivered"),
                          F.coalesce(plain_status(), F.lit("")).alias("status"))
            .filter(F.col("placed").isNotNull() & ~F.col("status").isin("canceled", "unavailable")))


def open_orders_by_day(orders: DataFrame, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Orders placed, delivered and still open on every day up to ``last_day``.

    Each order counts once on the day it opens and once on the day it closes;
    a running sum over the calendar days gives those between.
    """
    usable = _live_orders(orders).filter(F.when(F.col("delivered").isNull(), F.col("status") != DELIVERED)
                                         .otherwise(F.col("delivered") >= F.col("placed")))
    event = F.explode(F.array(F.struct(F.col("placed").alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("delivered")),
                              F.struct(F.col("delivered").alias("day"), F.lit(0).alias("placed"), F.lit(1).alias("delivered"))))
    counts = (usable.select(event.alias("e")).select("e.*").filter("day is not null").groupBy("day")
              .agg(F.sum("placed").alias("placed"), F.sum("delivered").alias("delivered")))
    first = usable.agg(F.min("placed").alias("first")).filter(F.col("first") <= F.lit(last_day))
    days = first.select(F.explode(F.sequence("first", F.lit(last_day))).alias("day"))
    zero = F.lit(0).cast("long")
    # One row per calendar day is left, so a single task can add them up.
    return (days.join(counts, "day", "left")
            .select("day", F.coalesce("placed", zero).alias("placed"), F.coalesce("delivered", zero).alias("delivered"))
            .withColumn("open_orders", F.sum(F.col("placed") - F.col("delivered")).over(Window.orderBy("day"))))


def open_orders_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_orders_by_day(SourceTables(spark, source_dir).orders)


def delivery_survival_curve(orders: DataFrame, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Kaplan-Meier estimate per purchase month: the share of orders still undelivered after so many days.

    Orders not delivered by ``last_day`` count as open for as long as they were
    seen. Orders are counted per month and number of days first.
    """
    end = F.lit(last_day)
    arrived = F.col("delivered") <= end
    seen = (_live_orders(orders).filter(F.col("placed") <= end)
            .filter(F.col("delivered").isNotNull() | (F.col("status") != DELIVERED))
            .select(month_label("placed").alias("monthly"), F.coalesce(arrived, F.lit(False)).alias("arrived"),
                    F.datediff(F.when(arrived, F.col("delivered")).otherwise(end), "placed").alias("days"))
            .filter("days >= 0").groupBy("monthly", "days")
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("arrived"), 1)).alias("delivered")))
    month = Window.partitionBy("monthly")
    risk = seen.withColumn("at_risk", F.sum("n").over(month.orderBy(F.col("days").desc())))
    return (risk.filter("delivered > 0")
            .withColumn("open_share", F.product(1 - F.col("delivered") / F.col("at_risk")).over(month.orderBy("days")))
            .select("monthly", "days", "at_risk", "delivered", "open_share"))


def delivery_survival_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_survival_curve(SourceTables(spark, source_dir).orders)


def price_change_at_sale(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each sold line with the price of its product's previous sale and the change since.

    The last price of each day is carried to the product's next day of sales
    first; then a day is searched alone, so a product with very many sales is
    spread over tasks.
    """
    sold_at = parse_timestamp_lenient("order_purchase_timestamp")
    dated = orders.select(F.col("order_id").alias("_order_id"), sold_at.alias("sold_at")).filter("sold_at is not null")
    sales = (lines.distinct().join(dated, F.col("order_id") == F.col("_order_id"))
             .select("order_id", "order_item_id", "product_id", "seller_id", "sold_at", to_cents("price").alias("price")))
    times = (sales.groupBy("product_id", "sold_at").agg(F.min("price").alias("price"))
             .withColumn("day", to_day("sold_at")))
    days = times.groupBy("product_id", "day").agg(F.max_by("price", F.when(F.col("price").isNotNull(), F.col("sold_at"))).alias("last"))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("carried", F.last("last", ignorenulls=True).over(earlier("product_id").orderBy("day"))).drop("last")
    before = (times.join(carried, ["product_id", "day"])
              .select("product_id", "sold_at", F.coalesce(F.last("price", ignorenulls=True).over(
                  earlier("product_id", "day").orderBy("sold_at")), "carried").alias("previous")))
    return (sales.join(before, ["product_id", "sold_at"])
            .select("order_id", "order_item_id", "product_id", "seller_id", "sold_at", F.col("price").cast("double").alias("price"),
                    F.col("previous").cast("double").alias("previous_price"), (F.col("price") - F.col("previous")).cast("double").alias("change")))


def price_change_at_sale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = SourceTables(spark, source_dir)
    return price_change_at_sale(tables.orders, tables.lines)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LIVE_SQL = f"""
SELECT CAST({duck_ts("order_purchase_timestamp")} AS DATE) AS placed, CAST({duck_ts("order_delivered_customer_date")} AS DATE) AS arrived,
       COALESCE(LOWER(TRIM(order_status)), '') AS status
FROM shop_orders WHERE placed IS NOT NULL AND status NOT IN ('canceled', 'unavailable')
"""

OPEN_ORDERS_BY_DAY_SQL = f"""
WITH o AS (SELECT * FROM ({_LIVE_SQL}) WHERE CASE WHEN arrived IS NULL THEN status <> 'delivered' ELSE arrived >= placed END),
d AS (SELECT CAST(UNNEST(generate_series((SELECT MIN(placed) FROM o), DATE '{LAST_DAY}', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, (SELECT COUNT(*) FROM o WHERE placed = day) AS placed, (SELECT COUNT(*) FROM o WHERE arrived = day) AS delivered,
       (SELECT COUNT(*) FROM o WHERE placed <= day AND (arrived IS NULL OR arrived > day)) AS open_orders
FROM d
"""

DELIVERY_SURVIVAL_CURVE_SQL = f"""
WITH o AS (
  SELECT strftime(placed, '%Y-%m') AS monthly, COALESCE(arrived <= DATE '{LAST_DAY}', FALSE) AS done,
         CAST(CASE WHEN done THEN arrived ELSE DATE '{LAST_DAY}' END - placed AS INT) AS days
  FROM ({_LIVE_SQL}) WHERE placed <= DATE '{LAST_DAY}' AND (arrived IS NOT NULL OR status <> 'delivered')),
e AS (SELECT monthly, days, COUNT(*) AS delivered FROM o WHERE done AND days >= 0 GROUP BY ALL),
r AS (SELECT monthly, days, (SELECT COUNT(*) FROM o WHERE o.monthly = e.monthly AND o.days >= e.days) AS at_risk, delivered FROM e)
SELECT *, PRODUCT(1 - delivered / at_risk) OVER (PARTITION BY monthly ORDER BY days) AS open_share FROM r
"""

PRICE_CHANGE_AT_SALE_SQL = f"""
WITH s AS (
  SELECT l.order_id, order_item_id, product_id, seller_id, {duck_ts("order_purchase_timestamp")} AS sold_at, CAST(price AS DECIMAL(18,2)) AS price
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN shop_orders o ON l.order_id = o.order_id WHERE sold_at IS NOT NULL),
p AS (SELECT product_id, sold_at, MIN(price) AS price FROM s WHERE price IS NOT NULL GROUP BY ALL)
SELECT s.order_id, s.order_item_id, s.product_id, s.seller_id, s.sold_at, CAST(s.price AS DOUBLE) AS price,
       CAST(p.price AS DOUBLE) AS previous_price, CAST(s.price - p.price AS DOUBLE) AS change
FROM s ASOF LEFT JOIN p ON s.product_id = p.product_id AND s.sold_at > p.sold_at
"""
