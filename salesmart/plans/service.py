"""Service reports: where orders lose time, how delays relate to reviews, and delays by region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.money import sum_cents_or_zero, to_cents
from salesmart.functions.timestamps import parse_timestamp_lenient, to_day
from salesmart.plans.marts import DELIVERED
from salesmart.plans.reports import dated_orders, delivered_dated_orders, distinct_lines, duck_ts
from salesmart.sources.tables import SourceTables

#: Each stage of an order: its name, and the columns with its start and end.
STAGES = (("approval", "order_purchase_timestamp", "order_approved_at"),
          ("handover", "order_approved_at", "order_delivered_carrier_date"),
          ("transport", "order_delivered_carrier_date", "order_delivered_customer_date"))


def order_stage_durations(orders: DataFrame) -> DataFrame:
    """Per purchase month and stage: orders, reversed ones, and exact median and 90th percentile hours.

    Orders are first counted per duration in seconds, so the ranking within a
    month sees at most one row per distinct duration however many orders it has.
    """
    stage = F.explode(F.array(*[F.struct(
        F.lit(name).alias("stage"),
        F.timestamp_diff("SECOND", parse_timestamp_lenient(start), parse_timestamp_lenient(end)).alias("seconds"))
        for name, start, end in STAGES])).alias("s")
    counted = (dated_orders(orders).filter(F.col("purchased").isNotNull()).select("monthly", stage)
               .select("monthly", "s.stage", "s.seconds").filter(F.col("seconds").isNotNull())
               .groupBy("monthly", "stage", "seconds").agg(F.count(F.lit(1)).alias("n")))
    group = Window.partitionBy("monthly", "stage")
    forward = F.when(F.col("seconds") >= 0, F.col("n")).otherwise(0)
    ranked = (counted.withColumn("total", F.sum(forward).over(group))
              .withColumn("upto", F.sum(forward).over(group.orderBy("seconds"))))

    def first_with(condition: Column) -> Column:
        return F.min(F.when((F.col("seconds") >= 0) & condition, F.col("seconds")))

    middle = first_with(2 * F.col("upto") >= F.col("total")) + first_with(2 * F.col("upto") > F.col("total"))
    return (ranked.groupBy("monthly", "stage")
            .agg(F.sum(forward).alias("orders"), F.sum(F.col("n") - forward).alias("reversed_orders"),
                 (middle / 7200).alias("median_hours"),
                 (first_with(10 * F.col("upto") >= 9 * F.col("total")) / 3600).alias("p90_hours")))


def _with_delay(orders: DataFrame) -> DataFrame:
    """Adds ``delay_days``: delivery day minus promised day, NULL when either is not valid."""
    return orders.withColumn("delay_days", F.datediff(
        to_day(parse_timestamp_lenient("order_delivered_customer_date")),
        to_day(parse_timestamp_lenient("order_estimated_delivery_date"))))


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered orders, their reviews and mean score by days late (negative: early)."""
    delivered = (_with_delay(orders.filter(F.col("order_status") == DELIVERED))
                 .filter(F.col("delay_days").isNotNull()).select("order_id", "delay_days"))
    scores = (reviews.filter(F.col("review_score").between(1, 5)).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score")))
    return (delivered.join(scores, "order_id", "left").groupBy("delay_days")
            .agg(F.count(F.lit(1)).alias("orders"), F.count("reviews").alias("reviewed_orders"),
                 F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
                 F.try_divide(F.sum("score"), F.sum("reviews")).alias("avg_score")))


def region_sales_and_delays(orders: DataFrame, lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state and purchase month: delivered sales, orders, late orders and mean delay.

    An order with sellers in several states counts once in each. Lines are
    summed per order and state first, so a busy state meets few rows.
    """
    name = F.upper(F.regexp_replace("seller_state", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    state = sellers.select("seller_id", F.when(name != "", name).alias("state"))
    delivered = _with_delay(delivered_dated_orders(orders)).select("order_id", "monthly", "delay_days")
    per_order = (distinct_lines(lines).select("order_id", "seller_id", to_cents("price").alias("price"))
                 .join(delivered, "order_id").join(state, "seller_id", "left")
                 .groupBy("order_id", "monthly", "delay_days", "state").agg(F.sum("price").alias("price")))
    return (per_order.groupBy("state", "monthly")
            .agg(sum_cents_or_zero("price").alias("item_sales"), F.count(F.lit(1)).alias("orders"),
                 F.count("delay_days").alias("dated_orders"),
                 F.count(F.when(F.col("delay_days") > 0, 1)).alias("late_orders"),
                 F.avg("delay_days").alias("avg_delay_days")))


# ---------------------------------------------------------------- jobs

def order_stage_durations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_stage_durations(SourceTables(spark, source_dir).orders)


def review_score_by_delay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return review_score_by_delay(t.orders, t.reviews)


def region_sales_and_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return region_sales_and_delays(t.orders, t.lines, t.sellers)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_P = duck_ts("order_purchase_timestamp")
_DELAY = (f"date_diff('day', CAST({duck_ts('order_estimated_delivery_date')} AS DATE), "
          f"CAST({duck_ts('order_delivered_customer_date')} AS DATE))")

ORDER_STAGE_DURATIONS_SQL = "WITH s AS (" + " UNION ALL ".join(
    f"SELECT strftime({_P}, '%Y-%m') AS monthly, '{name}' AS stage, "
    f"epoch({duck_ts(end)}) - epoch({duck_ts(start)}) AS seconds FROM shop_orders WHERE {_P} IS NOT NULL"
    for name, start, end in STAGES) + """),
r AS (SELECT *, row_number() OVER (PARTITION BY monthly, stage, seconds >= 0 ORDER BY seconds) AS i,
             COUNT(*) OVER (PARTITION BY monthly, stage, seconds >= 0) AS n FROM s WHERE seconds IS NOT NULL)
SELECT monthly, stage, COUNT(*) FILTER (WHERE seconds >= 0) AS orders,
       COUNT(*) FILTER (WHERE seconds < 0) AS reversed_orders,
       median(seconds) FILTER (WHERE seconds >= 0) / 3600 AS median_hours,
       MIN(seconds) FILTER (WHERE seconds >= 0 AND 10 * i >= 9 * n) / 3600 AS p90_hours
FROM r GROUP BY 1, 2
"""

REVIEW_SCORE_BY_DELAY_SQL = f"""
WITH o AS (SELECT order_id, CAST({_DELAY} AS INTEGER) AS delay_days FROM shop_orders WHERE order_status = 'delivered')
SELECT delay_days, COUNT(DISTINCT o.order_id) AS orders, COUNT(DISTINCT r.order_id) AS reviewed_orders,
       COUNT(r.order_id) AS reviews, AVG(r.review_score) AS avg_score
FROM o LEFT JOIN order_reviews r ON o.order_id = r.order_id AND r.review_score BETWEEN 1 AND 5
WHERE delay_days IS NOT NULL GROUP BY 1
"""

REGION_SALES_AND_DELAYS_SQL = f"""
WITH o AS (SELECT order_id, strftime({_P}, '%Y-%m') AS monthly, {_DELAY} AS delay_days
           FROM shop_orders WHERE order_status = 'delivered' AND {_P} IS NOT NULL),
s AS (SELECT seller_id, NULLIF(upper(regexp_replace(seller_state, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')), '') AS state
      FROM sellers),
l AS (SELECT o.*, s.state, CAST(price AS DECIMAL(18,2)) AS price
      FROM (SELECT DISTINCT * FROM order_lines) l JOIN o ON l.order_id = o.order_id
      LEFT JOIN s ON l.seller_id = s.seller_id),
d AS (SELECT DISTINCT order_id, monthly, delay_days, state FROM l),
sales AS (SELECT state, monthly, CAST(COALESCE(SUM(price), 0) AS DOUBLE) AS item_sales FROM l GROUP BY 1, 2)
SELECT d.state, d.monthly, ANY_VALUE(item_sales) AS item_sales, COUNT(*) AS orders, COUNT(delay_days) AS dated_orders,
       COUNT(*) FILTER (WHERE delay_days > 0) AS late_orders, AVG(delay_days) AS avg_delay_days
FROM d JOIN sales ON d.state IS NOT DISTINCT FROM sales.state AND d.monthly = sales.monthly GROUP BY 1, 2
"""
