"""Approximate reports: distinct buyers, order-value quantiles and heavy-hitter products.

Each runs as one partial-then-final aggregation: theta sketches and
quantile summaries are merged across partitions, so their memory does not
grow with the rows of a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import to_cents
from salesmart.plans.marts import DELIVERED
from salesmart.plans.reports import dated_orders, duck_ts
from salesmart.sources.tables import SourceTables

#: Log2 of the buyers a theta sketch keeps; fewer are counted exactly, more to about 0.8 %.
SKETCH_SIZE = 14
#: Accuracy of the quantile summaries: rank error about 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_month(orders: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per purchase month: exact orders and estimated distinct buyers (a theta sketch)."""
    return (dated_orders(orders)
            .filter(F.col("purchased").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("monthly")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", size)).cast("double").alias("customers_est")))


def approx_order_value_quantiles(orders: DataFrame, payments: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per purchase month: delivered paid orders and estimated p50, p90, p99 of paid value."""
    paid = (payments.filter(F.col("payment_value").isNotNull()).groupBy("order_id")
            .agg(F.sum(to_cents("payment_value")).cast("double").alias("order_value")))
    d = (dated_orders(orders)
         .filter((F.col("order_status") == DELIVERED) & F.col("purchased").isNotNull())
         .select("order_id", "monthly").join(paid, "order_id"))
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("monthly").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("monthly", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitter_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with their share.

    Counts are combined map-side, so the shuffle carries one row per product
    and partition; the share is the exact count over the exact total.
    """
    per = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = lines.count()
    return (per.select("product_id", (F.col("n") / F.lit(float(max(total, 1)))).alias("share_est"))
            .filter(F.col("share_est") >= min_share))


def approx_distinct_customers_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(SourceTables(spark, source_dir).orders)


def approx_order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return approx_order_value_quantiles(t.orders, t.payments)


def heavy_hitter_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_products(SourceTables(spark, source_dir).lines)


# ---------------------------------------------------------------- exact references (DuckDB)

_P = duck_ts("order_purchase_timestamp")

EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL = f"""
SELECT strftime({_P}, '%Y-%m') AS monthly, COUNT(*) AS orders,
       CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS customers_est
FROM shop_orders WHERE {_P} IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1
"""

ORDER_VALUES_BY_MONTH_SQL = f"""
WITH paid AS (SELECT order_id, CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS order_value
              FROM order_payments WHERE payment_value IS NOT NULL GROUP BY 1)
SELECT strftime({_P}, '%Y-%m') AS monthly, order_value
FROM shop_orders o JOIN paid ON o.order_id = paid.order_id
WHERE o.order_status = 'delivered' AND {_P} IS NOT NULL
"""

EXACT_PRODUCT_SHARES_SQL = """
SELECT product_id, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM order_lines) AS share
FROM order_lines GROUP BY 1
"""

HEAVY_HITTER_PRODUCTS_SQL = f"SELECT product_id, share AS share_est FROM ({EXACT_PRODUCT_SHARES_SQL}) WHERE share >= 0.01"
