"""Load purchase days of orders together with their lines and payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.contracts import LINES, ORDERS, PAYMENTS, conform
from salesmart.functions.packing import pack_rows, pack_text
from salesmart.functions.timestamps import to_day
from salesmart.operators.warehouse import fold_batch, remove_own_path
from salesmart.plans.loads import (DAY_COLUMN, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, UPSERT_LINES_WAREHOUSE_SQL,
                                   UPSERT_PAYMENTS_WAREHOUSE_SQL, Warehouse, day_range_sql, extract_days, land_dated, read_days)
from salesmart.session import run_dir
from salesmart.sources.tables import SourceTables

LOADED = (ORDERS, LINES, PAYMENTS)


def load_daily_sales(orders: DataFrame, lines: DataFrame, payments: DataFrame, bronze_root: str, warehouse: Warehouse,
                     first: dt.date, last: dt.date) -> None:
    """Replace the lake's days ``first..last`` in all three tables, then upsert their rows into the warehouse.

    A line or payment belongs to the day of its order. The keys of all three
    batches are checked before the first table changes, so a bad row leaves
    the warehouse as it was. A day can be loaded again, in any order.
    """
    spark = orders.sparkSession
    dated = extract_days(orders, first, last)
    days = dated.select(pack_text(F.col("order_id")).alias("_order"), DAY_COLUMN).repartition("_order").distinct()
    of_day = lambda rows: pack_rows(rows).join(days, F.col("order_id") == F.col("_order")).drop("_order")
    for contract, batch in zip(LOADED, (dated, of_day(lines), of_day(payments))):
        land_dated(batch.select(*contract.columns, DAY_COLUMN), f"{bronze_root}/{contract.name}", first, last)
    staging, staged = warehouse.staging(), {}
    try:
        for c in LOADED:
            landed = read_days(spark, f"{bronze_root}/{c.name}", first, last, c)
            staged[c.name] = fold_batch(conform(landed, c), c.keys, f"{staging}/{c.name}")
        for c in LOADED:
            warehouse.table("public", c.name).put(*staged[c.name], c.keys, c.warehouse_schema)
    finally:
        remove_own_path(spark, staging)


def sales_by_day(warehouse: Warehouse) -> DataFrame:
    """Per purchase day what the warehouse holds: orders, lines, payments and their exact sums.

    Lines and payments are added up per order first, so none counts twice.
    """
    def per_order(table: str, count: str, money: str, total: str) -> DataFrame:
        return (pack_rows(warehouse.table("public", table).read()).groupBy(F.col("order_id").alias(f"_{count}"))
                .agg(F.count(F.lit(1)).alias(count), F.sum(money).alias(total)))

    orders = pack_rows(warehouse.table("public", ORDERS.name).read())
    whole = (orders.select("order_id", to_day("order_purchase_timestamp").alias("purchase_day"))
             .join(per_order(LINES.name, "lines", "price", "item_sales"), F.col("order_id") == F.col("_lines"), "left")
             .join(per_order(PAYMENTS.name, "payments", "payment_value", "paid"), F.col("order_id") == F.col("_payments"), "left"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return whole.groupBy("purchase_day").agg(
        F.count(F.lit(1)).alias("orders"), total("lines").alias("lines"), total("payments").alias("payments"),
        total("item_sales").cast("double").alias("item_sales"), total("paid").cast("double").alias("paid"))


def daily_sales_load_job(spark: SparkSession, source_dir: str, first: dt.date = DEFAULT_FIRST_DAY,
                         last: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """Load a range of days twice into an empty warehouse and report it per day."""
    tables, root = SourceTables(spark, source_dir), run_dir(spark, "daily_sales_load")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    for _ in range(2):
        load_daily_sales(tables.orders, tables.lines, tables.payments, f"{root}/lake/bronze/ecom", warehouse, first, last)
    return sales_by_day(warehouse)


DAILY_SALES_LOAD_SQL = f"""
WITH o AS (SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_day FROM ({day_range_sql(DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY)})),
l AS (SELECT order_id, COUNT(*) AS n, SUM(price) AS s FROM ({UPSERT_LINES_WAREHOUSE_SQL}) GROUP BY 1),
p AS (SELECT order_id, COUNT(*) AS n, SUM(payment_value) AS s FROM ({UPSERT_PAYMENTS_WAREHOUSE_SQL}) GROUP BY 1)
SELECT purchase_day, COUNT(*) AS orders, CAST(COALESCE(SUM(l.n), 0) AS BIGINT) AS lines, CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS payments,
       CAST(COALESCE(SUM(l.s), 0) AS DOUBLE) AS item_sales, CAST(COALESCE(SUM(p.s), 0) AS DOUBLE) AS paid
FROM o LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id) GROUP BY 1
"""
