"""End-to-end pipelines: bronze landing, the dataframe-rules run, the SQL model run,
replication to the warehouse and the incremental refresh of the flagship mart.

Each layer boundary is a written dataset, so later stages read stored files
(cutting lineage) and a lost executor only repeats the stage it was in.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.contracts import ORDERS, SOURCE_TABLES, TableContract
from salesmart.functions.classify import DEFAULT_THRESHOLDS, volume_class
from salesmart.functions.money import CENTS_TYPE, ratio
from salesmart.functions.timestamps import month_label, parse_timestamp_strict, to_day
from salesmart.operators.warehouse import WarehouseTable, _fs, _jpath
from salesmart.plans import loads as loads_sql
from salesmart.plans import marts
from salesmart.plans.loads import Warehouse, apply_order_updates, upsert_contract
from salesmart.session import run_dir
from salesmart.sources.lake import Lake, WriteReport, reports_frame
from salesmart.sources.tables import SourceTables

log = logging.getLogger("salesmart")

SCHEMA = "ecom"
MART_TABLE = "sales_values_by_category"


# ---------------------------------------------------------------- bronze

def bronze_snapshot(tables: SourceTables, lake: Lake,
                    contracts: tuple[TableContract, ...] = SOURCE_TABLES) -> list[WriteReport]:
    """Copy each source table unchanged to ``bronze/ecom/<table>``, replacing it."""
    return [lake.write(tables.read(c), "bronze", SCHEMA, c.name) for c in contracts]


def bronze_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake(spark, f"{run_dir(spark, 'bronze_snapshot')}/lake")
    t = SourceTables(spark, source_dir)
    bronze_snapshot(t, lake)
    reports = bronze_snapshot(t, lake)
    return reports_frame(spark, reports)


# ---------------------------------------------------------------- dataframe-rules run

def sales_by_category_left_from_fact(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The dataframe-rules mart computed from a stored fact and dimension."""
    daily = (fact.filter(F.col("order_status") == marts.DELIVERED)
             .withColumn("daily", to_day(parse_timestamp_strict("order_purchase_timestamp")))
             .filter(F.col("daily").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("daily", "product_id")
             .agg(F.coalesce(F.sum("payment_value"), F.lit(0).cast(CENTS_TYPE)).alias("sales"),
                  F.count_distinct("order_id").alias("bills")))
    return (daily.join(dim, "product_id", "left")
            .filter(F.col("product_category_name_english").isNotNull())
            .groupBy(month_label("daily").alias("monthly"), "product_category_name_english")
            .agg(F.sum("sales").cast("double").alias("total_sales"),
                 F.sum("bills").cast("bigint").alias("total_bills"))
            .withColumn("values_per_bills", ratio("total_sales", "total_bills"))
            .orderBy("monthly", "product_category_name_english"))


def publish_mart(lake: Lake, warehouse: Warehouse) -> tuple[WarehouseTable, int]:
    """Replace ``gold.sales_values_by_category`` with the mart stored in ``gold/ecom``."""
    mart = lake.read("gold", SCHEMA, MART_TABLE)
    table = warehouse.table("gold", MART_TABLE)
    report = table.replace(mart)
    log.info("published %s: %d rows", table.name, report.target_rows)
    return table, report.target_rows


def _read_published(table: WarehouseTable) -> DataFrame:
    return table.read().orderBy("monthly", "product_category_name_english")


def mart_full_refresh(tables: SourceTables, lake: Lake, warehouse: Warehouse) -> tuple[WarehouseTable, list[WriteReport]]:
    """Sources to bronze, dimension and fact to silver, the mart to gold, then the warehouse."""
    reports = bronze_snapshot(tables, lake)
    bronze = {c.name: lake.read("bronze", SCHEMA, c.name, c.schema) for c in SOURCE_TABLES}
    dim = marts.dim_products(bronze["products"], bronze["category_translation"], "left")
    fact = marts.fact_sales(bronze["shop_orders"], bronze["order_lines"], bronze["order_payments"], "left")
    reports.append(lake.write(dim, "silver", SCHEMA, "dim_products"))
    reports.append(lake.write(fact, "silver", SCHEMA, "fact_sales"))
    mart = sales_by_category_left_from_fact(lake.read("silver", SCHEMA, "fact_sales"),
                                            lake.read("silver", SCHEMA, "dim_products"))
    reports.append(lake.write(mart, "gold", SCHEMA, MART_TABLE))
    table, rows = publish_mart(lake, warehouse)
    reports.append(WriteReport(table.name, table.path, rows))
    return table, reports


def publish_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rd = run_dir(spark, "publish_mart")
    lake = Lake(spark, f"{rd}/lake")
    lake.write(marts.sales_by_category_left_job(spark, source_dir), "gold", SCHEMA, MART_TABLE)
    wh = Warehouse(spark, f"{rd}/warehouse")
    publish_mart(lake, wh)
    table, _ = publish_mart(lake, wh)
    return _read_published(table)


def mart_full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rd = run_dir(spark, "mart_full_refresh")
    lake, wh = Lake(spark, f"{rd}/lake"), Warehouse(spark, f"{rd}/warehouse")
    table, _ = mart_full_refresh(SourceTables(spark, source_dir), lake, wh)
    return _read_published(table)


# ---------------------------------------------------------------- replication

def replicate_orders_replace(tables: SourceTables, lake: Lake, warehouse: Warehouse) -> WarehouseTable:
    """Land the order snapshot in bronze, then drop and recreate ``public.orders`` from it."""
    lake.write(tables.orders, "bronze", SCHEMA, ORDERS.name)
    table = warehouse.table("public", "orders")
    table.replace(lake.read("bronze", SCHEMA, ORDERS.name, ORDERS.schema))
    return table


def replicate_orders_replace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rd = run_dir(spark, "replicate_orders_replace")
    return replicate_orders_replace(SourceTables(spark, source_dir), Lake(spark, f"{rd}/lake"),
                                    Warehouse(spark, f"{rd}/warehouse")).read()


# ---------------------------------------------------------------- SQL model run

class ModelRun:
    """Tables and views of the SQL model run, published in the session catalog.

    Views are session views over other views; tables are stored Parquet
    datasets below ``root`` exposed as views of their files, rebuilt in full
    on every run, so a second run gives the same tables.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def name(self, model: str) -> str:
        return f"{self.prefix}{model}"

    def view(self, model: str, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(self.name(model))
        return self.spark.table(self.name(model))

    def table(self, model: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{model}"
        df.write.mode("overwrite").parquet(path)
        self.spark.read.parquet(path).createOrReplaceTempView(self.name(model))
        return self.spark.table(self.name(model))


def sql_models_refresh(tables: SourceTables, run: ModelRun,
                       thresholds: tuple[int, int, int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Seed, raw views, product and sales views, mart table, classed view, pivot table."""
    seed = run.table("product_category_name_translation", tables.translation)
    raw = {
        "raw_orders": run.view("raw_orders", tables.orders),
        "raw_order_items": run.view("raw_order_items", tables.lines),
        "raw_order_payments": run.view("raw_order_payments", tables.payments),
        "raw_products": run.view("raw_products", tables.products),
    }
    run.view("dim_products", marts.dim_products(raw["raw_products"], seed, "inner"))
    run.view("fact_sales", marts.fact_sales(raw["raw_orders"], raw["raw_order_items"],
                                            raw["raw_order_payments"], "inner"))
    mart = run.table("sales_values_by_category", marts.sales_by_category_inner(
        raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"], raw["raw_products"], seed))
    classed = run.view("sales_values_by_category_macro",
                       mart.withColumn("class", volume_class("total_bills", thresholds)))
    run.table("sales_pivot_by_month", marts.bills_pivot_by_month(mart))
    return classed


def sql_models_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rd = run_dir(spark, "sql_models_refresh")
    run = ModelRun(spark, f"{rd}/models", prefix=f"m{rd.rsplit('/', 1)[-1][:8]}_")
    t = SourceTables(spark, source_dir)
    sql_models_refresh(t, run)
    return sql_models_refresh(t, run)


# ---------------------------------------------------------------- incremental mart refresh

def orders_as_text(orders: DataFrame) -> DataFrame:
    """Conformed orders back in source shape: timestamps as ``YYYY-MM-DD HH:MM:SS`` text."""
    return orders.select(*[F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c)
                           if c in ORDERS.datetime_columns else F.col(c) for c in ORDERS.columns])


def _purchase_month(col: str = "order_purchase_timestamp") -> F.Column:
    return F.date_format(F.col(col), "yyyy-MM")


MONTH_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def refresh_mart_months(mart_root: str, new_mart_rows: DataFrame, months: list[str | None]) -> None:
    """Rewrite only the listed month partitions of a mart stored partitioned by ``monthly``."""
    spark = new_mart_rows.sparkSession
    (new_mart_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("monthly").parquet(mart_root))
    present = {r[0] for r in new_mart_rows.select("monthly").distinct().collect()}
    empty = spark.createDataFrame([], new_mart_rows.drop("monthly").schema)
    fs = _fs(spark, mart_root)
    for m in months:
        if m in present:
            continue
        part = f"{mart_root}/monthly={m if m is not None else MONTH_NULL_PARTITION}"
        if fs.exists(_jpath(spark, part)):
            empty.write.mode("overwrite").parquet(part)


def changed_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """``m``: the purchase months, before and after, of orders that are new or whose row differs."""
    row = F.struct(*ORDERS.columns)
    before = old.select(F.col("order_id").alias("_order_id"), row.alias("before"))
    changed = (new.select("order_id", row.alias("after")).join(before, F.col("order_id") == F.col("_order_id"), "left")
               .filter(~F.col("after").eqNullSafe(F.col("before"))))
    rows = F.filter(F.array("before", "after"), lambda r: r.isNotNull())
    return changed.select(F.explode(rows).alias("r")).select(_purchase_month("r.order_purchase_timestamp").alias("m")).distinct()


def mart_incremental_refresh(tables: SourceTables, work: str) -> DataFrame:
    """Apply the change feed, then rewrite only the mart months its changed orders touch.

    Touched months are the old and new purchase months of every order that the
    feed added or changed; an order sent again unchanged touches none. The
    list is bounded by the calendar months in the data. The mart of those months is recomputed from the updated orders
    (restricted to those months) and swapped in partition by partition.
    """
    spark = tables.spark
    mart_root = f"{work}/gold/{SCHEMA}/{MART_TABLE}"
    mart = marts.sales_by_category_inner(tables.orders, tables.lines, tables.payments,
                                         tables.products, tables.translation)
    mart.write.mode("overwrite").partitionBy("monthly").parquet(mart_root)

    wh = Warehouse(spark, f"{work}/warehouse")
    target = wh.table("public", "orders")
    upsert_contract(target, tables.orders, ORDERS, wh.staging())
    old = target.read()
    apply_order_updates(target, tables.updates, f"{work}/quarantine/orders", wh.staging())
    new = target.read()
    touched = changed_months(old, new)
    months = [r[0] for r in touched.collect()]
    listed = [m for m in months if m is not None]
    in_months = _purchase_month().isin(listed)
    if None in months:
        in_months = in_months | F.col("order_purchase_timestamp").isNull()
    fresh = marts.sales_by_category_inner(orders_as_text(new.filter(in_months)), tables.lines,
                                          tables.payments, tables.products, tables.translation)
    refresh_mart_months(mart_root, fresh, months)
    return spark.read.parquet(mart_root).select("monthly", "category", "total_sales", "total_bills",
                                                "values_per_bills")


def mart_incremental_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_incremental_refresh(SourceTables(spark, source_dir),
                                    run_dir(spark, "mart_incremental_refresh"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

BRONZE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT 'bronze/{SCHEMA}/{c.name}' AS dataset, COUNT(*) AS rows FROM {c.name}" for c in SOURCE_TABLES)

PUBLISH_MART_SQL = marts.SALES_BY_CATEGORY_LEFT_SQL
MART_FULL_REFRESH_SQL = marts.SALES_BY_CATEGORY_LEFT_SQL
REPLICATE_ORDERS_REPLACE_SQL = "SELECT * FROM shop_orders"
SQL_MODELS_REFRESH_SQL = marts.SALES_BY_CATEGORY_CLASSED_SQL

_UPDATED_ORDERS_TEXT_SQL = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(f"strftime({c}, '%Y-%m-%d %H:%M:%S') AS {c}" for c in ORDERS.datetime_columns)
    + f" FROM ({loads_sql.APPLY_ORDER_UPDATES_SQL})")
MART_INCREMENTAL_REFRESH_SQL = marts.SALES_BY_CATEGORY_INNER_SQL.replace(
    "FROM shop_orders o", f"FROM ({_UPDATED_ORDERS_TEXT_SQL}) o")
