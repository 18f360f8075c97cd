"""Warehouse loads: keyed upserts, day-by-day order loads, backfills and the change feed.

The source keeps purchase times as ``YYYY-MM-DD HH:MM:SS`` text, so one day
is the half-open text range ``[D 00:00:00, D+1 00:00:00)`` plus the validity
check; the range is pushed down to the Parquet (or JDBC) scan. The bronze
copy of orders is partitioned by ``purchase_date``; a day's partition is
replaced whole, so re-running a day is idempotent, and the warehouse upsert
is idempotent by key.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.contracts import LINES, ORDERS, PAYMENTS, PRODUCTS, TableContract, conform
from salesmart.functions.packing import pack_rows, unpack_rows
from salesmart.functions.timestamps import is_valid_timestamp_text, parse_timestamp_lenient, to_day
from salesmart.operators.warehouse import COMPRESSION, LoadReport, WarehouseTable, _fs, _jpath, upsert
from salesmart.session import run_dir
from salesmart.sources.lake import Lake, counted_write
from salesmart.sources.tables import SourceTables

log = logging.getLogger("salesmart")

PURCHASE = "order_purchase_timestamp"
DAY_COLUMN = "purchase_date"
DEFAULT_FIRST_DAY = dt.date(2017, 1, 1)
DEFAULT_LAST_DAY = dt.date(2018, 10, 17)
#: Day loaded by the registered single-day job.
DEFAULT_LOAD_DAY = dt.date(2017, 11, 24)


class Warehouse:
    """Warehouse tables addressed as ``<schema>.<table>`` below one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, schema: str, name: str) -> WarehouseTable:
        return WarehouseTable(self.spark, f"{self.root}/{schema}/{name}", f"{schema}.{name}")

    def staging(self) -> str:
        """A fresh per-run staging folder; the load removes it when done."""
        return f"{self.root}/_staging/{uuid.uuid4().hex}"


def upsert_contract(table: WarehouseTable, bronze_batch: DataFrame, contract: TableContract,
                    staging: str) -> LoadReport:
    """Conform a bronze batch to the contract and upsert it on the contract's key."""
    return upsert(table, conform(bronze_batch, contract), contract.keys, staging,
                  schema=contract.warehouse_schema)


# ---------------------------------------------------------------- day selection

def day_range_filter(first: dt.date, last: dt.date, column: str = PURCHASE):
    """Rows whose valid date text falls on a day in ``[first, last]``."""
    c = F.col(column)
    lo = f"{first.isoformat()} 00:00:00"
    hi = f"{(last + dt.timedelta(days=1)).isoformat()} 00:00:00"
    return (c >= F.lit(lo)) & (c < F.lit(hi)) & is_valid_timestamp_text(column)


def extract_days(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders of the days ``first..last`` with their ``purchase_date``."""
    return (orders.filter(day_range_filter(first, last))
            .withColumn(DAY_COLUMN, to_day(parse_timestamp_lenient(PURCHASE))))


def _partition_path(root: str, day: dt.date) -> str:
    return f"{root}/{DAY_COLUMN}={day.isoformat()}"


def existing_day_partitions(spark: SparkSession, root: str) -> set[dt.date]:
    """Days that already have a partition folder under ``root``."""
    fs = _fs(spark, root)
    p = _jpath(spark, root)
    if not fs.exists(p):
        return set()
    out = set()
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if s.isDirectory() and name.startswith(f"{DAY_COLUMN}="):
            out.add(dt.date.fromisoformat(name.split("=", 1)[1]))
    return out


def _day_files(spark: SparkSession, root: str, schema: T.StructType) -> set[str]:
    """The files in the day partitions under ``root``."""
    return set(spark.read.schema(schema).parquet(root).inputFiles()) if existing_day_partitions(spark, root) else set()


def land_dated(batch: DataFrame, bronze_root: str, first: dt.date, last: dt.date) -> set[dt.date]:
    """Replace the bronze partitions of ``first..last`` with ``batch``, whose rows carry their ``purchase_date``.

    Days with rows are written with dynamic partition overwrite in one job
    that spreads a large day over several tasks. A requested day that still has
    a file from before that got no rows; it is overwritten with an empty set, so no
    stale rows survive. Rows may come packed (``pack_rows``) and are landed as
    text. Returns the days that now have a partition.
    """
    spark = batch.sparkSession
    rows = unpack_rows(pack_rows(batch).hint("rebalance", F.col(DAY_COLUMN)))
    before = _day_files(spark, bronze_root, rows.schema)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(DAY_COLUMN).parquet(bronze_root))
    if before:
        untouched = before & _day_files(spark, bronze_root, rows.schema)
        days = {dt.date.fromisoformat(f.rsplit(f"/{DAY_COLUMN}=", 1)[1].split("/")[0]) for f in untouched}
        empty = spark.createDataFrame([], rows.drop(DAY_COLUMN).schema)
        for day in sorted(d for d in days if first <= d <= last):
            empty.write.mode("overwrite").parquet(_partition_path(bronze_root, day))
    return {d for d in existing_day_partitions(spark, bronze_root) if first <= d <= last}


def land_days(orders: DataFrame, bronze_root: str, first: dt.date, last: dt.date) -> set[dt.date]:
    """Replace the bronze partitions of ``first..last`` with exactly those days' orders."""
    return land_dated(extract_days(orders, first, last), bronze_root, first, last)


def read_days(spark: SparkSession, bronze_root: str, first: dt.date, last: dt.date,
              contract: TableContract = ORDERS) -> DataFrame:
    """The bronze rows of ``first..last``, pruned to those partitions."""
    schema = T.StructType(contract.schema.fields + [T.StructField(DAY_COLUMN, T.DateType(), True)])
    if not existing_day_partitions(spark, bronze_root):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(bronze_root)
            .filter(F.col(DAY_COLUMN).between(first, last)))


# ---------------------------------------------------------------- day loads

def incremental_day_load(orders: DataFrame, bronze_root: str, target: WarehouseTable,
                         day: dt.date, staging: str) -> LoadReport:
    """Extract one purchase day, replace its bronze partition, upsert it into ``target``."""
    spark = orders.sparkSession
    batch = orders.filter(day_range_filter(day, day))
    path = _partition_path(bronze_root, day)
    counted_write(batch, path, f"bronze/ecom/shop_orders/{DAY_COLUMN}={day}")
    landed = spark.read.schema(ORDERS.schema).parquet(path)
    return upsert_contract(target, landed, ORDERS, staging)


def backfill_days(orders: DataFrame, bronze_root: str, target: WarehouseTable,
                  first: dt.date, last: dt.date, staging: str) -> LoadReport:
    """Load ``first..last`` as one job: one partition per day, one upsert of the range."""
    spark = orders.sparkSession
    land_days(orders, bronze_root, first, last)
    return upsert_contract(target, read_days(spark, bronze_root, first, last), ORDERS, staging)


class StopRequested(RuntimeError):
    """Raised by a ``should_stop`` hook to end a resumable load part way."""


def _marked_days(spark: SparkSession, folder: str) -> set[dt.date]:
    fs, p = _fs(spark, folder), _jpath(spark, folder)
    return {dt.date.fromisoformat(s.getPath().getName()) for s in fs.listStatus(p)} if fs.exists(p) else set()


def _mark_days(spark: SparkSession, folder: str, days: list[dt.date]) -> None:
    fs = _fs(spark, folder)
    for day in days:
        fs.create(_jpath(spark, f"{folder}/{day.isoformat()}"), True).close()


def _day_runs(days: list[dt.date], most: int) -> list[list[dt.date]]:
    """``days`` (sorted) as runs of neighbouring days, each of at most ``most``."""
    runs: list[list[dt.date]] = []
    for day in days:
        if runs and len(runs[-1]) < most and day - runs[-1][-1] == dt.timedelta(days=1):
            runs[-1].append(day)
        else:
            runs.append([day])
    return runs


def resumable_backfill(orders: DataFrame, bronze_root: str, target: WarehouseTable,
                       first: dt.date, last: dt.date, progress_dir: str, staging_root: str,
                       days_per_load: int = 92,
                       should_stop: Callable[[str], bool] | None = None) -> list[dt.date]:
    """Backfill ``first..last``, recording which days have landed and which are loaded.

    Days are handled a few at a time: replace their partitions and mark each
    day as landed, then upsert their rows and mark each day as loaded. A
    restart skips loaded days, lands only days not landed yet, and redoes the
    upsert of the rest; both steps are idempotent. The staging folder is named
    after its first day, so a restart overwrites and then removes what a
    stopped upsert left there. ``should_stop(step)`` is asked after every step
    and may end the run. Returns the days loaded in this call.
    """
    spark = orders.sparkSession
    landed_dir, loaded_dir = f"{progress_dir}/landed", f"{progress_dir}/loaded"
    wanted = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    loaded = _marked_days(spark, loaded_dir)
    landed = _marked_days(spark, landed_dir)
    done: list[dt.date] = []
    for days in _day_runs([d for d in wanted if d not in loaded], days_per_load):
        for missing in _day_runs([d for d in days if d not in landed], days_per_load):
            land_days(orders, bronze_root, missing[0], missing[-1])
            _mark_days(spark, landed_dir, missing)
        if should_stop and should_stop(f"landed {days[0]} to {days[-1]}"):
            raise StopRequested(f"after landing {days[0]} to {days[-1]}")
        upsert_contract(target, read_days(spark, bronze_root, days[0], days[-1]), ORDERS,
                        f"{staging_root}/backfill-{days[0].isoformat()}")
        if should_stop and should_stop(f"upserted {days[0]} to {days[-1]}"):
            raise StopRequested(f"after loading {days[0]} to {days[-1]}")
        _mark_days(spark, loaded_dir, days)
        done.extend(days)
    return done


# ---------------------------------------------------------------- change feed

def latest_versions(updates: DataFrame) -> DataFrame:
    """Per order id: the greatest ``extracted_at``, whether its rows agree, and the row.

    One aggregation, partial-then-final: the maximum of (time, row) and the
    minimum of (-time, row) both pick the latest time; they carry the same row
    exactly when every row at that time is the same (exact repeats fold).
    """
    cols = [c for c in ORDERS.columns if c != "order_id"]
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', extracted_at)")
    row = [F.col(c) for c in cols]
    hi = F.max(F.struct(micros.alias("t"), *row)).alias("_hi")
    lo = F.min(F.struct((-micros).alias("t"), *row)).alias("_lo")
    g = updates.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(hi, lo)
    same = F.struct(*[F.col(f"_hi.{c}") for c in cols]).eqNullSafe(
        F.struct(*[F.col(f"_lo.{c}") for c in cols]))
    return g.select("order_id", same.alias("agrees"), F.col("_hi.t").alias("latest_micros"),
                    *[F.col(f"_hi.{c}").alias(c) for c in cols])


@dataclass(frozen=True)
class FeedReport:
    applied: int
    quarantined: int
    load: LoadReport | None


def split_feed(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest agreeing row per order, quarantined rows with a reason)."""
    latest = latest_versions(updates)
    applied = latest.filter("agrees").select(*ORDERS.columns)
    conflicted = latest.filter(~F.col("agrees")).select("order_id", "latest_micros")
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', extracted_at)")
    at_latest = (updates.filter(F.col("order_id").isNotNull())
                 .withColumn("latest_micros", micros)
                 .join(conflicted, ["order_id", "latest_micros"], "left_semi")
                 .drop("latest_micros").distinct()
                 .withColumn("reason", F.lit("conflicting_latest")))
    null_key = (updates.filter(F.col("order_id").isNull()).distinct()
                .withColumn("reason", F.lit("null_key")))
    return applied, at_latest.unionByName(null_key)


def apply_order_updates(target: WarehouseTable, updates: DataFrame, quarantine_path: str,
                        staging: str) -> FeedReport:
    """Merge the change feed: the latest agreeing version of each order replaces it whole.

    Orders whose latest rows disagree are left as they are and those rows go
    to the quarantine dataset, with rows lacking an order id.
    """
    applied, quarantined = split_feed(updates)
    q = counted_write(quarantined, quarantine_path, "orders_quarantine")
    load = upsert_contract(target, applied, ORDERS, staging)
    return FeedReport(load.staged_rows, q.rows, load)


# ---------------------------------------------------------------- jobs

def _load_twice(spark: SparkSession, source_dir: str, contract: TableContract, job: str,
                table: str) -> DataFrame:
    rd = run_dir(spark, job)
    lake = Lake(spark, f"{rd}/lake")
    lake.write(SourceTables(spark, source_dir).read(contract), "bronze", "ecom", contract.name)
    wh = Warehouse(spark, f"{rd}/warehouse")
    t = wh.table("public", table)
    for _ in range(2):
        upsert_contract(t, lake.read("bronze", "ecom", contract.name, contract.schema), contract,
                        wh.staging())
    return t.read()


def upsert_orders_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_twice(spark, source_dir, ORDERS, "upsert_orders_warehouse", "orders")


def upsert_lines_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_twice(spark, source_dir, LINES, "upsert_lines_warehouse", "order_lines")


def upsert_payments_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_twice(spark, source_dir, PAYMENTS, "upsert_payments_warehouse", "order_payments")


def upsert_products_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_twice(spark, source_dir, PRODUCTS, "upsert_products_warehouse", "products")


def incremental_day_load_job(spark: SparkSession, source_dir: str,
                             day: dt.date = DEFAULT_LOAD_DAY) -> DataFrame:
    rd = run_dir(spark, "incremental_day_load")
    wh = Warehouse(spark, f"{rd}/warehouse")
    t = wh.table("public", "orders")
    orders = SourceTables(spark, source_dir).orders
    for _ in range(2):
        incremental_day_load(orders, f"{rd}/lake/bronze/ecom/shop_orders", t, day, wh.staging())
    return t.read()


def backfill_days_job(spark: SparkSession, source_dir: str, first: dt.date = DEFAULT_FIRST_DAY,
                      last: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    rd = run_dir(spark, "backfill_days")
    wh = Warehouse(spark, f"{rd}/warehouse")
    t = wh.table("public", "orders")
    backfill_days(SourceTables(spark, source_dir).orders, f"{rd}/lake/bronze/ecom/shop_orders",
                  t, first, last, wh.staging())
    return t.read()


def backfill_resume_after_stop_job(spark: SparkSession, source_dir: str,
                                   first: dt.date = DEFAULT_FIRST_DAY,
                                   last: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """Run a backfill that stops after a partition write, then restart it to completion."""
    rd = run_dir(spark, "backfill_resume_after_stop")
    wh = Warehouse(spark, f"{rd}/warehouse")
    t = wh.table("public", "orders")
    orders = SourceTables(spark, source_dir).orders
    args = (orders, f"{rd}/lake/bronze/ecom/shop_orders", t, first, last, f"{rd}/progress",
            f"{rd}/warehouse/_staging")
    steps = []

    def stop_after_third_step(step: str) -> bool:
        steps.append(step)
        return len(steps) == 3

    try:
        resumable_backfill(*args, should_stop=stop_after_third_step)
    except StopRequested as stopped:
        log.info("backfill stopped after %s; restarting", stopped)
    resumable_backfill(*args)
    return t.read()


def _snapshot_warehouse(spark: SparkSession, source_dir: str, rd: str) -> tuple[Warehouse, WarehouseTable]:
    wh = Warehouse(spark, f"{rd}/warehouse")
    t = wh.table("public", "orders")
    upsert_contract(t, SourceTables(spark, source_dir).orders, ORDERS, wh.staging())
    return wh, t


def apply_order_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rd = run_dir(spark, "apply_order_updates")
    wh, t = _snapshot_warehouse(spark, source_dir, rd)
    apply_order_updates(t, SourceTables(spark, source_dir).updates, f"{rd}/quarantine/orders",
                        wh.staging())
    return t.read()


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _duck_ts(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


def conformed_orders_sql(source: str) -> str:
    """DuckDB: orders from ``source`` with every date text parsed leniently."""
    return ("SELECT order_id, customer_id, order_status, "
            + ", ".join(f"{_duck_ts(c)} AS {c}" for c in ORDERS.datetime_columns)
            + f" FROM {source}")

UPSERT_ORDERS_WAREHOUSE_SQL = "SELECT DISTINCT * FROM (" + conformed_orders_sql("shop_orders") + ")"

UPSERT_LINES_WAREHOUSE_SQL = f"""
SELECT DISTINCT order_id, order_item_id, product_id, seller_id,
       {_duck_ts('shipping_limit_date')} AS shipping_limit_date,
       CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value,
       created_at, updated_at
FROM order_lines
"""

UPSERT_PAYMENTS_WAREHOUSE_SQL = """
SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments,
       CAST(payment_value AS DECIMAL(18,2)) AS payment_value
FROM order_payments
"""

UPSERT_PRODUCTS_WAREHOUSE_SQL = "SELECT DISTINCT * FROM products"


def day_range_sql(first: dt.date, last: dt.date) -> str:
    lo = f"{first.isoformat()} 00:00:00"
    hi = f"{(last + dt.timedelta(days=1)).isoformat()} 00:00:00"
    return ("SELECT DISTINCT * FROM (" + conformed_orders_sql("shop_orders")
            + f") WHERE order_purchase_timestamp >= TIMESTAMP '{lo}' AND order_purchase_timestamp < TIMESTAMP '{hi}'")


INCREMENTAL_DAY_LOAD_SQL = day_range_sql(DEFAULT_LOAD_DAY, DEFAULT_LOAD_DAY)
BACKFILL_DAYS_SQL = day_range_sql(DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY)
BACKFILL_RESUME_AFTER_STOP_SQL = BACKFILL_DAYS_SQL

APPLY_ORDER_UPDATES_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL),
m AS (SELECT order_id, MAX(extracted_at) AS t FROM u GROUP BY 1),
latest AS (SELECT u.* FROM u JOIN m ON u.order_id = m.order_id AND u.extracted_at = m.t),
single AS (SELECT order_id FROM latest GROUP BY 1 HAVING COUNT(*) = 1),
applied AS (SELECT l.* EXCLUDE (extracted_at) FROM latest l JOIN single s ON l.order_id = s.order_id),
base AS (SELECT * FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM applied))
SELECT DISTINCT * FROM ({conformed_orders_sql("(SELECT * FROM base UNION ALL SELECT * FROM applied)")})
"""
