"""Structured Streaming jobs over the order change feed and over arriving order lines.

Progress lives in each query's checkpoint folder; every micro-batch is merged
into snapshot tables (``salesmart.operators.warehouse``) with steps that are
idempotent, so a batch replayed after a stop or a lost executor changes
nothing further. No row is dropped for lateness: none of these jobs sets a
watermark, and late rows are resolved by their extraction time instead.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.contracts import ORDER_UPDATES, ORDERS, conform
from salesmart.functions.money import ratio
from salesmart.functions.timestamps import month_label, parse_timestamp_lenient, parse_timestamp_strict, to_day
from salesmart.operators.warehouse import WarehouseTable, upsert
from salesmart.plans import marts
from salesmart.plans.marts import DELIVERED
from salesmart.session import stored

log = logging.getLogger("salesmart")

def read_feed(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None,
              glob: str | None = None) -> DataFrame:
    """A streaming read of the Parquet files in ``folder`` (optionally one name pattern)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def run_to_end(writer, stop_after_batches: int | None = None,
               batches_seen: Callable[[], int] | None = None) -> None:
    """Run a streaming write over everything available now.

    With ``stop_after_batches`` the query is stopped once that many batches
    have completed, as an operator would stop it; call again to resume.
    """
    query = writer.trigger(availableNow=True).start()
    if stop_after_batches is None:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        return
    while query.isActive:
        done = batches_seen() if batches_seen else len(query.recentProgress)
        if done >= stop_after_batches:
            query.stop()
            break
        time.sleep(0.2)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------- order feed state

LATEST_SCHEMA = T.StructType(ORDER_UPDATES.schema.fields + [T.StructField("versions", T.LongType(), True)])
QUARANTINE_SCHEMA = T.StructType(ORDER_UPDATES.schema.fields + [T.StructField("reason", T.StringType(), True)])
COUNTS_SCHEMA = T.StructType([T.StructField("order_status", T.StringType(), True),
                              T.StructField("orders", T.LongType(), True)])


@dataclass
class OrderFeed:
    """The warehouse orders kept current from the change feed, with its side tables.

    * ``base``: the snapshot the feed started from (conformed)
    * ``latest``: per order, the distinct feed rows at its greatest extraction time, and how many they are
    * ``target``: warehouse orders, one row per order
    * ``quarantine``: latest rows that disagree, and rows without an order id
    * ``counts``: orders per current status
    """

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.base = self._table("base_orders")
        self.latest = self._table("feed_latest")
        self.target = self._table("orders")
        self.quarantine = self._table("orders_quarantine")
        self.counts = self._table("order_status_counts")

    def _table(self, name: str) -> WarehouseTable:
        return WarehouseTable(self.spark, f"{self.root}/{name}", name)

    def initialize(self, snapshot: DataFrame, staging: str) -> None:
        """Start from the snapshot: key-checked, conformed, with empty feed state."""
        if self.counts.exists():
            return
        upsert(self.target, conform(snapshot, ORDERS), ORDERS.keys, staging, ORDERS.warehouse_schema)
        self.base.replace(self.target.read(), ORDERS.warehouse_schema)
        self.latest.create(LATEST_SCHEMA)
        self.quarantine.create(QUARANTINE_SCHEMA)
        self._commit_counts(-1)

    def _commit_counts(self, batch_id: int) -> None:
        counts = self.target.read().groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
        if self.counts.exists():
            self.counts.truncate_reload(counts, meta={"batch": batch_id})
        else:
            self.counts.replace(counts, COUNTS_SCHEMA)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of feed rows; replaying a batch is harmless.

        Orders and quarantine follow from ``base`` and ``latest`` alone, so a batch
        needs one join. Its keys grow with the feed, so they are shuffled and never
        broadcast, which would send them through the driver in every batch.
        """
        if self.counts.meta().get("batch", -1) >= batch_id:
            return
        batch = batch.persist()
        try:
            of_order = Window.partitionBy("order_id")
            known = self.latest.read().select(*ORDER_UPDATES.columns)
            newest = (known.unionByName(batch.filter(F.col("order_id").isNotNull()).select(*known.columns))
                      .withColumn("_t", F.max("extracted_at").over(of_order))
                      .filter(F.col("extracted_at") == F.col("_t")).drop("_t").distinct())
            self.latest.truncate_reload(newest.withColumn("versions", F.count(F.lit(1)).over(of_order)))

            latest = self.latest.read()
            applied = conform(latest.filter("versions = 1"), ORDERS)
            untouched = self.base.read().join(applied.select("order_id").hint("merge"), "order_id", "left_anti")
            self.target.truncate_reload(untouched.unionByName(applied))

            null_keys = (self.quarantine.read().filter(F.col("order_id").isNull())
                         .unionByName(batch.filter(F.col("order_id").isNull()).withColumn("reason", F.lit("null_key")))
                         .distinct())
            self.quarantine.truncate_reload(latest.filter("versions > 1").drop("versions")
                                            .withColumn("reason", F.lit("conflicting_latest")).unionByName(null_keys))
            self._commit_counts(batch_id)
        finally:
            batch.unpersist()


def stream_order_updates(spark: SparkSession, feed: DataFrame, snapshot: DataFrame, root: str,
                         stop_after_batches: int | None = None) -> OrderFeed:
    """Keep warehouse orders at the latest version of each order as the feed streams in.

    The checkpoint below ``root`` records consumed files; call again after a
    stop with the same ``root`` to resume without loss or double apply.
    """
    state = OrderFeed(spark, f"{root}/tables")
    state.initialize(snapshot, f"{root}/staging")
    seen = []

    def each(batch_df: DataFrame, batch_id: int) -> None:
        state.apply_batch(batch_df, batch_id)
        seen.append(batch_id)

    writer = (feed.writeStream.foreachBatch(each)
              .option("checkpointLocation", f"{root}/checkpoints/order_feed"))
    run_to_end(writer, stop_after_batches, lambda: len(seen))
    return state


# ---------------------------------------------------------------- late updates per purchase day

LATE_SCHEMA = T.StructType([T.StructField("purchase_day", T.DateType(), True),
                            T.StructField("updates", T.LongType(), True),
                            T.StructField("late_updates", T.LongType(), True)])


def late_updates_by_day(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per purchase day: distinct feed rows and those extracted after ``late_after_days`` days.

    A row is late when extracted at or after midnight starting day
    ``purchase_day + late_after_days + 1``. Exact repeats count once across
    micro-batches through streaming de-duplication state.
    """
    purchased = parse_timestamp_lenient("order_purchase_timestamp")
    rows = feed.filter(purchased.isNotNull()).dropDuplicates()
    day = to_day(parse_timestamp_lenient("order_purchase_timestamp"))
    late = F.col("extracted_at") >= F.date_add(day, late_after_days + 1).cast("timestamp_ntz")
    return (rows.groupBy(day.alias("purchase_day"))
            .agg(F.count(F.lit(1)).alias("updates"), F.count(F.when(late, 1)).alias("late_updates")))


def stream_late_updates_by_day(spark: SparkSession, feed: DataFrame, root: str,
                               stop_after_batches: int | None = None) -> WarehouseTable:
    table = WarehouseTable(spark, f"{root}/tables/late_updates_by_day", "late_updates_by_day")
    if not table.exists():
        table.create(LATE_SCHEMA)
    seen = []

    def each(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_keys(batch_df, batch_df, ["purchase_day"])
        seen.append(batch_id)

    writer = (late_updates_by_day(feed).writeStream.outputMode("update").foreachBatch(each)
              .option("checkpointLocation", f"{root}/checkpoints/late_updates"))
    run_to_end(writer, stop_after_batches, lambda: len(seen))
    return table


# ---------------------------------------------------------------- bronze landing

def stream_bronze_landing(feed: DataFrame, out: str, checkpoint: str,
                          stop_after_batches: int | None = None) -> None:
    """Append the feed to ``out`` partitioned by extraction day, exactly once.

    The file sink commits each batch's files in its own log, so a restart
    never lands a batch twice and readers ignore files of an unfinished batch.
    """
    landed = feed.withColumn("extract_day", F.to_date("extracted_at"))
    writer = (landed.writeStream.format("parquet").partitionBy("extract_day")
              .option("path", out).option("checkpointLocation", checkpoint))
    run_to_end(writer, stop_after_batches)


# ---------------------------------------------------------------- sales mart from streaming lines

PAIRS_SCHEMA = T.StructType([T.StructField("order_id", T.StringType(), True),
                             T.StructField("product_id", T.StringType(), True),
                             T.StructField("order_purchase_timestamp", T.StringType(), True),
                             T.StructField("paid", T.DecimalType(38, 2), True),
                             T.StructField("lines", T.LongType(), True)])
MART_SCHEMA = T.StructType([T.StructField("monthly", T.StringType(), True),
                            T.StructField("category", T.StringType(), True),
                            T.StructField("total_sales", T.DoubleType(), True),
                            T.StructField("total_bills", T.LongType(), True),
                            T.StructField("values_per_bills", T.DoubleType(), True)])


def mart_from_pairs(pairs: DataFrame, dim: DataFrame) -> DataFrame:
    """The flagship mart from per (order, product) line counts and order payment totals.

    A pair's lines may be spread over several rows.
    """
    daily = (pairs.withColumn("daily", to_day(parse_timestamp_strict("order_purchase_timestamp")))
             .groupBy("daily", "product_id")
             .agg(F.sum(F.col("paid") * F.col("lines")).alias("sales"),
                  F.count_distinct("order_id").alias("bills")))
    return (daily.join(dim, "product_id")
            .groupBy(month_label("daily").alias("monthly"),
                     F.col("product_category_name_english").alias("category"))
            .agg(F.sum("sales").cast("double").alias("total_sales"),
                 F.sum("bills").cast("bigint").alias("total_bills"))
            .withColumn("values_per_bills", ratio("total_sales", "total_bills")))


def stream_sales_mart(spark: SparkSession, lines: DataFrame, orders: DataFrame, payments: DataFrame,
                      products: DataFrame, translation: DataFrame, root: str,
                      stop_after_batches: int | None = None) -> WarehouseTable:
    """Keep the flagship mart current while order lines stream in.

    Each line is joined to its (fixed) delivered order and the order's payment
    total; the batch's line counts per (order, product) are kept in a folder of
    their own, and only the mart months the batch touches are recomputed from
    all of them and swapped in (the first batch, or one touching the NULL month,
    rebuilds the mart). A replayed batch writes its own folder again, so it is
    not added twice.
    """
    paid = payments.groupBy("order_id").agg(F.sum(F.col("payment_value").cast("decimal(18,2)")).alias("paid"))
    static = stored(orders.filter(F.col("order_status") == DELIVERED)
                    .select("order_id", "order_purchase_timestamp").join(paid, "order_id"), "paid_orders")
    enriched = lines.select("order_id", "product_id").join(static, "order_id")
    dim = marts.dim_products(products, translation, "inner")
    pairs = f"{root}/tables/order_product_lines"
    mart = WarehouseTable(spark, f"{root}/tables/sales_values_by_category", "sales_values_by_category")
    if not mart.exists():
        mart.create(MART_SCHEMA)
    seen = []

    def each(batch_df: DataFrame, batch_id: int) -> None:
        own = f"{pairs}/batch={batch_id}"
        (batch_df.groupBy("order_id", "product_id", "order_purchase_timestamp", "paid")
         .agg(F.count(F.lit(1)).alias("lines")).write.mode("overwrite").parquet(own))
        month = month_label(parse_timestamp_lenient("order_purchase_timestamp"))
        touched = [r[0] for r in spark.read.schema(PAIRS_SCHEMA).parquet(own).select(month.alias("m")).distinct().collect()]
        known = spark.read.schema(PAIRS_SCHEMA).parquet(pairs)
        if None in touched or mart.meta().get("batch") is None:
            mart.truncate_reload(mart_from_pairs(known, dim), meta={"batch": batch_id})
        elif touched:
            fresh = mart_from_pairs(known.filter(month.isin(touched)), dim)
            months = spark.createDataFrame([(m,) for m in touched], "monthly string")
            mart.replace_keys(fresh, months, ["monthly"], meta={"batch": batch_id})
        seen.append(batch_id)

    writer = (enriched.writeStream.foreachBatch(each)
              .option("checkpointLocation", f"{root}/checkpoints/sales_mart"))
    run_to_end(writer, stop_after_batches, lambda: len(seen))
    return mart

