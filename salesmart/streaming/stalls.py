"""Alerts on orders that stay in an unfinished status for too long, from the order change feed.

The feed's own extraction times are the clock: as soon as they show that a
status has lasted too long, the alert is written, while the order still waits.
Every micro-batch works in its rows for all orders at once. What it leaves of
the orders that still wait and what it reports are one version of a table, so a
restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.timestamps import parse_timestamp_lenient
from salesmart.operators.warehouse import WarehouseTable
from salesmart.streaming.feeds import run_to_end

#: Statuses that an order may stay in for good.
FINISHED = ("delivered", "canceled", "unavailable")
STALLED_AFTER_DAYS = 30

ALERTS = "order_id string, stalled_since timestamp_ntz, order_status string"
#: A status and its time, read from the feed or, before all of those, the one that an order was placed with.
#: ``waits``: a later batch needs the row; ``stalled``: the batch reports it.
STATE = (T.StructType().add("order_id", "string").add("from_feed", "boolean").add("at", "timestamp_ntz")
         .add("status", "string").add("waits", "boolean").add("stalled", "boolean"))


def _status() -> Column:
    return F.lower(F.regexp_replace("order_status", r"^\s+|\s+$", ""))


def _unfinished(status: str) -> Column:
    return ~F.coalesce(F.col(status).isin(*FINISHED), F.lit(False))


def status_events(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """``order_id, from_feed, at, status``: first statuses and feed rows as one stream.

    An order placed with a finished status is left out: it can't stall before
    the feed gives it another one, which counts from then on either way.
    """
    placed = parse_timestamp_lenient("order_purchase_timestamp")
    first = orders.select("order_id", F.lit(False).alias("from_feed"), placed.alias("at"), _status().alias("status"))
    later = updates.select("order_id", F.lit(True).alias("from_feed"), F.col("extracted_at").alias("at"), _status().alias("status"))
    return first.filter(_unfinished("status")).unionByName(later).filter(F.col("at").isNotNull())


def advance(events: DataFrame, before: str | None, now: str | None, days: int = STALLED_AFTER_DAYS) -> DataFrame:
    """``STATE`` rows after ``events``: what still waits from earlier batches, and the new rows.

    ``before`` and ``now`` are the greatest extraction times without and with
    the new rows. A status lasts until the next other one, else until ``now``;
    one that had lasted too long by ``before`` has been reported. Of several
    rows at one time the smallest status counts, and any before none. Rows of
    the latest time wait, as more of that time may follow.
    """
    clock, earlier = (F.lit(t).cast("timestamp_ntz") for t in (now, before))
    by_time = Window.partitionBy("order_id").orderBy("from_feed", "at")
    latest = F.col("from_feed") & F.coalesce(F.col("at") == clock, F.lit(False))
    read = (events.filter(F.col("order_id").isNotNull()).groupBy("order_id", "from_feed", "at").agg(F.min("status").alias("status"))
            .withColumns({"place": F.row_number().over(by_time), "last": F.lag("status").over(by_time)}))
    begins = (F.col("place") == 1) | ~F.col("status").eqNullSafe(F.col("last"))
    spans = read.filter(begins | latest).withColumn("next", F.lead("at").over(by_time))
    too_long = F.expr(f"INTERVAL {days} DAY")
    stalled = (_unfinished("status") & (F.coalesce("next", clock) > F.col("at") + too_long)
               & ~F.coalesce(earlier > F.col("at") + too_long, F.lit(False)))
    open_still = F.col("next").isNull() | F.coalesce(F.col("next") == clock, F.lit(False))
    return (spans.select("order_id", "from_feed", "at", "status", (open_still & (_unfinished("status") | latest)).alias("waits"),
                         F.coalesce(stalled, F.lit(False)).alias("stalled"))
            .filter("waits or stalled"))


def _publish_alerts(spark: SparkSession, table: WarehouseTable, out: str, checkpoint: str) -> None:
    """Append the alerts of versions not read yet to ``out``; Spark's file sink writes each once."""
    # However old, a version that has not been read still counts.
    versions = spark.readStream.schema(STATE).option("maxFileAge", "36500d").parquet(f"{table.path}/v*")
    alerts = versions.filter("stalled").select("order_id", F.col("at").alias("stalled_since"), F.col("status").alias("order_status"))
    run_to_end(alerts.writeStream.format("parquet").outputMode("append").option("path", out).option("checkpointLocation", checkpoint))


def stream_stalled_orders(orders: DataFrame, updates: DataFrame, out: str, checkpoint: str,
                          days: int = STALLED_AFTER_DAYS, stop_after_batches: int | None = None) -> None:
    """Append alerts to the Parquet folder ``out``, each exactly once: one each time an unfinished status outlasts ``days``.

    ``orders`` streams the snapshot, which must be complete when the job first
    starts; ``updates`` streams the change feed in order of extraction time,
    where rows of one time may fall into different micro-batches.
    """
    spark = orders.sparkSession
    table = WarehouseTable(spark, f"{checkpoint}/waiting_orders", "waiting_orders")
    if not table.exists():
        table.create(STATE)
    seen = []

    def each(batch: DataFrame, batch_id: int) -> None:
        meta = table.meta()
        if meta.get("batch", -1) < batch_id:
            before = meta.get("clock")
            read = batch.filter("from_feed").agg(F.max("at").cast("string")).first()[0]
            now = max((t for t in (before, read) if t), default=None)
            waiting = table.read().filter("waits").select("order_id", "from_feed", "at", "status")
            table.truncate_reload(advance(waiting.unionByName(batch), before, now, days), {"batch": batch_id, "clock": now})
        seen.append(batch_id)

    writer = status_events(orders, updates).writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint}/feed")
    run_to_end(writer, stop_after_batches, lambda: len(seen))
    _publish_alerts(spark, table, out, f"{checkpoint}/alerts")


STALLED_ORDER_ALERTS_SQL = rf"""
WITH plain AS (
  SELECT order_id, extracted_at AS moment, lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS status
  FROM order_updates WHERE order_id IS NOT NULL AND extracted_at IS NOT NULL),
events AS (
  SELECT order_id, 1 AS kind, moment, min(status) AS status FROM plain GROUP BY ALL
  UNION ALL
  SELECT order_id, 0, try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'),
         lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g'))
  FROM shop_orders
  WHERE regexp_full_match(order_purchase_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS begins
  FROM events WINDOW w AS (PARTITION BY order_id ORDER BY kind, moment)),
spans AS (
  SELECT order_id, moment AS since, status,
         coalesce(lead(moment) OVER (PARTITION BY order_id ORDER BY kind, moment), (SELECT max(extracted_at) FROM order_updates)) AS until
  FROM marked WHERE begins)
SELECT order_id, since AS stalled_since, status AS order_status FROM spans
WHERE (status IS NULL OR status NOT IN ('delivered', 'canceled', 'unavailable'))
  AND until > since + INTERVAL {STALLED_AFTER_DAYS} DAY
"""
