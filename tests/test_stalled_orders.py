"""Alerts on stalled orders: a made-up feed in several batches, and the given tables against SQL."""

from __future__ import annotations

import datetime as dt

from salesmart.contracts import ORDER_UPDATES, ORDERS
from salesmart.operators.warehouse import WarehouseTable
from salesmart.sources.tables import SourceTables
from salesmart.streaming import feeds, stalls
from tests.conftest import assert_same_rows, duck_query


def _day(n: int) -> dt.datetime:
    return dt.datetime(2017, 1, 1) + dt.timedelta(days=n)


def _run(spark, root, slices, snapshot) -> list[list]:
    """The alerts written after each slice of the feed; the job starts anew each time."""
    snapshot.write.parquet(f"{root}/orders")
    seen = []
    for part in slices:
        part.write.mode("append").parquet(f"{root}/updates")
        stalls.stream_stalled_orders(feeds.read_feed(spark, f"{root}/orders", ORDERS.schema),
                                     feeds.read_feed(spark, f"{root}/updates", ORDER_UPDATES.schema),
                                     f"{root}/alerts", f"{root}/checkpoint")
        seen.append(spark.read.schema(stalls.ALERTS).parquet(f"{root}/alerts"))
        seen[-1] = sorted(((r.order_id, (r.stalled_since - _day(0)).days, r.order_status) for r in seen[-1].collect()), key=str)
    return seen


def test_each_stall_is_reported_once_and_while_it_lasts(spark, tmp_path):
    # Made-up orders: (id, status, day of purchase).
    placed = [("waits", " Shipped", 0), ("repeats", "created", 0), ("done", "delivered", 0), ("undated", "created", None),
              ("tie", "shipped", 0), ("edge", "shipped", 30), ("none", None, 0)]
    snapshot = spark.createDataFrame([(o, "c", s, None if d is None else str(_day(d)), None, None, None, None)
                                      for o, s, d in placed], ORDERS.schema)
    # Made-up feed rows: (id, status, day read). The two rows of "tie" on day 20 come in different slices.
    slices = [[("repeats", "CREATED ", 10), ("done", "shipped", 12), ("tie", "zzz", 20)],
              [("tie", "shipped", 20), (None, "created", 20), ("new", None, 25), ("tie", "shipped", 31)],
              [("done", "delivered", 43), ("waits", "invoiced", 44), ("new", "created", 50)],
              [("waits", "delivered", 60), ("late", "created", 60)]]
    feed = [spark.createDataFrame([(o, "c", s, None, None, None, None, None, _day(d)) for o, s, d in part], ORDER_UPDATES.schema)
            for part in slices]
    first = []
    second = [("none", 0, None), ("repeats", 0, "created"), ("tie", 0, "shipped"), ("waits", 0, "shipped")]
    third = sorted([*second, ("done", 12, "shipped")], key=str)
    assert _run(spark, str(tmp_path), feed, snapshot) == [first, second, third, third]


def test_stalled_orders_equal_sql_on_odd_tables(spark, tmp_path, odd_dir):
    tables = SourceTables(spark, odd_dir)
    updates = tables.updates
    middle = updates.selectExpr("percentile_approx(date(extracted_at), 0.5) m").first()[0]
    slices = [updates.filter(updates.extracted_at < middle), updates.filter(updates.extracted_at >= middle)]
    _run(spark, str(tmp_path), slices, tables.orders)
    got = spark.read.schema(stalls.ALERTS).parquet(f"{tmp_path}/alerts").toPandas()
    assert_same_rows(got, duck_query(stalls.STALLED_ORDER_ALERTS_SQL, odd_dir))


def test_only_unfinished_orders_are_kept_waiting(spark, tmp_path):
    # Made-up orders and one feed row that only moves the clock.
    snapshot = spark.createDataFrame([(o, "c", s, str(_day(0)), None, None, None, None)
                                      for o, s in [("a", "delivered"), ("b", "shipped"), ("c", "Canceled ")]], ORDERS.schema)
    feed = spark.createDataFrame([(None, "c", None, None, None, None, None, None, _day(5))], ORDER_UPDATES.schema)
    _run(spark, str(tmp_path), [feed], snapshot)
    waiting = WarehouseTable(spark, f"{tmp_path}/checkpoint/waiting_orders").read()
    assert [r.order_id for r in waiting.collect()] == ["b"]
