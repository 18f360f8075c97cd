"""Streaming jobs over small made-up feeds, stopped and resumed, against the batch results."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart.contracts import LINES, ORDER_UPDATES, ORDERS, PAYMENTS, PRODUCTS, TRANSLATION
from salesmart.operators.warehouse import WarehouseTable
from salesmart.plans import loads
from salesmart.streaming import feeds

T = dt.datetime


def _snapshot(spark):
    # Made-up snapshot orders.
    return spark.createDataFrame(
        [("o1", "c1", "shipped", "2017-01-05 10:00:00", None, None, None, "2017-01-20 00:00:00"),
         ("o2", "c2", "shipped", "2017-01-06 10:00:00", None, None, None, "2017-01-21 00:00:00"),
         ("o3", "c3", "processing", "2017-01-07 10:00:00", None, None, None, "2017-01-22 00:00:00")],
        ORDERS.schema)


def _feed_files(spark, folder):
    # Made-up change-feed rows in three files: a late older version of o1, a
    # conflict for o2 split across files, an exact repeat, a new order and a
    # row without an order id.
    def row(o, status, ts, at):
        return (o, "c", status, ts, None, None, None, None, at)
    files = [
        [row("o1", "delivered", "2017-01-05 10:00:00", T(2017, 1, 12)),
         row("o2", "delivered", "2017-01-06 10:00:00", T(2017, 1, 13)),
         row("o4", "created", "2017-01-09 10:00:00", T(2017, 1, 9, 12))],
        [row("o2", "canceled", "2017-01-06 10:00:00", T(2017, 1, 13)),
         row("o4", "created", "2017-01-09 10:00:00", T(2017, 1, 9, 12)),
         row(None, "delivered", "2017-01-08 10:00:00", T(2017, 1, 14))],
        [row("o1", "shipped", "2017-01-05 10:00:00", T(2017, 1, 6)),
         row("o3", "delivered", "2017-01-08 09:00:00", T(2017, 3, 1))],
    ]
    os.makedirs(folder)
    names = ORDER_UPDATES.columns
    for i, rows in enumerate(files):
        table = pa.table({n: [r[j] for r in rows] for j, n in enumerate(names)},
                         schema=pa.schema([(n, pa.timestamp("us") if n == "extracted_at" else pa.string())
                                           for n in names]))
        pq.write_table(table, f"{folder}/feed-{i}.parquet")
        stamp = 1_600_000_000 + i
        os.utime(f"{folder}/feed-{i}.parquet", (stamp, stamp))
    return [r for f in files for r in f]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


@pytest.fixture
def feed(spark, tmp_path):
    folder = str(tmp_path / "feed")
    rows = _feed_files(spark, folder)
    return folder, rows


def _stream(spark, folder):
    return feeds.read_feed(spark, folder, ORDER_UPDATES.schema, files_per_batch=1, glob="*.parquet")


def test_a_batch_of_the_order_feed_needs_one_join(spark, tmp_path, monkeypatch):
    """Every join may broadcast keys, which pass through the driver."""
    plans, publish = [], WarehouseTable._publish
    monkeypatch.setattr(WarehouseTable, "_publish", lambda table, base, rows, *rest: plans.append(
        rows._jdf.queryExecution().optimizedPlan().toString()) or publish(table, base, rows, *rest))
    state = feeds.OrderFeed(spark, str(tmp_path / "tables"))
    state.initialize(_snapshot(spark), str(tmp_path / "staging"))
    plans.clear()
    # A made-up update of an order.
    update = ("o1", "c1", "delivered", "2017-01-05 10:00:00", None, None, None, None, T(2017, 1, 12))
    state.apply_batch(spark.createDataFrame([update], ORDER_UPDATES.schema), 0)
    assert {r.order_id: r.order_status for r in state.target.read().collect()} == {
        "o1": "delivered", "o2": "shipped", "o3": "processing"}
    assert sum(plan.count("Join ") for plan in plans) == 1


def test_order_feed_stream_equals_batch_merge(spark, tmp_path, feed):
    folder, rows = feed
    root = str(tmp_path / "stream")
    for stop in (1, None):
        state = feeds.stream_order_updates(spark, _stream(spark, folder), _snapshot(spark), root,
                                           stop_after_batches=stop)
    batch_target = WarehouseTable(spark, str(tmp_path / "batch"))
    loads.upsert_contract(batch_target, _snapshot(spark), ORDERS, str(tmp_path / "s1"))
    loads.apply_order_updates(batch_target, spark.createDataFrame(rows, ORDER_UPDATES.schema),
                              str(tmp_path / "q"), str(tmp_path / "s2"))
    assert _sorted(state.target.read()) == _sorted(batch_target.read())
    got = {r.order_id: r.order_status for r in state.target.read().collect()}
    assert got == {"o1": "delivered", "o2": "shipped", "o3": "delivered", "o4": "created"}
    reasons = sorted(((r.order_id, r.reason) for r in state.quarantine.read().collect()), key=_key)
    assert reasons == [("o2", "conflicting_latest"), ("o2", "conflicting_latest"), (None, "null_key")]
    counts = {r.order_status: r.orders for r in state.counts.read().collect() if r.orders}
    assert counts == {"delivered": 2, "shipped": 1, "created": 1}


def test_late_updates_count_repeats_once(spark, tmp_path, feed):
    folder, rows = feed
    root = str(tmp_path / "late")
    for stop in (1, None):
        table = feeds.stream_late_updates_by_day(spark, _stream(spark, folder), root, stop_after_batches=stop)
    got = {r.purchase_day: (r.updates, r.late_updates) for r in table.read().collect()}
    distinct = set(rows)
    expected = {}
    for r in distinct:
        day = dt.date.fromisoformat(r[3][:10])
        late = r[8] >= dt.datetime.combine(day + dt.timedelta(days=8), dt.time())
        u, l = expected.get(day, (0, 0))
        expected[day] = (u + 1, l + int(late))
    assert got == expected


def test_bronze_landing_is_exactly_once(spark, tmp_path, feed):
    folder, rows = feed
    out, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    for stop in (1, None, None):
        feeds.stream_bronze_landing(_stream(spark, folder), out, ckpt, stop_after_batches=stop)
    landed = spark.read.parquet(out)
    assert landed.count() == len(rows)
    assert sorted(str(r.extract_day) for r in landed.select("extract_day").collect()) == sorted(
        str(r[8].date()) for r in rows)


def test_sales_mart_adds_each_batch_without_rewriting_the_earlier_ones(spark, tmp_path):
    # Made-up sale: two lines of one order and product arrive in different batches.
    orders = spark.createDataFrame([("o", "c", "delivered", "2017-03-01 10:00:00", None, None, None, None)], ORDERS.schema)
    payments = spark.createDataFrame([("o", 1, "card", 1, 12.5)], PAYMENTS.schema)
    products = spark.createDataFrame([("p", "brinquedos", *[1] * 7)], PRODUCTS.schema)
    translation = spark.createDataFrame([("brinquedos", "toys")], TRANSLATION.schema)
    folder, root = f"{tmp_path}/lines", f"{tmp_path}/mart"
    for item in (1, 2):
        (spark.createDataFrame([("o", item, "p", "s", None, 5.0, 1.0, None, None)], LINES.schema)
         .coalesce(1).write.mode("append").parquet(folder))
        mart = feeds.stream_sales_mart(spark, feeds.read_feed(spark, folder, LINES.schema, files_per_batch=1),
                                       orders, payments, products, translation, root)
        assert [tuple(r) for r in mart.read().collect()] == [("2017-03", "toys", 12.5 * item, 1, 12.5 * item)]
    kept = spark.read.parquet(f"{root}/tables/order_product_lines")
    assert sorted((r.batch, r.lines) for r in kept.collect()) == [(0, 1), (1, 1)]


def test_feed_keys_are_not_broadcast(spark, tmp_path, monkeypatch):
    # Made-up orders: one is updated, one stays.
    row = lambda o, status: (o, "c", status, "2018-01-01 10:00:00", *[None] * 4)
    state, plans = feeds.OrderFeed(spark, f"{tmp_path}/t"), []
    state.initialize(spark.createDataFrame([row("a", "created"), row("b", "created")], ORDERS.schema), f"{tmp_path}/s")
    reload = WarehouseTable.truncate_reload
    monkeypatch.setattr(WarehouseTable, "truncate_reload", lambda self, batch, meta=None: (
        plans.append(batch._jdf.queryExecution().executedPlan().toString()), reload(self, batch, meta))[1])
    state.apply_batch(spark.createDataFrame([(*row("a", "shipped"), dt.datetime(2018, 1, 2))], ORDER_UPDATES.schema), 0)
    assert {(r.order_id, r.order_status) for r in state.target.read().collect()} == {("a", "shipped"), ("b", "created")}
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
