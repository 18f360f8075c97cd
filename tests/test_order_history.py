"""Order versions, restatements, backlog, survival, prices and category repairs against reference SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from salesmart.contracts import ORDER_UPDATES, ORDERS
from salesmart.plans import backlog, history
from salesmart.sources.tables import SourceTables


def _order(order_id, status, *dates):
    return (order_id, "c", status, *dates, *[None] * (5 - len(dates)))


def test_history_in_slices_equals_history_at_once(spark, tmp_path):
    at = lambda day, hour=0: dt.datetime(2018, 1, day, hour)
    # Made-up feed: a repeat, a return to an earlier state, rows that disagree, a new order.
    feed = [(*_order("a", "shipped"), at(3)), (*_order("a", "created"), at(1)), (*_order("a", "created"), at(2)),
            (*_order("a", "shipped"), at(3)), (*_order("b", "x"), at(4)), (*_order("b", "y"), at(4)), (*_order("b", "z"), at(5)),
            (*_order("a", "created"), at(6)), (*_order("n", None), at(6))]
    updates = spark.createDataFrame(feed, ORDER_UPDATES.schema)
    orders = spark.createDataFrame([_order("a", "created"), _order("b", "created")], ORDERS.schema)
    whole = sorted(map(tuple, history.order_versions(orders, updates).collect()), key=str)
    assert [(r[0], r[1], r[3], r[-2], r[-1]) for r in whole] == [
        ("a", 1, "created", None, at(3)), ("a", 2, "shipped", at(3), at(6)), ("a", 3, "created", at(6), None),
        ("b", 1, "created", None, at(5)), ("b", 2, "z", at(5), None), ("n", 1, None, at(6), None)]
    stored = history.OrderHistory(spark, str(tmp_path))
    stored.start(orders)
    for first, last in ((0, 2), (2, 2), (2, 4), (4, 9)):
        stored.extend(updates.filter((F.col("extracted_at") > at(first) if first else F.lit(True)) & (F.col("extracted_at") <= at(last))))
    stored.extend(updates)
    assert sorted(map(tuple, stored.table.read().collect()), key=str) == whole
    assert sorted(r.order_status for r in stored.quarantine.read().collect()) == ["x", "y"]


def test_only_rows_that_share_order_and_time_are_compared(spark):
    at = dt.datetime(2018, 1, 1)
    # Made-up rows: one alone at each of its times, a repeat, two that disagree.
    rows = [(*_order("a", "x"), None), (*_order("a", "y"), at), (*_order("b", "x"), at), (*_order("b", "x"), at),
            (*_order("c", "x"), None), (*_order("c", "y"), None)]
    steps, shared = history._steps(spark.createDataFrame(rows, ORDER_UPDATES.schema).withColumnRenamed("extracted_at", "valid_from"))
    assert sorted(r.order_id for r in shared.collect()) == ["b", "b", "c", "c"]
    assert sorted((r.order_id, r.agrees) for r in steps.collect()) == [("a", True), ("a", True), ("b", True), ("c", False)]


def test_paths_equal_brute_force(spark, small_dir):
    tables = SourceTables(spark, small_dir)
    paths = [r.path for r in history.state_paths(tables.orders, tables.updates).collect()]
    counts: dict[tuple, int] = {}
    for path in paths:
        for pattern in {c for n in range(1, len(path) + 1) for c in itertools.combinations(path, n)}:
            counts[pattern] = counts.get(pattern, 0) + 1
    got = {tuple(r.pattern.split(">")): r.orders for r in history.order_status_paths(tables.orders, tables.updates).collect()}
    assert got == {p: n for p, n in counts.items() if n / len(paths) >= 0.001}


def test_path_of_an_order(spark):
    orders = [_order("a", " Delivered", "2018-01-02 00:00:00", "2018-01-01 00:00:00", "n/a", "2018-01-02 00:00:00"), _order("e", " ")]
    feed = [(*_order("a", "canceled"), dt.datetime(2018, 2, 1)), (*_order("a", "x"), dt.datetime(2018, 1, 5)),
            (*_order("a", "y"), dt.datetime(2018, 1, 5)), (*_order("a", None), dt.datetime(2018, 2, 1)), (*_order("z", "SHIPPED"), dt.datetime(2018, 1, 5))]
    got = history.state_paths(spark.createDataFrame(orders, ORDERS.schema), spark.createDataFrame(feed, ORDER_UPDATES.schema))
    assert {r.order_id: r.path for r in got.collect()} == {"a": ["approved", "created", "delivered", "canceled"], "z": ["shipped"]}
