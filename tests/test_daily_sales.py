"""Purchase days loaded with their lines and payments."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.contracts import LINES, ORDERS, PAYMENTS
from salesmart.operators.warehouse import KeyViolation
from salesmart.plans import daily_sales
from salesmart.plans.loads import Warehouse
from tests.conftest import assert_same_rows, duck_query


def test_load_matches_sql(spark, small_dir):
    assert_same_rows(daily_sales.daily_sales_load_job(spark, small_dir).toPandas(), duck_query(daily_sales.DAILY_SALES_LOAD_SQL, small_dir))


def test_days_load_whole_or_not_at_all(spark, tmp_path):
    # Made-up orders on two days; the second day's line is sent with two prices at first.
    orders = spark.createDataFrame([(o, "c", "created", f"2018-01-0{d} 10:00:00", *[None] * 4) for o, d in (("a", 1), ("b", 2))], ORDERS.schema)
    line = lambda order, price: (order, 1, "p", "s", None, price, None, None, None)
    lines = lambda *rows: spark.createDataFrame(list(rows), LINES.schema)
    payments = spark.createDataFrame([("a", 1, "boleto", 1, 5.0), ("a", 2, "voucher", 1, None), ("x", 1, "boleto", 1, 9.0)], PAYMENTS.schema)
    warehouse, first, second = Warehouse(spark, f"{tmp_path}/w"), dt.date(2018, 1, 1), dt.date(2018, 1, 2)
    load = lambda rows, day: daily_sales.load_daily_sales(orders, rows, payments, f"{tmp_path}/bronze", warehouse, day, day)
    load(lines(line("a", 3.0), line("a", 3.0), line("b", 7.0)), first)
    day_one = (first, 1, 1, 2, 3.0, 5.0)
    assert [tuple(r) for r in daily_sales.sales_by_day(warehouse).collect()] == [day_one]
    with pytest.raises(KeyViolation):
        load(lines(line("b", 7.0), line("b", 8.0)), second)
    assert [tuple(r) for r in daily_sales.sales_by_day(warehouse).collect()] == [day_one]
    load(lines(line("b", 7.0)), second)
    assert {tuple(r) for r in daily_sales.sales_by_day(warehouse).collect()} == {day_one, (second, 1, 1, 0, 7.0, 0.0)}
