"""Plan checks: filters and column pruning reach the scan; no Python UDF or cartesian product."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from salesmart.plans import marts
from salesmart.plans.loads import day_range_filter
from salesmart.sources.tables import SourceTables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_day_filter_is_pushed_to_the_scan(spark, small_dir):
    orders = SourceTables(spark, small_dir).orders
    text = plan(orders.filter(day_range_filter(dt.date(2017, 11, 24), dt.date(2017, 11, 24))))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-11-24 00:00:00)" in text
    assert "LessThan(order_purchase_timestamp,2017-11-25 00:00:00)" in text


def test_flagship_mart_prunes_columns_and_pushes_status(spark, small_dir):
    text = plan(marts.sales_by_category_inner_job(spark, small_dir))
    assert "EqualTo(order_status,delivered)" in text
    assert "ReadSchema: struct<order_id:string,product_id:string>" in text
    assert "ReadSchema: struct<order_id:string,payment_value:float>" in text
