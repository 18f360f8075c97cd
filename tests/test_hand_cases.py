"""Hand-worked cases for the marts, classes and date parsing, with made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.contracts import LINES, ORDERS, PAYMENTS, PRODUCTS, TRANSLATION
from salesmart.functions.classify import volume_class
from salesmart.functions.timestamps import parse_timestamp_lenient, parse_timestamp_strict
from salesmart.plans import marts


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up orders, lines, payments and products that exercise each mart rule.
    translation = spark.createDataFrame(
        [("cat_a", "alpha"), ("cat_b", "beta"), ("cat_n", None)], TRANSLATION.schema)
    products = spark.createDataFrame(
        [(p, c, None, None, None, None, None, None, None) for p, c in
         [("p1", "cat_a"), ("p2", "cat_a"), ("p3", "cat_b"), ("p4", None), ("p5", "cat_x"), ("p6", "cat_n")]],
        PRODUCTS.schema)
    orders = spark.createDataFrame(
        [(o, "c", s, ts, None, None, None, None) for o, s, ts in [
            ("o1", "delivered", "2017-01-05 10:00:00"), ("o2", "delivered", "2017-01-05 23:59:59"),
            ("o3", "delivered", "2017-01-06 00:00:00"), ("o4", "canceled", "2017-01-06 09:00:00"),
            ("o5", "delivered", "2017-02-01 08:00:00"), ("o6", "delivered", "2017-02-02 12:00:00"),
            ("o7", "delivered", "2016-09-15 12:00:00")]], ORDERS.schema)
    lines = spark.createDataFrame(
        [(o, i, p, "s1", None, 1.0, 0.0, None, None) for o, i, p in [
            ("o1", 1, "p1"), ("o1", 2, "p1"), ("o1", 3, "p2"), ("o2", 1, "p1"), ("o3", 1, "p1"),
            ("o4", 1, "p3"), ("o6", 1, "p4"), ("o6", 2, "p5"), ("o6", 3, "p6"), ("o7", 1, "p3")]],
        LINES.schema)
    payments = spark.createDataFrame(
        [(o, s, "credit_card", 1, v) for o, s, v in [
            ("o1", 1, 10.0), ("o1", 2, 5.0), ("o2", 1, 20.0), ("o4", 1, 7.0), ("o5", 1, 9.0),
            ("o6", 1, 30.0), ("o7", 1, 40.0)]], PAYMENTS.schema)
    return orders, lines, payments, products, translation


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_dimension_and_fact_sizes(tables):
    orders, lines, payments, products, translation = tables
    assert marts.dim_products(products, translation, "inner").count() == 4
    assert marts.dim_products(products, translation, "left").count() == 6
    assert marts.fact_sales(orders, lines, payments, "inner").count() == 12
    assert marts.fact_sales(orders, lines, payments, "left").count() == 14


def test_inner_mart(tables):
    got = _rows(marts.sales_by_category_inner(*tables))
    assert got == [("2016-09", "beta", 40.0, 1, 40.0), ("2017-01", "alpha", 65.0, 3, 65.0 / 3),
                   ("2017-02", None, 30.0, 1, 30.0)]


def test_left_mart(tables):
    got = [tuple(r) for r in marts.sales_by_category_left(*tables).collect()]
    assert got == [("2016-09", "beta", 40.0, 1, 40.0), ("2017-01", "alpha", 65.0, 4, 16.25)]


def test_pivot(tables):
    pivot = marts.bills_pivot_by_month(marts.sales_by_category_inner(*tables))
    rows = {r["category"]: r.asDict() for r in pivot.collect()}
    assert set(rows) == {"alpha", "beta", None}
    assert rows["alpha"]["2017-01"] == 3 and rows[None]["2017-02"] == 1
    for cat, row in rows.items():
        others = {k: v for k, v in row.items() if k != "category"
                  and not (cat == "alpha" and k == "2017-01") and not (cat is None and k == "2017-02")}
        assert set(others.values()) == {0}


def test_volume_classes(spark):
    values = [None, -1, 0, 99, 100, 199, 200, 299, 300]
    df = spark.createDataFrame([(v,) for v in values], "b long")
    got = [r[0] for r in df.select(volume_class("b")).collect()]
    assert got == ["A", "A", "D", "D", "C", "C", "B", "B", "A"]


def test_date_text_rules(spark):
    # Made-up date texts: valid, empty, NULL, junk and a zero date.
    df = spark.createDataFrame([("2017-01-02 03:04:05",), ("",), (None,), ("junk",),
                                ("0000-00-00 00:00:00",), ("2017-02-30 10:00:00",),
                                (" 2017-01-02 03:04:05",), ("2017-01-02 03:04:05\n",)], "t string")
    lenient = [r[0] for r in df.select(parse_timestamp_lenient("t")).collect()]
    assert lenient[0] is not None and all(v is None for v in lenient[1:])
    ok = df.filter(F.col("t").isNull() | (F.col("t") == "") | (F.col("t") == "2017-01-02 03:04:05"))
    assert [r[0] is None for r in ok.select(parse_timestamp_strict("t")).collect()] == [False, True, True]
    for bad in ("junk", "0000-00-00 00:00:00"):
        with pytest.raises(Exception):
            df.filter(F.col("t") == bad).select(parse_timestamp_strict("t")).collect()
