"""Models: held-out quality, complete outputs, and the trend forecast against NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np

from salesmart.contracts import LINES, ORDERS, PRODUCTS
from salesmart.plans import marts, models
from salesmart.sources.tables import SourceTables


def test_late_delivery_model_beats_the_base_rate(spark, data_root):
    row = models.late_delivery_model_job(spark, f"{data_root}/sf0.01").first()
    assert row.test_orders > 0 and row.train_orders > row.test_orders
    assert row.test_auc > 0.6
    assert row.test_accuracy >= 1 - row.test_late_rate - 0.02


def test_delivery_time_predictions_cover_open_orders(spark, small_dir):
    pred = models.delivery_time_model_job(spark, small_dir)
    t = models.SourceTables(spark, small_dir)
    open_orders = (models.order_features(t.orders, t.lines, t.products)
                   .filter(models.F.col("order_status").isin(*models.OPEN_STATUSES)).count())
    rows = pred.collect()
    assert len(rows) == open_orders
    assert all(r.predicted_days >= 0 for r in rows)


def test_size_clusters_keep_every_product(spark, small_dir):
    out = models.product_size_clusters_job(spark, small_dir).toPandas()
    products = models.SourceTables(spark, small_dir).products.count()
    assert len(out) == products and out.product_id.is_unique
    groups = out.dropna(subset=["size_group"])
    assert set(groups.size_group.astype(int)) <= set(range(5))
    complete = out.dropna(subset=list(models.SIZE_COLUMNS))
    assert complete.size_group.notna().all()
    vol = (complete.product_length_cm * complete.product_height_cm * complete.product_width_cm)
    means = vol.groupby(complete.size_group).mean().sort_index()
    assert list(means) == sorted(means)


def test_forecast_follows_the_least_squares_trend_of_complete_months(spark, small_dir):
    orders = SourceTables(spark, small_dir).orders
    last = models.last_complete_month(orders)
    assert last < orders.agg({"order_purchase_timestamp": "max"}).first()[0][:7]
    mart = marts.sales_by_category_inner_job(spark, small_dir).toPandas()
    out = models.category_demand_forecast_job(spark, small_dir).toPandas()
    m = mart[mart.monthly <= last].dropna(subset=["monthly", "category"]).copy()
    m["t"] = m.monthly.str[:4].astype(int) * 12 + m.monthly.str[5:].astype(int)
    cat = m.groupby("category").size().idxmax()
    hist = m[m.category == cat]
    slope, intercept = np.polyfit(hist.t, hist.total_bills, 1)
    expected = max(0.0, intercept + slope * (int(last[:4]) * 12 + int(last[5:]) + 1))
    got = out[(out.category == cat) & (out.months_ahead == 1)].forecast_bills.iloc[0]
    assert abs(got - expected) <= 1e-6 * max(1.0, abs(expected))
    assert (out.forecast_bills >= 0).all()
    assert len(out) == 3 * out.category.nunique()


def test_forecast_beats_the_mean_on_held_out_months(spark, data_root):
    mart = marts.sales_by_category_inner_job(spark, f"{data_root}/sf0.01")
    forecast = models.category_demand_forecast(mart, "2018-05").toPandas()
    m = mart.toPandas()
    held_out = m.merge(forecast, on=["category", "monthly"])
    mean = held_out.category.map(m[m.monthly <= "2018-05"].groupby("category").total_bills.mean())
    assert len(held_out) > 0
    assert (held_out.forecast_bills - held_out.total_bills).abs().sum() < (mean - held_out.total_bills).abs().sum()


def test_the_fit_reads_stored_features(spark, monkeypatch):
    # Made-up orders, one a day; every fifth comes late and every seventh is still on its way.
    def order(i):
        bought = dt.datetime(2017, 1, 1, 9) + dt.timedelta(days=i)
        came = None if i % 7 == 0 else str(bought + dt.timedelta(days=12 if i % 5 == 0 else 6))
        return (f"o{i}", "c", "delivered" if came else "shipped", str(bought), str(bought + dt.timedelta(hours=i % 9)), None, came,
                str(bought + dt.timedelta(days=9)))

    orders = spark.createDataFrame([order(i) for i in range(60)], ORDERS.schema)
    lines = spark.createDataFrame([(f"o{i}", 1, f"p{i % 3}", "s", None, 5.0 + i, 1.0, None, None) for i in range(60)], LINES.schema)
    products = spark.createDataFrame([(f"p{i}", "toys", 1, 1, 1, 100 + i, 10, 10 + i, 10) for i in range(3)], PRODUCTS.schema)
    read, split = [], models._time_split
    monkeypatch.setattr(models, "_time_split", lambda df, col: read.append(df.inputFiles()) or split(df, col))
    assert models.late_delivery_model(orders, lines, products).count() == 1
    assert models.delivery_time_model(orders, lines, products).count() == 9
    for files, name in zip(read, ("late_delivery_features", "delivery_time_features"), strict=True):
        assert files and all(name in f for f in files)
