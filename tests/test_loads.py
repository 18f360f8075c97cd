"""Upserts, truncate-and-reload, day loads, backfills and the change feed."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.warehouse import KeyViolation, LoadOvertaken, WarehouseTable, stage_batch, upsert
from salesmart.plans import loads
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (loads.upsert_orders_warehouse_job, loads.UPSERT_ORDERS_WAREHOUSE_SQL),
    (loads.upsert_lines_warehouse_job, loads.UPSERT_LINES_WAREHOUSE_SQL),
    (loads.upsert_payments_warehouse_job, loads.UPSERT_PAYMENTS_WAREHOUSE_SQL),
    (loads.upsert_products_warehouse_job, loads.UPSERT_PRODUCTS_WAREHOUSE_SQL),
    (loads.incremental_day_load_job, loads.INCREMENTAL_DAY_LOAD_SQL),
    (loads.backfill_days_job, loads.BACKFILL_DAYS_SQL),
    (loads.backfill_resume_after_stop_job, loads.BACKFILL_RESUME_AFTER_STOP_SQL),
    (loads.apply_order_updates_job, loads.APPLY_ORDER_UPDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    src = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, src).toPandas(), duck_query(sql, src))


KV = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


@pytest.fixture
def table(spark, tmp_path):
    t = WarehouseTable(spark, str(tmp_path / "t"))
    t.replace(spark.createDataFrame([(1, "a"), (2, "b")], KV), KV)
    return t


def _rows(t):
    return sorted(tuple(r) for r in t.read().collect())


def _stage(tmp_path):
    return str(tmp_path / f"stage-{uuid.uuid4().hex}")


def test_upsert_replaces_and_adds_and_is_idempotent(spark, table, tmp_path):
    batch = spark.createDataFrame([(2, "B"), (3, "c")], KV)
    for _ in range(2):
        upsert(table, batch, ["k"], _stage(tmp_path))
        assert _rows(table) == [(1, "a"), (2, "B"), (3, "c")]


def test_upsert_null_value_and_empty_batch(spark, table, tmp_path):
    upsert(table, spark.createDataFrame([(2, None)], KV), ["k"], _stage(tmp_path))
    assert _rows(table) == [(1, "a"), (2, None)]
    upsert(table, spark.createDataFrame([], KV), ["k"], _stage(tmp_path))
    assert _rows(table) == [(1, "a"), (2, None)]


@pytest.mark.parametrize("bad", [[(3, "x"), (3, "y")], [(None, "z")]])
def test_upsert_key_violation_leaves_target_unchanged(spark, table, tmp_path, bad):
    before = table.current_version()
    with pytest.raises(KeyViolation):
        upsert(table, spark.createDataFrame(bad, KV), ["k"], _stage(tmp_path))
    assert table.current_version() == before
    assert _rows(table) == [(1, "a"), (2, "b")]


def test_exact_repeats_fold(spark, table, tmp_path):
    upsert(table, spark.createDataFrame([(3, "c"), (3, "c")], KV), ["k"], _stage(tmp_path))
    assert _rows(table) == [(1, "a"), (2, "b"), (3, "c")]


def test_truncate_reload_keeps_definition(spark, table):
    table.truncate_reload(spark.createDataFrame([(3, "c")], KV))
    assert _rows(table) == [(3, "c")]
    table.truncate_reload(spark.createDataFrame([], KV))
    assert _rows(table) == []
    assert table.read().schema == KV


def _orders(spark, rows):
    from salesmart.contracts import ORDERS
    return spark.createDataFrame([(o, "c", s, ts, None, None, None, None) for o, s, ts in rows],
                                 ORDERS.schema)


def test_day_loads_move_a_corrected_order(spark, tmp_path):
    src = [("o1", "delivered", "2017-01-05 10:00:00"), ("o2", "delivered", "2017-01-05 23:59:59"),
           ("o3", "delivered", "2017-01-06 00:00:00"), ("o4", "canceled", "2017-01-06 09:00:00")]
    t = WarehouseTable(spark, str(tmp_path / "wh"))
    bronze = str(tmp_path / "bronze")
    loads.incremental_day_load(_orders(spark, src), bronze, t, dt.date(2017, 1, 5), _stage(tmp_path))
    assert sorted(r.order_id for r in t.read().collect()) == ["o1", "o2"]
    loads.incremental_day_load(_orders(spark, src), bronze, t, dt.date(2017, 1, 6), _stage(tmp_path))
    moved = [s if s[0] != "o2" else ("o2", "delivered", "2017-01-06 08:00:00") for s in src]
    loads.incremental_day_load(_orders(spark, moved), bronze, t, dt.date(2017, 1, 6), _stage(tmp_path))
    got = {r.order_id: r.order_purchase_timestamp for r in t.read().collect()}
    assert len(got) == 4 and got["o2"] == dt.datetime(2017, 1, 6, 8, 0, 0)


def test_days_in_any_order_equal_backfill(spark, tmp_path, small_dir):
    from salesmart.sources.tables import SourceTables
    orders = SourceTables(spark, small_dir).orders
    first, last = dt.date(2017, 3, 1), dt.date(2017, 3, 6)
    a = WarehouseTable(spark, str(tmp_path / "a"))
    for i in (5, 0, 3, 1, 4, 2):
        loads.incremental_day_load(orders, str(tmp_path / "ba"), a, first + dt.timedelta(days=i),
                                   _stage(tmp_path))
    b = WarehouseTable(spark, str(tmp_path / "b"))
    loads.backfill_days(orders, str(tmp_path / "bb"), b, first, last, _stage(tmp_path))
    assert sorted(map(tuple, a.read().collect())) == sorted(map(tuple, b.read().collect()))


def test_stopped_backfill_redoes_only_unfinished_days(spark, tmp_path, monkeypatch):
    """The third upsert fails half way, after its batch was staged."""
    days = [dt.date(2017, 1, d) for d in range(1, 7)]
    orders = _orders(spark, [(f"o{d.day}", "delivered", f"{d} 10:00:00") for d in days])
    t = WarehouseTable(spark, str(tmp_path / "wh"))
    staging = tmp_path / "staging"
    args = (orders, str(tmp_path / "bronze"), t, days[0], days[-1], str(tmp_path / "progress"), str(staging), 2)
    upsert_contract, calls = loads.upsert_contract, []

    def killed(target, batch, contract, path):
        calls.append(path)
        if len(calls) == 3:
            batch.write.parquet(path)
            raise KeyboardInterrupt
        return upsert_contract(target, batch, contract, path)

    monkeypatch.setattr(loads, "upsert_contract", killed)
    with pytest.raises(KeyboardInterrupt):
        loads.resumable_backfill(*args)
    monkeypatch.setattr(loads, "land_days", None)
    assert loads.resumable_backfill(*args) == days[4:]
    assert sorted(r.order_id for r in t.read().collect()) == [f"o{d.day}" for d in days]
    assert not any(staging.iterdir())


def test_overtaken_load_fails_and_can_be_run_again(spark, table, tmp_path, monkeypatch):
    """A second writer finishes while the first one's load is under way."""
    publish, batch = WarehouseTable._publish, spark.createDataFrame([(9, "first")], KV)

    def overtaken(self, *args):
        monkeypatch.setattr(WarehouseTable, "_publish", publish)
        upsert(WarehouseTable(spark, table.path), spark.createDataFrame([(8, "other")], KV), ["k"], _stage(tmp_path))
        return publish(self, *args)

    monkeypatch.setattr(WarehouseTable, "_publish", overtaken)
    with pytest.raises(LoadOvertaken):
        upsert(table, batch, ["k"], _stage(tmp_path))
    assert _rows(table) == [(1, "a"), (2, "b"), (8, "other")]
    upsert(table, batch, ["k"], _stage(tmp_path))
    assert _rows(table) == [(1, "a"), (2, "b"), (8, "other"), (9, "first")]


def test_failed_load_leaves_the_table_as_it_was(spark, table, tmp_path):
    fails = spark.createDataFrame([(2, "B")], KV).withColumn("v", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        table.replace_keys(fails, spark.createDataFrame([(2,)], "k int"), ["k"])
    assert _rows(table) == [(1, "a"), (2, "b")]
    assert os.listdir(table.path) == ["v00000001"]


def test_what_is_stored_with_a_version_goes_with_it(spark, table):
    table.truncate_reload(spark.createDataFrame([(3, "c")], KV), {"batch": 7})
    assert table.meta() == {"batch": 7}
    table.truncate_reload(spark.createDataFrame([(4, "d")], KV))
    assert table.meta() == {}


def test_staging_folds_only_rows_whose_key_occurs_twice(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None)], KV)
    staged, count = stage_batch(rows, ["k"], f"{tmp_path}/staging")
    assert sorted(map(tuple, staged.collect())) == [(1, "a"), (2, "b"), (3, None)] and count == 3
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/staging/folded").collect()] == [(2, "b")]
