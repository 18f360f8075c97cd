"""Loads that move little data: packed ids, and keys compared before rows move."""

from __future__ import annotations

import os

from salesmart.functions.packing import pack_rows, unpack_rows
from salesmart.operators.warehouse import WarehouseTable, fold_batch, upsert


def test_any_text_comes_back(spark):
    # Made-up ids, near misses of 32 lower-case hex digits included.
    texts = [None, "", "0", "ab", "0" * 32, "0f" * 16, "0F" * 16, "g" * 32, "\0" * 16, "é" * 16, "0f" * 15, "0f" * 17]
    rows = spark.createDataFrame([(t, n) for n, t in enumerate(texts)], "some_id string, n int")
    packed = pack_rows(rows)
    assert {r.n: r.some_id for r in unpack_rows(packed).collect()} == dict(enumerate(texts))
    sizes = {r.n: len(r.some_id) for r in packed.filter("some_id is not null").collect()}
    assert [n for n, size in sizes.items() if size == 16] == [texts.index("0" * 32), texts.index("0f" * 16)]
    assert packed.select("some_id").distinct().count() == len(texts)


def test_large_batch_leaves_other_keys(spark, tmp_path):
    table, schema = WarehouseTable(spark, f"{tmp_path}/t"), "some_id string, n int, v string"
    table.replace(spark.createDataFrame([("0f" * 16, 1, "old"), ("0f" * 16, 2, "stays"), ("x", 1, "old"), (None, 1, "stays")], schema))
    upsert(table, spark.createDataFrame([("0f" * 16, 1, "new"), ("x", 1, "new"), ("y", 1, "new")], schema), ["some_id", "n"], f"{tmp_path}/s")
    assert {tuple(r) for r in table.read().collect()} == {
        ("0f" * 16, 1, "new"), ("0f" * 16, 2, "stays"), ("x", 1, "new"), ("y", 1, "new"), (None, 1, "stays")}
    assert [f for f in os.listdir(table.path) if not f.startswith("v")] == []


def test_landed_rows_are_not_copied_to_check_them(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "some_id string, n int")
    rows.write.parquet(f"{tmp_path}/rows")
    left, count = fold_batch(spark.read.parquet(f"{tmp_path}/rows"), ["some_id"], f"{tmp_path}/s")
    assert count == 2 and {tuple(r) for r in left.collect()} == {("a", 1), ("b", 2)}
    assert sorted(os.listdir(f"{tmp_path}/s")) == ["doubtful", "folded"]
