"""Components and PageRank against brute force; sketches against exact answers."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators import graph
from salesmart.plans import baskets, sketches
from tests.conftest import assert_same_rows, duck_query


def _union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: min(g) for g in groups.values() for x in g}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_product_components_match_union_find(spark, small_dir, odd_dir, which):
    src = small_dir if which == "small" else odd_dir
    inc = duck_query("SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL", src)
    pairs = [("p" + p, "o" + str(o)) for o, p in inc.itertuples(index=False)]
    comp = _union_find_components(pairs)
    members = defaultdict(list)
    for node, root in comp.items():
        if node.startswith("p"):
            members[root].append(node[1:])
    expected = {p: min(g) for g in members.values() for p in g}
    got = {r.product_id: r.component_id for r in baskets.product_copurchase_components_job(spark, src).collect()}
    assert got == expected


def test_customer_seller_components_match_union_find(spark, small_dir):
    edges = duck_query("""SELECT DISTINCT 'c:' || o.customer_id AS c, 's:' || l.seller_id AS s
                          FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
                          WHERE o.customer_id IS NOT NULL""", small_dir)
    expected = _union_find_components(list(edges.itertuples(index=False)))
    got = {r.node_key: r.component_id for r in baskets.customer_seller_components_job(spark, small_dir).collect()}
    assert got == expected


def test_pagerank_matches_dense_power_iteration(spark, small_dir):
    inc = duck_query("SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL",
                     small_dir)
    by_order = defaultdict(set)
    for o, p in inc.itertuples(index=False):
        by_order[o].add(p)
    w = defaultdict(float)
    for items in by_order.values():
        for a in items:
            for b in items:
                if a != b:
                    w[(a, b)] += 1
    nodes = sorted({a for a, _ in w})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), v in w.items():
        m[idx[a], idx[b]] = v
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r_new = 0.15 / n + 0.85 * (m / out[:, None]).T @ r
        if np.max(np.abs(r_new - r)) < 1e-15:
            break
        r = r_new
    got = {row.product_id: row.score for row in baskets.product_copurchase_pagerank_job(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    for p, i in idx.items():
        assert math.isclose(got[p], r[i], rel_tol=1e-6), (p, got[p], r[i])
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_pagerank_of_a_long_chain_needs_few_steps(spark):
    n = 60
    chain = spark.createDataFrame([(f"b{i}", f"p{j}") for i in range(n - 1) for j in (i, i + 1)], "basket string, item string")
    w = np.eye(n, k=1) + np.eye(n, k=-1)
    want = np.linalg.solve(np.eye(n) - 0.85 * w / w.sum(axis=0), np.full(n, 0.15 / n))
    got = {r["item"]: r["score"] for r in graph.bipartite_pagerank(chain, tol=1e-4, max_iter=25).collect()}
    assert np.allclose([got[f"p{i}"] for i in range(n)], want, rtol=1e-4, atol=0)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_category_rules_match_sql(spark, small_dir, odd_dir, which):
    src = small_dir if which == "small" else odd_dir
    assert_same_rows(baskets.category_association_rules_job(spark, src).toPandas(),
                     duck_query(baskets.CATEGORY_ASSOCIATION_RULES_SQL, src))


def test_distinct_customers_within_error(spark, data_root):
    src = f"{data_root}/sf0.01"
    exact = duck_query(sketches.EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL, src).set_index("monthly")
    got = sketches.approx_distinct_customers_by_month_job(spark, src).toPandas().set_index("monthly")
    assert sorted(got.index) == sorted(exact.index)
    for m, row in exact.iterrows():
        est = got.loc[m, "customers_est"]
        assert got.loc[m, "orders"] == row["orders"]
        if row["customers_est"] <= 1000:
            assert est == row["customers_est"]
        assert abs(est - row["customers_est"]) <= 0.05 * row["customers_est"]


def test_order_value_quantiles_rank_error(spark, data_root):
    src = f"{data_root}/sf0.01"
    values = duck_query(sketches.ORDER_VALUES_BY_MONTH_SQL, src)
    got = sketches.approx_order_value_quantiles_job(spark, src).toPandas().set_index("monthly")
    for m, grp in values.groupby("monthly"):
        v = np.sort(grp["order_value"].to_numpy())
        n = len(v)
        assert got.loc[m, "orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            est = got.loc[m, col]
            ranks = np.nonzero(np.isclose(v, est, rtol=0, atol=1e-9))[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= slack, (m, col)


def test_heavy_hitters_cover_the_threshold(spark, data_root):
    src = f"{data_root}/sf0.01"
    shares = duck_query(sketches.EXACT_PRODUCT_SHARES_SQL, src).set_index("product_id")["share"]
    got = sketches.heavy_hitter_products_job(spark, src).toPandas().set_index("product_id")["share_est"]
    assert set(shares[shares >= 0.01].index) <= set(got.index)
    assert not set(got.index) & set(shares[shares < 0.009].index)
    for p, s in got.items():
        assert abs(s - shares[p]) <= 0.001


def test_rounds_move_numbers_and_read_stored_minima(spark, monkeypatch):
    """Minima with a partitioning of their own would keep AQE from splitting the edges of a hub."""
    rounds, star = [], graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda sym: rounds.append((dict(sym.dtypes), (out := star(sym)).inputFiles())) or out)
    edges = spark.createDataFrame([("hub", f"leaf{i}") for i in range(20)] + [("x", "y"), (None, "z")], "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == {**{f"leaf{i}": "hub" for i in range(20)}, "hub": "hub", "x": "x", "y": "x", "z": "z", None: None}
    assert all(types == {"u": "bigint", "v": "bigint"} and files for types, files in rounds)


def test_components_compute_their_edges_once(spark):
    # Each computation of these edges names its nodes anew.
    name = F.udf(lambda _: uuid.uuid4().hex).asNondeterministic()
    edges = spark.range(20).select(name("id").alias("src"), name("id").alias("dst"))
    sizes = graph.connected_components(edges).groupBy("component").count().collect()
    assert [r["count"] for r in sizes] == [2] * 20
