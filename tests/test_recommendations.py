"""Recommendations on made-up tastes, held-out orders, and odd tables."""

from __future__ import annotations

import random
from collections import Counter

from salesmart.plans import recommend
from salesmart.sources.tables import SourceTables

BOUGHT = "customer_id string, product_id string, orders float"


def test_recommendations_beat_the_most_popular_list_on_held_out_purchases(spark):
    # Made-up buyers of six tastes, who mostly buy among their taste's 20 products.
    draw = random.Random(4)
    baskets = {}
    for b in range(300):
        own = [f"p{b % 6}-{i}" for i in range(20)]
        other = [f"p{draw.randrange(6)}-{draw.randrange(20)}" for _ in range(2)]
        baskets[f"b{b}"] = draw.sample(own, 9) + other
    later = {b: set(items[:3]) for b, items in baskets.items()}
    earlier = {b: set(items[3:]) - later[b] for b, items in baskets.items()}
    rows = [(b, p, 1.0) for b, items in earlier.items() for p in sorted(items)]
    bought = spark.createDataFrame(rows, BOUGHT)
    newcomer = spark.createDataFrame([("new",), ("b1",), (None,)], "customer_id string")
    got = {}
    for r in recommend.recommend_products(bought, newcomer).orderBy("position").collect():
        got.setdefault(r.customer_id, []).append(r.product_id)
    assert set(got) == set(baskets) | {"new"}
    assert all(len(items) == len(set(items)) == recommend.RECOMMENDED for items in got.values())
    assert not any(earlier[b] & set(got[b]) for b in baskets)
    popular = [p for p, _ in Counter(p for _, p, _ in rows).most_common()]
    hits = sum(len(later[b] & set(got[b])) for b in baskets)
    listed = sum(len(later[b] & set([p for p in popular if p not in earlier[b]][:recommend.RECOMMENDED])) for b in baskets)
    assert hits > 2 * listed


def test_every_buyer_of_the_odd_tables_gets_new_products(spark, odd_dir):
    t = SourceTables(spark, odd_dir)
    bought = {(r.customer_id, r.product_id) for r in recommend.purchases(t.orders, t.lines, t.products).collect()}
    got = recommend.product_recommendations_job(spark, odd_dir).collect()
    assert {r.customer_id for r in got} == {r[0] for r in t.orders.select("customer_id").dropna().distinct().collect()}
    assert not bought & {(r.customer_id, r.product_id) for r in got}
    assert len({(r.customer_id, r.position) for r in got}) == len(got)


def test_no_purchases_give_no_recommendations(spark):
    none = spark.createDataFrame([], BOUGHT)
    assert recommend.recommend_products(none, none.select("customer_id")).isEmpty()


def test_no_join_moves_the_unrolled_lists(spark):
    # Made-up purchases.
    draw = random.Random(5)
    bought = spark.createDataFrame([(f"b{b}", f"p{p}", 1.0) for b in range(200) for p in draw.sample(range(40), 5)], BOUGHT)
    plan = recommend.recommend_products(bought, bought.select("customer_id"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[:plan.index("Generate")]
