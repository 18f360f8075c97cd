"""Graph operators on edge DataFrames: connected components and weighted PageRank.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
every round is two aggregations and a join, the number of rounds grows with
the logarithm of the node count, and a hub node is handled by map-side
minimum aggregation rather than by gathering its neighbours. A node is known by a
64-bit hash of its name, checked to be its own, so that the rounds move numbers,
not names, and no join is needed to number the edges. The minima are stored as files before they are joined back: a checkpoint would keep their
partitioning, and AQE splits a hub's edges over many tasks only if both sides of
the join are shuffled for it. Lineage is cut with reliable checkpoints in the
session's checkpoint folder.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import shared_dir, stored

log = logging.getLogger("salesmart")


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).filter(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(sym: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    m = stored(sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "graph_minima")
    out = (sym.filter(F.col("v") > F.col("u")).join(m, "u")
           .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return out.filter(F.col("u") != F.col("v"))


def _small_star(sym: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    lower = sym.filter(F.col("v") < F.col("u"))
    m = stored(lower.groupBy("u").agg(F.min("v").alias("m")), "graph_minima")
    spokes = lower.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return spokes.unionByName(centre).filter(F.col("u") != F.col("v"))


def _hashed(nodes: DataFrame) -> tuple[DataFrame, int]:
    """``id, node`` for each distinct node, and a seed with which no two of them share the hash ``id``."""
    for seed in itertools.count():
        named = stored(nodes.select(F.xxhash64(F.lit(seed), "node").alias("id"), "node").distinct(), "graph_nodes")
        if named.groupBy("id").count().filter("count > 1").isEmpty():
            return named, seed


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``node, component``: each node with the smallest node of its component.

    ``edges`` has columns ``src, dst`` (undirected); ``nodes`` (column
    ``node``) adds isolated nodes. Nodes compare in the column type's order.
    Rounds run until the edges no longer change.
    """
    edges = stored(edges.select("src", "dst"), "graph_edges")
    all_nodes = (edges.select(F.col("src").alias("node"))
                 .unionByName(edges.select(F.col("dst").alias("node"))))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    named, seed = _hashed(all_nodes)
    sym = _undirected(edges.dropna().select(*(F.xxhash64(F.lit(seed), end).alias(end) for end in ("src", "dst")))).checkpoint()
    prev = None
    for i in itertools.count():
        star = _undirected(_large_star(sym).withColumnsRenamed({"u": "src", "v": "dst"}))
        star = _undirected(_small_star(star).withColumnsRenamed({"u": "src", "v": "dst"})).checkpoint()
        signature = star.agg(F.count(F.lit(1)).alias("n"),
                             F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        sym = star
        if prev is not None and tuple(signature) == prev:
            log.info("components converged after %d rounds", i + 1)
            break
        prev = tuple(signature)
    links = sym.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("m"))
    placed = stored(named.join(links, "id", "left").select("node", F.coalesce(F.least("m", "id"), "id").alias("id")),
                    "graph_members")
    smallest = stored(placed.groupBy("id").agg(F.min("node").alias("component")), "graph_components")
    return placed.join(smallest, "id").select("node", "component")


def bipartite_pagerank(incidence: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                       max_iter: int = 400, check_every: int = 5) -> DataFrame:
    """PageRank on the item graph whose edge weight is the number of shared baskets.

    ``incidence`` holds distinct ``basket, item`` pairs. For items a != b,
    w(a,b) = baskets holding both, and the scores solve
    r(a) = (1-d)/N + d * sum_b r(b) w(b,a) / W(b) with W(b) = sum_a w(b,a).
    The item-item graph is never built: sum_b r(b) w(b,a) / W(b) equals
    sum over a's baskets of (S(basket) - x(a)), where x = r / W and S is the
    sum of x over the basket, so each iteration is two aggregations over the
    incidence. Nodes are items with at least one edge; N is their count.
    The weights are symmetric, so Chebyshev's semi-iterative method applies: each
    step also uses the ranks before the last, and the number of steps depends on
    ``damping`` and ``tol``, hardly on the graph.
    Raises if the largest relative change is still ``tol`` or more after
    ``max_iter`` iterations.
    """
    spark = incidence.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Baskets and items are numbered, and the numbers stored, so that the iterations move no names.
    sizes = stored(incidence.groupBy("basket").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") >= 2)
                   .withColumn("basket_id", F.monotonically_increasing_id()), "pagerank_baskets")
    names = stored(incidence.select("item").distinct().withColumn("item_id", F.monotonically_increasing_id()),
                   "pagerank_items")
    inc = stored(incidence.join(sizes, "basket").join(names, "item")
                 .select(F.col("basket_id").alias("basket"), F.col("item_id").alias("item"), "k"), "pagerank_incidence")
    # Two copies of the fixed incidence, hash-partitioned once by item and by
    # basket, so each iteration shuffles only per-item and per-basket sums.
    by_item = inc.repartition(parts, "item").checkpoint()
    by_basket = inc.select("basket", "item").repartition(parts, "basket").checkpoint()
    weights = (by_item.groupBy("item")
               .agg(F.sum(F.col("k") - 1).alias("W"), F.count(F.lit(1)).alias("deg"))).checkpoint()
    n = weights.count()
    if n == 0:
        return spark.createDataFrame([], "item string, score double")
    base = (1.0 - damping) / n
    ranks = weights.select("item", "W", "deg", F.lit(1.0 / n).alias("r"), F.lit(1.0 / n).alias("r_before"))
    step = 1.0
    for i in range(max_iter):
        x = ranks.select("item", (F.col("r") / F.col("W")).alias("x"))
        per_basket = by_item.select("basket", "item").join(x, "item").groupBy("basket").agg(F.sum("x").alias("S"))
        gathered = by_basket.join(per_basket, "basket").groupBy("item").agg(F.sum("S").alias("sum_s"))
        new = (ranks.join(gathered, "item")
               .select("item", "W", "deg", "r", "r_before",
                       (F.lit(base) + F.lit(damping) * (F.col("sum_s") - F.col("deg") * F.col("r") / F.col("W")))
                       .alias("r_new")))
        if (i + 1) % check_every == 0:
            new = new.checkpoint()
            change = new.agg(F.max(F.abs((F.col("r_new") - F.col("r")) / F.col("r_new")))).first()[0]
            if change is not None and change < tol:
                log.info("pagerank converged after %d iterations", i + 1)
                break
        ranks = new.select("item", "W", "deg",
                           (F.col("r_before") + F.lit(step) * (F.col("r_new") - F.col("r_before"))).alias("r"),
                           F.col("r").alias("r_before"))
        step = 1 / (1 - damping ** 2 * (step / 4 if i else 1 / 2))
    else:
        raise RuntimeError(f"pagerank did not converge within {max_iter} iterations")
    return (new.select(F.col("item").alias("item_id"), F.col("r_new").alias("score")).join(names, "item_id")
            .select("item", "score"))
