"""Co-purchase analytics: product and buyer-seller components, product PageRank,
and category association rules.

Graphs are built from incidences (an order holds a product; a buyer bought
from a seller) rather than from all product pairs of an order, so no step
emits pairs within a group: products bought together are connected through
their shared order node, and PageRank mass moves product -> order -> product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.graph import bipartite_pagerank, connected_components
from salesmart.plans.marts import DELIVERED, dim_products
from salesmart.sources.tables import SourceTables

#: Node-key prefixes: products sort before orders, so a component's smallest
#: node is always a product.
PRODUCT_PREFIX, ORDER_PREFIX = "0", "1"


def product_copurchase_components(lines: DataFrame) -> DataFrame:
    """``product_id, component_id``: the smallest product id of its co-purchase component."""
    inc = (lines.filter(F.col("product_id").isNotNull())
           .select("order_id", "product_id").distinct())
    edges = inc.select(F.concat(F.lit(PRODUCT_PREFIX), "product_id").alias("src"),
                       F.concat(F.lit(ORDER_PREFIX), F.coalesce("order_id", F.lit(""))).alias("dst"))
    comp = connected_components(edges)
    return (comp.filter(F.col("node").startswith(PRODUCT_PREFIX))
            .select(F.expr("substring(node, 2)").alias("product_id"),
                    F.expr("substring(component, 2)").alias("component_id")))


def customer_seller_components(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``node_key, component_id`` of the graph linking buyers to the sellers they bought from."""
    buyers = orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    edges = (lines.filter(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
             .join(buyers, "order_id")
             .select(F.concat(F.lit("c:"), "customer_id").alias("src"),
                     F.concat(F.lit("s:"), "seller_id").alias("dst"))
             .distinct())
    return connected_components(edges).select(F.col("node").alias("node_key"),
                                              F.col("component").alias("component_id"))


def product_copurchase_pagerank(lines: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """``product_id, score``: weighted PageRank over products bought in the same orders."""
    inc = (lines.filter(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
           .select(F.col("order_id").alias("basket"), F.col("product_id").alias("item")).distinct())
    return bipartite_pagerank(inc, damping, tol).select(F.col("item").alias("product_id"), "score")


def _cooccurrence(width: int):
    """Per partition: the item x item basket counts of its baskets, as long rows."""
    def run(batches):
        m = np.zeros((width, width), dtype=np.int64)
        for b in batches:
            items = b.column("items")
            x = np.zeros((len(items), width), dtype=np.int64)
            x[pc.list_parent_indices(items).to_numpy(), pc.list_flatten(items).to_numpy()] = 1
            m += x.T @ x
        a, c = np.nonzero(m)
        yield pa.RecordBatch.from_pydict({"a": a.astype(np.int32), "b": c.astype(np.int32),
                                          "n": m[a, c]})
    return run


def category_association_rules(orders: DataFrame, lines: DataFrame, products: DataFrame,
                               translation: DataFrame, min_support: int = 5) -> DataFrame:
    """Rules A -> B between English categories of delivered orders' baskets.

    A basket is the set of a delivered order's English categories. The
    categories come from the fixed lookup, so a basket's set and the count
    matrix are bounded by the lookup's size: each task multiplies its
    baskets' indicator matrix with itself and only that matrix is shuffled.
    """
    spark = orders.sparkSession
    dim = dim_products(products, translation, "inner").filter(F.col("product_category_name_english").isNotNull())
    names = [r[0] for r in dim.select("product_category_name_english").distinct()
             .orderBy("product_category_name_english").collect()]
    index = spark.createDataFrame(list(enumerate(names)), "idx int, product_category_name_english string")
    delivered = orders.filter(F.col("order_status") == DELIVERED).select("order_id").distinct()
    baskets = (lines.select("order_id", "product_id").join(delivered, "order_id")
               .join(dim, "product_id").join(F.broadcast(index), "product_category_name_english")
               .select("order_id", "idx").distinct()
               .groupBy("order_id").agg(F.collect_set("idx").alias("items")))
    counts = (baskets.select("items").mapInArrow(_cooccurrence(max(len(names), 1)), "a int, b int, n long")
              .groupBy("a", "b").agg(F.sum("n").alias("n")))
    n_baskets = baskets.count()
    single = counts.filter(F.col("a") == F.col("b")).select(F.col("a").alias("i"), F.col("n").alias("ni"))
    pairs = counts.filter((F.col("a") != F.col("b")) & (F.col("n") >= min_support))
    names_a = index.select(F.col("idx").alias("a"), F.col("product_category_name_english").alias("antecedent"))
    names_b = index.select(F.col("idx").alias("b"), F.col("product_category_name_english").alias("consequent"))
    return (pairs.join(single.withColumnRenamed("i", "a").withColumnRenamed("ni", "na"), "a")
            .join(single.withColumnRenamed("i", "b").withColumnRenamed("ni", "nb"), "b")
            .join(F.broadcast(names_a), "a").join(F.broadcast(names_b), "b")
            .select("antecedent", "consequent", F.col("n").cast("bigint").alias("support"),
                    (F.col("n") / F.col("na")).alias("confidence"),
                    ((F.col("n") / F.col("na")) / (F.col("nb") / F.lit(float(n_baskets)))).alias("lift")))


# ---------------------------------------------------------------- jobs

def product_copurchase_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_copurchase_components(SourceTables(spark, source_dir).lines)


def customer_seller_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return customer_seller_components(t.orders, t.lines)


def product_copurchase_pagerank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_copurchase_pagerank(SourceTables(spark, source_dir).lines)


def category_association_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return category_association_rules(t.orders, t.lines, t.products, t.translation)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CATEGORY_ASSOCIATION_RULES_SQL = """
WITH dim AS (SELECT p.product_id, t.product_category_name_english AS c
             FROM products p JOIN category_translation t ON p.product_category_name = t.product_category_name
             WHERE t.product_category_name_english IS NOT NULL),
b AS (SELECT DISTINCT l.order_id, dim.c FROM order_lines l
      JOIN (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered') o ON l.order_id = o.order_id
      JOIN dim ON l.product_id = dim.product_id),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
single AS (SELECT c, COUNT(*) AS k FROM b GROUP BY c),
pairs AS (SELECT x.c AS a, y.c AS bb, COUNT(*) AS s FROM b x JOIN b y ON x.order_id = y.order_id AND x.c <> y.c
          GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT pairs.a AS antecedent, pairs.bb AS consequent, pairs.s AS support,
       CAST(pairs.s AS DOUBLE) / sa.k AS confidence,
       (CAST(pairs.s AS DOUBLE) / sa.k) / (CAST(sb.k AS DOUBLE) / n.n) AS lift
FROM pairs JOIN single sa ON sa.c = pairs.a JOIN single sb ON sb.c = pairs.bb, n
"""
