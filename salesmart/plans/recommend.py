"""Recommend products that a buyer has not bought yet, from who bought what.

Matrix factorisation (ALS on implicit feedback) gives each buyer and product a
taste vector. Scoring every buyer against every product would not scale, so
buyers of like taste form a fixed number of groups, each group gets a shortlist
of products, and a buyer's own vector ranks only that shortlist.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.ranking import with_global_position
from salesmart.session import stored
from salesmart.sources.tables import SourceTables

#: Length of a taste vector.
RANK = 16
#: Groups of buyers and products on a group's shortlist: together they bound what is broadcast.
TASTES, SHORTLIST = 64, 200
RECOMMENDED = 10
#: Orders in these states were never sold.
UNSOLD = ("canceled", "unavailable")


def purchases(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """``customer_id, product_id, orders``: how many orders of a buyer hold a product of the catalogue."""
    sold = (orders.filter(F.col("customer_id").isNotNull() & ~F.coalesce(F.col("order_status").isin(*UNSOLD), F.lit(False)))
            .select("order_id", "customer_id"))
    held = lines.select("order_id", "product_id").distinct().join(products.select("product_id").distinct(), "product_id", "left_semi")
    return held.join(sold, "order_id").groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("orders"))


def _numbered(values: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct values of ``column`` with an integer ``name`` each, which ALS asks for."""
    numbered = with_global_position(values.select(column).distinct(), [F.col(column)], name)
    return stored(numbered.withColumn(name, F.col(name).cast("int")), f"{name}_numbers")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def _tastes(buyers: DataFrame) -> tuple[DataFrame, list[list[float]]]:
    """``buyers`` (``buyer, taste``) with the ``group`` of their taste, and each group's mean taste."""
    model = KMeans(k=TASTES, seed=3, featuresCol="_vector", predictionCol="group").fit(
        buyers.select(array_to_vector("taste").alias("_vector")))
    placed = model.transform(buyers.withColumn("_vector", array_to_vector("taste"))).drop("_vector")
    return placed, [[float(x) for x in centre] for centre in model.clusterCenters()]


def recommend_products(bought: DataFrame, buyers: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """``customer_id, position, product_id, score``: up to ``count`` new products for each of ``buyers``, best first.

    ``bought`` is the output of ``purchases``. A buyer without purchases gets
    what suits the average taste. A buyer who already has nearly all of the
    ``SHORTLIST`` products of their taste gets fewer than ``count``.
    """
    bought = stored(bought, "purchases")
    if bought.isEmpty():
        return buyers.sparkSession.createDataFrame([], "customer_id string, position int, product_id string, score double")
    people = _numbered(buyers.select("customer_id").union(bought.select("customer_id")).dropna(), "customer_id", "buyer")
    goods = _numbered(bought, "product_id", "item")
    ratings = stored(bought.join(people, "customer_id").join(goods, "product_id").select("buyer", "item", "orders"), "ratings")
    model = ALS(rank=RANK, maxIter=10, regParam=0.05, alpha=10.0, implicitPrefs=True, seed=3,
                userCol="buyer", itemCol="item", ratingCol="orders").fit(ratings)
    known = stored(model.userFactors.select(F.col("id").alias("buyer"), F.col("features").alias("taste")), "buyer_tastes")
    items = stored(model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("traits")), "product_traits")

    mean = known.agg(F.array(*(F.avg(F.get("taste", F.lit(i))).cast("float") for i in range(RANK)))).first()[0]
    everyone = people.join(known, "buyer", "left").withColumn(
        "taste", F.coalesce("taste", F.array(*(F.lit(x).cast("float") for x in mean))))
    placed, centres = _tastes(everyone)
    placed = stored(placed, "buyer_groups")

    centre = F.explode(F.array(*(F.struct(F.lit(g).alias("group"), F.array(*map(F.lit, c)).alias("centre"))
                                 for g, c in enumerate(centres)))).alias("c")
    best = Window.partitionBy("group").orderBy(F.desc("fit"), "item")
    short = stored(items.select("item", "traits", centre)
                   .select("item", "traits", "c.group", _dot(F.col("traits"), F.col("c.centre")).alias("fit"))
                   .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= SHORTLIST)
                   .join(goods, "item").select("group", "item", "traits", "product_id"), "shortlists")

    # A buyer's purchases matter only where they are on the shortlist, so no list outgrows it.
    owned = (ratings.join(placed.select("buyer", "group"), "buyer")
             .join(F.broadcast(short.select("group", "item")), ["group", "item"])
             .groupBy("buyer").agg(F.collect_set("item").alias("owned")))
    offers = short.groupBy("group").agg(F.collect_list(F.struct("item", "traits", "product_id")).alias("offers"))
    new = F.filter("offers", lambda o: ~F.coalesce(F.array_contains("owned", o["item"]), F.lit(False)))
    scored = F.transform(new, lambda o: F.struct((-_dot(o["traits"], F.col("taste"))).alias("cost"), o["item"].alias("item"),
                                                 o["product_id"].alias("product_id")))
    ranked = (placed.join(owned, "buyer", "left").join(F.broadcast(offers), "group")
              .select("customer_id", F.posexplode(F.slice(F.sort_array(scored), 1, count)).alias("at", "offer")))
    return ranked.select("customer_id", (F.col("at") + 1).alias("position"), "offer.product_id", (-F.col("offer.cost")).alias("score"))


def product_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten new products for every buyer."""
    t = SourceTables(spark, source_dir)
    return recommend_products(purchases(t.orders, t.lines, t.products), t.orders.select("customer_id"))
