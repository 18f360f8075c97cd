"""Models over the marketplace tables, trained with Spark ML.

Features are built with DataFrame aggregations per order (lines and product
sizes summed per order), so training data is one row per order and the fit
runs distributed. Splits are by purchase time - earlier orders train, later
ones test - so evaluation never sees the future.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.money import to_cents
from salesmart.functions.timestamps import parse_timestamp_lenient
from salesmart.plans import marts
from salesmart.plans.marts import DELIVERED
from salesmart.plans.reports import distinct_lines
from salesmart.session import stored
from salesmart.sources.tables import SourceTables

log = logging.getLogger("salesmart")

#: Statuses of orders still on their way.
OPEN_STATUSES = ("shipped", "invoiced", "processing", "created", "approved")
SIZE_COLUMNS = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
ORDER_FEATURES = ("promised_days", "approval_hours", "purchase_dow", "purchase_month", "lines", "products",
                  "sellers", "item_value", "freight_value", "weight_g", "volume_cm3")


def _hours(later: F.Column, earlier: F.Column) -> F.Column:
    seconds = F.unix_timestamp(later.cast("timestamp")) - F.unix_timestamp(earlier.cast("timestamp"))
    return seconds / 3600.0


def order_features(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with dates parsed and features known when it was placed."""
    sizes = products.select("product_id", *SIZE_COLUMNS)
    per_line = (distinct_lines(lines).join(sizes, "product_id", "left")
                .withColumn("volume", F.col("product_length_cm") * F.col("product_height_cm")
                            * F.col("product_width_cm")))
    per_order = per_line.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum(to_cents("price")).cast("double").alias("item_value"),
        F.sum(to_cents("freight_value")).cast("double").alias("freight_value"),
        F.sum("product_weight_g").cast("double").alias("weight_g"),
        F.sum("volume").cast("double").alias("volume_cm3"))
    o = orders.select(
        "order_id", "customer_id", "order_status",
        *[parse_timestamp_lenient(c).alias(c) for c in (
            "order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date",
            "order_estimated_delivery_date")])
    p = F.col("order_purchase_timestamp")
    return (o.filter(p.isNotNull()).join(per_order, "order_id", "left")
            .withColumn("promised_days", _hours(F.col("order_estimated_delivery_date"), p) / 24.0)
            .withColumn("approval_hours", _hours(F.col("order_approved_at"), p))
            .withColumn("purchase_dow", F.dayofweek(p).cast("double"))
            .withColumn("purchase_month", F.month(p).cast("double")))


def _assembled(columns) -> list:
    cols = list(columns)
    imputed = [f"{c}_f" for c in cols]
    return [Imputer(inputCols=cols, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)]


def binned_auc(scored: DataFrame, label: str = "label", bins: int = 10000) -> float:
    """Area under the ROC curve from the positive-class probability, in ``bins`` score bins.

    Counts per bin come from one aggregation, and the running sum runs over
    at most ``bins + 1`` rows, so the metric needs no global sort of the rows.
    Scores sharing a bin count as ties (half credit).
    """
    p1 = vector_to_array("probability")[1]
    per_bin = (scored.select(F.floor(p1 * bins).alias("bin"), F.col(label).alias("y"))
               .groupBy("bin").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg")))
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    r = per_bin.select("pos", "neg", F.coalesce(F.sum("neg").over(w), F.lit(0.0)).alias("neg_below"))
    tot = r.agg(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("a"),
                F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    if not tot["p"] or not tot["n"]:
        return float("nan")
    return float(tot["a"] / (tot["p"] * tot["n"]))


def rmse(scored: DataFrame, label: str) -> float:
    """Root mean squared error of ``prediction`` against ``label``."""
    return float(scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col(label)) ** 2))).first()[0])


def _time_split(df: DataFrame, col: str, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Earlier rows train, later rows test; the cut is an approximate quantile of ``col``."""
    seconds = df.select(F.unix_timestamp(F.col(col).cast("timestamp")).alias("t"))
    cut = seconds.approxQuantile("t", [train_share], 0.001)[0]
    t = F.unix_timestamp(F.col(col).cast("timestamp"))
    return df.filter(t <= cut), df.filter(t > cut)


def late_delivery_model(orders: DataFrame, lines: DataFrame, products: DataFrame,
                        model_path: str | None = None) -> DataFrame:
    """Train a classifier for 'delivered after the promised date'; one row of held-out metrics."""
    spark = orders.sparkSession
    f = (order_features(orders, lines, products)
         .filter((F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
                 & F.col("order_estimated_delivery_date").isNotNull())
         .withColumn("label", (F.to_date("order_delivered_customer_date")
                               > F.to_date("order_estimated_delivery_date")).cast("double")))
    # Every step of the fit reads the features again.
    f = stored(f.select("order_purchase_timestamp", "label", *ORDER_FEATURES), "late_delivery_features")
    train, test = _time_split(f, "order_purchase_timestamp")
    pipeline = Pipeline(stages=[*_assembled(ORDER_FEATURES),
                                LogisticRegression(maxIter=50, regParam=0.01, labelCol="label")])
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test)
    auc = binned_auc(scored)
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("late_rate"),
                       F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).first()
    n_train = train.count()
    log.info("late delivery model: auc %.3f on %d held-out orders", auc, stats["n"])
    return spark.createDataFrame(
        [("late_delivery", n_train, stats["n"], float(auc), float(stats["accuracy"] or 0.0),
          float(stats["late_rate"] or 0.0))],
        "model string, train_orders bigint, test_orders bigint, test_auc double, test_accuracy double, "
        "test_late_rate double")


def delivery_time_model(orders: DataFrame, lines: DataFrame, products: DataFrame,
                        model_path: str | None = None) -> DataFrame:
    """Regress days from purchase to delivery; predict it for orders still open.

    Output: one row per open order with its predicted days and date, plus the
    held-out RMSE of the model in every row.
    """
    f = order_features(orders, lines, products).withColumn(
        "days", _hours(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")) / 24.0)
    # Every step of the fit reads the features again.
    f = stored(f.filter(F.col("order_status").isin(DELIVERED, *OPEN_STATUSES))
               .select("order_id", "order_status", "order_purchase_timestamp", "days", *ORDER_FEATURES), "delivery_time_features")
    known = f.filter((F.col("order_status") == DELIVERED) & F.col("days").isNotNull() & (F.col("days") >= 0))
    train, test = _time_split(known, "order_purchase_timestamp")
    pipeline = Pipeline(stages=[*_assembled(ORDER_FEATURES),
                                GBTRegressor(labelCol="days", maxIter=20, maxDepth=4, seed=7)])
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    test_rmse = rmse(model.transform(test), "days")
    open_orders = f.filter(F.col("order_status").isin(*OPEN_STATUSES))
    pred = model.transform(open_orders)
    days = F.greatest(F.col("prediction"), F.lit(0.0))
    return pred.select(
        "order_id", "order_status", "order_purchase_timestamp",
        days.alias("predicted_days"),
        F.date_add(F.to_date("order_purchase_timestamp"), F.round(days).cast("int")).alias("predicted_delivery_date"),
        F.lit(test_rmse).alias("test_rmse_days"))


def product_size_clusters(products: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """K-means size groups over log weight and dimensions; 0 is the smallest by mean volume.

    Products lacking a size value keep a row with a NULL group.
    """
    sized = products.select("product_id", *SIZE_COLUMNS)
    complete = sized.dropna(subset=list(SIZE_COLUMNS))
    logged = complete.select("product_id", *SIZE_COLUMNS,
                             *[F.log1p(F.greatest(F.col(c), F.lit(0))).alias(f"log_{c}") for c in SIZE_COLUMNS])
    stages = [VectorAssembler(inputCols=[f"log_{c}" for c in SIZE_COLUMNS], outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")]
    assigned = Pipeline(stages=stages).fit(logged).transform(logged)
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    order = (assigned.groupBy("cluster").agg(F.avg(volume).alias("mean_volume"))
             .withColumn("size_group", (F.row_number().over(Window.orderBy("mean_volume", "cluster")) - 1)
                         .cast("int")))
    groups = assigned.join(F.broadcast(order), "cluster").select("product_id", "size_group", "mean_volume")
    return sized.join(groups, "product_id", "left").select("product_id", *SIZE_COLUMNS, "size_group")


def last_complete_month(orders: DataFrame) -> str | None:
    """The latest ``YYYY-MM`` whose last day the purchases reach; None without dated orders."""
    last = orders.agg(F.max(F.to_date(parse_timestamp_lenient("order_purchase_timestamp")))).first()[0]
    if last is None:
        return None
    next_day = last + dt.timedelta(days=1)
    return f"{next_day.replace(day=1) - dt.timedelta(days=1):%Y-%m}"


def category_demand_forecast(mart: DataFrame, last_month: str | None, horizon: int = 3) -> DataFrame:
    """Forecast the next ``horizon`` months of bills per English category.

    A least-squares trend over each category's months up to ``last_month``, the
    last complete one (``regr_slope`` / ``regr_intercept``, aggregated per
    category), extended past that month and floored at zero. Later months of
    the mart are still growing and would pull the trend down.
    """
    m = (mart.filter(F.col("monthly").isNotNull() & F.col("category").isNotNull())
         .withColumn("month_date", F.to_date(F.concat("monthly", F.lit("-01"))))
         .withColumn("t", (F.year("month_date") * 12 + F.month("month_date")).cast("double")))
    if last_month is None:
        return mart.sparkSession.createDataFrame(
            [], "category string, monthly string, months_ahead int, forecast_bills double")
    t_last = float(int(last_month[:4]) * 12 + int(last_month[5:]))
    fit = m.filter(F.col("t") <= t_last).groupBy("category").agg(
        F.expr("regr_slope(total_bills, t)").alias("slope"),
        F.expr("regr_intercept(total_bills, t)").alias("intercept"),
        F.avg("total_bills").alias("mean_bills"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    out = fit.select("category", "slope", "intercept", "mean_bills", steps.alias("step"))
    t_next = F.lit(t_last) + F.col("step")
    trend = F.coalesce(F.col("intercept") + F.col("slope") * t_next, F.col("mean_bills"))
    month_index = t_next.cast("int") - 1
    label = F.format_string("%04d-%02d", (month_index / 12).cast("int"), (month_index % 12 + 1).cast("int"))
    return out.select("category", label.alias("monthly"), F.col("step").cast("int").alias("months_ahead"),
                      F.greatest(trend, F.lit(0.0)).alias("forecast_bills"))


# ---------------------------------------------------------------- jobs

def late_delivery_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return late_delivery_model(t.orders, t.lines, t.products)


def delivery_time_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return delivery_time_model(t.orders, t.lines, t.products)


def product_size_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_size_clusters(SourceTables(spark, source_dir).products)


def category_demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_demand_forecast(marts.sales_by_category_inner_job(spark, source_dir),
                                    last_complete_month(SourceTables(spark, source_dir).orders))
