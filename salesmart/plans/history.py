"""Order histories from the snapshot and the change feed: versions, restated months, common paths."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.contracts import ORDERS
from salesmart.functions.money import to_cents
from salesmart.functions.timestamps import month_label, parse_timestamp_lenient
from salesmart.operators.warehouse import WarehouseTable
from salesmart.plans.marts import DELIVERED
from salesmart.plans.reports import duck_ts
from salesmart.session import run_dir, stored
from salesmart.sources.tables import SourceTables

VALUES = [c for c in ORDERS.columns if c != "order_id"]
VERSION_COLUMNS = ["order_id", "version", *VALUES, "valid_from", "valid_to"]


# ---------------------------------------------------------------- versions

def _agreed(rows: DataFrame) -> DataFrame:
    """``order_id, valid_from, row, agrees``: what each order was at each time, and whether its rows then agree.

    The least and the greatest row are equal only if all are, so repeats fold
    before the shuffle.
    """
    row = F.struct(*VALUES)
    return (rows.groupBy("order_id", "valid_from").agg(F.min(row).alias("row"), F.max(row).alias("other"))
            .select("order_id", "valid_from", "row", F.col("row").eqNullSafe(F.col("other")).alias("agrees")))


def _steps(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``_agreed`` returns, and the rows that may share order and time with others.

    Only a hash of order and time is shuffled to find these; the rest agree
    with themselves and stay where they are.
    """
    hashed = rows.withColumn("_key", F.xxhash64("order_id", "valid_from"))
    several = stored(hashed.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_key"), "order_times")
    alone = hashed.join(several, "_key", "left_anti").select("order_id", "valid_from", F.struct(*VALUES).alias("row"), F.lit(True).alias("agrees"))
    shared = hashed.join(several, "_key", "left_semi").drop("_key")
    return alone.unionByName(_agreed(shared)), shared


def _versions(steps: DataFrame) -> DataFrame:
    """Number the changes among ``order_id, valid_from, row, version``; only an order's first row may have a version."""
    by_time = Window.partitionBy("order_id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = steps.withColumn("before", F.lag("row").over(by_time)).filter(~F.col("row").eqNullSafe(F.col("before")))
    first = F.coalesce(F.first("version").over(by_time), F.lit(1))
    return (changed.withColumns({"number": (first + F.row_number().over(by_time) - 1).cast("int"),
                                 "valid_to": F.lead("valid_from").over(by_time)})
            .select("order_id", F.col("number").alias("version"), "row.*", "valid_from", "valid_to").select(*VERSION_COLUMNS))


class OrderHistory:
    """A stored table of all versions of each order, extended by later slices of the change feed.

    Rows that disagree about an order at one time make no version and go to
    ``<root>/quarantine``. Within a slice the rows may come in any order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = WarehouseTable(spark, f"{root}/order_versions", "order_versions")
        self.quarantine = WarehouseTable(spark, f"{root}/quarantine", "order_versions_quarantine")

    def start(self, orders: DataFrame) -> None:
        """Begin with the snapshot, whose rows are valid from an unknown time on."""
        rows = orders.select(*ORDERS.columns, F.lit(None).cast("timestamp_ntz").alias("valid_from"))
        steps, shared = _steps(rows)
        self.quarantine.replace(self._disagreeing(shared))
        self.table.replace(_versions(steps.filter("agrees").withColumn("version", F.lit(None).cast("int"))))

    def extend(self, updates: DataFrame) -> None:
        """Add what ``updates`` (a slice of the feed) says after the time up to which the history was loaded.

        So a slice that is loaded twice changes nothing. Only the open version
        of an order with new rows is read again and replaced.
        """
        loaded_to = self.table.meta().get("loaded_to")
        rows = updates.select(*ORDERS.columns, F.col("extracted_at").alias("valid_from"))
        if loaded_to:
            rows = rows.filter(F.col("valid_from") > F.lit(loaded_to).cast("timestamp_ntz"))
        latest = rows.agg(F.max("valid_from").cast("string")).first()[0]
        if latest is None:
            return
        steps, shared = _steps(rows)
        doubtful = stored(self._disagreeing(shared), "order_doubts")
        self.quarantine.replace_keys(doubtful, doubtful, ["order_id", "valid_from"])
        new = steps.filter("agrees")
        current = (self.table.read().filter("valid_to is null").join(new.select("order_id").distinct(), "order_id", "left_semi")
                   .select("order_id", "valid_from", F.struct(*VALUES).alias("row"), "version"))
        changed = stored(_versions(current.unionByName(new.select("order_id", "valid_from", "row", F.lit(None).cast("int").alias("version")))),
                         "order_changes")
        self.table.replace_keys(changed, changed, ["order_id", "version"], {"loaded_to": latest})

    @staticmethod
    def _disagreeing(rows: DataFrame) -> DataFrame:
        bad = _agreed(rows).filter("not agrees").select(F.col("order_id").alias("_id"), F.col("valid_from").alias("_time"))
        return rows.distinct().join(bad, (F.col("order_id") == F.col("_id")) & F.col("valid_from").eqNullSafe(F.col("_time")), "left_semi")


def order_versions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """The whole history at once, without storing it."""
    rows = (orders.select(*ORDERS.columns, F.lit(None).cast("timestamp_ntz").alias("valid_from"))
            .unionByName(updates.select(*ORDERS.columns, F.col("extracted_at").alias("valid_from"))))
    return _versions(_agreed(rows).filter("agrees").withColumn("version", F.lit(None).cast("int")))


def order_version_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the snapshot's orders, then extend their history by the feed's earlier and later half."""
    tables = SourceTables(spark, source_dir)
    history = OrderHistory(spark, run_dir(spark, "order_version_history"))
    history.start(tables.orders)
    middle = tables.updates.agg(F.expr("timestampadd(MICROSECOND, timestampdiff(MICROSECOND, min(extracted_at), max(extracted_at)) div 2, "
                                       "min(extracted_at))")).first()[0]
    if middle is not None:
        history.extend(tables.updates.filter(F.col("extracted_at") <= F.lit(middle)))
        history.extend(tables.updates)
    return history.table.read()


# ---------------------------------------------------------------- restated revenue

def revenue_restatements(versions: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue that each month of updates adds to or takes from each purchase month.

    An order counts in its purchase month while it is delivered. A version
    that counts in another month than the one before moves the order.
    """
    paid = (payments.distinct().groupBy(F.col("order_id").alias("_order_id"))
            .agg(F.sum(to_cents("payment_value")).alias("paid")))
    by_version = Window.partitionBy("order_id").orderBy("version")
    month = F.when(F.col("order_status") == DELIVERED, month_label(parse_timestamp_lenient("order_purchase_timestamp")))
    moves = (versions.select("order_id", "version", "valid_from", month.alias("month"))
             .withColumn("old", F.lag("month").over(by_version))
             .filter(F.col("valid_from").isNotNull() & ~F.col("month").eqNullSafe(F.col("old"))))
    change = F.explode(F.array(F.struct(F.col("month").alias("monthly"), F.lit(1).alias("sign")),
                               F.struct(F.col("old").alias("monthly"), F.lit(-1).alias("sign"))))
    return (moves.join(paid, F.col("order_id") == F.col("_order_id"), "left")
            .select(month_label("valid_from").alias("restated_in"), "paid", change.alias("change"))
            .select("change.monthly", "restated_in", "change.sign", "paid").filter("monthly is not null")
            .groupBy("monthly", "restated_in")
            .agg(F.count(F.when(F.col("sign") > 0, 1)).alias("orders_added"), F.count(F.when(F.col("sign") < 0, 1)).alias("orders_removed"),
                 F.coalesce(F.sum(F.col("paid") * F.col("sign")), F.lit(0)).cast("double").alias("revenue_change")))


def revenue_restatements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = SourceTables(spark, source_dir)
    return revenue_restatements(order_versions(tables.orders, tables.updates), tables.payments)


# ---------------------------------------------------------------- paths

#: The states that dates in the snapshot prove, in the order of equal times.
DATED_STATES = (("created", "order_purchase_timestamp"), ("approved", "order_approved_at"),
                ("shipped", "order_delivered_carrier_date"), ("delivered", "order_delivered_customer_date"))


def plain_status(status: str = "order_status") -> Column:
    """A status in lower case without white space around it; NULL if nothing is left."""
    plain = F.lower(F.regexp_replace(status, r"^\s+|\s+$", ""))
    return F.when(plain != "", plain)


def state_paths(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """``order_id, path``: the states each order went through; a state that only repeats the one before is dropped."""
    step = lambda part, time, place, state: F.struct(part.alias("part"), time.alias("time"), place.alias("place"), state.alias("state"))
    never = F.lit(None).cast("timestamp_ntz")
    dated = F.array(*[step(F.lit(0), parse_timestamp_lenient(c), F.lit(i), F.when(parse_timestamp_lenient(c).isNotNull(), state))
                      for i, (state, c) in enumerate(DATED_STATES)], step(F.lit(1), never, F.lit(0), plain_status()))
    later = (updates.select("order_id", "extracted_at", plain_status().alias("state")).filter("state is not null")
             .groupBy("order_id", "extracted_at").agg(F.min("state").alias("state"), F.max("state").alias("other"))
             .filter("state = other"))
    steps = (orders.select("order_id", F.explode(dated).alias("step"))
             .unionByName(later.select("order_id", step(F.lit(2), F.col("extracted_at"), F.lit(0), F.col("state")).alias("step")))
             .filter("step.state is not null"))
    states = steps.groupBy("order_id").agg(F.sort_array(F.collect_list("step")).alias("steps")).select("order_id", F.col("steps.state").alias("s"))
    return states.select("order_id", F.filter("s", lambda x, i: (i == 0) | (x != F.get("s", i - 1))).alias("path"))


def order_status_paths(orders: DataFrame, updates: DataFrame, min_share: float = 0.001) -> DataFrame:
    """``pattern, orders, share`` of the state sequences, with gaps, that at least ``min_share`` of all orders went through."""
    paths = state_paths(orders, updates).select(F.transform("path", lambda s: F.array(s)).alias("sequence"), F.size("path").alias("n")).persist()
    total, longest = paths.agg(F.count(F.lit(1)), F.max("n")).first()
    if not total:
        return orders.sparkSession.createDataFrame([], "pattern string, orders long, share double")
    # The search rounds its limit up, so it gets one just below; the exact share decides.
    search = PrefixSpan(minSupport=math.nextafter(min_share, 0) * (1 - 1e-9), maxPatternLength=longest)
    return (search.findFrequentSequentialPatterns(paths)
            .select(F.array_join(F.flatten("sequence"), ">").alias("pattern"), F.col("freq").alias("orders"),
                    (F.col("freq") / total).alias("share")).filter(F.col("share") >= min_share))


def order_status_paths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = SourceTables(spark, source_dir)
    return order_status_paths(tables.orders, tables.updates)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ROW = ", ".join(VALUES)
ORDER_VERSION_HISTORY_SQL = f"""
WITH every AS (
  SELECT order_id, {_ROW}, NULL::TIMESTAMP AS valid_from FROM shop_orders
  UNION SELECT order_id, {_ROW}, extracted_at FROM order_updates),
agreed AS (SELECT * FROM every QUALIFY COUNT(*) OVER (PARTITION BY order_id, valid_from) = 1),
changed AS (
  SELECT * FROM agreed WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
  QUALIFY ROW_NUMBER() OVER w = 1 OR ROW({_ROW}) IS DISTINCT FROM LAG(ROW({_ROW})) OVER w)
SELECT order_id, CAST(ROW_NUMBER() OVER w AS INT) AS version, {_ROW}, valid_from, LEAD(valid_from) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH v AS (
  SELECT *, CASE WHEN order_status = 'delivered' THEN strftime({duck_ts("order_purchase_timestamp")}, '%Y-%m') END AS m
  FROM ({ORDER_VERSION_HISTORY_SQL})),
moved AS (SELECT *, LAG(m) OVER (PARTITION BY order_id ORDER BY version) AS old FROM v),
paid AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
c AS (
  SELECT order_id, m AS monthly, valid_from, 1 AS sign FROM moved WHERE valid_from IS NOT NULL AND m IS DISTINCT FROM old AND m IS NOT NULL
  UNION ALL
  SELECT order_id, old, valid_from, -1 FROM moved WHERE valid_from IS NOT NULL AND m IS DISTINCT FROM old AND old IS NOT NULL)
SELECT monthly, strftime(valid_from, '%Y-%m') AS restated_in, COUNT(*) FILTER (sign = 1) AS orders_added,
       COUNT(*) FILTER (sign = -1) AS orders_removed, CAST(COALESCE(SUM(sign * paid), 0) AS DOUBLE) AS revenue_change
FROM c LEFT JOIN paid USING (order_id) GROUP BY ALL
"""
