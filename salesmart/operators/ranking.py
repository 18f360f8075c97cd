"""Global ranks without funnelling rows through one task.

A window with no ``partitionBy`` sorts every row in a single task. Instead the
rows are range-partitioned on the sort key, numbered inside each partition,
and shifted by the row counts of the partitions before them. Only one count
per partition (a table bounded by the partition count) is combined centrally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import shared_dir


def with_global_position(df: DataFrame, order_by: Sequence[Column], name: str = "position",
                         total_name: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 0-based ``name`` column: each row's place in the total order ``order_by``.

    The order must be total (break ties with a unique column) for positions to
    be deterministic. With ``total_name`` the row count is added too.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the partition number above 33 bits and the row's place below them.
    # Range bounds are sampled, so the ranged rows are fixed before they are read twice.
    ranged = (df.repartitionByRange(n_parts, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_part", F.shiftright("_id", 33))
              .withColumn("_local", F.col("_id").bitwiseAND((1 << 33) - 1)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"))
    out = (ranged.join(F.broadcast(offsets), "_part")
           .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")))
    if total_name:
        out = out.withColumn(total_name, F.col("_total"))
    return out.drop("_id", "_part", "_local", "_offset", "_total")


def quantile_score(position: Column | str, total: Column | str, buckets: int = 5) -> Column:
    """``1 + floor(buckets * position / total)``: score 1..buckets by sorted position."""
    p = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    return (F.lit(1) + F.floor(F.lit(buckets) * p / n)).cast("int")
