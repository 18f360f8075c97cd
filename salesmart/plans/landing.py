"""Landing jobs: columnar copies through the lake and audit-column defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.contracts import LINES
from salesmart.session import run_dir
from salesmart.sources.files import parquet_roundtrip
from salesmart.sources.lake import counted_write
from salesmart.sources.tables import SourceTables

AUDIT_COLUMNS = ("created_at", "updated_at")


def with_audit_defaults(batch: DataFrame, load_time: dt.datetime,
                        columns: tuple[str, ...] = AUDIT_COLUMNS) -> DataFrame:
    """Add each absent audit column with the load time; present columns keep their values.

    An explicit NULL in a present column stays NULL: the default applies only
    when the batch lacks the column, as a column default does in a database.
    """
    out = batch
    for c in columns:
        if c not in batch.columns:
            out = out.withColumn(c, F.lit(load_time).cast("timestamp_ntz"))
    return out


def load_lines_with_audit_defaults(batch: DataFrame, target: str, load_time: dt.datetime) -> DataFrame:
    """Load a lines batch into ``target`` (lines table shape), filling absent audit columns."""
    spark = batch.sparkSession
    rows = with_audit_defaults(batch, load_time)
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LINES.schema.fields])
    counted_write(typed, target, "order_lines", mode="append")
    return spark.read.schema(LINES.schema).parquet(target)


def parquet_roundtrip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rd = run_dir(spark, "parquet_roundtrip")
    return parquet_roundtrip(SourceTables(spark, source_dir).orders, f"{rd}/lake/bronze/ecom/shop_orders",
                             f"{rd}/export/shop_orders")


PARQUET_ROUNDTRIP_SQL = "SELECT * FROM shop_orders"
