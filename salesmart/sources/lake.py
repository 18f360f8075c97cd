"""The bronze/silver/gold lake: Parquet datasets named ``<layer>/<schema>/<table>``.

Every write reports its dataset, path and row count. For Parquet the count
is answered from the written files' footers, so the data is not scanned
again. (An ``Observation`` on the write would also avoid the scan, but once a
session has used one, Spark 4.1 can no longer serialize closures that hold
the session, which breaks Spark ML transforms later in the same session.)
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("salesmart")


@dataclass(frozen=True)
class WriteReport:
    """What one write produced."""

    dataset: str
    path: str
    rows: int


def dataset_path(root: str, layer: str, schema: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{schema}/{table}"


def counted_write(df: DataFrame, path: str, dataset: str, mode: str = "overwrite",
                   fmt: str = "parquet", partition_by: list[str] | None = None,
                   options: dict[str, str] | None = None) -> WriteReport:
    """Write ``df`` and return the row count of what was written."""
    spark = df.sparkSession
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    if mode == "append":
        rows = df.count()
    elif fmt == "parquet":
        rows = spark.read.parquet(path).count()
    else:
        rows = spark.read.schema(df.schema).options(**(options or {})).format(fmt).load(path).count()
    report = WriteReport(dataset, path, rows)
    log.info("wrote %s to %s: %d rows", dataset, path, rows)
    return report


class Lake:
    """A lake rooted at ``root`` (local path, HDFS or object-store URL)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, schema: str, table: str) -> str:
        return dataset_path(self.root, layer, schema, table)

    def write(self, df: DataFrame, layer: str, schema: str, table: str,
              partition_by: list[str] | None = None) -> WriteReport:
        """Replace the dataset ``layer/schema/table`` with ``df``."""
        return counted_write(df, self.path(layer, schema, table), f"{layer}/{schema}/{table}",
                              partition_by=partition_by)

    def read(self, layer: str, schema: str, table: str, schema_ddl=None) -> DataFrame:
        reader = self.spark.read
        if schema_ddl is not None:
            reader = reader.schema(schema_ddl)
        return reader.parquet(self.path(layer, schema, table))


def reports_frame(spark: SparkSession, reports: list[WriteReport]) -> DataFrame:
    """The write reports as a small ``dataset, rows`` DataFrame (one row per write)."""
    return spark.createDataFrame([(r.dataset, r.rows) for r in reports], "dataset string, rows bigint")
