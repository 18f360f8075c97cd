"""Readers for the raw source tables kept as Parquet under one folder.

Each table is read with its declared schema, so a drifted file fails at read
time instead of silently changing a type. Column pruning and filter pushdown
reach the Parquet scan because every reader is a plain ``spark.read``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.contracts import (ALL_TABLES, CONTACT_CARDS, LINES, ORDER_UPDATES, ORDERS,
                                 PAYMENTS, PRODUCTS, REVIEWS, SELLERS, TRANSLATION, TableContract)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, contract: TableContract | str) -> DataFrame:
    """Read one source table ``<root>/<name>.parquet`` with its declared schema."""
    c = ALL_TABLES[contract] if isinstance(contract, str) else contract
    return spark.read.schema(c.schema).parquet(table_path(root, c.name))


@dataclass
class SourceTables:
    """The marketplace's raw tables under ``root``, read lazily on access."""

    spark: SparkSession
    root: str

    def read(self, contract: TableContract | str) -> DataFrame:
        return read_table(self.spark, self.root, contract)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def lines(self) -> DataFrame:
        return self.read(LINES)

    @property
    def payments(self) -> DataFrame:
        return self.read(PAYMENTS)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def translation(self) -> DataFrame:
        return self.read(TRANSLATION)

    @property
    def updates(self) -> DataFrame:
        return self.read(ORDER_UPDATES)

    @property
    def sellers(self) -> DataFrame:
        return self.read(SELLERS)

    @property
    def reviews(self) -> DataFrame:
        return self.read(REVIEWS)

    @property
    def contacts(self) -> DataFrame:
        return self.read(CONTACT_CARDS)
