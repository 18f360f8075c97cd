"""Constraint checks that return offending values instead of rejecting a load.

Parquet tables cannot declare primary or foreign keys, so the checks run as
aggregations: every one groups with a map-side partial step first, so a key
or value held by a large share of rows is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.contracts import TableContract
from salesmart.functions.timestamps import parse_timestamp_lenient

NULL_TEXT = "\\N"


def key_text(keys: Sequence[str]) -> Column:
    """Key values joined by '|', each NULL written as ``\\N``, numbers in decimal."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit(NULL_TEXT)) for k in keys])


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, for counting distinct whole rows."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., rows, distinct_rows`` for key values that are NULL or held by 2+ rows."""
    g = (df.groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("rows"),
              F.count_distinct(whole_row(df)).alias("distinct_rows")))
    return g.filter((F.col("rows") >= 2) | any_null(keys))


def orphan_values(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """``missing_value, rows``: non-NULL child values that equal no parent value.

    The child is counted per value before the anti-join, so both join sides
    hold one row per value and a hot value cannot skew the join.
    """
    counts = (child.filter(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("missing_value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("missing_value")).distinct()
    return counts.join(parents, "missing_value", "left_anti")


def value_checks(contract: TableContract) -> list[tuple[str, str, Column]]:
    """``(column, check, is_bad)`` for every declared length and date-text column."""
    checks = []
    for col, limit in contract.lengths.items():
        checks.append((col, "too_long", F.col(col).isNotNull() & (F.length(col) > limit)))
    for col in contract.datetime_columns:
        c = F.col(col)
        checks.append((col, "bad_timestamp",
                       c.isNotNull() & (c != "") & parse_timestamp_lenient(c).isNull()))
    return checks


def type_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """``column_name, check, bad_rows`` for checks with at least one bad row; one scan."""
    checks = value_checks(contract)
    if not checks:
        return df.sparkSession.createDataFrame([], "column_name string, check string, bad_rows bigint")
    counts = df.agg(*[F.count(F.when(cond, 1)).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check"),
                 F.col(f"c{i}").alias("bad_rows"))
        for i, (col, check, _) in enumerate(checks)]))
    return (counts.select(stacked.alias("v")).select("v.*")
            .filter(F.col("bad_rows") > 0))


def any_bad_value(contract: TableContract) -> Column:
    """True when a row has at least one value flagged by ``value_checks``."""
    cond = F.lit(False)
    for _, _, bad in value_checks(contract):
        cond = cond | F.coalesce(bad, F.lit(False))
    return cond
