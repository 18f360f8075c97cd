"""Data-quality jobs over the five keyed source tables.

Keys, references and declared types of the source database are checked as
aggregations that return the offending values. ``quarantine_bad_orders``
splits the order snapshot into conformed clean rows and rejected rows with a
reason; ``dedupe_order_lines`` drops rows the source re-sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.contracts import ORDERS, SOURCE_TABLES, conform
from salesmart.functions.timestamps import is_valid_timestamp_text
from salesmart.operators.quality import (any_bad_value, key_text, key_violations, orphan_values,
                                         type_violations)
from salesmart.session import run_dir
from salesmart.sources.lake import counted_write
from salesmart.sources.tables import SourceTables

#: Child column -> parent column references checked by ``check_foreign_key``.
REFERENCES = (
    ("order_lines.order_id", "order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines.product_id", "order_lines", "product_id", "products", "product_id"),
    ("order_payments.order_id", "order_payments", "order_id", "shop_orders", "order_id"),
)

#: The statuses an order may carry, exactly as written.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
                  "created", "approved")


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    t = SourceTables(spark, source_dir)
    return {c.name: t.read(c) for c in SOURCE_TABLES}


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, key_text, rows, distinct_rows`` for NULL or repeated key values."""
    parts = []
    for c in SOURCE_TABLES:
        v = key_violations(tables[c.name], c.keys)
        parts.append(v.select(F.lit(c.name).alias("table_name"), key_text(c.keys).alias("key_text"),
                              "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """``relation, missing_value, rows`` for line and payment references that resolve nowhere."""
    parts = [orphan_values(tables[child], ccol, tables[parent], pcol)
             .select(F.lit(rel).alias("relation"), "missing_value", "rows")
             for rel, child, ccol, parent, pcol in REFERENCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_column_types(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, check, bad_rows``: over-long text and unparseable dates."""
    parts = [type_violations(tables[c.name], c).select(F.lit(c.name).alias("table_name"), "*")
             for c in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _metric(df: DataFrame, table: str, name: str, value) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("metric"), "value")


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per source table: rows, repeated rows, key, reference and type violations."""
    metrics = []
    orphan_rules = {
        "order_lines": [("order_id", "shop_orders", "order_id"), ("product_id", "products", "product_id")],
        "order_payments": [("order_id", "shop_orders", "order_id")],
    }
    for c in SOURCE_TABLES:
        df = tables[c.name]
        metrics.append(_metric(df, c.name, "rows", F.count(F.lit(1))))
        metrics.append(_metric(df.distinct(), c.name, "distinct", F.count(F.lit(1))))
        metrics.append(_metric(key_violations(df, c.keys), c.name, "key_violation_rows",
                               F.coalesce(F.sum("rows"), F.lit(0))))
        metrics.append(_metric(df, c.name, "bad_value_rows", F.count(F.when(any_bad_value(c), 1))))
        rules = orphan_rules.get(c.name, [])
        if rules:
            cols = [r[0] for r in rules]
            per = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
            orphan = F.lit(False)
            for i, (col, parent, pcol) in enumerate(rules):
                flag = f"_ok{i}"
                keys = tables[parent].select(F.col(pcol).alias(col)).distinct().withColumn(flag, F.lit(True))
                per = per.join(keys, col, "left")
                orphan = orphan | (F.col(col).isNotNull() & F.col(flag).isNull())
            metrics.append(_metric(per, c.name, "orphan_rows",
                                   F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0))))
        else:
            metrics.append(_metric(df.limit(0), c.name, "orphan_rows", F.lit(0)))
    allm = metrics[0]
    for m in metrics[1:]:
        allm = allm.unionByName(m)
    names = ["rows", "distinct", "key_violation_rows", "orphan_rows", "bad_value_rows"]
    wide = allm.groupBy("table_name").pivot("metric", names).agg(F.first("value"))
    return wide.select(
        "table_name", F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("distinct")).cast("bigint").alias("repeated_rows"),
        F.col("key_violation_rows").cast("bigint").alias("key_violation_rows"),
        F.col("orphan_rows").cast("bigint").alias("orphan_rows"),
        F.col("bad_value_rows").cast("bigint").alias("bad_value_rows"))


def classify_orders(orders: DataFrame) -> DataFrame:
    """Distinct order rows with ``reason``: the first broken rule, NULL when clean.

    Rules in order: null_key, duplicate_key (an id on 2+ distinct rows, all of
    them), too_long (an id over 32 characters), bad_status, bad_purchase_time,
    bad_date (another date text that is present, non-empty and invalid).
    """
    rows = orders.distinct()
    versions = (rows.filter(F.col("order_id").isNotNull()).groupBy("order_id")
                .agg(F.count(F.lit(1)).alias("_versions")))
    rows = rows.join(versions, "order_id", "left")
    too_long = ((F.length("order_id") > ORDERS.lengths["order_id"])
                | (F.length("customer_id") > ORDERS.lengths["customer_id"]))
    bad_status = F.col("order_status").isNull() | ~F.col("order_status").isin(*ORDER_STATUSES)
    other_dates = [c for c in ORDERS.datetime_columns if c != "order_purchase_timestamp"]
    bad_date = F.lit(False)
    for c in other_dates:
        bad_date = bad_date | (F.col(c).isNotNull() & (F.col(c) != "") & ~is_valid_timestamp_text(c))
    reason = (F.when(F.col("order_id").isNull(), "null_key")
              .when(F.col("_versions") >= 2, "duplicate_key")
              .when(F.coalesce(too_long, F.lit(False)), "too_long")
              .when(bad_status, "bad_status")
              .when(~is_valid_timestamp_text("order_purchase_timestamp"), "bad_purchase_time")
              .when(bad_date, "bad_date"))
    return rows.withColumn("reason", reason).drop("_versions")


def quarantine_bad_orders(orders: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Write conformed clean orders and rejected rows with a reason below ``out_dir``.

    The classified rows are written once to a staging dataset, so the clean
    and rejected outputs are cut from the same stored result.
    """
    spark = orders.sparkSession
    staged = f"{out_dir}/classified"
    counted_write(classify_orders(orders), staged, "orders_classified")
    classified = spark.read.parquet(staged)
    clean = counted_write(conform(classified.filter(F.col("reason").isNull()), ORDERS),
                           f"{out_dir}/clean", "orders_clean")
    bad = counted_write(classified.filter(F.col("reason").isNotNull()).select("order_id", "reason"),
                         f"{out_dir}/quarantine", "orders_quarantine")
    return spark.read.parquet(bad.path), {"clean": clean.rows, "quarantined": bad.rows}


def dedupe_order_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct order line over all nine columns (NULL equals NULL)."""
    return lines.distinct()


# ---------------------------------------------------------------- jobs

def check_primary_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_primary_key(_tables(spark, source_dir))


def check_foreign_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_foreign_key(_tables(spark, source_dir))


def check_column_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_column_types(_tables(spark, source_dir))


def data_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_quality_report(_tables(spark, source_dir))


def quarantine_bad_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out, _ = quarantine_bad_orders(SourceTables(spark, source_dir).orders,
                                   run_dir(spark, "quarantine_bad_orders"))
    return out


def dedupe_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedupe_order_lines(SourceTables(spark, source_dir).lines)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _key_sql(table: str, keys: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    text = " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), '\\N')" for c in keys)
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in keys)
    nulls = " OR ".join(f"a.{c} IS NULL" for c in keys)
    return f"""
SELECT '{table}' AS table_name, {text.replace('COALESCE(CAST(', 'COALESCE(CAST(a.')} AS key_text,
       a.rows, b.distinct_rows
FROM (SELECT {k}, COUNT(*) AS rows FROM {table} GROUP BY ALL) a
JOIN (SELECT {k}, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL) b ON {on}
WHERE a.rows >= 2 OR {nulls}
"""


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(_key_sql(c.name, c.keys) for c in SOURCE_TABLES)

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{rel}' AS relation, c.{ccol} AS missing_value, COUNT(*) AS rows
FROM {child} c WHERE c.{ccol} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})
GROUP BY 1, 2
""" for rel, child, ccol, parent, pcol in REFERENCES)


def _duck_valid(col: str) -> str:
    return (f"(regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"AND try_strptime({col}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


def _type_checks_sql() -> str:
    parts = []
    for c in SOURCE_TABLES:
        for col, limit in c.lengths.items():
            parts.append(f"SELECT '{c.name}' AS table_name, '{col}' AS column_name, 'too_long' AS \"check\", "
                         f"COUNT(*) AS bad_rows FROM {c.name} WHERE {col} IS NOT NULL AND length({col}) > {limit}")
        for col in c.datetime_columns:
            parts.append(f"SELECT '{c.name}', '{col}', 'bad_timestamp', COUNT(*) FROM {c.name} "
                         f"WHERE {col} IS NOT NULL AND {col} <> '' AND NOT {_duck_valid(col)}")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE bad_rows > 0"


CHECK_COLUMN_TYPES_SQL = _type_checks_sql()

DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)
_OTHER_DATES = [c for c in ORDERS.datetime_columns if c != "order_purchase_timestamp"]

QUARANTINE_BAD_ORDERS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM shop_orders),
v AS (SELECT order_id, COUNT(*) AS n FROM r WHERE order_id IS NOT NULL GROUP BY 1),
c AS (
  SELECT r.order_id,
    CASE WHEN r.order_id IS NULL THEN 'null_key'
         WHEN v.n >= 2 THEN 'duplicate_key'
         WHEN length(r.order_id) > 32 OR COALESCE(length(r.customer_id) > 32, false) THEN 'too_long'
         WHEN r.order_status IS NULL OR r.order_status NOT IN ({_STATUS_LIST}) THEN 'bad_status'
         WHEN NOT COALESCE({_duck_valid('r.order_purchase_timestamp')}, false) THEN 'bad_purchase_time'
         WHEN {' OR '.join(f"(r.{d} IS NOT NULL AND r.{d} <> '' AND NOT COALESCE({_duck_valid('r.' + d)}, false))" for d in _OTHER_DATES)} THEN 'bad_date'
    END AS reason
  FROM r LEFT JOIN v ON r.order_id = v.order_id)
SELECT order_id, reason FROM c WHERE reason IS NOT NULL
"""


def _dq_sql() -> str:
    parts = []
    for c in SOURCE_TABLES:
        k = ", ".join(c.keys)
        nulls = " OR ".join(f"{x} IS NULL" for x in c.keys)
        bad = []
        for col, limit in c.lengths.items():
            bad.append(f"({col} IS NOT NULL AND length({col}) > {limit})")
        for col in c.datetime_columns:
            bad.append(f"({col} IS NOT NULL AND {col} <> '' AND NOT {_duck_valid(col)})")
        if c.name == "order_lines":
            orphan = ("(SELECT COUNT(*) FROM order_lines l WHERE "
                      "(l.order_id IS NOT NULL AND l.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) OR "
                      "(l.product_id IS NOT NULL AND l.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)))")
        elif c.name == "order_payments":
            orphan = ("(SELECT COUNT(*) FROM order_payments p WHERE p.order_id IS NOT NULL AND "
                      "p.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))")
        else:
            orphan = "0"
        parts.append(f"""
SELECT '{c.name}' AS table_name,
       (SELECT COUNT(*) FROM {c.name}) AS rows,
       (SELECT COUNT(*) FROM {c.name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {c.name})) AS repeated_rows,
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT {k}, COUNT(*) AS n FROM {c.name} GROUP BY ALL) g
         WHERE n >= 2 OR {nulls}) AS key_violation_rows,
       {orphan} AS orphan_rows,
       (SELECT COUNT(*) FROM {c.name} WHERE {' OR '.join(bad) if bad else 'false'}) AS bad_value_rows""")
    inner = "\nUNION ALL\n".join(parts)
    return ("SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(repeated_rows AS BIGINT) AS repeated_rows, "
            "CAST(key_violation_rows AS BIGINT) AS key_violation_rows, CAST(orphan_rows AS BIGINT) AS orphan_rows, "
            f"CAST(bad_value_rows AS BIGINT) AS bad_value_rows FROM ({inner})")


DATA_QUALITY_REPORT_SQL = _dq_sql()

