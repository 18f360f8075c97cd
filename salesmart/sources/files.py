"""File formats at the lake's edges: header CSV, the lookup seed, nested JSON, Parquet.

Every reader takes a declared schema, so nothing is inferred and a drifted
file fails loudly. Exports go through Spark's writers, one file per task,
so a landing or export scales with the cluster rather than one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.contracts import SOURCE_TABLES, TableContract
from salesmart.sources.lake import WriteReport, counted_write

#: How NULL is written in CSV files; it keeps NULL apart from empty text.
NULL_MARKER = "\\N"
#: Quotes inside values are doubled, and spaces at their ends belong to them.
CSV_FORMAT = {"header": "true", "escape": '"', "nullValue": NULL_MARKER,
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """A header CSV in ``CSV_FORMAT``; quoted values may hold line breaks.

    Such files are read whole, one task per file, so keep them at the size
    Spark's writers give them rather than as one large file.
    """
    return (spark.read.schema(schema).options(**CSV_FORMAT | options).option("multiLine", True)
            .option("mode", "FAILFAST").csv(path))


def read_bulk_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A header CSV where both ``\\N`` and empty fields mean NULL, cast to ``schema``.

    Fields are read as text and cast with ANSI rules, so a value that does
    not fit its declared type fails the load instead of becoming NULL.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    return read_csv(spark, path, text_schema).select(
        *[F.when(F.col(f.name) != "", F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def bulk_load(spark: SparkSession, csv_root: str, target_root: str,
              contracts: tuple[TableContract, ...] = SOURCE_TABLES) -> list[WriteReport]:
    """Load ``<csv_root>/<table>`` into typed Parquet tables, parents before children."""
    reports = []
    for c in contracts:
        df = read_bulk_csv(spark, f"{csv_root}/{c.name}", c.schema)
        reports.append(counted_write(df, f"{target_root}/{c.name}", c.name))
    return reports


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A lookup CSV kept with the project: UTF-8 with byte-order mark, CRLF line ends.

    The byte-order mark is dropped from the first header name, line ends are
    not part of values, quoted values keep their own carriage returns and
    spaces, and empty fields are NULL.
    """
    text = read_csv(spark, path, schema, nullValue="")
    return text.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in text.columns])


def land_csv(spark: SparkSession, src: str, dest: str, schema: T.StructType) -> WriteReport:
    """Copy a header CSV dataset into the lake as header CSV, values unchanged."""
    read_csv(spark, src, schema).write.mode("overwrite").options(**CSV_FORMAT).csv(dest)
    return WriteReport(dest.rsplit("/", 1)[-1], dest, read_csv(spark, dest, schema).count())


def read_json_records(spark: SparkSession, schema: T.StructType, line_paths: list[str],
                      document_paths: list[str]) -> DataFrame:
    """JSON records from line-delimited files and from whole-file documents.

    A document file holds one pretty-printed object or an array of objects
    and needs ``multiLine``; line files hold one object per line.
    """
    parts = []
    if line_paths:
        parts.append(spark.read.schema(schema).option("mode", "FAILFAST").json(line_paths))
    if document_paths:
        parts.append(spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
                     .json(document_paths))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_json(df: DataFrame, path: str) -> WriteReport:
    """JSON lines that write null fields instead of omitting them."""
    return counted_write(df, path, path.rsplit("/", 1)[-1], fmt="json",
                          options={"ignoreNullFields": "false"})


def json_roundtrip(spark: SparkSession, schema: T.StructType, line_paths: list[str],
                   document_paths: list[str], lake_path: str, export_path: str) -> DataFrame:
    """Land nested JSON in the lake, export it as JSON again, and read the export back."""
    write_json(read_json_records(spark, schema, line_paths, document_paths), lake_path)
    write_json(spark.read.schema(schema).json(lake_path), export_path)
    return spark.read.schema(schema).option("mode", "FAILFAST").json(export_path)


def csv_roundtrip(spark: SparkSession, schema: T.StructType, src: str, lake_path: str,
                  export_path: str) -> DataFrame:
    """Land a header CSV in the lake, export it as header CSV, read it back typed."""
    land_csv(spark, src, lake_path, schema)
    land_csv(spark, lake_path, export_path, schema)
    return read_csv(spark, export_path, schema)


def parquet_roundtrip(df: DataFrame, lake_path: str, export_path: str) -> DataFrame:
    """Land a table as Parquet in the lake, export it again, and read the export back."""
    spark = df.sparkSession
    counted_write(df, lake_path, "lake copy")
    counted_write(spark.read.schema(df.schema).parquet(lake_path), export_path, "export")
    return spark.read.schema(df.schema).parquet(export_path)
