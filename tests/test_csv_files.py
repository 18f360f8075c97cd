"""CSV files keep every value: spaces, quotes, line breaks, and NULL apart from empty text."""

from __future__ import annotations

from pyspark.sql import types as T

from salesmart.contracts import TRANSLATION
from salesmart.sources import files

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
VALUES = ["plain", " a ", "b ", "", None, 'say "x", y', "tail\r", "two\nlines", "two\r\nlines", "back\\slash", '"', ","]


def _write(spark, path, **options):
    df = spark.createDataFrame(list(enumerate(VALUES)), SCHEMA)
    df.coalesce(1).write.options(**files.CSV_FORMAT | options).csv(path)


def _values(df):
    return [r.v for r in df.orderBy("k").collect()]


def test_round_trip_keeps_values(spark, tmp_path):
    _write(spark, str(tmp_path / "in"))
    back = files.csv_roundtrip(spark, SCHEMA, str(tmp_path / "in"), str(tmp_path / "lake"), str(tmp_path / "out"))
    assert _values(back) == VALUES


def test_bulk_files_read_empty_fields_as_null(spark, tmp_path):
    _write(spark, str(tmp_path / "in"), emptyValue="")
    assert _values(files.read_bulk_csv(spark, str(tmp_path / "in"), SCHEMA)) == [v or None for v in VALUES]


def test_seed_keeps_quoted_values(spark, tmp_path):
    rows = [('"x ""q"", y"', 'x "q", y'), ('" lead"', " lead"), ('"cr\r"', "cr\r"), ("", None), ("last", "last")]
    body = "\r\n".join([",".join(TRANSLATION.columns)] + [f"k{i},{raw}" for i, (raw, _) in enumerate(rows)])
    path = tmp_path / "seed.csv"
    path.write_bytes(b"\xef\xbb\xbf" + body.encode())
    got = files.read_seed(spark, str(path), TRANSLATION.schema).orderBy("product_category_name").collect()
    assert [tuple(r) for r in got] == [(f"k{i}", value) for i, (_, value) in enumerate(rows)]
