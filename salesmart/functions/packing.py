"""Ids of hexadecimal digits, packed into half the bytes while their rows are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pack_text(column: Column) -> Column:
    """32 lower-case hex digits as 16 bytes, any other text as it is after 17 zero bytes.

    Packed values are equal exactly when their texts are, so they serve as join and grouping keys.
    """
    digits = F.unhex(column)
    return (F.when((F.length(column) == 32) & (F.lower(F.hex(digits)) == column), digits)
            .otherwise(F.concat(F.unhex(F.lit("00" * 17)), column.cast("binary"))))


def unpack_text(column: Column) -> Column:
    """The text that ``pack_text`` was given."""
    return (F.when(F.length(column) == 16, F.lower(F.hex(column)))
            .otherwise(F.substring(column, 18, 2**31 - 1).cast("string")))


def _change_ids(df: DataFrame, kind: T.DataType, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.name.endswith("_id") and f.dataType == kind else F.col(f.name)
                       for f in df.schema.fields])


def pack_rows(df: DataFrame) -> DataFrame:
    """``df`` with its text columns named ``*_id`` packed; those packed already stay."""
    return _change_ids(df, T.StringType(), pack_text)


def unpack_rows(df: DataFrame) -> DataFrame:
    """``df`` with the columns that ``pack_rows`` packed as text again."""
    return _change_ids(df, T.BinaryType(), unpack_text)
