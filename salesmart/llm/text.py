"""Word patterns and row identity shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: ASCII white space, or every ASCII character but letters and digits.
SPACE = r"[\x20\x09-\x0D]+"
NOT_ALNUM = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A character that is not ASCII white space.
TOKEN = r"[^\x20\x09-\x0D]"
#: Rows, of 64 bits each, in the table that tells before a shuffle which rows may be wanted.
FILTER_ROWS = 1 << 18
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column | str, separators: str) -> Column:
    """Every word of the whole text, in order; none for a null text.

    Splitting is several times faster here than extracting every match.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def keyed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``doc_id``, ``text_hash`` (0 for a null text) and ``columns``: what identifies a row, and what is used of it."""
    return docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_hash"), *columns)


def join_rows(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two keyed frames row by row; a null ``doc_id`` matches a null one."""
    right = right.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    return left.join(right, F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                     & (F.col("text_hash") == F.col("_text_hash")), how).drop("_doc_id", "_text_hash")


def maybe_in(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """The ``rows`` whose ``key`` may be among ``wanted``'s ``wanted_key``; the two names must differ.

    Each wanted key sets one bit in a broadcast table of at most ``FILTER_ROWS``
    rows. The more keys are wanted, the more others pass too; none is lost.
    """
    def place(name: str) -> tuple[Column, Column]:
        return F.pmod(F.xxhash64(name), F.lit(FILTER_ROWS)), F.expr(f"shiftleft(1L, cast(pmod(xxhash64({name}, 1), 64) as int))")

    slot, bit = place(wanted_key)
    table = wanted.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    slot, bit = place(key)
    return rows.join(F.broadcast(table), (slot == F.col("_slot")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")
