"""A reproducible shuffle: each row's shard and slot follow from its number by arithmetic.

A Feistel network permutes a power-of-four range just above the row count;
numbers that land outside the count are permuted again until they land inside
(cycle walking), which makes a permutation of exactly 0..n-1. The permuted
place, divided by the shard count, gives the slot, and the remainder the shard.
Any worker can compute where a row went, and which row is in a slot, alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.ranking import with_global_position

ROUNDS = 6


def _mix(half: np.ndarray, round_key: int) -> np.ndarray:
    """A 64-bit integer hash of one half and the round's key."""
    x = half + np.uint64(round_key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """The place of each of ``numbers`` in a seeded permutation of 0..n-1, or with ``inverse`` the number in each place."""
    bits = max(1, ((max(n, 2) - 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << bits) - 1), np.uint64(bits)
    keys = [(seed * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % (1 << 64) for r in range(ROUNDS)]
    out = np.asarray(numbers).astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> shift, out[outside] & low
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_mix(left, key) & low), left
            else:
                left, right = right, left ^ (_mix(right, key) & low)
        out[outside] = (left << shift) | right
        outside = outside[out[outside] >= np.uint64(n)]
    return out.astype(np.int64)


def shard_rows(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; shards differ by one row at most.

    Rows are numbered by ``doc_id``, then text hash; rows equal in both are
    interchangeable. ``size`` is the text's UTF-8 length plus 1. A null text
    is empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    numbered = with_global_position(rows, [F.col("doc_id"), F.col("text_hash")], "number", total_name="total")

    @F.pandas_udf("long")
    def place(number: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), int(total.iloc[0]), seed) if len(number) else [], dtype="int64")

    return (numbered.withColumn("place", place("number", "total"))
            .select("doc_id", "size", "text_crc32", F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot")))


def shard_rows_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt to eight shards of equal row counts."""
    return (shard_rows(spark.read.parquet(f"{sf_dir}/documents.parquet"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
