"""Prepare a training corpus: filter, clean, de-duplicate, decontaminate, then pack the documents.

Each stage takes what the one before it kept and returns the columns of
``documents``, but for the last, which returns where each piece of a document
lies. Stages are written as Parquet in between, so a lost executor costs the
stage at hand only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import boilerplate, contamination, packing, quality, similarity
from salesmart.llm.text import join_rows, keyed
from salesmart.session import stored


def _keep(docs: DataFrame, judged: DataFrame, kept: str) -> DataFrame:
    """The documents whose judged row meets ``kept``, with all their columns."""
    good = judged.filter(kept).select("doc_id", "text_hash").distinct()
    rows = keyed(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    return join_rows(rows, good, "left_semi").select("_row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and read like trusted ones."""
    trusted = quality.trusted_ids(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _keep(docs, quality.judge_documents(docs, trusted), "kept")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that a source repeats on many of its documents."""
    cleaned = boilerplate.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the document with the smallest id, once even if it was loaded twice."""
    first = keyed(_keep(docs, similarity.near_copies(docs), "is_first"),
                  F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    return first.groupBy("doc_id", "text_hash").agg(F.min("_row").alias("_row")).select("_row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _keep(docs, contamination.contaminated_documents(docs, benchmark), "not contaminated")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 4096 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [("quality", drop_poor), ("line_dedup", drop_boilerplate), ("near_copies", drop_near_copies),
          ("decontamination", drop_contaminated), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
