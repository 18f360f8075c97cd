"""Keep documents that read like trusted text: a hashed n-gram likelihood ratio, after simple base rules.

Words and word pairs are hashed into buckets. One multinomial is counted over
trusted documents, one over the whole corpus; a document's score is the mean,
over its words and pairs, of log(trusted probability / corpus probability).
The mean makes long and short texts comparable, and every document meets the
same fixed threshold. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import SPACE, TOKEN, join_rows, keyed, words_of
from salesmart.session import stored

BUCKETS = 1 << 16
MAX_TRUSTED = 20_000
THRESHOLD = -0.1


def _features(words: DataFrame) -> DataFrame:
    """One row per word and per pair of neighbours, hashed into ``bucket``."""
    following = F.get("words", F.col("at") + 1)
    single = F.pmod(F.xxhash64("word"), F.lit(BUCKETS))
    pair = F.pmod(F.xxhash64("word", following), F.lit(BUCKETS))
    return (words.select("*", F.posexplode("words").alias("at", "word"))
            .select("*", F.explode(F.when(following.isNull(), F.array(single)).otherwise(F.array(single, pair))).alias("bucket"))
            .drop("words", "at", "word"))


def bucket_weights(docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """``bucket, weight``: log ratio of the trusted and the corpus multinomial, at most ``BUCKETS`` rows.

    ``trusted`` has the ``doc_id`` of trusted documents; the ``max_trusted``
    ids that hash lowest are used, which bounds what is broadcast. The corpus
    side counts every document. One is added to each count.
    """
    ids = (trusted.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
           .select(F.col("doc_id").alias("_trusted")))
    marked = (docs.select("doc_id", words_of("text", SPACE).alias("words"))
              .join(F.broadcast(ids), F.col("doc_id") == F.col("_trusted"), "left")
              .select("words", F.col("_trusted").isNotNull().cast("long").alias("trusted")))
    counts = stored(_features(marked).groupBy("bucket")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("trusted").alias("t")), "bucket_counts")
    total = counts.agg(F.sum("n").alias("all_n"), F.sum("t").alias("all_t"))
    return counts.crossJoin(F.broadcast(total)).select("bucket", (
        F.log((F.col("t") + 1) / (F.col("all_t") + BUCKETS)) - F.log((F.col("n") + 1) / (F.col("all_n") + BUCKETS))
    ).alias("weight"))


def likelihood_ratios(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``doc_id, text_hash, score`` of every document with a word."""
    return (_features(keyed(docs, words_of("text", SPACE).alias("words")))
            .join(F.broadcast(weights), "bucket")
            .groupBy("doc_id", "text_hash").agg(F.avg("weight").alias("score")))


def _dup_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(TOKEN))
    return F.size(lines) - F.size(F.array_distinct(lines))


def base_measures(docs: DataFrame) -> DataFrame:
    """Keyed rows with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``.

    A null text counts as empty. ``n_repeat_words`` counts the words inside
    three-word windows that occur at least twice in the text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = keyed(docs, words_of("text", SPACE).alias("words"),
                 (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).alias("n_symbols"),
                 _dup_lines(text).alias("n_dup_lines"))
    rows = rows.withColumn("grams", F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))))
    # Equal windows are neighbours once sorted; texts without any skip the sort.
    rows = rows.withColumn("ranked", F.when(
        F.size(F.array_distinct("grams")) < F.size("grams"),
        F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))))
    twice = F.filter("ranked", lambda x, k: (x["g"] == F.get("ranked", k - 1)["g"])
                     | (x["g"] == F.get("ranked", k + 1)["g"]))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    measured = rows.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
                           F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                           F.col("n_symbols").cast("long"), F.col("n_dup_lines").cast("long"),
                           F.when(F.col("ranked").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"))
    # Written, since a filter pushed into these array functions would split the text again for every word.
    return stored(measured, "base_measures").withColumn(
        "base_failed", (n_words < 50) | (100 * repeated > 50 * n_words))


def judge_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The base measures of each row with its ``score`` and ``kept``.

    Kept are documents that pass the base rules and score ``threshold`` or
    more. Rows equal in id and text get equal results.
    """
    scores = likelihood_ratios(docs, bucket_weights(docs, trusted))
    return (join_rows(base_measures(docs), scores, "left")
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("score", F.lit(float("-inf"))) >= threshold)))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids labelled as of good quality and not toxic."""
    return labels.filter((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id")


def judge_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures, score and verdict of every document."""
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    return judge_documents(docs, trusted_ids(labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
