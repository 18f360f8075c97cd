"""Find benchmark passages in documents by a prefix-filtered join on exact word windows.

An item is cut into windows of 13 words (a shorter item is one window). A
window can only occur where all its three-word shingles do, so the rarest of
them is the whole prefix that has to be joined. Documents are first reduced to
the positions whose shingle hashes to a prefix shingle's bucket; each position
carries the words around it, is joined with the windows of its shingle, and is
checked by position and length and then word for word. All steps are DataFrame
functions, and whole texts are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import LOWER, NOT_ALNUM, UPPER, join_rows, keyed, words_of
from salesmart.session import stored

WINDOW = 13
SHINGLE = 3
#: Shingle hashes that the first filter tells apart; its table never has more rows.
FILTER_BUCKETS = 1 << 18


def _bucket(key: Column) -> Column:
    return F.pmod(key, F.lit(FILTER_BUCKETS))


def _shingles(rows: DataFrame, words: str, widths: list[int]) -> DataFrame:
    """Add a row per position ``at`` and width with the shingle's hash ``key``.

    The hash folds case beyond A-Z too, so it finds more than equal shingles;
    the exact check comes later.
    """
    def key(width: int) -> Column:
        parts = [F.upper("word"), *(F.upper(F.get(words, F.col("at") + i)) for i in range(1, width))]
        return F.when(F.col("at") + width <= F.size(words), F.xxhash64(F.lit(width), *parts))
    spots = rows.select("*", F.posexplode(words).alias("at", "word"))
    keys = [key(w) for w in widths]
    spots = spots.withColumn("key", keys[0]) if len(keys) == 1 else spots.withColumn("key", F.explode(F.array(*keys)))
    return spots.filter(F.col("key").isNotNull()).drop("word")


def _item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``window, items``: every distinct window of lower-cased words with the ids of the items that hold it."""
    words = (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                              words_of(F.translate("text", UPPER, LOWER), NOT_ALNUM).alias("words"))
             .filter(F.size("words") > 0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), size).alias("window"))
            .agg(F.collect_set("item_id").alias("items")))


def _known(spots: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``spots`` whose key may be in ``keys``; the broadcast side has at most ``FILTER_BUCKETS`` rows."""
    buckets = keys.select(_bucket(F.col("key")).alias("_bucket")).distinct()
    return spots.join(F.broadcast(buckets), _bucket(F.col("key")) == F.col("_bucket")).drop("_bucket")


def _with_prefix(windows: DataFrame, docs: DataFrame, widths: list[int]) -> DataFrame:
    """Add the hash ``key`` and the place ``at`` of each window's rarest shingle in the corpus."""
    width = F.least(F.size("window"), F.lit(SHINGLE))
    spots = stored(reduce(DataFrame.unionByName, (
        _shingles(windows.select("window").filter(width == w), "window", [w]) for w in widths)), "benchmark_shingles")
    seen = _known(_shingles(docs.select(words_of("text", NOT_ALNUM).alias("words")), "words", widths).select("key"), spots)
    # Counting first combines a frequent shingle's rows before they are shuffled.
    counts = stored(seen.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
                    .join(spots.select("key").distinct(), "key", "left_semi"), "benchmark_shingle_counts")
    rarest = (spots.join(counts, "key", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "at")).alias("rarest")))
    return windows.join(rarest, "window").select("window", "items", "rarest.key", F.col("rarest.at").alias("place"))


def _occurrences(docs: DataFrame, windows: DataFrame, size: int, widths: list[int]) -> DataFrame:
    """Keyed rows with ``start, length, items`` for every place where a window occurs."""
    near = F.greatest(F.col("at") - size + 1, F.lit(0))
    spots = (_known(_shingles(keyed(docs, words_of("text", NOT_ALNUM).alias("words")), "words", widths), windows)
             .select("doc_id", "text_hash", "key", "at", near.alias("from"),
                     F.slice("words", near + 1, 2 * size - 1).alias("around")))
    start, length = F.col("at") - F.col("place"), F.size("window")
    offset = start - F.col("from")
    found = F.slice("around", F.greatest(offset, F.lit(0)) + 1, length)
    return (spots.join(windows, "key")
            .filter((start >= 0) & (offset + length <= F.size("around")))
            .filter(F.translate(F.array_join(found, " "), UPPER, LOWER) == F.array_join("window", " "))
            .select("doc_id", "text_hash", start.alias("start"), length.alias("length"), "items"))


def _covered(spans: Column) -> Column:
    """Number of positions inside any of the sorted ``(start, length)`` spans."""
    def add(total, span):
        end = span["start"] + span["length"]
        return F.struct((total["n"] + F.greatest(end - F.greatest(total["end"], span["start"]), F.lit(0))).alias("n"),
                        F.greatest(total["end"], end).alias("end"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda x: x["n"])


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Keyed rows with ``n_words, n_hit, items, contaminated`` for every document.

    ``n_hit`` counts words inside any occurrence of an item's window and
    ``items`` lists those items, sorted as text. A document is contaminated
    when at least a twentieth of its words are hit. A null text has no words;
    items without words never match. Items of equal text are all listed.
    """
    windows = stored(_item_windows(benchmark, size), "benchmark_windows")
    # Only items of one or two words add a width below three.
    widths = sorted(r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect())
    widths = widths or [SHINGLE]
    windows = stored(_with_prefix(windows, docs, widths), "windows_by_shingle")
    hits = (_occurrences(docs, windows, size, widths).groupBy("doc_id", "text_hash")
            .agg(_covered(F.sort_array(F.collect_set(F.struct("start", "length")))).cast("long").alias("n_hit"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    none = F.array().cast("array<string>")
    return (join_rows(keyed(docs, F.size(words_of("text", NOT_ALNUM)).cast("long").alias("n_words")), hits, "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0))).withColumn("items", F.coalesce("items", none))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def contaminated_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found."""
    found = contaminated_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                   spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
