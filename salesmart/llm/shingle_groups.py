"""Group documents whose sets of four-word shingles are at least 80 % alike.

Each distinct set gets a SuperMinHash signature (Ertl, 2017): every shingle
brings its own permutation of the places, so that it holds rank 0 at one
place, rank 1 at another, and so on. Ranks are worked off in order, and a text
is done as soon as each place has its smallest value. Bands of equal values
bring sets together. These meetings only propose families: within a family the
whole sets are compared, and the links found are joined by union-find.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import LOWER, UPPER, maybe_in
from salesmart.operators.graph import connected_components
from salesmart.session import stored

SHINGLE = 4
#: Smallest similarity of linked sets, in hundredths.
PERCENT = 80
#: Two sets at the threshold share none of the bands with a chance of 1 in 10,000.
BANDS, BAND_SIZE = 50, 8
#: Places of a signature: a prime, as lines modulo a prime are pairwise independent permutations.
PLACES = 401
#: Texts whose signatures are built together.
BATCH = 500
#: Sets of a family that are compared with each other in one task, and the shingles that they may have in all.
BLOCK, BLOCK_SHINGLES = 500, 400_000
#: Members of a large family that every one of its blocks holds, so that their links join the blocks.
PIVOTS = 16
#: Shingles compared in one step.
COLUMNS = 2048


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, one text after another, and where each text's begin and end.

    ``texts`` are lower-cased. Words are parted by ASCII white space. A text of
    fewer than four words is one shingle; one without words has none.
    """
    words = pc.split_pattern_regex(texts, r"[\x20\x09-\x0D]+")
    flat = words.flatten().dictionary_encode()
    names = flat.dictionary.to_pylist()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in names], np.uint64)
    codes = flat.indices.to_numpy()
    is_word = np.array([w != "" for w in names], bool)[codes] if len(names) else np.zeros(0, bool)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
    sizes = np.bincount(owner[is_word], minlength=len(texts))
    word = np.concatenate([hashes[codes[is_word]], np.zeros(SHINGLE, np.uint64)])
    begin = np.cumsum(sizes) - sizes
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    starts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(owner)) + (begin - starts)[owner]
    left = (begin + sizes)[owner] - at
    out = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        out = _mix(out * np.uint64(31) + np.where(k < left, word[at + k], np.uint64(k)))
    order = np.lexsort((out, owner))
    owner, out = owner[order], out[order]
    fresh = np.ones(len(out), bool)
    fresh[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures, ``PLACES`` values each, of the non-empty sets between ``bounds``.

    A value is the smallest rank that any shingle has at the place, with
    random bits below it that part shingles of one rank.
    """
    n = len(bounds) - 1
    out = np.full(n * PLACES, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    step = (hashes % np.uint64(PLACES - 1) + np.uint64(1)).astype(np.int64)
    place = (_mix(hashes) % np.uint64(PLACES)).astype(np.int64)
    open_sets = np.arange(n)
    for rank in range(PLACES):
        value = (np.uint64(rank) << np.uint64(48)) | (_mix(hashes + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(16))
        np.minimum.at(out, owner * PLACES + place, value)
        # A later rank can't lower a value, so a text with a value at every place is done.
        open_sets = open_sets[(out.reshape(n, PLACES)[open_sets] == np.iinfo(np.uint64).max).any(axis=1)]
        if not len(open_sets):
            break
        is_open = np.zeros(n, bool)
        is_open[open_sets] = True
        going = is_open[owner]
        hashes, owner, step = hashes[going], owner[going], step[going]
        place = (place[going] + step) % PLACES
    return out.reshape(n, PLACES)


def _bands(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    values = signature[:, :BANDS * BAND_SIZE].reshape(len(signature), BANDS, BAND_SIZE)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS))
    for k in range(BAND_SIZE):
        out = _mix(out * np.uint64(31) + values[:, :, k])
    return out.astype(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, set_id, n_shingles, bands`` per document; a set's id is a digest of it, null for an empty set."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                hashes, bounds = shingle_sets(part.column("text"))
                filled = np.flatnonzero(np.diff(bounds))
                bands = _bands(signatures(hashes, np.append(bounds[filled], bounds[-1])))
                set_ids = [hashlib.md5(hashes[a:b].tobytes()).hexdigest() if b > a else None
                           for a, b in zip(bounds[:-1], bounds[1:])]
                ends = np.zeros(part.num_rows + 1, np.int32)
                ends[1:][filled] = BANDS
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_id"), pa.array(set_ids, pa.string()),
                     pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(np.cumsum(ends, dtype=np.int32), pa.array(bands.ravel(), pa.int64()))],
                    names=["doc_id", "text_id", "set_id", "n_shingles", "bands"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", F.md5("text").alias("text_id"), _plain("text").alias("text")).mapInArrow(
        sketch, f"doc_id {doc_type}, text_id string, set_id string, n_shingles long, bands array<long>"), "shingle_sketches")


def _plain(text: str) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _links(hashes: np.ndarray, bounds: np.ndarray, asked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that join what the links between the ``asked`` sets and all sets join."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    distinct, code = np.unique(hashes, return_inverse=True)
    common = np.bincount(code, minlength=len(distinct)) > 1
    column = (np.cumsum(common) - 1)[code]
    kept = common[code]
    owner, column = owner[kept], column[kept]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    rows = np.flatnonzero(asked)
    shared = np.zeros((len(rows), n), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        begin, end = np.searchsorted(column, (at, at + COLUMNS))
        table = np.zeros((n, min(COLUMNS, int(column[-1]) + 1 - at)), np.float32)
        table[owner[begin:end], column[begin:end] - at] = 1
        shared += table[rows] @ table.T
    sizes = np.diff(bounds)
    # Counts are exact: a set has fewer than 2**24 shingles in common with another.
    both = shared.astype(np.int64)
    similar = 100 * both >= PERCENT * (sizes[rows, None] + sizes[None, :] - both)
    root = np.arange(n)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, found in zip(rows, similar):
        for j in np.flatnonzero(found & (root != root[i])):
            a, b = find(int(i)), find(int(j))
            if a != b:
                root[max(a, b)] = min(a, b)
                yield int(i), int(j)


def _compare(dealt: DataFrame, job: str) -> DataFrame:
    """Links (``src, dst``) within each ``family, cell`` of ``dealt``, between ``asked`` rows and all rows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, out = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))), []
        for _, group in groupby(rows, key=lambda r: r[:2]):
            _, _, asked, sets, texts = zip(*group)
            if len(sets) > 1 and any(asked):
                out.extend((sets[i], sets[j]) for i, j in _links(*shingle_sets(pa.array(texts, pa.string())), np.array(asked)))
            if len(out) > 10_000:
                yield _pairs(out)
                out = []
        if out:
            yield _pairs(out)
    return stored(dealt.select("family", "cell", "asked", "set_id", "text").repartition("family", "cell")
                  .sortWithinPartitions("family", "cell").mapInArrow(compare, "src string, dst string"), job)


def _pairs(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], names=["src", "dst"])


def _families(sets: DataFrame) -> DataFrame:
    """``set_id, family, blocks``: sets joined by equal bands, step by step, and how many blocks their family fills."""
    bands = sets.select("set_id", F.explode("bands").alias("band"))
    least = stored(bands.groupBy(F.col("band").alias("_band")).agg(F.min("set_id").alias("dst"), F.count(F.lit(1)).alias("n"))
                   .filter("n > 1"), "shared_bands")
    meetings = (bands.join(least, F.col("band") == F.col("_band")).select(F.col("set_id").alias("src"), "dst")
                .filter("src <> dst").distinct())
    family = connected_components(stored(meetings, "shingle_meetings")).withColumnsRenamed({"node": "_set_id", "component": "family"})
    placed = stored(family.join(sets.select("set_id", "text_id", "n_shingles"), F.col("_set_id") == F.col("set_id"))
                    .drop("_set_id"), "shingle_families")
    blocks = stored(placed.groupBy(F.col("family").alias("_family")).agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")), "family_blocks")
    return stored(placed.join(blocks, F.col("family") == F.col("_family")).drop("_family"), "family_sets")


def _all_links(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Links that join all similar sets of each family.

    First every block of a family is compared in itself, with some members in
    all blocks. That joins most of a family of near copies. What then lies
    outside a family's largest group is compared with the whole family, and
    nothing else can be left: two sets of one group need no comparison.
    """
    wanted = families.select(F.col("text_id").alias("_text_id"), "set_id", "family", "blocks")
    texts = stored(maybe_in(docs.select(F.md5("text").alias("text_id"), _plain("text").alias("text")), "text_id", wanted, "_text_id")
                   .groupBy("text_id").agg(F.first("text").alias("text"))
                   .join(wanted, F.col("text_id") == F.col("_text_id"))
                   .select("family", "blocks", "set_id", "text").sortWithinPartitions("family"), "family_texts")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    drawn = [F.min_by("set_id", F.xxhash64("set_id", F.lit(k))) for k in range(PIVOTS)]
    pivots = stored(families.filter("blocks > 1").groupBy("family").agg(F.array_distinct(F.array(*drawn)).alias("drawn"))
                    .select(F.explode("drawn").alias("_pivot")), "family_pivots")
    dealt = (texts.join(pivots, F.col("set_id") == F.col("_pivot"), "left")
             .withColumn("cell", F.explode(F.when(F.col("_pivot").isNull(), F.array(block)).otherwise(every))))
    links = _compare(dealt.withColumn("asked", F.lit(True)), "links_in_blocks")
    large = texts.filter("blocks > 1")
    if large.isEmpty():
        return links
    groups = connected_components(links).withColumnsRenamed({"node": "_set_id", "component": "group"})
    grouped = stored(large.select("family", "blocks", "set_id").join(groups, F.col("set_id") == F.col("_set_id"), "left")
                     .select("family", "blocks", "set_id", F.coalesce("group", "set_id").alias("group")), "large_families")
    largest = stored(grouped.groupBy("family", "group").agg(F.count(F.lit(1)).alias("n"))
                     .groupBy(F.col("family").alias("_family")).agg(F.max(F.struct("n", "group")).alias("most")), "largest_groups")
    rest = stored(grouped.join(largest, F.col("family") == F.col("_family")).filter("group <> most.group")
                  .select(F.col("set_id").alias("_rest"), F.col("family").alias("_family")), "outside_largest_group")
    counts = stored(rest.groupBy("_family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("slices")), "families_to_finish")
    slot = F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("slices"))
    slots = F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)
    # A cell holds one block of the family and one slice of what is to be compared with it.
    mine = large.join(counts, F.col("family") == F.col("_family")).drop("_family")
    asked = mine.join(rest.select("_rest"), F.col("set_id") == F.col("_rest"), "left_semi")
    cell = lambda b, s: b * F.col("slices") + s
    grid = (mine.withColumn("cell", F.explode(F.transform(slots, lambda s: cell(block, s)))).withColumn("asked", F.lit(False))
            .unionByName(asked.withColumn("cell", F.explode(F.transform(every, lambda b: cell(b, slot))))
                         .withColumn("asked", F.lit(True))))
    return links.unionByName(_compare(grid, "links_across_blocks"))


def shingle_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, and
    ``kept`` marks the rows that have it as their own id. A text without words
    and a null text have no shingles and no links. Rows that are repeated, or
    differ only in case or white space, are linked and all returned. A row
    without ``doc_id`` counts for the links of others, not as smallest.
    """
    rows = _sketches(docs)
    sets = stored(rows.filter("set_id is not null").groupBy("set_id").agg(
        F.min("text_id").alias("text_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.min("doc_id").alias("first")), "shingle_sets")
    links = stored(_all_links(docs, _families(sets)), "shingle_links")
    groups = connected_components(links).withColumnsRenamed({"node": "_set_id", "component": "group"})
    placed = stored(sets.select("set_id", "first").join(groups, F.col("set_id") == F.col("_set_id"), "left")
                    .select("set_id", "first", F.coalesce("group", "set_id").alias("group")), "grouped_sets")
    least = stored(placed.groupBy(F.col("group").alias("_group")).agg(F.min("first").alias("component_id")), "first_documents")
    by_set = stored(placed.join(least, F.col("group") == F.col("_group")).select(F.col("set_id").alias("_set_id"), "component_id"),
                    "set_components")
    component = F.coalesce("component_id", "doc_id")
    return (rows.drop("bands").join(by_set, F.col("set_id") == F.col("_set_id"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))


def shingle_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-copy group of every document by four-word shingles."""
    return shingle_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
