"""Group near copies: texts whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

The chosen-path join: each distinct text gets a min-hash signature. In several
runs, texts are split again and again by randomly chosen signature values, so
that similar texts stay together along some path. A bucket that is small enough
is compared pair by pair. A larger one is compared in blocks that all hold the
bucket's pivots; texts that join a pivot's family are settled, the others are
split further. Half of the runs tells how much the other half missed, and runs
are added until the estimated recall meets its target.

These estimates only form families, wider than the threshold asks. A large
family is parted again by its rare shingles, so that texts which only share a
template are not compared. Within a part, every pair is then compared on the
shingles themselves, block by block; each text's similar texts are counted
there, so no list of all pairs is ever written.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import keyed, maybe_in
from salesmart.operators.graph import connected_components
from salesmart.session import stored

SHINGLE, SIMILARITY = 5, 0.8
#: Signature values per text; the standard error of a similarity near 0.8 is 0.035.
VALUES = 128
#: Splits before texts are first brought together: chance meetings, which grow with the corpus, are rare after two.
FIRST_STEPS = 2
#: Runs made at once. A pair at the threshold meets in one run with a chance near 0.7.
RUNS = 8
#: Share of texts with a similar one that must have met it; runs are repeated until the estimate is this high.
RECALL = 0.999
#: Texts join a family from this far below the threshold, so that an error of the estimate parts no similar texts.
DOUBT = 0.1
#: Texts compared pair by pair; pivots in a larger bucket.
BLOCK, PIVOTS = 200, 16
#: Texts of a family that are compared on their shingles with as many others at once, and shingles per step of that.
FAMILY_BLOCK, COLUMNS = 1000, 2048
#: Blocks of a family that are compared directly; beyond, copying each text once per block costs more than parting them.
DIRECT_BLOCKS = 4

log = logging.getLogger("salesmart")

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1 << 31, size=VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(1 << 32, size=VALUES, dtype=np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles, one text after another, and where each text's begin.

    Words are parted by white space, lower-cased, without punctuation at their
    ends. A text of fewer than five words is one shingle, and so is a text
    without words.
    """
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    distinct = words.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w.strip(".,;:!?\"'()[]") or w) for w in distinct.dictionary.to_pylist()],
                      np.uint64)
    flat = np.concatenate([hashes[distinct.indices.to_numpy()], np.zeros(SHINGLE, np.uint64)])
    sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - SHINGLE + 1, 1)
    starts = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(begin - starts, counts)
    out = np.zeros(len(at), np.uint64)
    left = np.repeat(begin + sizes, counts)
    for k in range(SHINGLE):
        out = _mix(out * np.uint64(31) + np.where(at + k < left, flat[np.minimum(at + k, len(flat) - 1)], np.uint64(k)))
    return out, starts


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of ``VALUES`` 16-bit min-hashes per text."""
    hashes, starts = shingles(texts)
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(texts), VALUES), np.uint16)
    for k in range(VALUES):
        least = np.minimum.reduceat(small * _FACTORS[k] + _OFFSETS[k], starts)
        out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def _children(paths: np.ndarray, signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split once: for each way down, the row it starts from and the new path.

    A bucket is split by one signature place or by two, ``1 / SIMILARITY`` on
    average, so that a pair at the threshold keeps one common way down. The path
    alone decides which places, so all members agree. At least one is always
    drawn: otherwise whole runs would end for every text at once. The lowest
    bit of a path stays: it tells which half of the runs it belongs to.
    """
    paths = paths.astype(np.uint64)
    draw = _mix(_mix(paths + np.uint64(0x9E3779B97F4A7C15)))
    one = draw % np.uint64(VALUES)
    other = (one + np.uint64(1) + (draw >> np.uint64(8)) % np.uint64(VALUES - 1)) % np.uint64(VALUES)
    again = np.flatnonzero((draw >> np.uint64(32)) < np.uint64(int((1 / SIMILARITY - 1) * 2**32)))
    row, place = np.concatenate([np.arange(len(paths)), again]), np.concatenate([one, other[again]]).astype(np.int64)
    order = np.argsort(row, kind="stable")
    row, place = row[order], place[order]
    down = _mix(paths[row] + (place.astype(np.uint64) << np.uint64(16)) + np.uint64(1 << 40))
    down = _mix(down + signature[row, place])
    return row, (down ^ ((down ^ paths[row]) & np.uint64(1))).astype(np.int64)


def _path_lists(paths: np.ndarray, signature: np.ndarray, steps: int) -> pa.Array:
    """For each signature, every path that lies ``steps`` below ``paths``, which all start from."""
    row = np.repeat(np.arange(len(signature)), len(paths))
    at = np.tile(paths, len(signature))
    for _ in range(steps):
        parent, at = _children(at, signature[row])
        row = row[parent]
    ends = np.searchsorted(row, np.arange(len(signature) + 1))
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(at, pa.int64()))


def _joins(similar: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that join whatever the true cells of a symmetric matrix join, each new member with its group's first."""
    fresh = similar.any(axis=1)
    while fresh.any():
        first = int(fresh.argmax())
        fresh[first] = False
        reached = np.array([first])
        while len(reached):
            reached = np.flatnonzero(similar[reached].any(axis=0) & fresh)
            fresh[reached] = False
            yield from ((first, int(i)) for i in reached)


def _first_paths(docs: DataFrame) -> DataFrame:
    """``node, signature, paths`` of each distinct text; ``node`` is its MD5 digest."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                signature = signatures(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array([s.tobytes() for s in signature], pa.binary()),
                     _path_lists(np.arange(RUNS), signature, FIRST_STEPS)], names=["node", "signature", "paths"])

    text = F.coalesce("text", F.lit(""))
    return stored(docs.select(F.md5(text).alias("node"), text.alias("text"))
                  .mapInArrow(sketch, "node string, signature binary, paths array<long>")
                  .groupBy("node").agg(F.first("signature").alias("signature"), F.first("paths").alias("paths")),
                  "text_signatures")


def _compare(rows: DataFrame) -> DataFrame:
    """Links (``a, b``) that join families within buckets, and texts to split further (``a, path``, null ``b``).

    ``near`` tells whether ``b`` met a text that seems similar enough itself.

    ``rows`` has ``path, node, signature``; only buckets of two or more count.
    """
    sizes = stored(rows.groupBy(F.col("path").alias("_path")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1"),
                   "bucket_sizes")
    draw = F.pmod(F.xxhash64("path", "node"), F.lit(1 << 30)) / (1 << 30)
    blocks = F.ceil(F.col("n") / BLOCK)
    members = (rows.join(sizes, F.col("path") == F.col("_path"))
               .withColumn("pivot", (F.col("n") > BLOCK) & (draw < F.lit(PIVOTS) / F.col("n")))
               .withColumn("block", F.explode(F.when(F.col("pivot"), F.sequence(F.lit(0), blocks - 1)).otherwise(
                   F.array(F.pmod(F.xxhash64("node", "path", F.lit(1)), blocks))))))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for (path, block), group in groupby(rows, key=lambda r: r[:2]):
            _, _, whole, pivot, nodes, raw = zip(*group)
            signature = np.frombuffer(b"".join(raw), np.uint16).reshape(-1, VALUES)
            similar = np.stack([(signature == s).mean(axis=1) for s in signature])
            root = np.arange(len(nodes))
            np.fill_diagonal(similar, 0)
            for i, j in _joins(similar >= SIMILARITY - DOUBT):
                out.append((path, nodes[i], nodes[j], bool(similar[j].max() >= SIMILARITY)))
                root[j] = i
            if whole[0] > BLOCK:
                settled = np.isin(root, root[np.array(pivot)])
                out.extend((path, node, None, False) for node, done in zip(nodes, settled) if not done)
            if len(out) > 10_000:
                yield _link_batch(out)
                out = []
        if out:
            yield _link_batch(out)

    return stored(members.select("path", "block", "n", "pivot", "node", "signature")
                  .repartition("path", "block").sortWithinPartitions("path", "block", "node")
                  .mapInArrow(links, "path long, a string, b string, near boolean"), "bucket_links")


def _link_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"path": pa.int64(), "a": pa.string(), "b": pa.string(), "near": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))


def _split(rows: DataFrame) -> DataFrame:
    """One step down for ``path, node, signature`` rows."""
    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = b"".join(batch.column("signature").to_pylist())
            row, path = _children(batch.column("path").to_numpy(), np.frombuffer(raw, np.uint16).reshape(-1, VALUES))
            yield pa.RecordBatch.from_arrays([pa.array(path), *(batch.column(c).take(pa.array(row))
                                                                for c in ("node", "signature"))],
                                             names=["path", "node", "signature"])
    return rows.select("path", "node", "signature").mapInArrow(children, "path long, node string, signature binary")


def _similar(texts: pa.Array, cut: int) -> np.ndarray:
    """Which texts have similar enough shingle sets: all with all, or only those before ``cut`` with those from it on."""
    hashes, starts = shingles(texts)
    n = len(texts)
    distinct, code = np.unique(hashes, return_inverse=True)
    held = np.unique(np.repeat(np.arange(n), np.diff(starts, append=len(hashes))) * len(distinct) + code)
    owner, code = np.divmod(held, len(distinct))
    sizes, holders = np.bincount(owner, minlength=n), np.bincount(code)
    common = holders[code] > 1
    column = (np.cumsum(holders > 1) - 1)[code[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[common][order], column[order]
    left, right = (slice(0, cut), slice(cut, n)) if cut else (slice(0, n), slice(0, n))
    shared = np.zeros((left.stop, n - right.start), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        begin, end = np.searchsorted(column, (at, at + COLUMNS))
        table = np.zeros((n, min(COLUMNS, int(column[-1]) + 1 - at)), np.float32)
        table[owner[begin:end], column[begin:end] - at] = 1
        shared += table[left] @ table[right].T
    out = np.zeros((n, n), bool)
    out[left, right] = shared >= SIMILARITY * (sizes[left, None] + sizes[None, right] - shared.astype(np.float64))
    out |= out.T
    np.fill_diagonal(out, False)
    return out


def _placed(families: DataFrame) -> DataFrame:
    """``_node, component, blocks``: every member with the number of blocks that its family (``node, component``) fills."""
    sizes = stored(families.groupBy(F.col("component").alias("_component")).agg(F.count(F.lit(1)).alias("size")),
                   "family_sizes")
    return stored(families.join(sizes, F.col("component") == F.col("_component"))
                  .select(F.col("node").alias("_node"), "component", F.ceil(F.col("size") / FAMILY_BLOCK).alias("blocks")),
                  "family_members")


def _parts(texts: DataFrame) -> DataFrame:
    """``node, component``: families (``component, node, text``) in parts, with every two similar texts in one part.

    With a family's shingles in order, rarest first, two similar texts share one
    among the first fifth of each. Texts that share one there are joined, step
    by step. A text that shares none has no similar text and is left out.
    """
    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                hashes, starts = shingles(part.column("text"))
                held = pa.ListArray.from_arrays(pa.array(np.append(starts, len(hashes)), pa.int32()),
                                                pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("component"), part.column("node"), held],
                                                 names=["component", "node", "held"])

    sets = stored(texts.select("component", "node", "text")
                  .mapInArrow(spell_out, "component string, node string, held array<long>")
                  .withColumn("held", F.array_distinct("held")), "family_shingles")
    each = sets.select("component", "node", F.explode("held").alias("shingle"))
    shared = stored(each.groupBy(F.col("component").alias("_component"), F.col("shingle").alias("_shingle"))
                    .agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "family_shingle_counts")
    ranked = (each.join(shared, (F.col("component") == F.col("_component")) & (F.col("shingle") == F.col("_shingle")), "left")
              .groupBy("component", "node")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle"))).alias("ranked")))
    size = F.size("ranked")
    rare = stored(ranked.select("component", "node", F.explode(F.slice(
        "ranked", F.lit(1), size - F.ceil(size * F.lit(SIMILARITY)).cast("int") + 1)).alias("rare"))
        .filter("rare.n > 1").select("component", "node", "rare.shingle"), "rare_shingles")
    first = stored(rare.groupBy(F.col("component").alias("_component"), F.col("shingle").alias("_shingle"))
                   .agg(F.min("node").alias("dst")), "rare_shingle_firsts")
    joins = (rare.join(first, (F.col("component") == F.col("_component")) & (F.col("shingle") == F.col("_shingle")))
             .select(F.col("node").alias("src"), "dst").filter("src <> dst").distinct())
    return stored(connected_components(stored(joins, "rare_shingle_links")), "family_parts")


def _within_families(docs: DataFrame, families: DataFrame) -> DataFrame:
    """``a, b, n``: texts with ``n`` similar ones in a part of their family, and a text ``b`` that these join them to.

    A family (``node, component``) is dealt into blocks, and each two blocks
    meet once, so that every pair is compared once and no task has it all.
    """
    wanted = _placed(families)
    text = F.coalesce("text", F.lit(""))
    # Members of a family lie side by side in the files, where they compress well.
    texts = stored(maybe_in(docs.select(F.md5(text).alias("node"), text.alias("text")), "node", wanted, "_node")
                   .groupBy("node").agg(F.first("text").alias("text"))
                   .join(wanted, F.col("node") == F.col("_node")).drop("_node")
                   .sortWithinPartitions("component"), "texts_to_compare")
    large = texts.filter(F.col("blocks") > DIRECT_BLOCKS)
    if not large.isEmpty():
        parted = stored(large.select("node", "text").join(_placed(_parts(large)), F.col("node") == F.col("_node"))
                        .drop("_node").sortWithinPartitions("component"), "texts_to_compare")
        texts = texts.filter(F.col("blocks") <= DIRECT_BLOCKS).unionByName(parted)
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                      lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    dealt = (texts.withColumn("block", block).withColumn("met", F.explode(met))
             .select("component", "met.i", "met.j", "block", "node", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for (_, i, j), group in groupby(rows, key=lambda r: r[:3]):
            _, _, _, blocks, nodes, texts = zip(*group)
            cut = blocks.count(i) if i != j else 0
            if i != j and cut in (0, len(nodes)):
                continue
            similar = _similar(pa.array(texts, pa.string()), cut)
            first = np.arange(len(nodes))
            for a, b in _joins(similar):
                first[b] = a
            counts = similar.sum(axis=1)
            out.extend((nodes[k], nodes[first[k]], int(counts[k])) for k in np.flatnonzero(counts))
            if len(out) > 10_000:
                yield _count_batch(out)
                out = []
        if out:
            yield _count_batch(out)

    return stored(dealt.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "block")
                  .mapInArrow(compare, "a string, b string, n long"), "similar_texts")


def _count_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"a": pa.string(), "b": pa.string(), "n": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))


def _other_paths(texts: DataFrame, run: int) -> DataFrame:
    """``node, paths`` of ``RUNS`` further runs, the first of which is number ``run``."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                signature = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), _path_lists(np.arange(run, run + RUNS), signature, FIRST_STEPS)],
                    names=["node", "paths"])
    return stored(texts.select("node", "signature").mapInArrow(walk, "node string, paths array<long>"), "text_paths")


def _meetings(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """``src, dst, half, near``: links between texts that meet somewhere below their ``paths``."""
    narrow = paths.select(F.explode("paths").alias("path"), "node")
    shared = stored(narrow.groupBy(F.col("path").alias("_path")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1"),
                    "shared_paths")
    bodies = texts.select(F.col("node").alias("_node"), "signature")
    rows = stored(narrow.join(shared, F.col("path") == F.col("_path"), "left_semi")
                  .join(bodies, F.col("node") == F.col("_node")).select("path", "node", "signature"), "bucket_members")
    links = None
    while True:
        level = _compare(rows)
        found = level.filter("b is not null").select(F.col("a").alias("src"), F.col("b").alias("dst"),
                                                     F.pmod("path", F.lit(2)).alias("half"), "near")
        links = found if links is None else links.unionByName(found)
        open_ends = level.filter("b is null").select("path", F.col("a").alias("node"))
        if open_ends.isEmpty():
            return links
        rows = stored(_split(open_ends.join(bodies, F.col("node") == F.col("_node")).drop("_node")), "bucket_members")


def _recall(links: DataFrame) -> float:
    """Estimated share of texts with a similar one that met one.

    What one half of the runs found and the other found too is the recall of
    either half; a text is missed if both halves miss it.
    """
    seen = links.filter("near").groupBy("dst").agg(F.min("half").alias("low"), F.max("half").alias("high"))
    both, either = seen.agg(F.count(F.when(F.col("low") != F.col("high"), 1)), F.count(F.lit(1))).first()
    # The halves hold both + either texts together.
    return 1 - (1 - 2 * both / (both + either)) ** 2 if either else 1.0


def similar_texts(docs: DataFrame) -> DataFrame:
    """``a, b, n``: each text ``a`` with similar ones; its ``n`` add up to their number, the ``b`` join it to its group."""
    texts = _first_paths(docs)
    links, runs = _meetings(texts, texts), RUNS
    while (recall := _recall(links)) < RECALL:
        log.info("estimated recall %.4f after %d runs", recall, runs)
        links = links.unionByName(_meetings(texts, _other_paths(texts, runs)))
        runs += RUNS
    log.info("estimated recall %.4f after %d runs", recall, runs)
    pairs = stored(links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "text_links")
    return _within_families(docs, stored(connected_components(pairs), "text_families"))


def near_copies(docs: DataFrame) -> DataFrame:
    """Keyed rows with ``class_id, n_links, is_first`` for every document.

    ``class_id`` is the smallest ``doc_id`` of the group that exact copies and
    similar texts join, step by step. ``n_links`` counts the other texts that
    are similar to the document's text. ``is_first`` marks the group's
    first document by id, then text hash. A null text counts as empty, and all
    texts without words that are equal are copies.
    """
    links = similar_texts(docs)
    rows = stored(keyed(docs, F.md5(F.coalesce("text", F.lit(""))).alias("node")), "document_texts")
    groups = stored(connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "text_groups")
    degree = links.groupBy(F.col("a").alias("_linked")).agg(F.sum("n").alias("n_links"))
    first = (rows.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
             .join(groups.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").drop("_node")
             .withColumn("component", F.coalesce("component", "node")))
    first = stored(first, "text_firsts")
    heads = stored(first.groupBy(F.col("component").alias("_component")).agg(F.min("first").alias("head")), "group_heads")
    by_text = stored(first.join(heads, F.col("component") == F.col("_component"))
                     .join(degree, F.col("node") == F.col("_linked"), "left")
                     .select(F.col("node").alias("_node"), "head", F.coalesce("n_links", F.lit(0)).alias("n_links")),
                     "text_classes")
    return (rows.join(by_text, F.col("node") == F.col("_node"))
            .select("doc_id", "text_hash", F.col("head.doc_id").alias("class_id"), "n_links",
                    F.struct("doc_id", "text_hash").eqNullSafe(F.col("head")).alias("is_first")))


def near_copies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "class_id", "n_links")
