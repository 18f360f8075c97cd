"""Trace rare spellings to the common word that they differ from by one letter.

Every word's possible edits are generated, but few are words themselves. So
they are first looked up in broadcast Bloom filters, one for each word length,
and only those that may be words are shuffled and joined with the vocabulary,
which sorts out the errors of the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import LOWER, UPPER
from salesmart.session import stored

#: Shortest words, in characters, and their fewest occurrences.
MIN_LENGTH, MIN_COUNT = 7, 2
#: A word's form occurs at least this many times as often.
RATIO = 10
#: Filter bits per word, and in all filters together. A larger vocabulary is looked up in parts, one after another.
WORD_BITS, FILTER_BITS = 32, 1 << 29
#: Words whose edits are generated together, and characters that these may have.
BATCH, BATCH_CHARS = 4096, 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass(frozen=True)
class Layout:
    """Where the filter of each word length lies in one array of 64-bit blocks."""

    offsets: dict[int, int]
    blocks: dict[int, int]
    parts: int

    @classmethod
    def of(cls, counts: dict[int, int]) -> Layout:
        parts = -(-sum(counts.values()) * WORD_BITS // FILTER_BITS) or 1
        blocks = {length: max(n * WORD_BITS // 64 // parts, 64) for length, n in sorted(counts.items())}
        ends = np.cumsum([0, *blocks.values()]).tolist()
        return cls(dict(zip(blocks, ends)), blocks, parts)

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The part, the block and the bits for words of one length, given their polynomial hashes."""
        x = _mix(hashes)
        block = ((x >> np.uint64(32)) * np.uint64(self.blocks[length])) >> np.uint64(32)
        bits = np.zeros(x.shape, np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << ((x >> np.uint64(shift)) & np.uint64(63))
        part = (x >> np.uint64(24) & np.uint64(0xFF)) % np.uint64(self.parts) if self.parts > 1 else np.zeros(1, np.uint64)
        return part, block.astype(np.int64) + self.offsets[length], bits


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words of equal length, their places in ``words`` and a row of code points each."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        step = max(BATCH_CHARS // int(length), 1)
        for at in range(0, len(same), step):
            rows = same[at:at + step]
            points = "".join(texts[i] for i in rows).encode("utf-32-le")
            yield rows, np.frombuffer(points, np.uint32).reshape(len(rows), length)


def _edits(points: np.ndarray, letters: np.ndarray, layout: Layout, table: np.ndarray, part: int) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Rows and edits that may be words: a letter left out, or replaced by a later one of ``letters``.

    Every two near words are met once so, from the longer or the smaller one.
    """
    n, length = points.shape
    power = _powers(length)
    terms = _mix(points.astype(np.uint64) + np.uint64(1)) * power
    whole = terms.sum(axis=1, dtype=np.uint64)
    letter_terms = _mix(letters.astype(np.uint64) + np.uint64(1))

    def known(hashes: np.ndarray, size: int) -> np.ndarray:
        at, block, bits = layout.places(hashes, size)
        return ((table[block] & bits) == bits) & (at == np.uint64(part))

    def texts(rows: np.ndarray) -> list[str]:
        return np.ascontiguousarray(rows).view(f"<U{rows.shape[1]}").ravel().tolist() if len(rows) else []

    before = np.zeros(n, np.uint64)
    for i in range(length):
        if length - 1 in layout.blocks:
            shorter = before + (whole - before - terms[:, i]) * np.uint64(_INVERSE)
            found = known(shorter, length - 1)
            if i:
                # Leaving out either of two equal letters gives the same word.
                found &= points[:, i] != points[:, i - 1]
            rows = np.flatnonzero(found)
            yield rows, texts(np.delete(points[rows], i, axis=1))
        before = before + terms[:, i]
        row, letter = np.nonzero(points[:, i, None] < letters)
        other = whole[row] - terms[row, i] + letter_terms[letter] * power[i]
        found = known(other, length)
        edited = points[row[found]]
        edited[:, i] = letters[letter[found]]
        yield row[found], texts(edited)


def _filters(vocabulary: DataFrame, layout: Layout, part: int) -> np.ndarray:
    """The blocks of all filters for one part of the vocabulary."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, points in _by_length(batch.column("word")):
                hashes = (_mix(points.astype(np.uint64) + np.uint64(1)) * _powers(points.shape[1])).sum(axis=1, dtype=np.uint64)
                at, block, bits = layout.places(hashes, points.shape[1])
                mine = np.broadcast_to(at == np.uint64(part), block.shape)
                yield pa.RecordBatch.from_arrays([pa.array(block[mine]), pa.array(bits[mine].view(np.int64))], names=["block", "bits"])

    marked = (vocabulary.select("word").mapInArrow(mark, "block long, bits long")
              .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(sum(layout.blocks.values()), np.uint64)
    table[marked.column("block").to_numpy()] = marked.column("bits").to_numpy().view(np.uint64)
    return table


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``a, b, n_a, n_b``: each two words of ``vocabulary`` (``word, n``) that differ by one inserted, deleted or replaced letter, once."""
    spark = vocabulary.sparkSession
    counts = {r.size: r["count"] for r in vocabulary.groupBy(F.length("word").alias("size")).count().collect()}
    used = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    letters = np.array(sorted(ord(r.letter) for r in used if r.letter), np.uint32)
    layout, found = Layout.of(counts), []
    for part in range(layout.parts):
        table = spark.sparkContext.broadcast(_filters(vocabulary, layout, part))

        def probe(batches: Iterator[pa.RecordBatch], table=table, part=part) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, BATCH):
                    piece = batch.slice(start, BATCH)
                    for rows, points in _by_length(piece.column("word")):
                        for row, edits in _edits(points, letters, layout, table.value, part):
                            if edits:
                                own = piece.take(pa.array(rows[row]))
                                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(edits, pa.string())], names=["a", "n_a", "edit"])

        found.append(vocabulary.select("word", "n").mapInArrow(probe, "a string, n_a long, edit string"))
    edits = stored(reduce(DataFrame.unionByName, found), "possible_spellings")
    return edits.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("n_b")), F.col("edit") == F.col("b")).drop("edit")


def _roots(forms: DataFrame) -> DataFrame:
    """``_word, root`` for each ``word`` with a ``form``: the last word that forms lead to.

    Each step doubles the way; a form is ten times as frequent, so ways are short.
    """
    roots = stored(forms.select(F.col("word").alias("_word"), F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = roots.select(F.col("_word").alias("_from"), F.col("root").alias("_to"))
        step = stored(roots.join(onward, F.col("root") == F.col("_from"), "left")
                      .select("_word", F.coalesce("_to", "root").alias("root"), F.col("_to").isNotNull().alias("moved")), "spelling_roots")
        if step.filter("moved").isEmpty():
            return roots
        roots = step.drop("moved")


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of Latin letters of the whole texts, with A-Z lower-cased; none for a null text."""
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.split(text, r"[^a-z\x{C0}-\x{FF}]+")).alias("word")).filter("word <> ''")


def spelling_forms(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct ``word`` of ``words`` that is long and frequent enough.

    ``n`` counts its rows, ``n_near`` the words one letter away. ``form`` is the
    most frequent of those (of equals, the first by code points) if it occurs
    ten times as often, ``form_n`` its count, and ``root`` where forms lead to
    in the end: the word itself if it has none. Null words don't count.
    """
    vocabulary = stored(words.filter(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                        .filter(F.col("n") >= MIN_COUNT), "vocabulary")
    pairs = stored(near_words(vocabulary), "near_words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b")))
    best = F.min(F.when(F.col("n_b") >= RATIO * F.col("n_a"), F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word"))))
    near = stored(both.groupBy(F.col("a").alias("_word")).agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")), "spelling_forms")
    roots = _roots(near.filter("best is not null").select(F.col("_word").alias("word"), F.col("best.word").alias("form")))
    known = stored(vocabulary.join(near, F.col("word") == F.col("_word"), "left").drop("_word"), "words_with_forms")
    return (known.join(roots, F.col("word") == F.col("_word"), "left")
            .select("word", F.col("best.word").alias("form"), F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.n")).alias("form_n")))
