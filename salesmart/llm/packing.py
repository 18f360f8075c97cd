"""Pack tokenized documents into sequences of fixed length with little padding.

Documents longer than a sequence are cut into full pieces and a rest. Piece
lengths fall into width classes, whose histogram feeds the cutting-stock
program in ``cutting_stock``. Each class's pieces are ranked; a piece's rank
tells which use of which pattern takes it, so the assignment needs no search.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.cutting_stock import cut
from salesmart.llm.tokens import coder
from salesmart.operators.ranking import with_global_position
from salesmart.session import stored

LENGTH, END_ID, CLASSES = 4096, 2, 256


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID,
                 keep_ids: bool = True) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, ids``: every document's ids in pieces of at most ``length``.

    A null text is empty and has only ``end_id``. Without ``keep_ids`` the
    column ``ids`` is left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, sizes = coder(tokenizer).encode(part.column("text"), end_id)
                per_doc = -(-sizes // length)
                doc = np.repeat(np.arange(len(sizes)), per_doc)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)) * length
                count = np.minimum(sizes[doc] - start, length)
                begin = (np.cumsum(sizes) - sizes)[doc] + start
                little = ids.astype("<u4", copy=False)
                sums = [zlib.crc32(little[b:b + n]) for b, n in zip(begin, count)]
                columns = [part.column("doc_id").take(pa.array(doc)), start, count, sums, sizes[doc]]
                if keep_ids:  # pieces lie one after another
                    columns.append(pa.ListArray.from_arrays(np.append(begin, len(ids)).astype(np.int32),
                                                            ids.astype(np.int32)))
                types = [None, *[pa.int64()] * 4, None]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][:len(columns)])

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def assign_sequences(pieces: DataFrame, length: int = LENGTH, classes: int = CLASSES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 to ``length``.

    The driver sees one count per width class. ``pieces`` must be stable when
    read twice, such as a written table. Equal pieces are interchangeable.
    """
    unit = length // classes
    width = F.ceil(F.col("length") / unit).cast("int")
    found = {r["width"]: r["count"] for r in pieces.groupBy(width.alias("width")).count().collect()}
    widths = np.array(sorted(found), np.int64)
    demand = np.array([found[w] for w in widths.tolist()], np.int64)
    patterns = cut(widths, demand, classes)
    times = np.array([t for t, _ in patterns], np.int64)
    first_sequence = np.cumsum(times) - times
    class_start = dict(zip(widths.tolist(), (np.cumsum(demand) - demand).tolist()))
    lanes = {}  # per width: where each pattern's share of the ranks begins, pieces per use, first sequence
    for k, w in enumerate(widths.tolist()):
        uses = [(int(t * p[k]), int(p[k]), int(s)) for (t, p), s in zip(patterns, first_sequence) if p[k]]
        share, each, base = (np.array(x, np.int64) for x in zip(*uses))
        lanes[w] = np.cumsum(share) - share, each, base

    @F.pandas_udf("long")
    def sequence(width: pd.Series, position: pd.Series) -> pd.Series:
        out = np.zeros(len(width), np.int64)
        for w in width.unique().tolist():
            mine = (width == w).to_numpy()
            begins, each, base = lanes[w]
            rank = position[mine].to_numpy() - class_start[w]
            lane = np.searchsorted(begins, rank, side="right") - 1
            out[mine] = base[lane] + (rank - begins[lane]) // each[lane]
        return pd.Series(out)

    order = ["doc_id", "start", "ids_crc32"]
    placed = (with_global_position(pieces.withColumn("_width", width), [F.col("_width"), *map(F.col, order)], "_position")
              .withColumn("sequence_id", sequence("_width", "_position")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_position").rowsBetween(
        Window.unboundedPreceding, -1)
    return (placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .drop("_width", "_position"))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Where every piece of every document lies: one row per piece, without the ids themselves."""
    return assign_sequences(stored(token_pieces(docs, tokenizer, length, keep_ids=False), "token_pieces"), length)


def default_tokenizer() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
