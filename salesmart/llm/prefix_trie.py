"""The tree of shared conversation beginnings: which turns many conversations have in common, and what that saves.

A turn's id is a digest of fixed width, so a conversation is a byte key, and
conversations that begin alike have keys that begin alike. The keys are sorted
over the cluster and cut into blocks; each block becomes an adaptive radix
tree, whose byte depths between turns are no nodes of the result. What a block
counts for a node adds up over blocks: a node counts as new only where the
sorted keys reach it first, and as childless only where they leave it. So only
nodes on the border of two blocks have to be brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.radix_tree import RadixTree, shared_length
from salesmart.session import shared_dir, stored

#: Bytes of a turn's id.
WIDTH = 16
#: Conversations, and bytes of their keys, that one tree holds.
BLOCK, BLOCK_BYTES = 20_000, 1 << 25
#: Bytes of a key that decide which task sorts it. Only conversations with this much in common must share a task.
HEAD = 256 * WIDTH

NODES = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                   ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("saved_chars", pa.int64()), ("ends", pa.string()), ("first_end", pa.int64()),
                   ("node", pa.binary()), ("parent", pa.binary())])
NODE_TYPES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
              "saved_chars long, ends string, first_end long, node binary, parent binary")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def conversation_keys(turns: DataFrame) -> DataFrame:
    """``conv_id, key, sizes``: each conversation's turn ids in order, and the characters of each turn's text.

    Turns go by ``turn``, null first, then role, then id. Only ids and sizes
    are gathered, and they are gathered before the shuffle as far as possible.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("id"),
                    F.length(text).alias("size"))
    held = F.when(~F.col("no_turn"), turn)
    ordered = F.sort_array(F.collect_list(held))
    return (turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.size").alias("sizes")))


def _shared_turns(a: Column, b: Column) -> Column:
    """Turns that two keys have in common; -1 if one is null."""
    n = F.least(F.length(a), F.length(b)) / WIDTH
    turn = lambda key, i: F.substring(key, (i - 1) * WIDTH + 1, F.lit(WIDTH))
    other = F.filter(F.sequence(F.lit(1), n.cast("int")), lambda i: turn(a, i) != turn(b, i))
    return (F.when(a.isNull() | b.isNull(), -1).when(n == 0, 0)
            .otherwise(F.coalesce(F.get(other, F.lit(0)) - 1, n.cast("int"))))


def _tree_rows(keys: list[bytes], ids: list[int], sizes: list, before: int, after: int) -> list[tuple]:
    """The nodes of a block of sorted conversations, as rows of ``NODES``.

    ``before`` and ``after`` are the turns that the first and last of them
    share with their neighbours outside. Nodes up to those depths are parts:
    ``node`` names them, and ``ends`` lists ids. All others are whole.
    """
    tree, count, begin = RadixTree(), len(keys), 0
    for key, group in groupby(keys):
        end = begin + sum(1 for _ in group)
        tree.insert(key, (begin, end))
        begin = end
    names = []
    for key, depth in ((keys[0], before), (keys[-1], after)):
        digest = hashlib.md5()
        names.append([digest.digest()])
        for d in range(depth):
            digest.update(key[d * WIDTH:(d + 1) * WIDTH])
            names[-1].append(digest.digest())

    walked = list(tree.walk())
    n = len(walked)
    low, high, least = [count] * n, [0] * n, [None] * n
    for at in range(n - 1, -1, -1):
        node, above, _ = walked[at]
        if node.value:
            begin, end = node.value
            low[at], high[at] = min(low[at], begin), max(high[at], end)
            first = min(ids[begin:end])
            least[at] = first if least[at] is None else min(least[at], first)
        if above >= 0:
            low[above], high[above] = min(low[above], low[at]), max(high[above], high[at])
            least[above] = least[at] if least[above] is None else min(least[above], least[at])

    def name(at: int, depth: int) -> bytes | None:
        if low[at] == 0 and depth <= before:
            return names[0][depth]
        return names[1][depth] if high[at] == count and depth <= after else None

    # The nearest tree node above that ends a turn, and so is a node of the result.
    ends_turn, turn_above = [False] * n, [-1] * n
    for at, (_, above, end) in enumerate(walked):
        start = walked[above][2] if above >= 0 else -1
        ends_turn[at] = end // WIDTH > start // WIDTH
        turn_above[at] = above if above < 0 or ends_turn[above] else turn_above[above]

    rows, leaves, saved, new = [], [0] * n, [0] * n, [0] * n
    for at in range(n - 1, -1, -1):
        node, above, end = walked[at]
        members = high[at] - low[at]
        if next(node.children(), None) is None:
            leaves[at] = int(not (high[at] == count and after >= end // WIDTH))
        start = walked[above][2] if above >= 0 else -1
        for depth in range(end // WIDTH, start // WIDTH, -1):
            size = int(sizes[low[at]][depth - 1]) if depth else 0
            is_new = not (low[at] == 0 and depth <= before)
            saved[at] += (members - is_new) * size
            over = at if depth - 1 > start // WIDTH else turn_above[at]
            own, parent = name(at, depth), name(over, depth - 1) if depth else None
            held = ids[slice(*node.value)] if node.value and depth * WIDTH == end else []
            ends = ",".join(map(str, held))
            rows.append((least[at], depth, least[over] if depth and parent is None else None, members, new[at], leaves[at],
                         saved[at], _digest(ends) if own is None else ends, held[0] if held else None, own, parent))
            new[at] = int(is_new)
        if above >= 0:
            leaves[above] += leaves[at]
            saved[above] += saved[at]
            new[above] += new[at]
    return rows


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 10_000):
        columns = zip(*rows[at:at + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODES)], schema=NODES)


def _blocks(ordered: DataFrame, shared: dict[int, tuple[int, int]]) -> DataFrame:
    """Trees over sorted ``part, conv_id, key, sizes`` rows; ``shared`` has each part's turns in common with its neighbours."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, sizes, held, before, after = [], [], [], 0, None, -1
        for batch in batches:
            part, *columns = batch.columns
            if before is None and batch.num_rows:
                before, after = shared[part[0].as_py()]
            for conversation, key, lengths in zip(*(c.to_pylist() for c in columns)):
                if len(keys) >= BLOCK or held >= BLOCK_BYTES:
                    common = shared_length(keys[-1], key) // WIDTH
                    yield from _batches(_tree_rows(keys, ids, sizes, before, common))
                    keys, ids, sizes, held, before = [], [], [], 0, common
                keys.append(key)
                ids.append(conversation)
                sizes.append(lengths)
                held += len(key)
        if keys:
            yield from _batches(_tree_rows(keys, ids, sizes, before, after))
    return ordered.select("part", "conv_id", "key", "sizes").mapInArrow(build, NODE_TYPES)


def _merge(parts: DataFrame) -> DataFrame:
    """One row for each ``node`` of which several blocks hold a part; the ids of a part are hashed as they come."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, out = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))), []
        for node, group in groupby(rows, key=lambda r: r[9]):
            digest, least, sums, some = hashlib.sha256(), None, [0] * 4, False
            for conv_id, depth, _, *counts, ends, _, _, parent in group:
                least = conv_id if least is None else min(least, conv_id)
                sums = [a + b for a, b in zip(sums, counts)]
                if ends:
                    digest.update((("," if some else "") + ends).encode())
                    some = True
            out.append((least, depth, None, *sums, digest.hexdigest(), None, node, parent))
            if len(out) == 10_000:
                yield from _batches(out)
                out = []
        yield from _batches(out)
    return (parts.repartition("node").sortWithinPartitions("node", F.col("first_end").asc_nulls_first())
            .mapInArrow(merge, NODE_TYPES))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name
    further ``conv_id``, which have no turns. ``conv_id`` and ``depth`` (turns)
    name a node: its smallest conversation begins so. ``parent_conv_id`` is the
    parent's. ``n_convs`` conversations begin so; ``n_leaves`` counts nodes
    without children at or below this one, and ``saved_chars`` the characters
    there that need not be read again, as another conversation had them.
    ``ends_sha256`` is a digest of the ids, in order, of the conversations that
    end here; their list could be as long as the table.

    Null roles and texts are empty. Rows without ``conv_id`` are left out.
    A repeated row is a turn of its own. No conversation gives no node.
    """
    rows = turns.select("conv_id", "turn", "role", "text", F.lit(False).alias("no_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(True).alias("no_turn")), allowMissingColumns=True)
    spark = turns.sparkSession
    shared_dir(spark)
    # Copies of a conversation may go to several tasks, by their ids.
    copy = F.when(F.length("key") <= HEAD, F.col("conv_id"))
    ordered = (conversation_keys(rows)
               .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                   F.substring("key", 1, HEAD), copy.asc_nulls_last())
               .sortWithinPartitions("key", "conv_id").withColumn("part", F.spark_partition_id()).checkpoint())
    by_part = Window.orderBy("part")
    borders = (ordered.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
               .select("part", _shared_turns(F.lag("last").over(by_part), F.col("first")).alias("before"),
                       _shared_turns(F.col("last"), F.lead("first").over(by_part)).alias("after")))
    found = stored(_blocks(ordered, {r.part: (r.before, r.after) for r in borders.collect()}), "conversation_trees")
    merged = stored(_merge(found.filter("node is not null")), "shared_beginnings")
    parents = merged.select(F.col("node").alias("_parent"), F.col("conv_id").alias("_conv_id"))
    whole = found.filter("node is null").unionByName(merged)
    return (whole.join(parents, F.col("parent") == F.col("_parent"), "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "_conv_id").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_chars", F.col("ends").alias("ends_sha256")))
