"""Chat transcripts as training windows of bounded length, with a mask over what is to be learnt.

Turn lengths in tokens are summed along each conversation; the sums place every
turn and cut a conversation into stretches that are worked on alone, so one
very long conversation is spread over tasks. Within a stretch, windows end
between turns. Each window opens with the conversation's system turn and, after
the first, repeats some history. Only assistant turns that are new in a window
are under its loss mask, so each is learnt once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.session import stored

#: Turns that are summed together first; a conversation of more turns is summed in parts.
TURNS_PER_PART = 1000
#: A stretch holds about this many windows.
WINDOWS_PER_STRETCH = 32
WINDOW_SCHEMA = ("conv_id long, position long, n_new int, n_repeated int, n_tokens long, text string, "
                 "loss_spans array<struct<start:int,end:int>>")


@dataclass(frozen=True)
class Template:
    """Marks turns as ``<s>[INST]role[/INST]text</s>``.

    A control string inside a role or text gets a backslash after its first
    character, one more for each it has there already; reading takes it away.
    """

    begin: str = "<s>[INST]"
    middle: str = "[/INST]"
    end: str = "</s>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern, re.Pattern]:
        heads = {c[0]: "|".join(re.escape(d[1:]) for d in self.controls if d[0] == c[0]) for c in self.controls}
        found = [rf"(?<={re.escape(h)}){{}}(?=\\*(?:{tails}))" for h, tails in heads.items()]
        turn = re.escape(self.begin) + "(.*?)" + re.escape(self.middle) + "(.*?)" + re.escape(self.end)
        return (re.compile("|".join(f.format("") for f in found)), re.compile("|".join(f.format(r"\\") for f in found)),
                re.compile(turn, re.DOTALL))

    def escape(self, text: str) -> str:
        return self._patterns[0].sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._patterns[1].sub("", text)

    def render(self, role: str, text: str) -> tuple[str, int]:
        """A marked turn, and where its text begins; it ends before ``end``."""
        head = self.begin + self.escape(role) + self.middle
        return head + self.escape(text) + self.end, len(head)

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Role and text of every turn."""
        return [(self.unescape(role), self.unescape(body)) for role, body in self._patterns[2].findall(text)]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))


def _sized(turns: DataFrame, tokenizer: str, template: Template) -> DataFrame:
    """Turns with their number of ``tokens`` as rendered, and the part of the conversation they are summed in."""
    @F.pandas_udf("long")
    def tokens(role: pd.Series, text: pd.Series) -> pd.Series:
        rendered = [template.render(r, t)[0] for r, t in zip(role, text)]
        return pd.Series([len(e.ids) for e in _tokenizer(tokenizer).encode_batch_fast(rendered, add_special_tokens=False)],
                         dtype="int64")

    return stored(turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                               F.coalesce("text", F.lit("")).alias("text"))
                  .withColumn("tokens", tokens("role", "text"))
                  .withColumn("part", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_PER_PART)), "chat_turns")


def _placed(turns: DataFrame) -> DataFrame:
    """Add ``position``: the tokens before each turn, in order of turn, role and text."""
    within = (Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
              .rowsBetween(Window.unboundedPreceding, -1))
    parts = (turns.groupBy(F.col("conv_id").alias("_conv_id"), F.col("part").alias("_part"))
             .agg(F.sum("tokens").alias("n"))
             .withColumn("before", F.sum("n").over(Window.partitionBy("_conv_id").orderBy("_part")) - F.col("n")))
    return (turns.withColumn("position", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
            .join(parts, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("part") == F.col("_part")))
            .select("conv_id", "role", "text", "tokens", (F.col("position") + F.col("before")).alias("position")))


def chat_windows(turns: DataFrame, tokenizer: str, max_tokens: int = 2048, history_tokens: int = 512,
                 template: Template = Template()) -> DataFrame:
    """Windows of ``conv_id, turn, role, text`` rows: see ``WINDOW_SCHEMA``.

    ``position`` orders a conversation's windows. ``loss_spans`` are code point
    ranges of ``text``. The first ``n_repeated`` turns of a window are its
    system turn and history. A window has at most ``max_tokens`` tokens, unless
    it has one new turn only, which is never cut. Null texts and roles are
    empty; a null turn comes first; rows of equal turn go by role, then text.
    """
    span = WINDOWS_PER_STRETCH * max_tokens
    placed = stored(_placed(_sized(turns, tokenizer, template)).withColumn(
        "stretch", F.floor(F.col("position") / span)), "placed_turns")
    # What a stretch needs of earlier ones: the turns just before it, and the system turn.
    history = (placed.filter(F.col("position") + F.col("tokens") > (F.col("stretch") + 1) * span - history_tokens)
               .withColumn("stretch", F.col("stretch") + 1))
    later = placed.filter("stretch > 0").select(F.col("conv_id").alias("_conv_id"), F.col("stretch").alias("_later")).distinct()
    system = (placed.filter("position = 0 and role = 'system'")
              .join(later, F.col("conv_id").eqNullSafe(F.col("_conv_id")))
              .select("conv_id", "role", "text", "tokens", "position", F.col("_later").alias("stretch")))
    rows = reduce_union(placed.withColumn("kind", F.lit(2)), history.filter("position > 0 or role <> 'system'")
                        .withColumn("kind", F.lit(1)), system.withColumn("kind", F.lit(0)))

    def windows(group: Iterator[tuple]) -> Iterator[dict]:
        first, earlier, new, used = [], [], [], 0
        def window() -> dict:
            text, spans = "", []
            repeated = [*first, *earlier] if new[0][3] else []
            for k, (_, role, body, *_rest) in enumerate([*repeated, *new]):
                turn, at = template.render(role, body)
                if k >= len(repeated) and role == "assistant":
                    spans.append({"start": len(text) + at, "end": len(text) + len(turn) - len(template.end)})
                text += turn
            return {"conv_id": new[0][0], "position": new[0][3], "n_new": len(new), "n_repeated": len(repeated),
                    "n_tokens": sum(t[4] for t in [*repeated, *new]), "text": text, "loss_spans": spans}

        def keep_recent(turns: list) -> list:
            room, out = history_tokens, []
            for turn in reversed(turns):
                room -= turn[4]
                if room < 0 or turn in first:
                    break
                out.insert(0, turn)
            return out

        for conv_id, _, kind, position, tokens, role, text in group:
            turn = (conv_id, role, text, position, tokens)
            if kind < 2:
                (earlier if kind else first).append(turn)
                continue
            if new and used + tokens > max_tokens:
                yield window()
                earlier, new = keep_recent([*earlier, *new]), []
            if not new:
                earlier = keep_recent(earlier)
                while earlier and sum(t[4] for t in [*first, *earlier, turn]) > max_tokens:
                    earlier.pop(0)
                used = sum(t[4] for t in [*first, *earlier])
            new.append(turn)
            used += tokens
            if not position and role == "system":
                first = [turn]
        if new:
            yield window()

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_rows(batches), key=lambda r: r[:2]):
            if some := list(windows(group)):
                yield pa.RecordBatch.from_pylist(some, schema=_WINDOW_ARROW)

    return (rows.select("conv_id", "stretch", "kind", "position", "tokens", "role", "text")
            .repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "kind", "position")
            .mapInArrow(stretches, WINDOW_SCHEMA))


_WINDOW_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("n_new", pa.int32()), ("n_repeated", pa.int32()),
    ("n_tokens", pa.int64()), ("text", pa.string()),
    ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def reduce_union(first: DataFrame, *others: DataFrame) -> DataFrame:
    """All rows of frames with the same columns."""
    for other in others:
        first = first.unionByName(other)
    return first


def read_back(windows: DataFrame, template: Template = Template()) -> DataFrame:
    """What the windows of each conversation say: turn count, and digests of its turns and of the text under the mask.

    A SHA-256 digest takes its input in order, so a conversation's windows
    stream through one task, which holds one window at a time.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(_rows(batches), key=lambda r: r[0]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, n_repeated, text, spans in group:
                for role, body in template.parse(text)[n_repeated:]:
                    turns.update(f"{role}\n{body}\n".encode())
                    n_turns += 1
                for span in spans:
                    learnt = template.unescape(text[span["start"]:span["end"]])
                    loss.update(learnt.encode())
                    loss_chars += len(learnt)
                chars += len(text)
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars}])

    return (windows.select("conv_id", "position", "n_repeated", "text", "loss_spans")
            .repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
