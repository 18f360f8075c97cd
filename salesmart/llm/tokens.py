"""Token ids of whole texts, fast where words repeat.

For tokenizers that drop white space, the ids of a text are the ids of its
white-space separated chunks one after another. Each Python worker remembers
the ids of chunks in arrays of about ``MAX_BYTES``, so a repeated chunk costs a
lookup.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_BYTES = 16 << 20
LEARNT_AT_ONCE = 5000
#: A character that stands alone between chunks while many are encoded at once.
_MARK = "\x00"


class ChunkCoder:
    """Encodes Arrow string arrays with the tokenizer in ``path``, which must drop white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._ids(_MARK)
        if self._ids("One two\nx") != self._ids("One") + self._ids("two") + self._ids("x") or len(self.mark) != 1:
            raise ValueError(f"{path} does not encode white-space separated chunks on their own")
        self.lower_case = self._ids("ONE") == self._ids("one")
        self._clear()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _clear(self) -> None:
        self.known = pa.array([], pa.string())
        self.start, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, chunks: pa.Array) -> None:
        """Remember the ids of new chunks, some at a time: the tokenizer needs many times their size."""
        found, sizes = [self.ids], []
        for at in range(0, len(chunks), LEARNT_AT_ONCE):
            part = chunks.slice(at, LEARNT_AT_ONCE).to_pylist()
            if any(_MARK in c for c in part):
                each = [self._ids(c) for c in part]
                found += [np.array(i, np.uint32) for i in each]
                sizes.append(np.array([len(i) for i in each], np.int64))
                continue
            ids = np.array(self.tokenizer.encode_batch_fast([f" {_MARK} ".join([*part, ""])],
                                                            add_special_tokens=False)[0].ids, np.uint32)
            sizes.append(np.diff(np.flatnonzero(ids == self.mark[0]), prepend=-1) - 1)
            found.append(ids[ids != self.mark[0]])
        self.known = pa.concat_arrays([self.known, chunks])
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(np.concatenate(sizes))])
        self.ids = np.concatenate(found)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each text closed by ``end_id``, and each text's number of ids."""
        texts = pc.fill_null(texts, "")
        # Lower case makes more chunks equal. It is left to the tokenizer where case and
        # combining marks interact, or where it could turn text into a control token.
        if self.lower_case and not pc.any(pc.match_substring_regex(texts, r"<\||[\x{300}-\x{36F}]")).as_py():
            texts = pc.ascii_lower(texts)
        chunks = pc.ascii_split_whitespace(texts)
        words = chunks.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.string())
        if self.known.nbytes + self.start.nbytes + self.ids.nbytes > MAX_BYTES:
            self._clear()
        place = pc.index_in(distinct, value_set=self.known)
        if place.null_count:
            new, before = place.is_null(), len(self.known)
            self._learn(distinct.filter(new))
            place = pc.replace_with_mask(place, new, pa.array(np.arange(before, len(self.known), dtype=np.int32)))
        place = place.to_numpy()
        place = place[words.indices.to_numpy()]
        first, size = self.start[place], self.start[place + 1] - self.start[place]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(first - before[:-1], size) + np.arange(before[-1])]
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(chunks).to_numpy(zero_copy_only=False))])
        counts = np.diff(before[offsets.astype(np.int64)])
        out = np.full(len(ids) + len(counts), end_id, np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
        del chunks, words, distinct
        pa.default_memory_pool().release_unused()  # Arrow would keep it, and an executor has several workers
        return out, counts + 1


@lru_cache(maxsize=2)
def coder(path: str) -> ChunkCoder:
    """This worker's coder for ``path``, kept between tasks."""
    return ChunkCoder(path)
