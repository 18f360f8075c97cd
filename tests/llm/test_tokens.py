"""Token ids of whole texts."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from salesmart.llm.packing import default_tokenizer
from salesmart.llm.tokens import ChunkCoder


def test_ids_equal_the_tokenizers_with_known_new_and_marked_words():
    texts = ["One two  two", None, "", " two\x00three one ", "three\n\x00 FOUR café", "two four"]
    plain, coder = Tokenizer.from_file(default_tokenizer()), ChunkCoder(default_tokenizer())
    want = [[*plain.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    for kind in (pa.string(), pa.large_string()):
        for part in (slice(0, 3), slice(0, 6)):
            ids, sizes = coder.encode(pa.array(texts[part], kind), 2)
            assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want[part]


def test_known_words_take_little_memory():
    """Each worker of an executor keeps the words it has met."""
    coder, n = ChunkCoder(default_tokenizer()), 100_000
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    for at in range(0, n, 10_000):
        coder.encode(pa.array([" ".join(f"w{i}" for i in range(at, at + 10_000))]), 2)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 80 * n
