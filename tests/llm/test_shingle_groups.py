"""Near-copy groups by four-word shingles against an exact version, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import shingle_groups

DOCS = "doc_id long, text string, set_id string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def exact(rows: list[tuple]) -> list[tuple]:
    sets = []
    for _, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), first[g], r[0] == first[g]) for r, s, g in zip(rows, sets, group)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw, rows = random.Random(1), []
    for family in range(6):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.choice([6, 40, 300]))]
        for _ in range(25):
            text = list(base)
            for _ in range(draw.randrange(1 + len(base) // 25)):
                text[draw.randrange(len(text))] = f"x{draw.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(text), None))
    odd = [None, "", " \n\t", "One two", "one  TWO", "É x", "é x", rows[0][1], " ".join(f"v{i}" for i in range(30_000))]
    rows += [(1000 + i, text, "clash") for i, text in enumerate(odd)]
    return [*rows, rows[3], (None, "alone here", None)]


@pytest.mark.parametrize("block", [4, 500])
def test_groups_equal_an_exact_join(spark, rows, monkeypatch, block):
    monkeypatch.setattr(shingle_groups, "BLOCK", block)
    got = [tuple(r) for r in shingle_groups.shingle_groups(spark.createDataFrame(rows, DOCS)).collect()]
    assert sorted(got, key=str) == sorted(exact(rows), key=str)


def test_no_document_gives_no_group(spark):
    assert shingle_groups.shingle_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_signatures_estimate_similarity_better_than_independent_hashes():
    errors = []
    for i in range(200):
        words = [f"{i}w{k}" for k in range(300)]
        texts = pa.array([" ".join(words[:200]), " ".join(words[:180])])
        hashes, bounds = shingle_groups.shingle_sets(texts)
        a, b = shingle_groups.signatures(hashes, bounds)
        errors.append((a == b).mean() - 177 / 197)
    independent = (177 / 197 * 20 / 197 / shingle_groups.PLACES) ** 0.5
    assert abs(np.mean(errors)) < 0.25 * independent and np.std(errors) < 0.95 * independent
