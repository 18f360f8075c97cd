"""Recall of the near-copy search on made-up pairs just above the threshold, alone and inside a family of alike texts."""

from __future__ import annotations

import random

from salesmart.llm import similarity


def _pair(draw: random.Random, words: list[str], changed: int) -> tuple[str, str]:
    """A text and its copy with ``changed`` words replaced, far enough apart to cost five shingles each."""
    copy = list(words)
    for k in range(changed):
        copy[10 + k * len(words) // changed] = f"x{draw.randrange(10**9)}"
    return " ".join(words), " ".join(copy)


def test_pairs_near_the_threshold_are_found_alone_and_within_a_template(spark):
    draw = random.Random(8)
    template = [f"t{i}" for i in range(300)]
    pairs = []
    for k in range(1500):
        # 5 of 240 words differ: 211 of 261 shingles are shared, a similarity of 0.81.
        pairs.append(_pair(draw, [f"w{draw.randrange(10**9)}" for _ in range(240)], 5))
        if k % 3 == 0:
            # Texts of one template are 0.6 alike: a quarter of the words is their own. A pair in it is 0.82 alike.
            own = template[:225] + [f"u{draw.randrange(10**9)}" for _ in range(75)]
            pairs.append(_pair(draw, own, 6))
    rows = [(2 * k + side, text) for k, pair in enumerate(pairs) for side, text in enumerate(pair)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    got = {r.doc_id: r.class_id for r in similarity.near_copies(docs).collect()}
    found = sum(got[2 * k] == got[2 * k + 1] == 2 * k for k in range(len(pairs)))
    assert found >= 0.995 * len(pairs)
    assert len(set(got.values())) >= len(pairs)


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_links_of_a_large_family_equal_brute_force_when_it_is_parted_by_rare_shingles(spark, monkeypatch):
    monkeypatch.setattr(similarity, "FAMILY_BLOCK", 20)
    monkeypatch.setattr(similarity, "DIRECT_BLOCKS", 1)
    draw = random.Random(4)
    template = [f"t{i}" for i in range(120)]
    texts = []
    for k in range(40):
        # Texts of the template, each with up to seven copies that differ in up to two words.
        own = template[:100] + [f"u{k}-{i}" for i in range(20 + k % 3)]
        texts.append(" ".join(own))
        for _ in range(k % 8):
            copy = list(own)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10**9)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.n_links for r in similarity.near_copies(docs).collect()}
    sets = [_shingles(t) for t in texts]
    for i, mine in enumerate(sets):
        alike = {texts[j] for j, other in enumerate(sets) if 5 * len(mine & other) >= 4 * len(mine | other)}
        assert got[i] == len(alike - {texts[i]})


def test_further_runs_are_made_until_both_halves_agree(spark):
    columns = "src string, dst string, half int, near boolean"
    agreed = [("a", f"t{i}", half, True) for i in range(40) for half in (0, 1)]
    assert similarity._recall(spark.createDataFrame(agreed + [("a", "far", 0, False)], columns)) == 1.0
    # Ten of 50 texts were met by one half only: each half found 45, of which 40 were found twice.
    lone = [("a", f"l{i}", i % 2, True) for i in range(10)]
    assert abs(similarity._recall(spark.createDataFrame(agreed + lone, columns)) - (1 - (1 - 40 / 45) ** 2)) < 1e-12
    assert similarity._recall(spark.createDataFrame([], columns)) == 1.0
