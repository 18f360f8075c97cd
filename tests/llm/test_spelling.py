"""Forms of rare spellings against a brute-force version, on small made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from salesmart.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: list[str | None]) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if w and n >= 2 and len(w) >= 7}
    close = {w: [x for x in counts if near(w, x)] for w in counts}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(close[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def words() -> list[str | None]:
    # Made-up words over few letters, so that many are near; chains of forms; very long, accented and wide characters.
    draw = random.Random(2)
    some = ["".join(draw.choice("abé") for _ in range(draw.randrange(6, 10))) for _ in range(3000)]
    chain = ["mmmmmmmmm"] * 2000 + ["mmmmmmmmn"] * 200 + ["mmmmmmmnn"] * 20 + ["mmmmmmnnn"] * 2
    long = ["q" * 5000] * 2 + ["q" * 5001] * 20 + ["ab漢字漢字漢𝄞"] * 20 + ["ab漢字漢字漢x"] * 2
    return some + chain + long + [None, "", "onlyonce"]


@pytest.mark.parametrize("bits", [2000, spelling.FILTER_BITS])
def test_forms_equal_brute_force_with_any_number_of_filters(spark, words, monkeypatch, bits):
    monkeypatch.setattr(spelling, "FILTER_BITS", bits)
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    rows = [tuple(r) for r in spelling.spelling_forms(frame).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(words)


def test_runs_are_latin_letters_of_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Ab1cÉ-x\n÷ z漢y"), (2, None), (3, ""), (4, "a" * 200_000)], "doc_id long, text string")
    got = sorted(tuple(r) for r in spelling.letter_runs(docs).collect())
    assert got == [(1, "ab"), (1, "cÉ"), (1, "x"), (1, "y"), (1, "z"), (1, "÷"), (4, "a" * 200_000)]


def test_no_word_gives_no_form(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string")).count() == 0
