"""Which piece lengths to put together: the cutting-stock linear program, solved by column generation.

A pattern says how many pieces of each width share one sequence. The program
wants the fewest sequences that hold all pieces. It starts from one pattern
per width; a knapsack over the dual prices then finds the pattern that helps
most, until none does. Input and work depend on the number of widths only,
never on the number of documents.
"""

from __future__ import annotations

import numpy as np


def best_pattern(prices: np.ndarray, widths: np.ndarray, capacity: int) -> np.ndarray:
    """Counts per width that fit ``capacity`` and are worth most (knapsack by dynamic programming)."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(widths, room, side="right"))
        value[room] = value[room - 1]
        if fits:
            worth = value[room - widths[:fits]] + prices[:fits]
            k = int(worth.argmax())
            if worth[k] > value[room] + 1e-12:
                value[room], choice[room] = worth[k], k
    counts, room = np.zeros(len(widths), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= widths[choice[room]]
    return counts


def _relaxed(widths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often each is used, in fractions."""
    patterns = np.diag(capacity // widths).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    while True:
        prices = inverse.sum(axis=0)
        new = best_pattern(prices, widths, capacity)
        if prices @ new <= 1 + 1e-7:
            return patterns, used
        step = inverse @ new
        rising = step > 1e-9
        ratio = np.where(rising, used / np.where(rising, step, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * step, 0)
        used[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = new


def cut(widths: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """``(times, counts per width)`` of patterns that hold exactly ``demand`` pieces of the sorted ``widths``.

    Fractions are rounded down; the few pieces left over, fewer than one
    pattern's worth per width, are packed largest first.
    """
    if not len(widths):
        return []
    patterns, used = _relaxed(widths, demand.astype(float), capacity)
    left, out = demand.astype(np.int64).copy(), []
    for pattern, times in zip(patterns.T.astype(np.int64), np.floor(used + 1e-6).astype(np.int64)):
        filled = pattern > 0
        times = min(int(times), int((left[filled] // pattern[filled]).min()))
        if times > 0:
            out.append((times, pattern))
            left -= times * pattern
    while left.any():
        room, counts = capacity, np.zeros(len(widths), np.int64)
        for k in np.flatnonzero(left)[::-1]:
            counts[k] = min(left[k], room // widths[k])
            room -= counts[k] * widths[k]
        times = int((left[counts > 0] // counts[counts > 0]).min())
        out.append((times, counts))
        left -= times * counts
    return out
