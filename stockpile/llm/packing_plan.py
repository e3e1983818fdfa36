"""How to fill sequences of fixed capacity, worked out on the histogram of lengths.

A configuration is a multiset of lengths that fits one sequence. The
configuration linear program asks for the fewest configurations that cover the
histogram. Multiplicative weights solve it approximately: lengths still short
of cover keep a high price, and a knapsack over the prices finds the next
configuration. Whole copies of the configurations are taken first; what they
leave is filled greedily, always exhausting at least one length at a time. The
work depends on the capacity, never on how many pieces there are.
"""

from __future__ import annotations

import numpy as np


def _best_configuration(prices: np.ndarray) -> np.ndarray:
    """Lengths of the highest-priced configuration; ``prices[l]`` is the price of length ``l``."""
    capacity = len(prices) - 1
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        value = prices[1 : room + 1] + best[room - 1 :: -1]
        pick = int(np.argmax(value))
        if value[pick] > best[room - 1]:
            best[room], choice[room] = value[pick], pick + 1
        else:
            best[room] = best[room - 1]
    lengths, room = [], capacity
    while room > 0:
        if choice[room]:
            lengths.append(choice[room])
            room -= choice[room]
        else:
            room -= 1
    return np.array(lengths, np.int64)


def _cover(counts: np.ndarray, rounds: int, rate: float) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Configurations (lengths, how many of each, fractional copies) that cover the histogram about evenly."""
    capacity = len(counts) - 1
    cover, found = np.zeros(capacity + 1), []
    size = np.arange(capacity + 1) / capacity
    for _ in range(rounds):
        prices = np.where(counts > 0, size * np.exp(-rate * cover), -1.0)
        lengths, each = np.unique(_best_configuration(prices), return_counts=True)
        if not len(lengths):
            break
        copies = float((counts[lengths] / each).min())
        cover[lengths] += copies * each / counts[lengths]
        found.append((lengths, each, copies))
    return found


def _greedy(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fill one sequence from the lengths that are left: the longest first, then whatever fits best."""
    capacity, lengths, each = len(left) - 1, [], []
    room, present = capacity, np.flatnonzero(left)
    while room > 0 and len(present := present[present <= room]):
        longest = int(present[-1])
        number = min(int(left[longest]), room // longest)
        lengths.append(longest)
        each.append(number)
        room -= number * longest
        present = present[:-1]
    return np.array(lengths), np.array(each)


def plan_sequences(counts: np.ndarray, rounds: int = 300, rate: float = 4.0) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Configurations (lengths, how many of each, whole copies) that use every counted piece exactly once.

    ``counts[l]`` is the number of pieces of length ``l``, for ``l`` from 0 (unused) to the capacity.
    """
    left, plan = counts.astype(np.int64).copy(), []

    def take(lengths: np.ndarray, each: np.ndarray, copies: int) -> None:
        if copies > 0:
            left[lengths] -= copies * each
            plan.append((lengths, each, copies))

    take(np.array([len(left) - 1]), np.array([1]), int(left[-1]))  # full pieces stand alone
    found = _cover(left, rounds, rate) if left.any() else []
    used = np.zeros(len(left))
    for lengths, each, copies in found:
        used[lengths] += copies * each
    most = float((used[left > 0] / left[left > 0]).max()) if found else 1.0
    for lengths, each, copies in found:
        take(lengths, each, min(int(copies / max(most, 1.0)), int((left[lengths] // each).min())))
    while left.any():
        lengths, each = _greedy(left)
        take(lengths, each, int((left[lengths] // each).min()))
    return plan
