"""Weighted MinHash signatures by throwing hashed darts.

Every element owns a strip of the plane, as wide as its weight and endless in
rank. Darts fall on the plane at places that are hashes of the element and of a
rectangle of its strip, so all sets see the same darts. A set keeps those within
its own strips, up to a rank at which enough have been seen, deals them to the
coordinates of the signature by hash, and each coordinate keeps its earliest
dart. Two sets agree on a coordinate with the probability of their weighted
Jaccard similarity, and the work is near the number of elements plus the number
of coordinates, not their product.

After: T. Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020.
"""

from __future__ import annotations

import math

import numpy as np

from stockpile.llm.text import mixed

# Ranks at which the rectangles of a strip end: doubling up to 1, then in steps of 1. Each rectangle
# is one unit of weight wide, so it holds one dart or less on average.
_FIRST = 6
_UNIT = 2.0**-53


def _rank_edge(level: np.ndarray) -> np.ndarray:
    return np.where(level <= 0, 0.0, np.where(level <= _FIRST, 2.0 ** (np.minimum(level, _FIRST) - 1.0 - _FIRST + 1), level - _FIRST + 1.0))


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)) * _UNIT


def _poisson(mean: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Poisson numbers of the given means at the quantiles ``u``."""
    number = np.zeros(len(u), np.int64)
    term = np.exp(-mean)
    reached = term.copy()
    k = 0
    while k < 40 and (more := u >= reached).any():
        k += 1
        number += more
        term = term * mean / k
        reached += term
    return number


def _darts(cells: np.ndarray, widths: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks and hashes of the darts in the strips ``cells``, up to their ``widths``, in the given rank levels."""
    low, high = _rank_edge(levels), _rank_edge(levels + 1)
    hashes = mixed(cells[:, None] ^ mixed(levels.astype(np.uint64) + np.uint64(1))[None, :])
    cell, level = np.nonzero(_uniform(hashes) >= np.exp(low - high)[None, :])
    hashes = hashes[cell, level]
    number = _poisson((high - low)[level], _uniform(hashes))
    owner = np.repeat(np.arange(len(hashes)), number)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    across = mixed(hashes[owner] + (nth + 1).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    inside = _uniform(across) < widths[cell[owner]]
    owner, along = owner[inside], mixed(across[inside])
    level = level[owner]
    return low[level] + (high - low)[level] * _uniform(along), mixed(along)


def signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """``size`` 64-bit coordinates of a non-empty weighted set with distinct hashed ``elements``.

    The strip of an element of weight 2.5 is three cells of widths 1, 1 and 0.5, so the work
    grows with the total weight; scale weights to suit.
    """
    number = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), number)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    cells = mixed(elements[owner] + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    widths = np.minimum(weights[owner] - nth, 1.0)
    enough = (size * math.log(size) + 2 * size) / float(weights.sum())
    level = 0
    ranks, darts = np.full(size, np.inf), np.zeros(size, np.uint64)
    stop = 1 + int(np.searchsorted(_rank_edge(np.arange(1, _FIRST + 2 + math.ceil(enough))), enough))
    while level < stop or np.isinf(ranks).any():
        stop = max(stop, level + 1 + level // 4)
        found, hashes = _darts(cells, widths, np.arange(level, stop))
        coordinate = (hashes % np.uint64(size)).astype(np.int64)
        order = np.argsort(-found)  # the earliest is written last
        coordinate, found, hashes = coordinate[order], found[order], hashes[order]
        first, new = np.full(size, np.inf), np.zeros(size, np.uint64)
        first[coordinate], new[coordinate] = found, hashes
        ranks, darts = np.where(first < ranks, first, ranks), np.where(first < ranks, new, darts)
        level = stop
    return darts
