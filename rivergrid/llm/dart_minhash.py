"""DartMinHash: signatures of weighted sets whose agreement estimates their weighted Jaccard similarity.

Every element owns a region of weight by time in which hashed darts lie, one per unit of area on
average and the same for every set. An element of weight w contributes the darts below w. Each dart
belongs to one of the signature's coordinates, and each coordinate keeps the earliest dart of the
set. Darts are thrown only up to the time at which nearly all coordinates have one, so a signature
takes k log k darts and not k hashes for every element.
"""

from __future__ import annotations

import math

import numpy as np

#: P(n <= i) of the number of darts in a unit cell.
CELL = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(18)])
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def _runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, .. up to each count, one run after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def dart_signatures(elements: np.ndarray, owners: np.ndarray, n_sets: int, k: int, weights: np.ndarray | None = None) -> np.ndarray:
    """An n_sets x k array: for every set and coordinate a 64-bit mark of the earliest dart.

    ``elements`` are well mixed 64-bit hashes, ``owners`` the set of each element. An element may be
    repeated in a set if its weight is, which changes nothing. Sets without elements of positive
    weight have zeros.
    """
    none = np.iinfo(np.uint64).max
    out = np.full(n_sets * k, none, np.uint64)
    if weights is None:
        weights = np.ones(len(elements))
    elements, owners, weights = elements[weights > 0], owners[weights > 0], weights[weights > 0]
    total = np.bincount(owners, weights, n_sets)
    until = np.divide(k * (math.log(k) + 2.5), total, out=np.zeros(n_sets), where=total > 0)
    while len(elements):
        # Cells are one unit of weight by one of time.
        levels, slots = np.ceil(weights).astype(np.int64), np.ceil(until[owners]).astype(np.int64)
        of = np.repeat(np.arange(len(elements)), levels * slots)
        run = _runs(levels * slots)
        level, slot = run // slots[of], run % slots[of]
        cell = mix(elements[of] + GOLDEN * (level * 0x10000019 + slot + 1).astype(np.uint64))
        darts = np.searchsorted(CELL, _unit(cell))
        of, level, slot = (np.repeat(x, darts) for x in (of, level, slot))
        dart = mix(np.repeat(cell, darts) + GOLDEN * (_runs(darts) + 1).astype(np.uint64))
        time = slot + _unit(dart)
        inside = time < until[owners[of]]
        if (weights != 1).any():
            inside &= level + _unit(mix(dart + GOLDEN)) < weights[of]
        dart, time, of = dart[inside], time[inside], of[inside]
        more = mix(dart ^ GOLDEN)
        # Times are positive, so their bits order like the numbers; the low bits tell darts apart.
        mark = (time.view(np.uint64) & ~np.uint64(0xFFFFFF)) | (more & np.uint64(0xFFFFFF))
        np.minimum.at(out, owners[of] * k + ((more >> np.uint64(32)) % np.uint64(k)).astype(np.int64), mark)
        # A set with an empty coordinate needs later darts.
        short = (out.reshape(n_sets, k) == none).any(axis=1)
        until *= 2
        again = short[owners]
        elements, owners, weights = elements[again], owners[again], weights[again]
    out[out == none] = 0
    return out.reshape(n_sets, k)
