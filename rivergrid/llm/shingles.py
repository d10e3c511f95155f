"""Hashes of word shingles for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

from rivergrid.llm.dart_minhash import GOLDEN, mix

_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_hashes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of ``width`` words and the text that each belongs to.

    Words are separated by ASCII white space. A text of fewer words has one shingle of all of them,
    a text without words none. Repeated shingles are repeated.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    # A word's hash is a polynomial of its bytes, read off running sums over the batch.
    base = 0x5851F42D4C957F2D
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * _powers(base, len(raw)), dtype=np.uint64)])
    back = _powers(pow(base, -1, 1 << 64), len(raw) + 1)
    word = mix((sums[end] - sums[start]) * back[start])
    owner = np.searchsorted(np.cumsum(sizes), start, side="right")

    n = len(word)
    word, padded_owner = np.concatenate([word, np.zeros(width, np.uint64)]), np.concatenate([owner, np.full(width, -1)])
    shingle = np.zeros(n, np.uint64)
    for i in range(width):
        same = padded_owner[i : n + i] == owner
        shingle = shingle * GOLDEN + np.where(same, word[i : n + i], np.uint64(0))
    first = np.concatenate([[True], owner[1:] != owner[:-1]])[:n]
    whole = padded_owner[width - 1 : n + width - 1] == owner
    keep = whole | first
    return mix(shingle[keep]), owner[keep]
