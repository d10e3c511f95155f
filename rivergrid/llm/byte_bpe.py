"""Byte-level BPE: texts to token ids and back, by a rank file in tiktoken's format.

A text is split by a pattern and every piece is encoded by itself: starting from its bytes, the
neighbouring pair with the lowest rank is merged, the leftmost first, until no pair has a rank. A
segment tree over the piece's byte positions holds the lowest (rank, position) below each node, so
the next merge is read at the root, and a merge updates three positions in logarithmic time. That
keeps pieces of any length affordable. Short pieces, nearly all there are, are merged side by side
in one numpy array, one tree a row.

Pieces repeat a lot, so each Python worker remembers the ids of up to ``REMEMBERED`` pieces.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.llm.workers import send_package

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same splits for texts of ASCII characters only, which the standard module finds much faster.
ASCII_PATTERN = re.compile(PATTERN.replace(r"[^\s\p{L}\p{N}]", r"[^\sA-Za-z0-9]").replace(r"\p{L}", "[A-Za-z]").replace(r"\p{N}", "[0-9]"), re.ASCII)

REMEMBERED = 800_000
#: Bytes up to which pieces are merged side by side.
SHORT = 64
#: Short pieces in one array: few enough for the processor's cache.
TOGETHER = 2048
#: Pieces taken from a text at a time.
CHUNK = 500_000
NONE = np.iinfo(np.int64).max


class Merger:
    """Encodes pieces by the ranks of a vocabulary."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.tokens = {i: b for b, i in self.ranks.items()}
        self.base = max(self.tokens) + 1
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)])
        # Every pair of tokens that joins to a token, as left * base + right.
        self.pairs = {
            self.ranks[b[:i]] * self.base + self.ranks[b[i:]]: rank
            for b, rank in self.ranks.items() for i in range(1, len(b)) if b[:i] in self.ranks and b[i:] in self.ranks
        }
        keys = np.fromiter(self.pairs, np.int64, len(self.pairs))
        values = np.fromiter(self.pairs.values(), np.int64, len(self.pairs))
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], values[order]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], -1)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and where each piece's ids start in it and how many it has."""
        starts, sizes = np.zeros(len(pieces), np.int64), np.ones(len(pieces), np.int64)
        alone, by_size = [], {}
        parts, total = [], 0
        for k, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                starts[k] = len(alone)
                alone.append(whole)
            elif len(piece) <= SHORT:
                by_size.setdefault(1 << (len(piece) - 1).bit_length(), []).append(k)
        parts.append(np.array(alone, np.int32))
        total = len(alone)
        for size, group in by_size.items():
            for at in range(0, len(group), TOGETHER):
                some = group[at : at + TOGETHER]
                ids, counts = self._merge_short([pieces[k] for k in some], size)
                starts[some], sizes[some] = total + np.cumsum(counts) - counts, counts
                parts.append(ids)
                total += len(ids)
        for k, piece in enumerate(pieces):
            if len(piece) > SHORT and piece not in self.ranks:
                ids = np.array(self._merge_long(piece), np.int32)
                starts[k], sizes[k] = total, len(ids)
                parts.append(ids)
                total += len(ids)
        return np.concatenate(parts), starts, sizes

    def _merge_short(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        n, spots = len(pieces), np.arange(size + 1)
        raw = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(n, size)
        length = np.fromiter(map(len, pieces), np.int64, n)
        token = np.zeros((n, size + 1), np.int64)
        token[:, :size] = self.byte_ids[raw]
        before, after = np.tile(spots - 1, (n, 1)), np.tile(spots + 1, (n, 1))
        live = spots[:size] < length[:, None]

        tree = np.full((n, 2 * size), NONE)
        rank = self._ranks_of(token[:, : size - 1], token[:, 1:size])
        there = (rank >= 0) & live[:, 1:]
        tree[:, size : 2 * size - 1] = np.where(there, rank * size + spots[: size - 1], NONE)
        half = size // 2
        while half:
            tree[:, half : 2 * half] = np.minimum(tree[:, 2 * half : 4 * half : 2], tree[:, 2 * half + 1 : 4 * half : 2])
            half //= 2

        rows = np.arange(n)
        while True:
            best = tree[rows, 1]
            rows, best = rows[best < NONE], best[best < NONE]
            if not len(rows):
                break
            i, merged = best % size, best // size
            j = after[rows, i]
            k, h = after[rows, j], before[rows, i]
            token[rows, i], after[rows, i], before[rows, np.minimum(k, size)] = merged, k, i
            live[rows, j] = False
            right = np.where(k < length[rows], self._ranks_of(merged, token[rows, np.minimum(k, size)]), -1)
            left = np.where(h >= 0, self._ranks_of(token[rows, h], merged), -1)
            tree[rows, size + j] = NONE
            tree[rows, size + i] = np.where(right >= 0, right * size + i, NONE)
            first = h < 0
            tree[rows[~first], size + h[~first]] = np.where(left >= 0, left * size + h, NONE)[~first]
            node, at = size + np.concatenate([np.where(first, i, h), i, j]), np.tile(rows, 3)
            for _ in range(size.bit_length() - 1):
                node >>= 1
                tree[at, node] = np.minimum(tree[at, 2 * node], tree[at, 2 * node + 1])
        return token[:, :size][live].astype(np.int32), live.sum(axis=1)

    def _merge_long(self, piece: bytes) -> list[int]:
        n, none = len(piece), (self.base, 0)
        size, pairs, base = 1 << (n - 1).bit_length(), self.pairs, self.base
        token = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        tree = [none] * (2 * size)

        def pair_at(i: int) -> tuple[int, int]:
            k = after[i]
            rank = pairs.get(token[i] * base + token[k]) if k < n else None
            return none if rank is None else (rank, i)

        for i in range(n):
            tree[size + i] = pair_at(i)
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] is not none and tree[1] != none:
            merged, i = tree[1]
            j = after[i]
            k = after[j]
            token[i], after[i], token[j] = merged, k, -1
            if k < n:
                before[k] = i
            changed = [(j, none), (i, pair_at(i))]
            if before[i] >= 0:
                changed.append((before[i], pair_at(before[i])))
            for spot, value in changed:
                node = size + spot
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [t for t in token if t >= 0]


class _Known(dict):
    """piece -> its number; unseen pieces get the next one and wait in ``new``."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class Encoder:
    """Encodes texts, remembering the pieces it has met."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        self.merger, self.pattern = Merger(rank_file), regex.compile(pattern)
        self.ascii_pattern = ASCII_PATTERN if pattern == PATTERN else self.pattern
        self._forget()

    def _forget(self) -> None:
        self.known = _Known()
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _pieces(self, text: str) -> Iterator[list[str]]:
        pattern = self.ascii_pattern if text.isascii() else self.pattern
        if len(text) <= CHUNK:
            yield pattern.findall(text)
        else:
            found = pattern.finditer(text)
            while part := [m[0] for m in islice(found, CHUNK)]:
                yield part

    def _flush(self, numbers: list[int]) -> np.ndarray:
        """The ids of the numbered pieces, one after another."""
        if self.known.new:
            ids, starts, sizes = self.merger.encode([p.encode() for p in self.known.new])
            self.starts = np.concatenate([self.starts, len(self.ids) + starts])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
            self.known.new = []
        at = np.asarray(numbers, np.int64)
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        out = self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        self._last_ends = ends
        if len(self.known) > REMEMBERED:
            self._forget()
        return out

    def encode_batch(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text; null texts have none."""
        parts, counts, numbers, waiting = [], np.zeros(len(texts), np.int64), [], []

        def flush():
            ids = self._flush(numbers)
            ends = np.concatenate([[0], self._last_ends])
            start = 0
            for k, n in waiting:
                counts[k] += ends[start + n] - ends[start]
                start += n
            parts.append(ids)
            numbers.clear(), waiting.clear()

        for k, text in enumerate(texts):
            for pieces in self._pieces(text or ""):
                numbers.extend(map(self.known.__getitem__, pieces))
                waiting.append((k, len(pieces)))
                if len(numbers) >= CHUNK:
                    flush()
        flush()
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(rank_file, pattern)


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    return {int(b): base64.b64decode(a) for a, b in map(bytes.split, rank_file.splitlines())}


class ByteBpe:
    """Column functions for one vocabulary.

    The rank file is read where the job is started and sent to the executors (a vocabulary is a few
    MB at most, whatever the corpus).
    """

    def __init__(self, spark: SparkSession, rank_path: str, pattern: str = PATTERN):
        send_package(spark)
        with open(rank_path, "rb") as f:
            shared = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _encoder(shared.value, pattern).encode_batch(texts.to_pylist())

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            tokens = _tokens(shared.value).__getitem__
            return pa.array([None if x is None else b"".join(map(tokens, x.values.to_numpy().tolist() if x.values is not None else ()))
                             for x in ids], pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids (array<int>) of a text; null and empty texts have no tokens."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; null for null."""
        return self._decode(ids)


def tokenize(docs: DataFrame, rank_path: str) -> DataFrame:
    """``docs`` with token_ids, n_tokens and decoded (the bytes that the ids decode to).

    Columns of ``docs`` that have one of these names are replaced.
    """
    bpe = ByteBpe(docs.sparkSession, rank_path)
    return (docs.withColumn("token_ids", bpe.encode(F.col("text")))
            .withColumn("n_tokens", F.size("token_ids").cast("long"))
            .withColumn("decoded", bpe.decode(F.col("token_ids"))))
