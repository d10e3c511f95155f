"""Aligning the tokens of two tokenizers on the same text.

Both tokenizers cut the same bytes, a space and the text: one is a byte-level BPE of the tokenizers
library, the other a sentencepiece model, which adds that space itself. The spans in characters that
the libraries report are the coarse cuts. Where a token ends inside a character of several bytes, as
byte-level and byte-fallback tokens do, the bytes that the tokens stand for place its end exactly.

Neither tokenizer joins anything across a space that follows a visible character, so a text falls
into words there and every distinct word is aligned once for each Python worker that meets it.

* *Groups* are the shortest runs in which both tokenizers end a token at the same byte.
* A *link* is a pair of token occurrences, one of each tokenizer, that share bytes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.staging import staged
from rivergrid.llm.workers import send_package

#: Where a text can be cut without changing how either tokenizer reads it.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?!\Z)")
#: Characters of words that a worker remembers; beyond them it forgets the words that it met once.
REMEMBERED = 5_000_000
#: Characters of new words that are encoded together.
TOGETHER = 200_000
#: Characters of texts that are cut into words before the new ones among them are aligned.
CHUNK = 1_000_000
#: Pairs of ids up to which their counts are sent to every executor (some 20 MB); the pairs that real
#: text links are far fewer than those that two vocabularies allow, but not bounded otherwise.
SENT_PAIRS = 500_000
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_of_symbol() -> dict[str, int]:
    """The visible characters by which byte-level vocabularies write bytes: printable ones stand for
    themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def refined_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray, at_byte: np.ndarray) -> np.ndarray:
    """The byte at which each token ends.

    ``starts`` and ``ends`` are spans in characters, ``sizes`` the tokens' lengths in bytes and
    ``at_byte`` the byte position of every character. A span's end holds if the token covers whole
    characters; behind a token that doesn't, ends follow from the bytes since the last one that does.
    """
    coarse, total = at_byte[ends], np.cumsum(sizes)
    exact = coarse - at_byte[starts] == sizes
    exact[1:] &= starts[1:] >= ends[:-1]
    anchor = np.maximum.accumulate(np.where(exact, np.arange(len(exact)), -1))
    since = total - np.where(anchor >= 0, total[anchor], 0)
    return np.where(exact, coarse, np.where(anchor >= 0, coarse[anchor], 0) + since)


class Words:
    """What is known of a batch of words: for each its counts, the text of its groups and its links."""

    def __init__(self, n: int):
        self.n_a, self.n_b, self.n_groups = (np.zeros(n, np.int64) for _ in range(3))
        self.groups, self.whole = [""] * n, np.ones(n, bool)
        self.links, self.n_links = np.zeros(0, np.int64), np.zeros(n, np.int64)


class Aligner:
    """Aligns words by a tokenizers file and a sentencepiece model, both given by their content."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        symbols = byte_of_symbol()
        vocabulary = sorted((i, t) for t, i in self.a.get_vocab().items())
        self.bytes_a = [b""] * (vocabulary[-1][0] + 1)
        for i, token in vocabulary:
            self.bytes_a[i] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        self.bytes_b = [
            bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()
            for p in map(self.b.id_to_piece, range(self.b.get_piece_size()))]
        self.size_a, self.size_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        self.names = np.array([str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))], object)

    def align(self, words: list[str]) -> Words:
        """Align words as if each followed a space; ``whole`` is false for those that a tokenizer alters."""
        out = Words(len(words))
        together, alone = [], []
        for k, w in enumerate(words):
            (together if w and not w[-1].isspace() and "▁" not in w else alone).append(k)
        links, of = [], []
        for group in [together] * bool(together) + [[k] for k in alone]:
            for some in [group] if self._align(words, group, out, links, of) else [[k] for k in group]:
                if some is not group and not self._align(words, some, out, links, of):
                    out.whole[some[0]] = False
        if links:
            of, links = np.concatenate(of), np.concatenate(links)
            out.links = links[np.argsort(of, kind="stable")]
            out.n_links = np.bincount(of, minlength=len(words))
        return out

    def _align(self, words: list[str], group: list[int], out: Words, links: list, of: list) -> bool:
        """Align the words of ``group`` as one text, unless its tokens don't give back its bytes."""
        text = " ".join(words[k] for k in group)
        spaced = " " + text
        code_a, code_b = self.a.encode(spaced, add_special_tokens=False), self.b.encode(text, return_type="offset_mapping")
        a, b = np.array(code_a.ids), np.array(code_b["ids"])
        raw = spaced.encode()
        if any(b"".join(map(t.__getitem__, ids.tolist())) != raw for t, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            return False
        points = np.frombuffer(spaced.encode("utf-32-le"), np.uint32)
        at_byte = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
        spans_a, spans_b = np.array(code_a.offsets), np.array(code_b["offsets"]) + 1
        spans_b[0, 0] = 0
        ends_a = refined_ends(spans_a[:, 0], spans_a[:, 1], self.size_a[a], at_byte)
        ends_b = refined_ends(spans_b[:, 0], spans_b[:, 1], self.size_b[b], at_byte)

        chars = np.cumsum([len(words[k]) + 1 for k in group])
        word_ends, k = at_byte[chars], np.array(group)
        # Between neighbouring ends of either kind lies exactly one link.
        ends = np.union1d(ends_a, ends_b)
        links.append(a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)])
        of.append(k[np.searchsorted(word_ends, ends)])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        count = lambda e: np.diff(np.searchsorted(e, word_ends, side="right"), prepend=0)
        out.n_a[k], out.n_b[k], out.n_groups[k] = count(ends_a), count(ends_b), count(cuts)

        in_a, in_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        order = np.argsort(np.concatenate([2 * in_a, 2 * in_b + 1]), kind="stable")
        marks = np.where(np.concatenate([np.isin(ends_a, cuts), np.isin(ends_b, cuts)]), np.repeat(["|", ";"], [len(a), len(b)]), ",")
        listed = "".join((self.names[np.concatenate([a, b])] + marks.astype(object))[order])
        at = -1
        stops = np.cumsum(out.n_groups[k])
        semicolons = np.flatnonzero(np.frombuffer(listed.encode(), np.uint8) == ord(";"))
        for word, stop in zip(group, semicolons[stops - 1].tolist()):
            out.groups[word] = listed[at + 1 : stop]
            at = stop
        return True


class _Numbers(dict):
    """word -> its number; unseen words get the next one and wait in ``new``."""

    def __init__(self, known=()):
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class TextAligner:
    """Aligns texts, remembering the words it has met."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.aligner = Aligner(byte_level, pieces)
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.held = _Numbers(), 0
        self.groups: list[str] = []
        self.counts, self.whole = np.zeros((4, 0), np.int64), np.zeros(0, bool)
        self.links, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.met = np.zeros(0, np.int64)

    def _thin_out(self) -> None:
        """Forget the words met once since the last time, or all if most of them came again."""
        again = self.met > 1
        words = [w for w, k in zip(self.numbers, again.tolist()) if k]
        held = sum(map(len, words)) + len(words)
        if held > REMEMBERED // 2:
            self._forget()
            return
        self.numbers, self.held = _Numbers(zip(words, range(len(words)))), held
        self.groups = [g for g, k in zip(self.groups, again.tolist()) if k]
        self.links = self.links[np.repeat(again, self.counts[3])]
        self.counts, self.whole = self.counts[:, again], self.whole[again]
        self.starts = np.cumsum(self.counts[3]) - self.counts[3]
        self.met = np.ones(len(words), np.int64)

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        found, some, size = [], [], 0
        for word in new:
            some.append(word)
            size += len(word) + 1
            if size >= TOGETHER:
                found.append(self.aligner.align(some))
                self.held, some, size = self.held + size, [], 0
        found.append(self.aligner.align(some))
        self.held += size
        for w in found:
            self.groups += w.groups
        self.counts = np.concatenate([self.counts, *[[w.n_a, w.n_b, w.n_groups, w.n_links] for w in found]], axis=1)
        self.whole = np.concatenate([self.whole, *[w.whole for w in found]])
        self.links = np.concatenate([self.links, *[w.links for w in found]])
        self.starts = np.cumsum(self.counts[3]) - self.counts[3]

    def texts(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        """For each text: its numbers of tokens of both kinds, groups and links; the digest of its
        groups; its distinct pairs of linked ids, ascending, and how many links hold each pair."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text or "")
            if size >= CHUNK:
                yield from self._known(some)
                some, size = [], 0
        yield from self._known(some)

    def _known(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        if self.held > REMEMBERED:
            self._thin_out()
        cut = [list(map(self.numbers.__getitem__, BETWEEN_WORDS.split(text))) if text else [] for text in texts]
        if self.numbers.new:
            self._learn()
        cut = [np.fromiter(words, np.int64, len(words)) for words in cut]
        met = np.bincount(np.concatenate([*cut, []]).astype(np.int64), minlength=len(self.numbers))
        met[: len(self.met)] += self.met
        self.met = met
        for at in cut:
            if not len(at) or not self.whole[at].all():
                yield np.zeros(4, np.int64), "", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            digest = hashlib.sha256(";".join(map(self.groups.__getitem__, at.tolist())).encode()).hexdigest()
            sizes = self.counts[3, at]
            ends = np.cumsum(sizes)
            pairs = self.links[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1])]
            yield self.counts[:, at].sum(axis=1), digest, *np.unique(pairs, return_counts=True)


@lru_cache(maxsize=1)
def text_aligner(byte_level: str, pieces: bytes) -> TextAligner:
    return TextAligner(byte_level, pieces)


ALIGNMENT = ("struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string, "
             "pairs: array<bigint>, times: array<int>>")


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """``docs`` with ``alignment``, how the tokens of both tokenizers lie on each text.

    It holds the numbers of tokens of the byte-level tokenizer (a) and of the sentencepiece model (b),
    of groups and of links; the SHA-256 of the groups, written as ids like ``a1,a2|b1;a3|b2,b3``; and
    the distinct pairs of linked ids, each as one number (a * 2^32 + b), with how many of the text's links hold it.

    Special tokens written in a text are plain text. Null and empty texts, and texts that a tokenizer
    doesn't give back byte by byte, have no tokens: all numbers are 0 and the digest is empty. Equal
    rows stay rows of their own. An ``alignment`` that ``docs`` already has is replaced.
    """
    spark = docs.sparkSession
    send_package(spark)
    with open(tokenizer_path, encoding="utf-8") as a, open(model_path, "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))

    @F.arrow_udf(ALIGNMENT)
    def alignment(texts: pa.Array) -> pa.Array:
        counts, digests, pairs, times = [], [], [], []
        for n, digest, pair, time in text_aligner(*shared.value).texts(texts.to_pylist()):
            counts.append(n), digests.append(digest), pairs.append(pair), times.append(time.astype(np.int32))
        offsets = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*x, np.zeros(0, t)]).astype(t)))
                 for x, t in ((pairs, np.int64), (times, np.int32))]
        numbers = np.array(counts, np.int64).reshape(-1, 4).T
        return pa.StructArray.from_arrays(
            [*map(pa.array, numbers), pa.array(digests, pa.string()), *lists],
            ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return docs.withColumn("alignment", alignment(F.col("text")))


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Aligned documents with how well the whole corpus supports their links.

    The count of a pair of ids is the number of links in the corpus that hold it. ``n_best`` is how
    many of a document's links have the highest count of their sentencepiece id, ties included, and
    ``count_sum`` the sum of the counts over its links. The arrays of pairs are dropped; documents
    without links get zeros.
    """
    rows = staged(aligned.withColumn("link_row", F.monotonically_increasing_id()), "alignments")
    links = rows.select("link_row", F.inline(F.arrays_zip("alignment.pairs", "alignment.times")).alias("pair", "n"))
    counts = staged(links.groupBy("pair").agg(F.sum("n").alias("links")), "pair-counts")
    piece = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("piece")
    highest = counts.groupBy(piece).agg(F.max("links").alias("most"))
    judged = staged(counts.withColumn("piece", piece).join(highest, "piece").select("pair", "links", (F.col("links") == F.col("most")).alias("best")), "pair-support")
    support = links.join(F.broadcast(judged) if judged.count() <= SENT_PAIRS else judged, "pair").groupBy("link_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("links")).alias("count_sum"))
    kept = rows.withColumn("alignment", F.col("alignment").dropFields("pairs", "times")).drop("n_best", "count_sum")
    return kept.join(support, "link_row", "left").drop("link_row").na.fill(0, ["n_best", "count_sum"])
