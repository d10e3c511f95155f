"""Language identification, also of texts that mix languages.

Each letter is seen with its two neighbours; how often a language has such a triple is learned from
texts of known language. A word's score for a language is the sum over its letters. The script of a
word narrows the candidates to languages that were seen in that script. Viterbi's algorithm then
labels the words of a text so that the sum of their scores, less a penalty for every change of
language, is highest: single odd words don't count, quotes and passages in another language do.

All words of many texts are scored in arrays at once, without a list of words, so memory depends
neither on the vocabulary nor on the length of a text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.workers import send_package

#: First characters of the ranges that scripts take up; a range ends where the next one starts.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B80: "Tamil", 0x0C00: "Telugu",
    0x0C80: "Kannada", 0x0D00: "Malayalam", 0x0E00: "Thai", 0x0E80: "Lao", 0x1000: "Burmese", 0x10A0: "Georgian",
    0x1100: "Hangul", 0x1200: "Ethiopic", 0x1780: "Khmer", 0x1E00: "Latin", 0x1F00: "Greek", 0x3040: "Kana",
    0x3400: "Han", 0xAC00: "Hangul", 0xF900: "Han", 0xFB50: "Arabic", 0xFF00: "Latin", 0x20000: "Han",
}
#: Triples of letters are told apart by a hash of so many values.
TRIPLES = 1 << 16
#: Texts from which a language is learned, about: more of them hardly change a table of this size.
LEARNED_TEXTS = 2_000
#: What a change of language costs, in natural logarithms of probability: about three telling words.
SWITCH = 10.0
#: Share of a language's letters that must be in a script for it to be a candidate there.
USUAL = 0.001
#: Characters scored together.
CHUNK = 2_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case letter, or 0 for what isn't a letter; and its script."""
    lower = np.zeros(sys.maxunicode + 1, np.uint32)
    for i in range(0x40000):
        if (c := chr(i)).isalpha():
            lower[i] = ord(c.lower()[0])
    names = list(dict.fromkeys(SCRIPTS.values()))
    starts = np.array(list(SCRIPTS))
    script = np.array([names.index(n) for n in SCRIPTS.values()], np.int8)
    return lower, np.repeat(script, np.diff([*starts, sys.maxunicode + 1]))


@dataclass
class Letters:
    """The letters of some texts, one after another."""

    triple: np.ndarray
    script: np.ndarray
    #: For each word: its first letter's place among the letters, its place in its text, its text.
    first: np.ndarray
    place: np.ndarray
    text: np.ndarray


def letters_of(texts: list[str]) -> Letters:
    lower, scripts = _characters()
    joined = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    low = lower[joined]
    at = np.flatnonzero(low)
    before, here, after = low[at - 1], low[at], low[at + 1]
    triple = (before * np.uint32(0x9E3779B1) ^ here * np.uint32(0x85EBCA6B) ^ after * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
    first = np.flatnonzero(before == 0)
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(starts, at[first], side="right") - 1
    return Letters(triple >> np.uint32(16), scripts[joined[at]], first, at[first] - starts[text], text)


def best_labels(scores: np.ndarray, starts: np.ndarray, switch: float) -> np.ndarray:
    """The most probable label of every word, by Viterbi's algorithm over all texts side by side.

    ``scores`` has a row per word and a column per label; ``starts`` are the texts' first words.
    """
    sizes = np.diff(np.append(starts, len(scores)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    live = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes.max(initial=0)), side="right")
    came, total = np.zeros(scores.shape, np.int16), np.zeros((len(starts), scores.shape[1]))
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(live.tolist()):
        v = total[:n]
        if t:
            top = v.argmax(axis=1)
            changed = v[np.arange(n), top] - switch
            came[starts[:n] + t] = np.where(v < changed[:, None], top[:, None], own)
            np.maximum(v, changed[:, None], out=v)
        v += scores[starts[:n] + t]
    labels, state = np.zeros(len(scores), np.int64), total.argmax(axis=1)
    for t in range(len(live) - 1, -1, -1):
        at, n = starts[: live[t]] + t, live[t]
        labels[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return labels


@dataclass(frozen=True)
class LanguageModel:
    """What was learned: ``weights`` per triple and language, ``usual`` per script and language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    usual: np.ndarray
    switch: float = SWITCH

    def label(self, texts: list[str | None]) -> Iterator[tuple[str, float, list[tuple[int, int, str]]]]:
        """Language, score and spans (start, end, language) of each text."""
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= CHUNK:
                yield from self._label(some)
                some, size = [], 0
        yield from self._label(some)

    def _label(self, texts: list[str]) -> Iterator[tuple[str, float, list[tuple[int, int, str]]]]:
        found = letters_of(texts)
        if not len(found.first) or not self.languages:
            yield from ((UNKNOWN, 0.0, []) for _ in texts)
            return
        scores = np.add.reduceat(self.weights[found.triple], found.first, axis=0, dtype=np.float64)
        usual = self.usual[found.script[found.first]]
        scores = np.where(usual.any(axis=1, keepdims=True), np.where(usual, scores, scores.min(axis=1, keepdims=True) - self.switch), 0)
        bounds = np.searchsorted(found.text, np.arange(len(texts) + 1))
        labels = best_labels(scores, np.unique(bounds[:-1][np.diff(bounds) > 0]), self.switch)
        letters = np.diff(np.append(found.first, len(found.triple)))
        for text, lo, hi in zip(texts, bounds, bounds[1:]):
            if lo == hi:
                yield UNKNOWN, 0.0, []
                continue
            mine = labels[lo:hi]
            share = np.bincount(mine, letters[lo:hi], len(self.languages)) / letters[lo:hi].sum()
            top = int(share.argmax())
            sums = scores[lo:hi][mine == top].sum(axis=0)
            cuts = np.flatnonzero(np.diff(mine)) + 1
            edges = [0, *found.place[lo:hi][cuts].tolist(), len(text)]
            spans = [(a, b, self.languages[k]) for a, b, k in zip(edges, edges[1:], mine[[0, *cuts]].tolist())]
            yield self.languages[top], float(share[top] / np.exp(sums - sums[top]).sum()), spans


def fit_languages(docs: DataFrame, learned_texts: int = LEARNED_TEXTS) -> LanguageModel:
    """Learn from ``docs`` (text, lang); rows without either are skipped.

    About ``learned_texts`` texts of each language are read, whole, chosen by a hash of the text. What
    reaches the driver is a table of fixed size per language. Without rows no language is known.
    """
    send_package(docs.sparkSession)
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    share = known.groupBy("lang").agg((F.lit(float(learned_texts)) / F.count(F.lit(1))).alias("share"))
    drawn = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    chosen = known.join(share, "lang").where(drawn < F.col("share")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                texts = batch["text"].filter(pa.array(langs == lang)).to_pylist()
                found = letters_of(texts)
                n = np.bincount(np.concatenate([found.triple, TRIPLES + found.script.astype(np.int64)]), minlength=TRIPLES)
                what = np.flatnonzero(n)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(what)), "what": what, "n": n[what]})

    table = chosen.mapInArrow(count, "lang string, what long, n long").groupBy("lang", "what").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((TRIPLES + len(set(SCRIPTS.values())), len(languages)))
    counts[table["what"], [languages.index(x) for x in table["lang"]]] = table["n"]
    triples, scripts = counts[:TRIPLES] + 0.5, counts[TRIPLES:]
    weights = np.log(triples / triples.sum(axis=0))
    return LanguageModel(tuple(languages), weights.astype(np.float32), scripts >= np.maximum(1, USUAL * scripts.sum(axis=0)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> Column:
    """A column for ``docs``: struct of lang, score and spans of the column ``text``.

    ``lang`` is the language of most letters, ties to the first by name; ``score`` is its share of
    the letters times its probability in the words labelled with it. ``spans`` cover the text from
    its start to its end, in code points, each with its language. A text that is null or has no
    letter has language ``und``, score 0 and no spans. Equal texts get equal results.
    """
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [(lang, score, [dict(zip(("start", "end", "lang"), s)) for s in spans])
                 for lang, score, spans in shared.value.label(texts.to_pylist())]
        lang, score, spans = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, pa.list_(span))], ["lang", "score", "spans"])

    return identify(F.col("text"))
