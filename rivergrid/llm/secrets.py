"""Finding credentials in texts.

Three patterns find credentials by their form: values assigned to names like ``password``, access
keys, and long hexadecimal strings. A fourth test finds random strings of any form: a tokenizer's
vocabulary holds what people often write, so ordinary words need few tokens and random characters
many. Long strings with few characters per token are reported, unless they are what public texts
are full of: digests, UUIDs and names made of words and numbers. Words joined to a key, as in a path,
would hide it, so the parts of long strings are tested as well.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.llm.byte_bpe import PATTERN
from rivergrid.llm.workers import send_package

#: Kinds of spans, in the order in which spans of the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_LEAST, ACCESS_LEAST = 8, 16
#: What a match of ASSIGN must hold, in lower case: a quick look spares most texts the slow pattern.
NAMES = ("passw", "secret", "token", "key")

LEAST = 20
LONG = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")
#: Characters per token below which a long string counts as random.
MIN_PER_TOKEN = 2.0
#: Hexadecimal digests by their lengths (32: MD5, 40: SHA-1, 56 to 128: SHA-2), and UUIDs.
UUID = r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
DIGEST = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                    rf"|{UUID})")
#: What signs part in a long string; a UUID is one part.
PIECE = re.compile(rf"(?<![A-Za-z0-9+]){UUID}(?![A-Za-z0-9+])|[A-Za-z0-9+]+")
#: Characters from which a part that looks like a name is taken for one inside a key.
TELLING = 5
#: Names: words, capitals and numbers, joined by signs or capital letters.
PART = r"(?:[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*[0-9]*|[A-Z]+[0-9]*|[0-9]+)"
NAME = re.compile(rf"[-+/_=]*{PART}(?:[-+/_=]+{PART})*[-+/_=]*")
#: The words of a name, and runs of capitals.
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def is_name(string: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether a string has the form of a name and its letters make words, which need few tokens.

    Words are looked up in lower case and after a space, as the vocabulary knows them best.
    """
    if not NAME.fullmatch(string):
        return False
    words = WORD.findall(string)
    return sum(map(len, words)) >= MIN_PER_TOKEN * len(vocabulary.encode_ordinary("".join(f" {w.lower()}" for w in words)))


def looks_random(string: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether a long string has few characters per token and isn't a digest or a name."""
    return (len(string) < MIN_PER_TOKEN * len(vocabulary.encode_ordinary(string))
            and not DIGEST.fullmatch(string) and not is_name(string, vocabulary))


def random_parts(string: str, vocabulary: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Where a long string looks random: all of it, or else in parts that are neither names nor digests.

    Keys may hold signs themselves, so neighbouring parts are tested together before each alone.
    """
    if looks_random(string, vocabulary):
        return [(0, len(string))]
    series: list[list[tuple[int, int]]] = [[]]
    for m in PIECE.finditer(string):
        if not DIGEST.fullmatch(m[0]) and not is_name(m[0], vocabulary):
            series[-1].append(m.span())
        elif len(m[0]) >= TELLING:
            series.append([])
    random = lambda a, b: b - a >= LEAST and looks_random(string[a:b], vocabulary)
    found = []
    for parts in filter(None, series):
        whole = parts[0][0], parts[-1][1]
        found += [whole] if random(*whole) else [p for p in parts if random(*p)]
    return found


def find_secrets(text: str, vocabulary: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """Spans (start, kind as a place in KINDS, end) in code points, ordered.

    Random strings are sought in what the patterns leave of the text.
    """
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_LEAST]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LEAST]
    if LONG.search(text):
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        at = 0
        for start, _, end in [*sorted(spans), (len(text), 0, len(text))]:
            for m in LONG.finditer(text, at, max(at, start)):
                spans += [(m.start() + a, 3, m.start() + b) for a, b in random_parts(m[0], vocabulary)]
            at = max(at, end)
    return sorted(spans)


class SecretFinder:
    """Column functions that find and blank secrets; the vocabulary is sent to the executors."""

    def __init__(self, spark: SparkSession, rank_path: str):
        send_package(spark)
        with open(rank_path, "rb") as f:
            shared = spark.sparkContext.broadcast(f.read())
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

        @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
        def spans(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(shared.value)
            return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py() or "", vocabulary)]
                             for t in texts], pa.list_(kind))

        @F.arrow_udf("string")
        def blanked(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(shared.value)
            return pa.array([None if t is None else blank(t, find_secrets(t, vocabulary)) for t in (x.as_py() for x in texts)], pa.string())

        self._spans, self._blanked = spans, blanked

    def spans(self, text: Column) -> Column:
        """All secrets of a text, ordered by start and kind; none for a null text."""
        return self._spans(text)

    def blanked(self, text: Column) -> Column:
        """The text with every secret replaced by a mark; null stays null."""
        return self._blanked(text)


def blank(text: str, spans: list[tuple[int, int, int]], mark: str = "[secret]") -> str:
    """``text`` with spans replaced by ``mark``; spans that overlap give one mark."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


def scan_secrets(docs: DataFrame, rank_path: str) -> DataFrame:
    """``docs`` with its secrets as column ``secrets`` (kind, start, end); a column of that name is replaced."""
    return docs.withColumn("secrets", SecretFinder(docs.sparkSession, rank_path).spans(F.col("text")))


def remove_secrets(docs: DataFrame, rank_path: str) -> DataFrame:
    """``docs`` with secrets blanked in text; n_chars, if there is one, follows the new text."""
    out = docs.withColumn("text", SecretFinder(docs.sparkSession, rank_path).blanked(F.col("text")))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
