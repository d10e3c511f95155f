"""Near-duplicate documents: classes of texts linked by a similarity of word shingles.

Two texts are linked if the Jaccard similarity of their sets of five-word shingles is at least
``SIMILARITY``; linked texts and their links' texts form a class. Equal texts count once. Candidates
share a band of their DartMinHash signatures; every candidate's similarity is then computed exactly.
The bands find a pair of similarity 0.8 with a probability of 99.9 %, and more similar ones more surely.

A bucket of texts that share a band may be very large, so its pairs are never listed. First each text
is compared with the bucket's smallest one, which joins most groups of copies. Buckets that still
hold several classes are then cut into blocks, and every two blocks of a bucket are compared in a
task of their own, which returns only links between classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivergrid.llm.components import connected_components
from rivergrid.llm.dart_minhash import GOLDEN, dart_signatures, mix
from rivergrid.llm.shingles import shingle_hashes
from rivergrid.llm.staging import staged
from rivergrid.llm.workers import send_package

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6
#: Share of equal coordinates below which a pair isn't looked at again: five standard deviations of
#: the estimate under SIMILARITY.
LEAST_AGREEMENT = SIMILARITY - 5 * (SIMILARITY * (1 - SIMILARITY) / (BANDS * ROWS)) ** 0.5
#: Bytes of text that are hashed at a time.
CHUNK = 250_000
#: Texts in a block of a bucket.
BLOCK = 128


def _chunks(texts: list[bytes]):
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


@F.arrow_udf(T.StructType([T.StructField("buckets", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())]))
def signature(texts: pa.Array) -> pa.Array:
    """Keys of the buckets a text falls in, one per band, and a byte of each coordinate.

    Texts without words have none.
    """
    buckets, sketches = [], []
    for chunk in _chunks([t.encode() for t in texts.to_pylist()]):
        elements, owners = shingle_hashes(chunk, WORDS)
        marks = dart_signatures(elements, owners, len(chunk), BANDS * ROWS)
        empty = np.bincount(owners, minlength=len(chunk)) == 0
        keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(chunk), 1))
        for i in range(ROWS):
            keys = mix(keys * GOLDEN + marks[:, i::ROWS])
        buckets += [None if e else k for e, k in zip(empty, keys.view(np.int64))]
        sketches += [None if e else s.tobytes() for e, s in zip(empty, mix(marks).astype(np.uint8))]
    return pa.StructArray.from_arrays([pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], ["buckets", "sketch"])


@F.arrow_udf(T.DoubleType())
def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal bytes of two sketches."""
    left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), BANDS * ROWS) for x in (a, b))
    return pa.array((left == right).mean(axis=1))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def shingle_set(texts: pa.Array) -> pa.Array:
    """The distinct shingles of a text as 32-bit hashes."""
    out = []
    for chunk in _chunks([t.encode() for t in texts.to_pylist()]):
        elements, owners = shingle_hashes(chunk, WORDS)
        ends = np.searchsorted(owners, np.arange(len(chunk) + 1))
        out += [np.unique(elements[i:j].astype(np.uint32).view(np.int32)) for i, j in zip(ends, ends[1:])]
    return pa.array(out, pa.list_(pa.int32()))


def _id() -> Column:
    """doc_id, or a number of at least 2^62 made of the text where it is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2))


def _numbered(docs: DataFrame, *more: Column) -> DataFrame:
    """(id, digest) of every row of ``docs``, and the columns ``more``."""
    return docs.select(_id().alias("id"), F.md5(F.coalesce("text", F.lit(""))).alias("digest"), *more)


def _repeated_ids(docs: DataFrame) -> DataFrame:
    """(id, first) of the ids that stand for several texts, with the smallest digest of these."""
    ids = _numbered(docs).groupBy("id").agg(F.min("digest").alias("first"), F.max("digest").alias("last"))
    return staged(ids.where("first < last").select("id", "first"), "repeated-ids")


def _told_apart(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` (id, digest, ...) with an id for one text only: the first text of a repeated id keeps
    it, and the others get a number of at least 2^62 made of their digest."""
    other = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("digest"), 2)
    return (rows.join(repeated, "id", "left")
            .withColumn("id", F.when(F.col("digest") != F.col("first"), other).otherwise(F.col("id"))).drop("first"))


def _both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with the column of either node as ``a_`` and ``b_``."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col(column).alias(f"{side}_")), side)
    return pairs


def _shingle_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingle sets of ``nodes`` (node), from ``texts`` (node, text).

    The nodes are as many as the corpus has candidates, so they are never broadcast.
    """
    found = texts.join(nodes.distinct().hint("merge"), "node", "left_semi").dropDuplicates(["node"])
    return staged(found.select("node", shingle_set("text").alias("shingles")), "shingle-sets")


def _linked(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the candidate ``pairs`` that are similar enough."""
    likely = _both(pairs, nodes, "sketch").where(agreement("a_", "b_") >= LEAST_AGREEMENT).select("a", "b")
    both = _both(staged(likely, "likely-pairs"), sets, "shingles")
    shared = F.size(F.array_intersect("a_", "b_"))
    return both.where(shared >= SIMILARITY * (F.size("a_") + F.size("b_") - shared)).select("a", "b")


def similar_sets(sets: pa.ListArray) -> np.ndarray:
    """A matrix that says which of the sets are similar enough to each other."""
    n, size = len(sets), np.diff(sets.offsets.to_numpy())
    values, spots, counts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(n), size), np.cumsum(counts > 1) - 1
    again = counts[spots] > 1
    owner, spots = owner[again], common[spots[again]]
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int((counts > 1).sum()), 1 << 14):
        part = (spots >= start) & (spots < start + (1 << 14))
        held = np.zeros((n, 1 << 14), np.float32)
        held[owner[part], spots[part] - start] = 1
        shared += held @ held.T
    return shared >= SIMILARITY * (size[:, None] + size[None, :] - shared)


def links_between_classes(rows: pa.Table) -> pa.Table:
    """Of the similar texts among ``rows`` (node, class, shingles), as many links as join their classes."""
    rows = rows.combine_chunks()
    node, own = rows["node"].to_pylist(), rows["class"].to_pylist()
    sets = rows["shingles"].combine_chunks()
    root = {c: c for c in own}

    def find(c):
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    links = []
    for i, j in np.argwhere(np.triu(similar_sets(sets), 1)).tolist():
        if (x := find(own[i])) != (y := find(own[j])):
            root[x] = y
            links.append((node[i], node[j]))
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs``; class_id is the smallest doc_id of the class.

    A null text counts as empty, and texts without words are only alike if they are equal. Documents
    with a null id take part under a number of at least 2^62 made of their text, which is the class_id
    where a class has no other. So do all but one of the different texts that share an id.
    """
    return _classes(docs, _repeated_ids(docs))


def _classes(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    send_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = _told_apart(_numbered(docs, F.col("text")), repeated).select(F.col("id").alias("node"), "text")
    rows = staged(_numbered(docs, F.col("doc_id"), signature("text").alias("s"))
                  .select("doc_id", "id", "digest", "s.buckets", "s.sketch"), "signatures")
    rows = _told_apart(rows, repeated)
    nodes = staged(rows.groupBy("digest").agg(F.min_by(F.struct("buckets", "sketch"), "id").alias("s"), F.min("id").alias("node"))
                   .select("digest", "node", "s.buckets", "s.sketch"), "distinct-texts")
    places = nodes.select("node", F.explode("buckets").alias("bucket"))

    hubs = places.groupBy("bucket").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = staged(places.join(hubs, "bucket"), "shared-buckets")
    first = staged(shared.where("a < node").select("a", F.col("node").alias("b")).distinct(), "first-pairs")
    sets = _shingle_sets(texts, shared.select("node"))
    links = staged(_linked(first, nodes, sets), "first-links")
    classes = staged(connected_components(links), "first-classes")

    placed = shared.join(classes, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("class"))
    mixed = placed.groupBy("bucket").agg(F.min("class").alias("lo"), F.max("class").alias("hi"), F.count(F.lit(1)).alias("n"))
    mixed = mixed.where("lo < hi").select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    placed = staged(placed.join(mixed, "bucket"), "mixed-buckets")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    compared = (
        placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "class")
        .join(sets, "node").groupBy("bucket", "i", "j")
        .applyInArrow(links_between_classes, "a long, b long"))
    links = links.union(compared)
    classes = staged(connected_components(links), "classes")
    return (rows.select("doc_id", "digest").join(nodes.select("digest", "node"), "digest").join(classes, "node", "left")
            .select("doc_id", F.coalesce("component", "node").alias("class_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every class of near duplicates, the one of the smallest doc_id."""
    repeated = _repeated_ids(docs)
    keyed = _told_apart(_numbered(docs, F.struct(*docs.columns).alias("doc")), repeated)
    kept = _classes(docs, repeated).select(F.col("class_id").alias("id")).distinct()
    return keyed.join(kept, "id", "left_semi").dropDuplicates(["id"]).select("doc.*")
