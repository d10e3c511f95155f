"""Finding license notices in texts.

Texts and notices are compared by shingles of words in lower case without punctuation. A text is cut
into overlapping windows as long as the notices sought, and each window and notice gets MinHash
values, one band each. A window that shares a band with a notice is a candidate for it; exact
containment, the share of the notice's shingles that the window holds, then decides.

A window shares a MinHash value with a notice only if it holds one of the notice's shingles. Texts
without any, nearly all, are passed over before windows are built, which loses nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    license: str  # SPDX identifier
    text: str
    #: Licenses whose texts hold this notice as well: it says nothing in a document that states one of them.
    unless: tuple[str, ...] = ()


def _gnu(name: str, version: str) -> str:
    return f"the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or"


#: Sentences that state a license, by SPDX identifier. Of longer notices they are the part that tells
#: the license and its version apart from others: a word changed there takes over a fifth of the shingles.
#: Licenses that differ by a clause left out are told apart by the words that meet where it is missing.
SENTENCES = (
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Notice("MIT", "Released under the MIT License"),
    Notice("MIT", "Licensed under the MIT License"),
    Notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ("MIT-0",)),
    Notice("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    Notice("MIT-0", "Software is furnished to do so. THE SOFTWARE IS PROVIDED \"AS IS\""),
    Notice("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                  "provided that the above copyright notice and this permission notice appear in all copies"),
    Notice("0BSD", "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\""),
    Notice("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    Notice("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    Notice("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    Notice("GPL-3.0", _gnu("General Public License", "3")),
    Notice("GPL-2.0", _gnu("General Public License", "2")),
    Notice("LGPL-3.0", _gnu("Lesser General Public License", "3")),
    Notice("LGPL-2.1", _gnu("Lesser General Public License", "2.1")),
    Notice("AGPL-3.0", _gnu("Affero General Public License", "3")),
    Notice("GPL-3.0", "the terms of the GNU General Public License version 3 as published by the Free Software Foundation"),
    Notice("GPL-2.0", "the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    Notice("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", ("BSD-2-Clause",)),
    Notice("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software "
                           "without specific prior written permission"),
    Notice("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE"),
    Notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    Notice("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    Notice("Unlicense", "This is free and unencumbered software released into the public domain"),
    Notice("LicenseRef-All-Rights-Reserved", "All rights reserved", ("BSD-2-Clause", "BSD-3-Clause")),
)
CREATIVE_COMMONS = {
    "CC-BY-4.0": "Attribution", "CC-BY-SA-4.0": "Attribution-ShareAlike", "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives", "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}
NOTICES = (
    *SENTENCES,
    *[Notice(i, f"SPDX-License-Identifier: {i}", ("MIT-0",) if i == "MIT" else ())
      for i in (*dict.fromkeys(n.license for n in SENTENCES if not n.license.startswith("LicenseRef")), *CREATIVE_COMMONS, "CC0-1.0")],
    *[Notice(i, f"Licensed under {i[:-4].replace('-', ' ', 1)} 4.0") for i in CREATIVE_COMMONS],
    *[Notice(i, f"licensed under a Creative Commons {name} 4.0 International License") for i, name in CREATIVE_COMMONS.items()],
    *[Notice(i, f"licensed under the Creative Commons {name} 4.0 International License") for i, name in CREATIVE_COMMONS.items()],
    Notice("CC0-1.0", "CC0 1.0 Universal"),
)
#: Words in a shingle; a shorter notice is one shingle of its own length.
SHINGLE = 5
CONTAINED = 0.8
#: A window of 1.5 times a notice's shingles, moved by half of them, holds every notice whole. Then it
#: shares at least 2/3 of the shingles of both, or 1/2 if a fifth of the notice is changed, and
#: 16 bands of one value find it with a probability of at least 1 - 0.5^16 = 99.998 %.
BANDS = 16


def _words(text: str) -> Column:
    """Hashes of a text's words in order."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingles(hashes: Column, size: int) -> Column:
    """Hashes of the runs of ``size`` words in order."""
    shingles = hashes
    for i in range(1, size):
        shingles = F.zip_with(shingles, F.slice(hashes, F.lit(i + 1), F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    return F.slice(shingles, F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(0)))


def _bands(shingles: Column) -> Column:
    """The set's MinHash values. Each band hashes the shingles anew, so that any of them is the least
    with equal chance, whatever it is in other bands."""
    least = lambda band: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(band))))
    return F.array(*[least(band) for band in range(BANDS)])


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row per document and license it states: doc_id, license, containment and n_places.

    containment is the largest share of a notice's shingles found together, and n_places the number
    of windows that hold enough of one; a notice may lie in two that overlap. A notice that other
    licenses' texts share counts only in documents that state none of these. Null and empty texts
    state none. Documents that share an id are reported together.
    """
    spark = docs.sparkSession
    rows = spark.createDataFrame([(n.license, n.text, list(n.unless)) for n in notices], "license string, sentence string, unless array<string>")
    rows = rows.withColumn("words", _words(F.col("sentence"))).where(F.size("words") > 0)
    by_size = F.array(*[_shingles(F.col("words"), size) for size in range(1, SHINGLE + 1)])
    known = (
        rows.withColumn("size", F.least(F.size("words"), F.lit(SHINGLE)))
        .select("license", "unless", "size", F.array_distinct(F.get(by_size, F.col("size") - 1)).alias("wanted"))
        .withColumns({"length": F.size("wanted"), "marks": _bands(F.col("wanted"))}))
    # A handful of rows, as many as there are notices.
    wanted: dict[tuple[int, int], set[int]] = {}
    for r in known.select("size", "length", "wanted").collect():
        wanted.setdefault((r["size"], r["length"]), set()).update(r.wanted)
    sizes = sorted({size for size, _ in wanted})

    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    texts = texts.select("doc_id", *[_shingles(F.col("words"), size).alias(f"shingles_{size}") for size in sizes])
    step = F.greatest(F.floor(F.col("length") / 2), F.lit(1)).cast("int")
    # Texts without a wanted shingle have nothing to explode. As a filter, the test would be run ahead
    # of the shingles and compute them twice.
    sought = [
        F.when(F.arrays_overlap(f"shingles_{size}", held), F.struct(
            F.lit(size).alias("size"), F.lit(length).alias("length"), F.col(f"shingles_{size}").alias("shingles"), held.alias("held")))
        for (size, length), hashes in sorted(wanted.items()) for held in [F.array(*[F.lit(h) for h in sorted(hashes)])]]
    windows = (
        texts.select("doc_id", F.explode(F.array_compact(F.array(*sought))).alias("sought")).select("doc_id", "sought.*")
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.greatest(F.size("shingles"), F.lit(1)), step)))
        .withColumn("window", F.slice("shingles", F.col("start"), F.col("length") + step))
        .where(F.arrays_overlap("window", "held")))
    bands = windows.select("doc_id", "size", "length", "start", "window", F.posexplode(_bands(F.col("window"))).alias("band", "mark"))
    marks = known.select("license", "unless", "size", "wanted", "length", F.posexplode("marks").alias("band", "mark"))
    candidates = bands.join(F.broadcast(marks), ["size", "length", "band", "mark"])
    share = F.size(F.array_intersect("wanted", "window")) / F.size("wanted")
    found = candidates.withColumn("share", share).where(F.col("share") >= CONTAINED)
    # Notices may differ in one word only, such as a version: the one that fits a place best counts.
    places = found.groupBy("doc_id", "size", "length", "start").agg(F.max(F.struct("share", "license", "unless")).alias("best"))
    stated = places.groupBy("doc_id", "best.license", "best.unless").agg(F.max("best.share").alias("share"), F.count(F.lit(1)).alias("n"))
    # A document has at most one row per notice here.
    stated = stated.withColumn("all", F.collect_set("license").over(Window.partitionBy("doc_id"))).where(~F.arrays_overlap("unless", "all"))
    return stated.groupBy("doc_id", "license").agg(F.max("share").alias("containment"), F.sum("n").alias("n_places"))
