"""Mixing sources to target weights by repeating documents.

A source's target repetition rate is the mean number of copies each of its documents should get.
Every document draws its own number of copies from a Poisson distribution with that mean, by
inverting the distribution at a uniform number hashed from the seed and the document's id. The
draw needs no coordination, is the same on every run, and a source of any size is spread evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.staging import staged

#: Largest mean drawn at once; larger means are drawn as the sum of several independent counts.
MAX_MEAN = 200.0
#: Copies of a document that one task makes at a time, where a source is so rare that it has many.
BLOCK = 1000
#: Probability above which the distribution's tail is cut: far below what a 53-bit draw can reach.
TAIL = 1 - 1e-16


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(float(1 << 53))


def _thresholds(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... up to the tail, for ``mean`` of at most MAX_MEAN."""
    most = (mean + 10 * F.sqrt(mean) + 20).cast("int")
    step = lambda a, k: F.struct(
        (a["p"] * mean / k).alias("p"),
        F.array_append(a["c"], F.element_at(a["c"], -1) + a["p"] * mean / k).alias("c"))
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("c"))
    return F.filter(F.aggregate(F.sequence(F.lit(1), most), start, step, lambda a: a["c"]), lambda c: c < TAIL)


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, total: float | None = None) -> DataFrame:
    """One row per source with ``rate``, the mean number of copies of each document.

    ``weights`` has one row per source (source, weight); weights are scaled to sum to 1 over the
    sources that have documents, and sources it doesn't name get rate 0. Without it all sources
    weigh the same. ``total`` is the expected number of documents in the mix, by default as many as
    ``docs`` has. A null source is a source of its own.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        counts = counts.withColumn("weight", F.lit(1.0))
    else:
        w = weights.groupBy(F.col("source").alias("w_source")).agg(F.sum("weight").cast("double").alias("weight"))
        counts = counts.join(w, F.col("source").eqNullSafe(F.col("w_source")), "left").select(
            "source", "n", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    sums = counts.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    wanted = F.col("all_n") if total is None else F.lit(float(total))
    return counts.join(sums, F.lit(True)).select(
        "source", F.coalesce(F.try_divide(F.col("weight") * wanted, F.col("all_weight") * F.col("n")), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: float | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with every row repeated by its draw, in an order shuffled over all partitions.

    A ``copy`` column numbers a document's copies from 1; it replaces a column of that name. A source
    of a few documents, even of one, has them repeated as often as its weight asks for. The draw
    depends on doc_id and source, so rows that share both share their count. Null ids draw by
    their text. An empty table stays empty.
    """
    rates = repetition_rates(docs, weights, total)
    parts = F.greatest(F.ceil(F.col("rate") / MAX_MEAN), F.lit(1)).cast("int")
    rates = staged(rates.withColumn("mix_parts", parts).select(
        F.col("source").alias("mix_source"), "mix_parts", _thresholds(F.col("rate") / F.col("mix_parts")).alias("mix_below")), "rates")
    key, source = F.col("mix_key"), F.col("source")
    docs = docs.drop("copy")
    rows = docs.select("source", F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256), F.lit("")).alias("mix_key"),
                       F.struct(*docs.columns).alias("doc"))
    drawn = F.transform(F.sequence(F.lit(1), F.col("mix_parts")), lambda part: _uniform(F.lit(seed), key, source, part))
    counts = F.transform(drawn, lambda u: F.size(F.filter("mix_below", lambda c: c <= u)))
    copies = F.aggregate(counts, F.lit(0).cast("long"), lambda n, more: n + more)

    def drawn_from(some: DataFrame) -> DataFrame:
        return rows.join(some, source.eqNullSafe(F.col("mix_source"))).select("mix_key", "source", "doc", copies.alias("mix_n"))

    def numbers(first: Column | int, last: Column, step: int = 1) -> Column:
        # The outer form keeps Spark from drawing once more to find documents without copies.
        return F.explode_outer(F.when(last >= first, F.sequence(F.lit(first).cast("long"), last, F.lit(step).cast("long"))))

    # A document of a rare source can have any number of copies, so they are made in blocks, each by
    # the task that its block is dealt to.
    few = drawn_from(rates.where("mix_parts = 1")).withColumn("copy", numbers(1, F.col("mix_n")))
    many = drawn_from(rates.where("mix_parts > 1")).withColumn("mix_block", numbers(1, F.col("mix_n"), BLOCK)).where("mix_block is not null")
    many = many.repartition("mix_key", "source", "mix_block").withColumn(
        "copy", numbers(F.col("mix_block"), F.least(F.col("mix_block") + BLOCK - 1, "mix_n"))).drop("mix_block")
    out = few.unionByName(many).where("copy is not null").withColumn("copy", F.col("copy").cast("int"))
    out = out.withColumn("mix_order", F.xxhash64(F.lit(seed), F.lit("order"), key, source, F.col("copy")))
    return out.repartition("mix_order").sortWithinPartitions("mix_order").select("doc.*", "copy")
