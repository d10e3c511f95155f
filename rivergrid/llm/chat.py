"""Chat logs to training texts: drop snapshots of conversations that went on, render the rest.

Chat services often log a conversation anew after every turn, so a long conversation is preceded by
all its beginnings. Each turn gets a rolling hash of the conversation up to it. A conversation whose
last hash is found inside a longer one is such a beginning and is left out; of equal conversations
the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.llm.staging import staged

TURN = "<|{role}|>\n{text}<|end|>\n"


def _hashed_turns(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, its place and two 64-bit hashes of all turns up to it.

    A turn's own hash covers its place, role and text, and the hashes of the turns so far are
    combined by exclusive or. Texts stay behind: only hashes are shuffled.
    """
    part = lambda salt: F.xxhash64(F.lit(salt), "role", F.col("role").isNull(), "text", F.col("text").isNull())
    rows = turns.select("conv_id", "turn", part(1).alias("a"), part(2).alias("b"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "a", "b")
    placed = rows.withColumn("place", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    mixed = lambda c: F.bit_xor(F.xxhash64("place", c)).over(so_far)
    last = F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull()
    return placed.select("conv_id", "place", mixed("a").alias("h1"), mixed("b").alias("h2"), last.alias("last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and copies (equal conversations, itself included) of every conversation to keep.

    Turns are ordered by turn, null last, and ties by role and text. Rows without a conv_id belong
    to no conversation. A repeated row counts as a turn said twice.
    """
    hashed = staged(_hashed_turns(turns.where(F.col("conv_id").isNotNull())), "chat-prefixes")
    key = ["place", "h1", "h2"]
    whole = hashed.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    inner = hashed.where("not last").select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv_id", "copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per kept conversation: conv_id, n_turns, copies and its rendered text.

    Null roles and texts are rendered as empty. An empty table gives no rows.
    """
    kept = staged(maximal_conversations(turns), "chat-kept").withColumnRenamed("conv_id", "kept_id")
    before, _, rest = TURN.partition("{role}")
    middle, _, after = rest.partition("{text}")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.lit(before), role, F.lit(middle), text, F.lit(after))
    tie = F.xxhash64(F.lit(1), "role", F.col("role").isNull(), "text", F.col("text").isNull())
    rows = turns.select("conv_id", F.struct(F.col("turn").isNull().alias("none"), "turn", tie.alias("tie"), said.alias("said")).alias("t"))
    return (
        rows.join(kept, F.col("conv_id") == F.col("kept_id")).groupBy("conv_id", "copies")
        .agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select("conv_id", F.size("t").cast("long").alias("n_turns"), "copies", F.array_join("t.said", "").alias("text"))
    )
