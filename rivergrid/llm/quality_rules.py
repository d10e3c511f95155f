"""Rule-based quality filter whose limits follow the corpus.

Every text is measured on its own (words, symbols, capitals, repeated lines and phrases). Instead
of one fixed cutoff for everything, each measure's limit is taken from the texts of the same
language and source: a quantile sketch per group gives its quartiles, and texts far outside them
are rejected. Few texts say little about their group, so its quartiles are averaged with those of
its language, and these with those of the whole corpus, by weights that grow with the texts.

Null and empty texts have no words and fail the base rules. Null languages and sources form groups
of their own. Repeated rows are measured and judged one by one; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.staging import staged

#: ASCII white space that separates words.
SPACE = " \t\n\u000b\f\r"
SYMBOL_CLASS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5

#: measure -> the least distance above the upper quartile that counts as far. It keeps groups in
#: which nearly all texts agree from rejecting a text over a single symbol or line.
MEASURES = {
    "symbols_per_word": 0.2,
    "dup_line_share": 0.4,
    "repeat_word_share": 0.4,
    "chars_per_word": 3.0,
}
#: Quartile distances above the upper quartile from which a value is far out.
FENCE = 4.0
#: Texts with which a group's own quartiles weigh as much as those of the wider group around it.
EVEN_WEIGHT = 2
SKETCH_K = 400


def split_words(text: Column) -> Column:
    """The words of a text, parted by ASCII white space."""
    for c in SPACE[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _from(items: Column, start: int) -> Column:
    return F.slice(items, F.lit(start), F.size(items))


def _covered(positions: Column) -> Column:
    """Words covered by three-word windows starting at the ascending ``positions``."""
    steps = F.transform(positions, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(positions, i + 1), p + 3) - p))
    return F.aggregate(steps, F.lit(0), lambda a, x: a + x)


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with m_n_words, m_word_chars, m_n_symbols, m_n_lines, m_n_dup_lines and
    m_n_repeat_words.

    m_n_repeat_words counts the words inside any three-word window that occurs at least twice in
    the text. Windows are compared by 64-bit hashes. All work stays inside the row: nothing is
    shuffled.
    """
    df = docs.withColumn("m_text", F.coalesce(F.col("text"), F.lit("")))
    df = df.withColumn("m_words", split_words(F.col("m_text")))
    words = F.col("m_words")
    df = df.withColumns({
        "m_n_words": F.size(words).cast("long"),
        "m_word_chars": F.length(F.array_join(words, "")).cast("long"),
        "m_n_symbols": F.regexp_count("m_text", F.lit(SYMBOL_CLASS)).cast("long"),
        "m_lines": F.filter(F.split("m_text", "\n"), lambda x: F.length(F.trim(x, F.lit(SPACE))) > 0),
        "m_hashes": F.transform(words, lambda w: F.xxhash64(w)),
    }).drop("m_text", "m_words")
    hashes = F.col("m_hashes")
    pairs = F.zip_with(hashes, _from(hashes, 2), lambda a, b: F.xxhash64(a, b))
    df = df.withColumns({
        "m_n_lines": F.size("m_lines").cast("long"),
        "m_n_dup_lines": (F.size("m_lines") - F.size(F.array_distinct("m_lines"))).cast("long"),
        "m_windows": F.when(F.size(hashes) > 3, F.slice(
            F.zip_with(pairs, _from(hashes, 3), lambda a, b: F.xxhash64(a, b)), F.lit(1), F.size(hashes) - 2)),
    }).drop("m_lines", "m_hashes")
    # Only texts with a repeated window need the positions of their windows.
    windows, ordered = F.col("m_windows"), F.col("m_ordered")
    df = df.withColumn("m_ordered", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.filter(ordered, lambda x, i: (F.get(ordered, i + 1)["h"] == x["h"])
                        | (F.when(i > 0, F.get(ordered, i - 1)["h"]) == x["h"]))
    df = df.withColumn("m_starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    df = df.withColumn("m_n_repeat_words", F.coalesce(_covered(F.col("m_starts")), F.lit(0)).cast("long"))
    return df.drop("m_windows", "m_ordered", "m_starts")


def _per(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _with_shares(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "m_base_failed": (F.col("m_n_words") < MIN_WORDS)
        | (F.col("m_n_repeat_words") > MAX_REPEAT_SHARE * F.col("m_n_words")),
        "m_symbols_per_word": _per("m_n_symbols", "m_n_words"),
        "m_dup_line_share": _per("m_n_dup_lines", "m_n_lines"),
        "m_repeat_word_share": _per("m_n_repeat_words", "m_n_words"),
        "m_chars_per_word": _per("m_word_chars", "m_n_words"),
    })


def _quartiles(sketches: DataFrame, level: str) -> DataFrame:
    """``sketches`` with its keys and n under the level's name, and lower and upper quartile per measure."""
    quartile = lambda m, p: F.kll_sketch_get_quantile_double(f"s_{m}", F.lit(p))
    keys = [c for c in ("lang", "source") if c in sketches.columns]
    return sketches.where(F.col("n") > 0).select(
        *[F.col(c).alias(f"{level}_{c}") for c in keys],
        F.struct("n", *[quartile(m, p).alias(f"{q}_{m}") for m in MEASURES for q, p in (("low", 0.25), ("high", 0.75))]).alias(level))


def _blended(quartile: str) -> Column:
    """A group's quartile, drawn towards its language's, and that towards the whole corpus's."""
    value = F.col(f"all.{quartile}")
    for level in ("language", "own"):
        n = F.col(f"{level}.n")
        value = F.coalesce(value + (F.col(f"{level}.{quartile}") - value) * n / (n + EVEN_WEIGHT), value)
    return value


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """One row per (lang, source) with the highest accepted value of every measure.

    Texts that fail the base rules don't shape the limits. All others do at every size of their
    group: with n texts, its own quartiles have a weight of n / (n + ``EVEN_WEIGHT``).
    """
    sketches = staged(
        measured.groupBy("lang", "source").agg(
            F.count(F.when(~F.col("m_base_failed"), 1)).alias("n"),
            *[F.kll_sketch_agg_double(F.when(~F.col("m_base_failed"), F.col(f"m_{m}")), F.lit(SKETCH_K)).alias(f"s_{m}")
              for m in MEASURES]),
        "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(f"s_{m}", F.lit(SKETCH_K)).alias(f"s_{m}") for m in MEASURES]]
    filled = sketches.where(F.col("n") > 0)
    own, language, whole = (_quartiles(df, level) for level, df in (
        ("own", filled), ("language", filled.groupBy("lang").agg(*merged)), ("all", filled.agg(*merged))))
    joined = (
        sketches.select("lang", "source")
        .join(own, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left")
        .join(language, F.col("lang").eqNullSafe(F.col("language_lang")), "left")
        .join(whole, F.lit(True), "left")
    )
    limit = lambda low, high, least: high + F.greatest(FENCE * (high - low), F.lit(least))
    return joined.select(
        F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"),
        *[limit(_blended(f"low_{m}"), _blended(f"high_{m}"), least).alias(f"limit_{m}") for m, least in MEASURES.items()])


def judge_quality(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc`` with its measures (``m_*``), m_base_failed and m_kept.

    ``carry`` names the columns that ``doc`` holds, by default all; inside the struct they can't clash
    with the measures. The measured rows are stored once, since both the limits and the verdicts need
    them. ``docs`` needs columns lang, source and text.
    """
    rows = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("doc"), "lang", "source", "text")
    measured = staged(_with_shares(text_measures(rows)).drop("text"), "quality-measures")
    limits = staged(adaptive_limits(measured), "quality-limits")
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang"))
                           & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.coalesce(F.col(f"m_{m}") <= F.col(f"limit_{m}"), F.lit(True))
    return judged.withColumn("m_kept", ~F.col("m_base_failed") & within).drop(*limits.columns)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the base rules and its group's limits, columns unchanged."""
    return judge_quality(docs).where("m_kept").select("doc.*")
