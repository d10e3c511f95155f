"""The package's operators applied to the tables of a data folder.

Each function takes the session and the folder and returns one result for the whole table. The
tokenizer's rank file is looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.llm.byte_bpe import tokenize
from rivergrid.llm.chat import render_conversations
from rivergrid.llm.language_id import fit_languages, identify_languages
from rivergrid.llm.licenses import find_licenses
from rivergrid.llm.mixing import mix_sources
from rivergrid.llm.near_duplicates import near_duplicate_classes
from rivergrid.llm.quality_model import fit_discriminant, text_statistics
from rivergrid.llm.quality_rules import judge_quality
from rivergrid.llm.secrets import KINDS, scan_secrets
from rivergrid.llm.staging import staged
from rivergrid.llm.token_alignment import align_tokens, with_link_support
from rivergrid.llm.url_reputation import judge_urls
from rivergrid.llm.vector_search import nearest_by_inner_product, scaled

#: A text scoring at least this much is predicted to be good. Most labelled texts are, and losing
#: good text costs more than keeping some bad.
GOOD = 0.3


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product for every 20th embedding, to mine related items."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return nearest_by_inner_product(vectors, vectors.where("vec_id % 20 = 0"), 20)


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations as training texts, without snapshots of conversations that went on."""
    return render_conversations(_table(spark, data_dir, "conversations"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that documents state, to keep or drop text by its terms."""
    return find_licenses(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in documents: counts by kind, a digest of those found by pattern, and all spans."""
    found = scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"), rank_file())
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(of(*KINDS[:3])), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = judge_quality(_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select(
        "doc.doc_id", *[F.col(f"m_{c}").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that every source makes up the same share, in shuffled order."""
    return mix_sources(_table(spark, data_dir, "documents"))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good text, learned from labels outside a held-out fifth.

    Without labels of both classes every score is the share of good labels, or 0.5 if there are none.
    """
    docs = _table(spark, data_dir, "documents")
    stats = staged(docs.select("doc_id", text_statistics(F.col("text")).alias("stats")), "text-statistics")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    known = labels.where(~_held_out(F.col("doc_id")))
    model = fit_discriminant(stats.join(known, "doc_id"))
    if model is None:
        share = known.agg(F.avg("label")).first()[0]
        score = F.lit(0.5 if share is None else float(share))
    else:
        score = model.score(F.col("stats"))
    return stats.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of documents, with digests of the ids and of the text decoded from them."""
    coded = tokenize(_table(spark, data_dir, "documents").select("doc_id", "text"), rank_file())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's reputation."""
    judged = judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_share", "lower_bound")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary lie on every document, and how
    well the corpus supports each link, to carry token embeddings over from one to the other."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, rank_file("byte_bpe_50k.json"), rank_file("piece_bpe_32k.model")).drop("text")
    found = with_link_support(aligned)
    return found.select(
        "doc_id", *[F.col(f"alignment.{c}") for c in ("n_a", "n_b", "n_groups", "n_links")], "n_best", "count_sum", "alignment.groups_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out third."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_languages(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
