"""From raw documents to token ids for training.

Bad texts go first, then all but one of every group of near duplicates. Secrets in what is left are
blanked, documents are repeated to balance their sources, and the mix is tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.llm.byte_bpe import tokenize
from rivergrid.llm.mixing import mix_sources
from rivergrid.llm.near_duplicates import drop_near_duplicates
from rivergrid.llm.quality_rules import keep_good_documents
from rivergrid.llm.queries import rank_file
from rivergrid.llm.secrets import remove_secrets
from rivergrid.llm.staging import staged


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets blanked."""
    return remove_secrets(docs, rank_file())


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that all sources weigh the same, shuffled."""
    return mix_sources(docs).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its very text."""
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokenize(docs, rank_file()).select("doc_id", "lang", "source", "n_tokens", "token_ids", whole.alias("round_trip"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("source mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; each is stored before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
