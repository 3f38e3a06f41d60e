"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage is a function of (spark, docs, lake_dir) that returns a DataFrame.
Every stage is written to the shared checkpoint folder and read again as the
documents of the next, so a run that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm import bpe, exact_dedup, mixing, ngram_join, quality, queries
from registry_lake.llm.scratch import Scratch


def good_documents(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Documents of good quality."""
    return quality.good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.without_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target shares."""
    weights = mixing.cycling_weights(docs, queries.MIX_WEIGHTS)
    return mixing.mixed(docs, weights, queries.MIX_SHARE, queries.MIX_REPEATS)


def tokenized_documents(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Documents with their token ids, 32-bit little-endian, and the number of them."""
    ids = docs.withColumn("token_ids", bpe.encode_column(F.col("text"), queries.ranks_file()))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", distinct_documents),
    ("near_dedup", dissimilar_documents),
    ("mixing", mixed_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The documents of a lake folder after all stages."""
    scratch = Scratch(spark, "corpus")
    docs = queries.documents(spark, lake_dir)
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, lake_dir), name)
    return docs
