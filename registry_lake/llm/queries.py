"""The corpus operators applied to the tables of a lake folder.

``documents`` (doc_id, text, lang, source, n_chars) and ``pages`` (page_id,
url, html) are read whole. Digests of texts are SHA-256 in lower-case hex.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm import (bpe, divergence, exact_dedup, filter_audit, license_notices, line_dedup,
                               mixing, quality, secrets, url_rules)
from registry_lake.llm.ngram_join import ngram_join
from registry_lake.llm.scratch import Scratch
from registry_lake.llm.textcols import single_spaced
from registry_lake.sources.lake import read_table

# Weights given to the sources in turn, and the size of the mix.
MIX_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MIX_REPEATS = 2.0

SITE_RULES = (
    url_rules.site_rule("net/", url_rules.BLOCK),
    url_rules.site_rule("example.net/en/", url_rules.ALLOW),
    url_rules.site_rule("example.com/de/", url_rules.BLOCK),
    url_rules.site_rule("org/fr/", url_rules.ALLOW),
)

LICENSE_PHRASES = (
    license_notices.Notice("mit", "under the mit license", exact=True),
    license_notices.Notice("apache-2", "apache license version 2", exact=True),
    license_notices.Notice("cc-by-nc", "cc by nc", exact=True),
)


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "documents")


def similar_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join(documents(spark, lake_dir))


def copied_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Which documents have equal texts, which one stays, and the digest of each text."""
    return with_digests(documents(spark, lake_dir))


def with_digests(docs: DataFrame) -> DataFrame:
    """The copies among ``docs`` with the digest of each text; null ids are kept."""
    digests = docs.select("doc_id", *exact_dedup.outline(F.col("text")), F.sha2(
        single_spaced(F.col("text")), 256).alias("text_sha256")).distinct()
    found = exact_dedup.exact_dedup(docs)
    same = F.expr("f.doc_id <=> d.doc_id and f.length = d.length and f.start = d.start "
                  "and coalesce(f.digest, d.text_sha256) = d.text_sha256")
    return found.alias("f").join(digests.alias("d"), same).select(
        "f.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The estimated quality of each document and whether it is good enough to keep."""
    return quality.score_quality(documents(spark, lake_dir)).select("doc_id", "quality", "keep")


def document_tokens(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Token counts, and digests of the token ids and of the text they decode to."""
    Scratch(spark, "tokens")
    ids = documents(spark, lake_dir).select(
        "doc_id", bpe.encode_column(F.col("text"), ranks_file()).alias("ids"))
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_column(F.col("ids"), ranks_file()), 256).alias("decoded_sha256"))


def judged_pages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The verdict on each page's URL and the site rule behind it."""
    rules = [*SITE_RULES, *url_rules.spam_rules()]
    return url_rules.judge_urls(read_table(spark, lake_dir, "pages"), rules)


def document_secrets(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where each document holds credentials, with counts of the three basic kinds."""
    found = secrets.find_secrets(documents(spark, lake_dir))
    basic = ("assign", "access", "hex")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*basic))
    return found.select("doc_id", *map(count, basic),
                        F.sha2(secrets.joined(base), 256).alias("base_sha256"),
                        secrets.joined(F.col("spans")).alias("spans"))


def documents_without_shared_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What is left of each document without lines that ten or more documents have."""
    docs = documents(spark, lake_dir).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("version", line_dedup.version(F.col("text")))
    lost = line_dedup.shared_lines(docs)
    cut = line_dedup.keep_lines(F.when(F.col("keep_bitmap").isNotNull(), F.col("text")),
                                F.col("keep_bitmap"))
    # Shuffled at every size: bitmaps grow with the documents, so a broadcast would not last.
    return docs.join(lost.hint("merge"), ["doc_id", "version"], "left").select(
        "doc_id", F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(F.coalesce(cut, "text"), 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = documents(spark, lake_dir)
    mix = mixing.mix_sources(docs, mixing.cycling_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_REPEATS)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"))


def diverging_sources(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms typical of each."""
    return divergence.source_divergence(documents(spark, lake_dir))


def document_licenses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The licences each document names, with the places of three fixed phrases.

    ``score`` is 1 for an exact notice, less by the share of differing
    characters in the closest one, and 0 without any.
    """
    found = license_notices.find_notices(
        documents(spark, lake_dir), [*LICENSE_PHRASES, *license_notices.NOTICES])
    base = F.filter("spans", lambda s: s["notice"].isin([p.words for p in LICENSE_PHRASES]))

    def labels(spans):
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    likeness = F.transform("spans", lambda s: 1 - s["errors"] / F.length(s["notice"]))
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"))


def interacting_filters(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order: A short, B repetitive,
    C full of capitals, D with symbols, E copied from a document with a smaller id."""
    cells = filter_audit.failure_cells(documents(spark, lake_dir), read_table(spark, lake_dir, "labels"),
                                       filter_audit.text_failures())
    return filter_audit.filter_interactions(cells, "ABCDE")
