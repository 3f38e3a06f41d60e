"""Finding documents with equal texts by refining groups step by step.

Texts are equal when they are the same after every run of white space becomes
one blank. Documents are grouped by text length, then by the hash of the first
characters; only those still in a group of several are read again in full and
hashed whole. The steps before that move a few numbers per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.rowkeys import with_row_key
from registry_lake.llm.scratch import Scratch
from registry_lake.llm.textcols import single_spaced
from registry_lake.operators.keysets import drop_keys, may_match
from registry_lake.operators.skew import balanced_join

# Characters hashed before a text is read in full.
START = 256


def outline(text) -> list:
    """The length of a normalised text and the hash of its start."""
    text = single_spaced(text)
    return [F.length(text).alias("length"), F.xxhash64(F.left(text, F.lit(START))).alias("start")]


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, keep_id, group_size (long), kept, length, start, digest.

    Of equal texts the row with the smallest id stays (``kept``), and
    ``keep_id`` names it. A null text is an empty one. Of rows equal in id and
    text one stays. A row with a null id is compared with nothing and stays.
    ``digest`` is null where id, length and start tell the text. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digest = F.sha2(single_spaced(F.col("text")), 256)
    outlines = scratch.keep(rows.select("id", *outline(F.col("text")), F.when(
        F.col("id").isNull(), digest).alias("digest")), "outlines")
    left = _in_groups(outlines.where("id is not null"), "length")
    left = scratch.keep(_in_groups(left, "length", "start").select("id").distinct(), "left")

    full = may_match(rows, left, "id").join(left, "id", "left_semi")
    full = scratch.keep(full.select(
        "id", *outline(F.col("text")), digest.alias("digest"))
        .groupBy("id", "length", "start", "digest").agg(F.count(F.lit(1)).alias("rows")), "full")
    groups = full.groupBy("digest").agg(F.min("id").alias("keep_id"),
                                        F.sum("rows").alias("group_size"))
    # The rows of a text with very many copies are dealt over several tasks.
    compared = balanced_join(full, groups.withColumnRenamed("digest", "_digest"), F.col("digest"),
                             "_digest", "inner").withColumn(
        "row", F.explode(F.expr("sequence(1L, rows)")))
    alone = outlines.join(left, "id", "left_anti")
    return compared.select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        ((F.col("id") == F.col("keep_id")) & (F.col("row") == 1)).alias("kept"),
        "length", "start", "digest").union(alone.select(
            "id", "id", F.lit(1).cast("long"), F.lit(True), "length", "start", "digest"))


def _in_groups(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows that share ``keys`` with another row."""
    shared = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(shared, list(keys), "left_semi")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts; rows with a null id stay."""
    rows, key = with_row_key(docs, id_col, text_col)
    found = exact_dedup(rows.where(F.col(id_col).isNotNull()), key, text_col)
    dropped = Scratch(docs.sparkSession, "copies").keep(
        found.where("not kept").select(F.col(key).alias("_id")), "dropped")
    return drop_keys(rows, dropped.hint("merge"), key, "_id").select(*docs.columns)
