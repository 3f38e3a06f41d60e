"""Telling how filters of a corpus interact, whatever order they run in.

What a filter removes depends on those that ran before it. Each document is
reduced to a mask of the conditions it meets, and documents of one part and
mask are one cell. Every cell is folded over all orders of the filters into a
struct per order and step; structs of a part are summed element by element. The
texts are read once, whatever the number of orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.textcols import SPACE_RUN, trimmed

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(min_words: int = 200, min_distinct: int = 50, max_capitals: int = 2,
                  symbols: str = "#$%&*|") -> list[Column]:
    """Whether a text is short, repetitive, full of capitals or holds symbols.

    It is short with fewer than ``min_words`` words, repetitive when under
    ``min_distinct`` percent of them are distinct, and full of capitals when
    more than ``max_capitals`` percent of its characters are A-Z.
    """
    text = F.col("text")
    n, distinct, capitals, chars = (size.cast("long") for size in (
        F.size("words"), F.size(F.array_distinct("words")),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")), F.length(text)))
    return [n < min_words, distinct * 100 < n * min_distinct, capitals * 100 > chars * max_capitals,
            text.rlike(f"[{symbols}]")]


def failure_cells(docs: DataFrame, labels: DataFrame, failures: Sequence[Column],
                  id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """(part, mask, n, good, toxic): documents of each part that fail the same conditions.

    Bit i of ``mask`` is set when ``failures[i]`` holds, an expression on the
    columns ``text`` and ``words``. The last bit tells that a smaller id has the same text,
    anywhere in ``docs``. ``labels`` (id, quality, toxic) may lack documents or
    repeat them: a document is good, or toxic, if any of its labels says 1.

    Null texts and parts are empty strings. Repeated rows count as often as
    they occur and are no copies of each other. A row with a null id has no
    label and neither is a copy nor has one. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                       text.alias("text"),
                       F.array_remove(F.split(trimmed(text), SPACE_RUN), "").alias("words"))
    mask = F.lit(0)
    for i, failure in enumerate(failures):
        mask = mask + F.when(failure, 1 << i).otherwise(0)
    # Rows without an id are dealt over all tasks of the join by their texts.
    rows = rows.select("id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")) \
        .withColumn("deal", F.when(F.col("id").isNull(), F.hash("digest")).otherwise(0))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"),
        F.max((F.col("toxic") == 1).cast("long")).alias("toxic")).withColumn("deal", F.lit(0))
    marked = rows.join(marks, ["id", "deal"], "left").fillna(0, ["good", "toxic"])

    # Equal texts meet as counts per part and label, never as rows.
    kinds = ["digest", "part", "mask", "good", "toxic"]
    by_id = marked.groupBy("id", *kinds).agg(F.count(F.lit(1)).alias("n"))
    by_text = by_id.groupBy(*kinds).agg(
        F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("n_first"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("n_apart"))
    by_text = by_text.withColumn("least", F.min("first").over(Window.partitionBy("digest")))
    single = F.col("n_apart") + F.when(F.col("first") == F.col("least"), F.col("n_first")).otherwise(0)
    copy = F.explode(F.array(F.lit(0), F.lit(1)))
    cells = by_text.withColumn("copy", copy).select(
        "part", "good", "toxic", (F.col("mask") + F.col("copy") * (1 << len(failures))).alias("mask"),
        F.when(F.col("copy") == 0, single).otherwise(F.col("n") - single).alias("n"))
    return cells.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def filter_interactions(cells: DataFrame, filters: str) -> DataFrame:
    """Per part, order of ``filters`` and step: what the step's filter does there.

    ``filters`` has a letter for each bit of the masks in ``cells``. Of the
    part's documents, ``kept`` are left after the step, ``removed`` go in it,
    ``redundant`` ones fail its filter but went before, ``unique_fails`` fail
    that filter only, and ``good_lost`` and ``toxic_lost`` are removed ones with
    that label. ``shapley`` sums what the filter removes over all orders;
    divided by their number, it is the filter's fair share of all removals.
    """
    orders = F.lit(["".join(order) for order in permutations(filters)])
    bits = F.create_map(*[F.lit(x) for i, name in enumerate(filters) for x in (name, 1 << i)])

    def step(order: Column, at: Column, before: Column) -> Column:
        """The struct of one step, given the bits of the filters that ran before it."""
        name = F.substring(order, at, F.lit(1))
        fails = F.col("mask").bitwiseAND(bits[name]) != 0
        gone = F.col("mask").bitwiseAND(before) != 0
        removed = fails & ~gone
        holds = (~fails & ~gone, removed, fails & gone, F.col("mask") == bits[name], removed, removed)
        weights = (*["n"] * 4, "good", "toxic")
        return F.struct(order.alias("filter_order"), at.alias("step"), name.alias("filter"), *[
            F.when(h, F.col(w)).otherwise(0).alias(c) for h, w, c in zip(holds, weights, COUNTS)])

    def fold(order: Column) -> Column:
        start = F.struct(F.lit(0).alias("before"), F.array().cast(steps_type).alias("steps"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(len(filters))), start,
            lambda done, at: F.struct(
                done["before"].bitwiseOR(bits[F.substring(order, at, F.lit(1))]).alias("before"),
                F.array_append(done["steps"], step(order, at, done["before"])).alias("steps")),
            lambda done: done["steps"])

    steps_type = "array<struct<filter_order string, step int, filter string, " + \
        ", ".join(f"{c} bigint" for c in COUNTS) + ">>"
    folded = cells.select("part", F.flatten(F.transform(orders, fold)).alias("steps"))

    def add(a: Column, b: Column) -> Column:
        return F.struct(*[a[c].alias(c) for c in ("filter_order", "step", "filter")],
                        *[(a[c] + b[c]).alias(c) for c in COUNTS])

    # A part has at most one array per mask.
    parts = folded.groupBy("part").agg(F.collect_list("steps").alias("cells")).select("part", F.reduce(
        F.slice("cells", 2, F.size("cells")), F.col("cells")[0],
        lambda total, more: F.zip_with(total, more, add)).alias("steps"))
    over_orders = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return parts.select("part", F.inline_outer("steps")).withColumn("shapley", over_orders).drop("filter")
