"""Mixing sources to target weights by repeating and leaving out documents.

Each source has a target number of words, which its documents meet together:
a document is taken its expected number of times, rounded up or down. The
rounding is dependent. Two documents of a source whose chances are fractional
exchange mass at random, at constant expected words, until one chance is 0 or
1; the other goes on to the next pair. A group of documents leaves at most one
fractional chance per source, and these meet in the next level of a tree until
one is left per source. So the words taken differ from the target by less than
one document, while every document keeps its own chance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.rowkeys import with_row_key
from registry_lake.llm.scratch import Scratch
from registry_lake.llm.textcols import word_count
from registry_lake.operators.layout import rank_in_order

# Documents rounded together in one group, and groups that meet in the next level.
GROUP = 10_000
FAN_IN = 1_000

_ROWS = "id long, source string, size long, source_size long, target double, copies long, " \
        "chance double, leaf long"


def cycling_weights(docs: DataFrame, weights: Sequence[float],
                    source_col: str = "source") -> DataFrame:
    """(source, weight) with ``weights`` in turn over the sources by code point, null last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    ranked = rank_in_order(sources.where("source is not null"), "source")
    last = sources.where("source is null").select(
        "source", F.lit(ranked.count() + 1).cast("long").alias("rank"))
    turn = (F.col("rank") - 1) % len(weights) + 1
    return ranked.union(last).select("source", F.element_at(
        F.array(*map(F.lit, weights)), turn.cast("int")).alias("weight"))


def source_targets(sources: DataFrame, share: float, max_repeats: float,
                   scratch: Scratch) -> DataFrame:
    """``sources`` (source, source_size, weight) with their ``target`` words.

    Targets are in proportion to the weights and sum up to ``share`` of all
    words. None exceeds ``max_repeats`` times its source's size; what is over
    goes to the others by weight, until none is above.
    """
    sources = scratch.keep(sources, "sources")
    cap = F.col("source_size") * max_repeats
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = cap <= F.col("weight") * level
        filled, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))) \
            .first()
        if not free:
            break
        raised = (total - (filled or 0)) / free
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0) -> DataFrame:
    """Per row of ``docs``: id, size, source, source_size, target, copies (long).

    ``weights`` has a row (source, weight) for every source; null is a source
    too. Sizes count words; a null or empty text has none and is never short of
    its target. The result depends on the rows and the seed only. Ties and
    repeated rows are documents of their own. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sizes = scratch.keep(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.alias("t").join(weights.alias("w"), F.expr("t.source <=> w.source")) \
        .select("t.source", "source_size", F.col("weight").cast("double"))
    targets = source_targets(weighted, share, max_repeats, scratch)

    leaves = max(1, math.ceil(sizes.count() / GROUP))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_rows = sizes.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        "id", "s.source", "size", "source_size", "target", F.floor(rate).alias("copies"),
        (rate - F.floor(rate)).alias("chance"),
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(leaves)).alias("leaf"))
    closed, level = [], 0
    while True:
        rows = open_rows.count() if level else leaves * GROUP
        spread = max(1, math.ceil(rows / (leaves * GROUP)))
        key = F.pmod(F.xxhash64("source"), F.lit(spread))
        done = scratch.keep(open_rows.groupBy("leaf", key).applyInPandas(
            _rounding(seed + level, last=leaves == 1), _ROWS), f"level-{level}")
        closed.append(done.where("chance = 0"))
        if leaves == 1:
            break
        leaves, level = math.ceil(leaves / FAN_IN), level + 1
        open_rows = done.where("chance > 0").withColumn(
            "leaf", F.floor(F.col("leaf") / FAN_IN))
    result = closed[0]
    for more in closed[1:]:
        result = result.union(more)
    return result.select(F.col("id").alias(id_col), "size", F.col("source").alias(source_col),
                         "source_size", "target", "copies")


def mixed(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: float = 2.0,
          id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """``docs`` as the mix takes them: some rows repeated, some left out.

    Rows that repeat an id or have none are documents of their own.
    """
    rows, key = with_row_key(docs, id_col, text_col)
    mix = mix_sources(rows, weights, share, max_repeats, key, text_col, **columns)
    taken = Scratch(docs.sparkSession, "mix").keep(
        mix.where("copies > 0").select(F.col(key).alias("_id"), F.col("copies").alias("_copies")),
        "taken")
    # Shuffled at every size: the ids grow with the documents.
    taken = taken.hint("merge")
    whole = rows.select(F.struct(*docs.columns).alias("_doc"), F.col(key).alias("_key"))
    return whole.join(taken, F.col("_key") == F.col("_id")) \
        .select("_doc", F.explode(F.expr("sequence(1L, _copies)"))).select("_doc.*")


def _rounding(seed: int, last: bool):
    def group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["source", "id", "size"], kind="stable", ignore_index=True)
        random = np.random.default_rng([seed, int(rows["leaf"].iloc[0])])
        chances = rows["chance"].to_numpy(copy=True)
        for _, part in rows.groupby("source", dropna=False, sort=False):
            pivotal_rounding(chances, rows["size"].to_numpy(), part.index.to_numpy(), random, last)
        rows["copies"] += (chances == 1).astype(np.int64)
        rows["chance"] = np.where(chances == 1, 0.0, chances)
        return rows
    return group


def pivotal_rounding(chances: np.ndarray, sizes: np.ndarray, rows: np.ndarray,
                     random: np.random.Generator, last: bool) -> None:
    """Rounds ``chances[rows]`` to 0 or 1 in place, all but one unless ``last``.

    The sum of chance times size stays the same but for the last chance.
    """
    draws = random.random(len(rows) + 1)
    left = -1
    for row, draw in zip(rows.tolist(), draws.tolist()):
        p = chances[row]
        if p <= 0 or p >= 1:
            continue
        if sizes[row] == 0:
            chances[row] = float(draw < p)
            continue
        if left < 0:
            left = row
            continue
        q, ratio = chances[left], sizes[row] / sizes[left]
        # p rises by up, or falls by down, while q moves against it
        up, down = min(1 - p, q / ratio), min(p, (1 - q) / ratio)
        step = up if draw * (up + down) < down else -down
        p, q = _settled(p + step), _settled(q - step * ratio)
        chances[row], chances[left] = p, q
        left = row if 0 < p < 1 else left if 0 < q < 1 else -1
    if last and left >= 0:
        chances[left] = float(draws[-1] < chances[left])


def _settled(chance: float) -> float:
    return 0.0 if chance < 1e-9 else 1.0 if chance > 1 - 1e-9 else chance
