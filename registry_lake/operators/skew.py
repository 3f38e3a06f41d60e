"""Joins that stay balanced when one key holds a large share of the rows.

Requests repeat ids, and one id may take a third of all rows. A plain shuffle
join sends all of that id's rows to one task. Here the probing side is counted
per key first (partial aggregation, so the count itself is balanced). A key that
holds at least ``1 / PARTS`` of the rows is hot and is dealt over as many pieces
as it holds such shares; the other side's rows of that key are repeated once per
piece. There are at most ``PARTS`` hot keys and ``2 * PARTS`` pieces by
construction, whatever the size of the tables, so only that list of keys is
broadcast and every row takes the same shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT = "_hot_key"
PIECES = "_pieces"

# No piece of a key holds much more than 1/PARTS of the probing rows.
PARTS = 1000


@dataclass
class KeyStats:
    """Rows per key of a probing side: the per-key counts and their summary."""

    counts: DataFrame
    distinct: int
    total: int


def key_stats(left: DataFrame, key: Column) -> KeyStats:
    """Counts rows per non-null ``key`` of ``left`` in one partially aggregated pass."""
    counts = left.select(key.alias(HOT)).where(F.col(HOT).isNotNull()) \
        .groupBy(HOT).agg(F.count(F.lit(1)).alias("_n"))
    row = counts.agg(F.count(F.lit(1)).alias("distinct"), F.sum("_n").alias("total")).first()
    return KeyStats(counts, row["distinct"], row["total"] or 0)


def hot_keys(stats: KeyStats, parts: int = PARTS) -> DataFrame:
    """Keys holding at least ``1 / parts`` of the rows, and the pieces each is dealt over."""
    share = F.col("_n") * F.lit(parts) / F.lit(max(stats.total, 1))
    return stats.counts.where(share >= 1).select(HOT, F.ceil(share).cast("int").alias(PIECES))


def balanced_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: str,
                  how: str = "left", parts: int = PARTS,
                  stats: KeyStats | None = None) -> DataFrame:
    """``left`` joined to ``right`` on ``left_key == right[right_key]``, hot keys dealt out.

    ``how`` is ``left`` or ``inner``. A row's piece follows from a hash of its
    columns, so a repeated task deals it the same way; only rows equal in every
    column stay together. ``stats`` may carry :func:`key_stats` of ``left_key``.
    """
    probed = left.withColumn("_join_key", left_key)
    stats = key_stats(probed, F.col("_join_key")) if stats is None else stats
    hot = F.broadcast(hot_keys(stats, parts))
    piece = F.pmod(F.xxhash64(*left.columns), F.col(PIECES)).cast("int")
    lhs = (probed.join(hot, F.col("_join_key") == F.col(HOT), "left")
           .withColumn("_piece", F.coalesce(piece, F.lit(0))).drop(HOT, PIECES))
    copies = F.sequence(F.lit(0), F.coalesce(F.col(PIECES), F.lit(1)) - 1)
    rhs = (right.join(hot, F.col(right_key) == F.col(HOT), "left")
           .withColumn("_copy", F.explode(copies)).drop(HOT, PIECES))
    same = (lhs["_join_key"] == rhs[right_key]) & (F.col("_piece") == F.col("_copy"))
    return lhs.join(rhs, same, how).drop("_join_key", "_piece", "_copy")
